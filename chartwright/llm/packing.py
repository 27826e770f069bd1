"""Pack tokenised documents into few training sequences, without splitting documents that fit in one sequence.

A piece is *large* if it is longer than a third of the capacity, so a sequence holds at most two large pieces. These
are paired greedily: the longest with the longest that still fits. The remaining pieces are packed with best-fit
decreasing.

Pieces of equal length are interchangeable, so packing is planned globally from the length histogram, whose size
depends only on the capacity. Each piece's position is then computed from its rank. This avoids wasted space at
partition boundaries, and each task processes only its own share of the pieces.
"""

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from chartwright.llm.batches import python_values, with_arrow_columns
from chartwright.llm.documents import (
    settle,
    unique_column_name,
    sanitise_text,
    expand_struct,
)
from chartwright.llm.segments import (
    ID_TYPE,
    SegmentEncoder,
    broadcast_vocabulary,
    join_segments,
)
from chartwright.operators.numbering import number_rows

PIECES_FIELD = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)


class Run(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise and split documents with :func:`split_into_pieces`, then :func:`pack` the pieces."""
    return pack(split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise with a ``tokenizers`` file and return ``(doc_id, piece, start, length, ids)``, with ids packed as bytes.

    ``end_id`` is appended to every document, so null or empty text yields only that id. Special token strings are
    treated as plain text. Only documents longer than ``capacity`` are split, and only the first piece can be shorter
    than ``capacity``.

    Texts are never truncated. Duplicate rows and rows with a null ``doc_id`` get their own pieces, and empty input
    returns no rows. Other columns are ignored, regardless of name.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_width = ID_TYPE.itemsize

    def split_ids(ids: bytes) -> list[tuple]:
        n_tokens = len(ids) // id_width
        bounds = pairwise(
            [0, *range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)]
        )
        return [
            (i, start, end - start, ids[start * id_width : end * id_width])
            for i, (start, end) in enumerate(bounds)
        ]

    def tokenise_batch(texts: pa.Array) -> list:
        return [
            [
                split_ids(ids + end_bytes)
                for ids in _load_tokenizer(definition.value).encode(texts)
            ]
        ]

    tokenised_df = with_arrow_columns(
        docs.select("doc_id", "text"), [sanitise_text()], PIECES_FIELD, tokenise_batch
    )
    return tokenised_df.select("doc_id", F.inline("pieces"))


def pack(
    pieces: DataFrame, capacity: int, hash_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence, based on ``length``.

    Pieces of equal length are ordered by a hash of ``hash_cols``, so the result does not depend on partitioning.
    Rows whose length is null or outside 1 to ``capacity`` are retained with null in both columns. Duplicate rows
    get separate positions, and empty input returns no rows. Other columns pass through unless their names collide
    with the two new columns.
    """
    row_id_col = unique_column_name(pieces, "row")
    placement_col = unique_column_name(pieces, "place")
    keyed_df = settle(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    valid_df = keyed_df.filter(F.col("length").between(1, capacity)).select(
        row_id_col, "length", F.xxhash64(*hash_cols).alias("mix")
    )
    plan = plan_runs(dict(valid_df.groupBy("length").count().collect()), capacity)

    columns = np.array(plan, np.int64).reshape(-1, len(Run._fields)).T
    runs_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Run._fields, columns)))
    )
    ranked_df = number_rows(valid_df, ["length", "mix", row_id_col], "rank", start=0)
    candidates_df = ranked_df.join(F.broadcast(runs_df), "length").withColumn(
        "nth", F.col("rank") - F.col("first_rank")
    )
    placements_df = candidates_df.filter("0 <= nth AND nth < pieces").select(
        row_id_col,
        F.expr(
            "struct(first_sequence + nth DIV `each`, `offset` + nth % `each` * length)"
        ).alias(placement_col),
    )
    packed_df = keyed_df.join(placements_df, row_id_col, "left")
    return expand_struct(
        packed_df, F.col(placement_col), ["sequence_id", "offset"]
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan the packing of ``histogram[length]`` pieces of each length. Ranks are zero-based, by ascending length.

    Sequences with the same layout are handled as one group. Each length adds at most three groups, and a group
    holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the number of runs regardless of the counts.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        plan.match_longest(large_lengths)
    for length in sorted(+plan.unplaced, reverse=True):
        while plan.unplaced[length]:
            plan.fill_tightest(length)
    return plan.runs


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        lengths = sorted(histogram)
        self.runs: list[Run] = []
        self.unplaced = Counter(histogram)
        self._capacity = capacity
        self._end_rank = dict(
            zip(lengths, accumulate(histogram[length] for length in lengths))
        )
        self._sequences = 0
        # (free space, first sequence id, number of sequences), in ascending order.
        self._groups: list[tuple[int, int, int]] = []

    def match_longest(self, large_lengths: list[int]) -> None:
        """Allocate sequences for the longest of the sorted ``large_lengths`` and remove exhausted lengths in place."""
        longest = large_lengths[-1]
        n_candidates = bisect.bisect_right(large_lengths, self._capacity - longest)
        if n_candidates == len(large_lengths) and self.unplaced[longest] == 1:
            n_candidates -= 1
        layout = Counter(
            [longest, *large_lengths[n_candidates - 1 : n_candidates]]
            if n_candidates
            else [longest]
        )
        n_sequences = min(
            self.unplaced[length] // per_sequence
            for length, per_sequence in layout.items()
        )
        free_space = self._capacity
        first_id = self._open(n_sequences)
        for length, per_sequence in layout.items():
            free_space = self._put(
                length, per_sequence, free_space, first_id, n_sequences
            )
            if not self.unplaced[length]:
                del large_lengths[bisect.bisect_left(large_lengths, length)]
        bisect.insort(self._groups, (free_space, first_id, n_sequences))

    def fill_tightest(self, length: int) -> None:
        """Assign pieces to the best-fit group. A sequence remains the best fit until it cannot hold another piece."""
        index = bisect.bisect_left(self._groups, (length,))
        if index < len(self._groups):
            free_space, first_id, n_sequences = self._groups.pop(index)
        else:
            n_sequences = max(self.unplaced[length] // (self._capacity // length), 1)
            free_space = self._capacity
            first_id = self._open(n_sequences)
        per_sequence = min(free_space // length, self.unplaced[length])
        n_filled = min(n_sequences, self.unplaced[length] // per_sequence)
        bisect.insort(
            self._groups,
            (
                self._put(length, per_sequence, free_space, first_id, n_filled),
                first_id,
                n_filled,
            ),
        )
        if n_filled < n_sequences:
            bisect.insort(
                self._groups, (free_space, first_id + n_filled, n_sequences - n_filled)
            )

    def _open(self, n_sequences: int) -> int:
        self._sequences += n_sequences
        return self._sequences - n_sequences

    def _put(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_id: int,
        n_sequences: int,
    ) -> int:
        rank = self._end_rank[length] - self.unplaced[length]
        self.runs.append(
            Run(
                length,
                rank,
                per_sequence * n_sequences,
                first_id,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self.unplaced[length] -= per_sequence * n_sequences
        return free_space - per_sequence * length


class _BatchTokenizer:
    """Batch encoder for a ``tokenizers`` definition. Uses the segment cache for plain byte-level pre-tokenisation."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        use_segment_cache = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._segments = (
            SegmentEncoder(self._encode_segments) if use_segment_cache else None
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._segments:
            return python_values(self._segments.encode_texts(texts))
        return [
            np.array(ids, ID_TYPE).tobytes()
            for ids in self._encode_each(python_values(texts))
        ]

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        """Encode concatenated segments to amortise per-call overhead, then split the ids by segment byte length."""
        ids = list(chain.from_iterable(self._encode_each(join_segments(segments))))
        segment_ends = np.cumsum([len(segment.encode()) for segment in segments])
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), segment_ends, side="right"
        ).tolist()
        return (ids[start:end] for start, end in pairwise([0, *token_ends]))

    def _encode_each(self, texts: Iterable[str]) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> _BatchTokenizer:
    return _BatchTokenizer(definition)
