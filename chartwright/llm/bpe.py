"""Byte-level byte-pair encoding (BPE) and decoding, using longest-match encoding with backtracking.

A token sequence equals the BPE merge result if and only if every adjacent pair is *compatible*: merging the bytes of
that pair alone yields the same two tokens. The encoder therefore takes the longest matching token, falls back to
shorter ones while it is incompatible with the previous token, and backtracks if none fits. Each input prefix has only
one such sequence, so each position is entered at most once and encoding runs in linear time.

No step requires a shuffle. Token ids are packed into a binary value; read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import math
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from chartwright.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    with_arrow_columns,
)
from chartwright.llm.documents import sanitise_text
from chartwright.llm.segments import ID_TYPE, SegmentEncoder, broadcast_vocabulary

# Pre-tokenisation pattern used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 1 << 18


def encode(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenise with a tiktoken rank file and no special tokens, adding ``ids`` and ``n_tokens`` columns.

    Texts are never truncated, and null or empty text produces no ids. Merges of equal rank are applied leftmost first.
    All rows are kept, including duplicates, and empty input gives empty output. Other columns pass through unless they
    have the same name as an output column.
    """
    ranks_broadcast = broadcast_vocabulary(docs_df.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list:
        return _with_token_counts(
            load_codec(ranks_broadcast.value).encoder.encode_texts(texts)
        )

    return with_arrow_columns(
        docs_df, [sanitise_text()], "ids binary, n_tokens long", encode_batch
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if the ids are null, truncated or not all known."""
    ranks_broadcast = broadcast_vocabulary(encoded_df.sparkSession, ranks_path)
    return with_arrow_columns(
        encoded_df,
        [F.col("ids")],
        "decoded binary",
        lambda ids: [load_codec(ranks_broadcast.value).decode(ids)],
    )


def round_trip(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single pass, so callers can verify that tokenisation is lossless."""
    ranks_broadcast = broadcast_vocabulary(docs_df.sparkSession, ranks_path)

    def round_trip_batch(texts: pa.Array) -> list:
        codec = load_codec(ranks_broadcast.value)
        ids = codec.encoder.encode_texts(texts)
        return [*_with_token_counts(ids), codec.decode(ids)]

    return with_arrow_columns(
        docs_df,
        [sanitise_text()],
        "ids binary, n_tokens long, decoded binary",
        round_trip_batch,
    )


class Codec:
    """BPE codec for a vocabulary. Tokens are stored as Latin-1 strings (one character per byte) for the automaton."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, entries)
        }
        self._bytes = pa.array(
            [*map(tokens.get, range(max(tokens) + 1)), None], pa.large_binary()
        )
        self._tokens = [
            tokens.get(rank, b"").decode("latin-1") for rank in range(max(tokens) + 1)
        ]
        self._ranks = {token: rank for rank, token in enumerate(self._tokens) if token}
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in self._tokens]
        self._shorter = [self._longest_proper_prefix(token) for token in self._tokens]
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self.encoder = SegmentEncoder(lambda segments: map(self.encode, segments))

    def encode(self, text: str) -> list[int]:
        ids = []
        for pre_token in self._split(text):
            piece = pre_token.encode().decode("latin-1")
            token_id = self._ranks.get(piece)
            ids += self._backtrack(piece) if token_id is None else (token_id,)
        return ids

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        is_aligned = pc.equal(
            pc.bit_wise_and(pc.binary_length(packed_ids), ID_TYPE.itemsize - 1), 0
        ).fill_null(False)
        id_bytes, offsets = flatten_binary_array(
            pc.if_else(is_aligned, packed_ids, pa.scalar(b"", packed_ids.type))
        )
        offsets //= ID_TYPE.itemsize
        tokens = self._bytes.take(np.minimum(id_bytes.view(ID_TYPE), len(self._tokens)))
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        all_known = pa.array(np.diff(np.searchsorted(unknown_indices, offsets)) == 0)
        decoded, token_offsets = flatten_binary_array(tokens)
        return pc.if_else(
            pc.and_(is_aligned, all_known),
            build_binary_array(decoded, token_offsets[offsets]),
            None,
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenise text. ``regex`` is faster, but treats more of the newest code points as letters than tiktoken."""
        if text.strip().isprintable():
            return self._pattern.findall(text)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self._lengths
        prefix_ids = self._shorter
        is_compatible = self._compatible
        piece_length = len(piece)
        longest_matches = [None] * (piece_length + 1)
        for end_index, token_id in self._automaton.iter(piece):
            longest_matches[end_index + 1 - lengths[token_id]] = token_id

        ids = []
        position = 0
        token_id = longest_matches[0]
        while position < piece_length:
            if token_id is None:
                previous_id = ids.pop()
                position -= lengths[previous_id]
                token_id = prefix_ids[previous_id]
            elif not ids or is_compatible(ids[-1], token_id):
                ids.append(token_id)
                position += lengths[token_id]
                token_id = longest_matches[position]
            else:
                token_id = prefix_ids[token_id]
        return ids

    def _survive_merging(self, left_id: int, right_id: int) -> bool:
        """Check whether merging the pair's bytes (lowest rank first, leftmost on ties) yields the same two tokens."""
        pair = [self._tokens[left_id], self._tokens[right_id]]
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == pair

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> Codec:
    """Return the codec for a rank file, cached per Python worker."""
    return Codec(rank_file)


def _with_token_counts(ids: pa.Array) -> list:
    return [ids, pc.divide(pc.binary_length(ids), ID_TYPE.itemsize)]
