"""Text scoring with a context-tree language model and an add-one smoothed unigram baseline.

Both models read a text as ASCII-lowercased words followed by an end-of-sequence (EOS) token. For the tree, words are
joined by single spaces, EOS is a line feed, and the initial context is padded with line feeds.

The vocabulary and tree grow with the corpus, so they are kept in DataFrames. Only the *head* of the distribution, the
most frequent words and n-grams up to a byte limit, is broadcast. Each text is scored map-side against the head, and a
join looks up each of its remaining distinct words and n-grams once. Texts are never shuffled, and the model's hot keys
never reach the join. A key that is hot only in the scored texts adds one row per text, and adaptive query execution
(AQE) splits the skewed partition.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.llm.batches import (
    bounded_slices,
    build_binary_array,
    flatten_binary_array,
    ship_library,
    with_arrow_columns,
)
from chartwright.llm.context_tree import ContextTree, extract_ngrams
from chartwright.llm.documents import settle, sanitise_text
from chartwright.operators.relational import skew_join, union_all

BLOCK_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
HEAD_MAX_BYTES = 16 << 20
# Overhead per head entry, in addition to the bytes of its word.
ENTRY_BYTES = 16
SPACE, END = 0x20, 0x0A
COUNT_FIELDS = "word binary, gram long, count long"
HEAD_SUM_FIELDS = (
    "n_tokens long, n_known long, log_counts double, other_words array<struct<word: binary, uses: long>>, "
    "n_bytes long, bits double, other_grams array<struct<gram: long, uses: long>>"
)


@dataclass(frozen=True)
class TextModel:
    """A fitted context tree with its word and n-gram counts.

    ``counts`` has schema ``(word, gram, count)``, with exactly one non-null key per row. Words are stored with a
    trailing space, and EOS as a line feed.
    """

    tree: ContextTree
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit(docs: DataFrame, depth: int = 4) -> TextModel:
    """Fit a model on counts of words and of bytes with ``depth`` bytes of context. Empty input gives an empty model."""
    ship_library(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"], 2 * BLOCK_BYTES):
                yield from _count_words_and_ngrams(
                    batch["text"][chunk], depth
                ).to_batches()

    partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
        count_partition, COUNT_FIELDS
    )
    counts = settle(
        partial_counts.groupBy("word", "gram").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = (
        _select_counts(counts, "word").agg(F.sum("count"), F.count("*")).first()
    )
    return TextModel(
        ContextTree.fit(_select_counts(counts, "gram"), depth),
        counts,
        n_tokens or 0,
        n_distinct,
    )


def score(
    docs: DataFrame, model: TextModel, head_bytes: int = HEAD_MAX_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, n_bytes, bits_per_byte)`` for each document.

    ``n_tokens`` counts words plus EOS, and ``n_known`` counts the in-vocabulary tokens. ``base_score`` sums
    ``log10((count + 1) / (tokens + distinct tokens + 1))`` over all tokens. ``score`` is the tree's log10 probability
    of the text's ``n_bytes`` bytes. Null or empty text is scored as EOS alone. An empty model costs 8 bits per byte.

    Texts are never truncated. Every row is scored, including duplicates and rows with a null ``doc_id``, and empty
    input returns an empty result. Other columns are ignored, regardless of name.

    ``head_bytes`` limits the broadcast size. It affects performance but not scores, apart from rounding.
    """
    broadcast_head = docs.sparkSession.sparkContext.broadcast(
        _HeadLookup(model, head_bytes)
    )
    texts = docs.select("doc_id", "text")
    head_sums = with_arrow_columns(
        texts,
        [sanitise_text()],
        HEAD_SUM_FIELDS,
        lambda batch: broadcast_head.value.sums(batch),
    )
    head_sums = settle(
        head_sums.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    tail_words, tail_ngrams = (
        head_sums.select("row", F.inline(name))
        for name in ("other_words", "other_grams")
    )
    code_lengths = settle(
        model.tree.code_lengths(tail_ngrams.select("gram").distinct())
    )
    tail_matches = union_all(
        [
            skew_join(tail_words, _select_counts(model.counts, "word"), "word"),
            skew_join(tail_ngrams, code_lengths, "gram"),
        ]
    )
    metrics = {
        "n_known": F.isnotnull("count").cast("long"),
        "log_counts": _log_count(),
        "bits": F.col("bits"),
    }
    tail_sums = tail_matches.groupBy("row").agg(
        F.struct(
            *(
                F.sum(F.col("uses") * value).alias(name)
                for name, value in metrics.items()
            )
        ).alias("rest")
    )
    total_exprs = {
        name: F.col(name) + F.zeroifnull(F.col("rest")[name]) for name in metrics
    }
    totals = head_sums.join(tail_sums, "row", "left").withColumns(total_exprs)
    log_denominator = math.log10(model.n_tokens + model.n_distinct + 1)
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _select_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.where(F.isnotnull(key)).select(key, "count")


def _log_count() -> Column:
    return F.log10(F.col("count") + 1)


def _select_most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """Select the most frequent entries that fit in ``size`` bytes, without a global sort."""
    # Four buckets per doubling of the count, each split 16 ways by hash to break ties, give fewer than 4,096 buckets.
    bucket = F.floor(4 * F.log2("count")) * 16 + F.pmod(F.xxhash64("word", "gram"), 16)
    entry_size = F.zeroifnull(F.octet_length("word")) + ENTRY_BYTES
    buckets = sorted(
        counts.groupBy(bucket.alias("tier"))
        .agg(F.sum(entry_size).alias("weight"))
        .collect(),
        reverse=True,
    )
    excluded_buckets = (
        row.tier
        for row, total in zip(buckets, accumulate(row.weight for row in buckets))
        if total > size
    )
    return counts.where(bucket > next(excluded_buckets, -1))


class _HeadLookup:
    """Score lookup for the most frequent words and n-grams. Missing keys map to index -1, which contributes zero."""

    def __init__(self, model: TextModel, size: int):
        entries = _select_most_frequent(model.counts, size)
        words = (
            _select_counts(entries, "word")
            .select("word", _log_count().alias("log_count"))
            .toArrow()
        )
        ngrams = model.tree.code_lengths(_select_counts(entries, "gram")).toArrow()
        self._depth = model.tree.depth
        self._words = words["word"].combine_chunks().cast(pa.large_binary())
        self._log_counts = np.append(words["log_count"].to_numpy(), 0)
        self._grams = pd.Index(ngrams["gram"].to_numpy())
        self._bits = np.append(ngrams["bits"].to_numpy(), 0)

    def sums(self, texts: pa.Array) -> list:
        """Compute the ``HEAD_SUM_FIELDS`` columns for a batch of texts."""
        chunks = _normalise_slices(texts)
        return [
            *self._word_sums(chunks),
            *map(pa.concat_arrays, zip(*map(self._gram_sums, chunks))),
        ]

    def _word_sums(self, chunks: list["_Normalised"]) -> list:
        # Arrow rebuilds the head's hash table on every call, so look up all chunks at once.
        tokens, sizes = zip(*(chunk.tokens() for chunk in chunks))
        tokens, sizes = pa.concat_arrays(tokens), np.concatenate(sizes)
        indices = pc.index_in(tokens, value_set=self._words).fill_null(-1).to_numpy()
        sums = (
            _sum_per_text(values, sizes)
            for values in ((indices >= 0).astype(np.int64), self._log_counts[indices])
        )
        return [sizes, *sums, _count_unmatched_keys("word", tokens, indices, sizes)]

    def _gram_sums(self, chunk: "_Normalised") -> list[pa.Array]:
        ngrams, sizes = chunk.grams(self._depth)
        indices = self._grams.get_indexer(ngrams)
        bits = _sum_per_text(self._bits[indices], sizes)
        return [
            pa.array(sizes),
            pa.array(bits),
            _count_unmatched_keys("gram", pa.array(ngrams), indices, sizes),
        ]


class _Normalised:
    """A chunk of ASCII-lowercased texts, with one space after each word and a line feed after each text."""

    def __init__(self, texts: pa.Array):
        content, offsets = flatten_binary_array(pc.ascii_lower(texts))
        content = np.insert(content, np.repeat(offsets[1:], 2), SPACE)
        eos_positions = offsets[1:] + 2 * np.arange(len(texts)) + 1
        is_whitespace = (content == SPACE) | ((content >= 0x09) & (content <= 0x0D))
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        keep_mask[eos_positions] = True
        content = np.where(is_whitespace, SPACE, content)
        content[eos_positions] = END
        self._content = content[keep_mask]
        self._ends = np.flatnonzero(self._content == END)

    def tokens(self) -> tuple[pa.Array, np.ndarray]:
        """Return all word and EOS tokens, and the token count per text."""
        token_ends = np.flatnonzero((self._content == SPACE) | (self._content == END))
        return build_binary_array(self._content, np.append(0, token_ends + 1)), np.diff(
            token_ends.searchsorted(self._ends), prepend=-1
        )

    def grams(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each byte, omitting the space before EOS, and the n-gram count per text."""
        has_words = np.diff(self._ends, prepend=-1) > 1
        eos_positions = self._ends - np.cumsum(has_words)
        sizes = np.diff(eos_positions, prepend=-1)
        pad_positions = np.repeat(eos_positions + 1 - sizes, depth)
        padded = np.insert(
            np.delete(self._content, self._ends[has_words] - 1), pad_positions, END
        )
        return (
            np.delete(
                extract_ngrams(padded, depth),
                (pad_positions + np.arange(len(pad_positions)) - depth)[depth:],
            ),
            sizes,
        )


def _normalise_slices(texts: pa.Array) -> list[_Normalised]:
    return [_Normalised(texts[chunk]) for chunk in bounded_slices(texts, SLICE_BYTES)]


def _count_words_and_ngrams(texts: pa.Array, depth: int) -> pa.Table:
    """Count occurrences of each word and n-gram, leaving the unused key column null in each row."""

    def count_values(name: str, chunks: Iterable) -> pa.Table:
        partial_counts = pa.Table.from_struct_array(
            pa.chunked_array([pc.value_counts(chunk) for chunk in chunks])
        )
        totals = partial_counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table({name: totals["values"], "count": totals["counts_sum"]})

    text_chunks = _normalise_slices(texts)
    word_counts = count_values(
        "word", (chunk.tokens()[0].cast(pa.binary()) for chunk in text_chunks)
    )
    ngram_counts = count_values(
        "gram", (chunk.grams(depth)[0] for chunk in text_chunks)
    )
    return pa.concat_tables(
        [word_counts, ngram_counts], promote_options="default"
    ).select(["word", "gram", "count"])


def _count_unmatched_keys(
    name: str, keys: pa.Array, lookup_indices: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """For each text, return the distinct keys missing from the lookup and their occurrence counts (``uses``)."""
    unmatched_positions = np.flatnonzero(lookup_indices < 0)
    encoded = keys.take(unmatched_positions).dictionary_encode()
    text_indices = np.searchsorted(np.cumsum(sizes), unmatched_positions, side="right")
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(pairs & 0xFFFFFFFF), pa.array(counts)], [name, "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(sizes) + 1)).astype(np.int32),
        entries,
    )


def _sum_per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
