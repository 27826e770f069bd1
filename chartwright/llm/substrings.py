"""Exact substring deduplication that samples hash positions with a difference cover.

A difference cover is a set of residues whose pairwise differences include every value modulo the period. For any two
copies of a window, some shift smaller than the period therefore aligns both with the cover, and the *anchors* that
start there are equal. An anchor is ``window - period + 1`` words, so it fits inside the window. There are three passes:

1. Hash the anchors, about a quarter of all positions, and find the duplicates.
2. Expand each duplicate anchor into the windows that contain it, and compare those by 128-bit digests.
3. Remove the words covered by duplicate windows.

Occurrences are never paired or collected. Each comparison is a count with map-side aggregation that returns only the
*unique* digests, which have one location each. Even a passage in a third of all documents costs just one row per task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from chartwright.llm.batches import (
    to_arrow_lists,
    to_numpy_arrays,
    to_utf8_bytes,
    with_arrow_columns,
)
from chartwright.llm.documents import (
    settle,
    unique_column_name,
    sanitise_text,
    with_row_key,
)

# Perfect difference sets by period. Each difference occurs exactly once, so these covers are minimal.
PERFECT_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
RESULT_FIELDS = "kept_text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Anchoring:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Choose the sparsest cover with anchors at least a third of the window; shorter ones often match by chance."""
        if window < 1:
            raise ValueError("A window has at least one word.")
        return cls(
            window,
            max(
                period
                for period in PERFECT_COVERS
                if window - period + 1 >= math.ceil(window / 3)
            ),
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def anchor_starts(self, n_words: int) -> np.ndarray:
        period_starts = np.arange(
            0, n_words if n_words >= self.window else 0, self.period, dtype=np.int32
        )
        starts = (
            period_starts[:, None] + np.array(PERFECT_COVERS[self.period], np.int32)
        ).ravel()
        return starts[starts <= n_words - self.anchor]

    def candidate_starts(self, n_words: int, unique_anchors: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows containing a duplicate anchor, given the indices of unique anchors."""
        duplicate_starts = np.delete(self.anchor_starts(n_words), unique_anchors)
        if not len(duplicate_starts):
            return duplicate_starts
        return np.flatnonzero(
            _coverage_mask(
                duplicate_starts - self.period + 1,
                self.period,
                n_words - self.window + 1,
            )
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Adds ``kept_text``, ``n_words``, ``n_removed`` and ``removed``, the removed spans as zero-based, end-exclusive word
    offsets. Words are matched exactly and whitespace is ignored. Duplicates are detected on the original input, and
    all occurrences are removed, including the first. Whitespace between retained words is preserved, as is whitespace
    after a removed span. Texts shorter than the window are unchanged; longer duplicate texts are removed entirely.

    Duplicate rows count as separate occurrences, null text is treated as empty, and ``doc_id`` may be null or
    non-unique. All rows are preserved, so empty input gives empty output. Other columns pass through unless their
    names collide with an output column.
    """
    anchoring = Anchoring.for_window(window)
    row_key, anchors_col, windows_col = (
        unique_column_name(docs, name)
        for name in ("row", "single_anchors", "single_windows")
    )
    keyed_docs = with_row_key(docs, row_key)
    texts = keyed_docs.select(row_key, "text")

    def hash_anchors(batch: pa.Array) -> list:
        split_docs = map(bytes.split, to_utf8_bytes(batch))
        return _hash_windows(
            ((words, anchoring.anchor_starts(len(words))) for words in split_docs),
            anchoring.anchor,
            1,
        )

    def hash_candidate_windows(batch: pa.Array, *bitmaps: pa.Array) -> list:
        split_docs = zip(
            map(bytes.split, to_utf8_bytes(batch)), _decode_bitmaps(*bitmaps)
        )
        return _hash_windows(
            (
                (words, anchoring.candidate_starts(len(words), unique))
                for words, unique in split_docs
            ),
            window,
            2,
        )

    def deduplicate_batch(batch: pa.Array, *bitmaps: pa.Array) -> list:
        documents = zip(
            to_utf8_bytes(batch),
            _decode_bitmaps(*bitmaps[:2]),
            _decode_bitmaps(*bitmaps[2:]),
        )
        return list(
            zip(*(_remove_repeats(anchoring, *document) for document in documents))
        )

    def input_columns(*bitmap_cols: str) -> list:
        return [
            sanitise_text(),
            *(
                F.col(name)[field]
                for name in bitmap_cols
                for field in ("chunk", "bits")
            ),
        ]

    anchor_digests = with_arrow_columns(
        texts, input_columns(), "high array<long>", hash_anchors
    )
    unique_anchors = settle(
        _build_unique_bitmaps(anchor_digests, row_key, ["high"], anchors_col)
    )

    texts_with_anchors = texts.join(unique_anchors, row_key, "left")
    window_digests = with_arrow_columns(
        texts_with_anchors,
        input_columns(anchors_col),
        "high array<long>, low array<long>",
        hash_candidate_windows,
    )
    unique_windows = settle(
        _build_unique_bitmaps(window_digests, row_key, ["high", "low"], windows_col)
    )

    docs_with_bitmaps = keyed_docs.join(unique_anchors, row_key, "left").join(
        unique_windows, row_key, "left"
    )
    return with_arrow_columns(
        docs_with_bitmaps,
        input_columns(anchors_col, windows_col),
        RESULT_FIELDS,
        deduplicate_batch,
    ).drop(row_key, anchors_col, windows_col)


def _build_unique_bitmaps(
    digests: DataFrame, row_key: str, digest_cols: list[str], output_col: str
) -> DataFrame:
    """Build a bitmap of each row's globally unique digests, stored as an array of 64-bit chunks."""
    occurrences = digests.select(
        row_key, F.posexplode(F.arrays_zip(*digest_cols)).alias("number", "digest")
    )
    unique_digests = (
        occurrences.groupBy(*(F.col("digest")[name] for name in digest_cols))
        .agg(
            F.count("*").alias("count"),
            F.min(row_key).alias(row_key),
            F.min("number").alias("number"),
        )
        .filter(F.col("count") == 1)
    )
    chunks = unique_digests.groupBy(
        row_key, F.shiftright("number", 6).alias("chunk")
    ).agg(F.bit_or(F.expr("shiftleft(1L, number & 63)")).alias("bits"))
    return chunks.groupBy(row_key).agg(
        F.collect_list(F.struct("chunk", "bits")).alias(output_col)
    )


def _decode_bitmaps(chunks: pa.Array, bits: pa.Array) -> Iterator[np.ndarray]:
    """Yield the indices of the set bits in each row's bitmap."""
    for row_chunks, row_bits in zip(to_numpy_arrays(chunks), to_numpy_arrays(bits)):
        set_bits = np.flatnonzero(
            np.unpackbits(row_bits.view(np.uint8), bitorder="little")
        )
        yield row_chunks[set_bits >> 6] * 64 + (set_bits & 63)


def _hash_windows(
    documents: Iterator[tuple[list[bytes], np.ndarray]], length: int, n_longs: int
) -> list[pa.Array]:
    """Hash the ``length`` words at each start offset of each document into a digest of one or two longs."""
    hash_fn: Callable[[bytes], bytes] = (
        xxh3_64_digest if n_longs == 1 else xxh3_128_digest
    )
    rows = []
    for words, starts in documents:
        hashes = []
        if len(starts):
            normalised = b" %b " % b" ".join(words)
            spaces = np.flatnonzero(np.frombuffer(normalised, np.uint8) == 0x20)
            hashes = [
                hash_fn(normalised[a:b])
                for a, b in zip(
                    spaces[starts].tolist(), spaces[starts + length].tolist()
                )
            ]
        rows.append(np.frombuffer(b"".join(hashes), np.int64))
    return [
        to_arrow_lists([digests[part::n_longs] for digests in rows])
        for part in range(n_longs)
    ]


def _remove_repeats(
    anchoring: Anchoring,
    text: bytes,
    unique_anchors: np.ndarray,
    unique_windows: np.ndarray,
) -> tuple:
    text_bytes = np.frombuffer(text, np.uint8)
    starts, ends = _find_runs(
        (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    )
    n_words = len(starts)
    duplicate_starts = np.delete(
        anchoring.candidate_starts(n_words, unique_anchors), unique_windows
    )
    if not len(duplicate_starts):
        return text, n_words, 0, []
    is_removed = _coverage_mask(duplicate_starts, anchoring.window, n_words)
    kept_text = b"".join(
        text[ends[first - 1] if first else 0 : ends[stop - 1]]
        for first, stop in zip(*_find_runs(~is_removed))
    )
    kept_text = (kept_text.lstrip() if is_removed[0] else kept_text) + (
        b"" if is_removed[-1] else text[ends[-1] :]
    )
    return (
        kept_text,
        n_words,
        int(is_removed.sum()),
        list(zip(*(offsets.tolist() for offsets in _find_runs(is_removed)))),
    )


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true inside any range ``[start, start + length)``."""
    start_counts, end_counts = (
        np.bincount(offsets.clip(0, size), minlength=size + 1)
        for offsets in (starts, starts + length)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]
