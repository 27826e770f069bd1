"""Incremental token counting that applies edits without re-encoding whole documents.

Each document has a segment tree. A leaf is a short run of whole pre-tokens, and every node stores the code point and
token counts of its subtree, so the root holds the document totals. An edit locates its leaves by descending the code
point sums, re-encodes only those leaves, and updates their ancestors.

A tree is stored as two arrays in heap order: the root is at 1, the children of ``n`` are at ``2n`` and ``2n + 1``, and
the second half holds the leaves, some of which may be empty.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.llm.batches import (
    to_arrow_lists,
    to_numpy_arrays,
    python_values,
    with_arrow_columns,
)
from chartwright.llm.bpe import load_codec
from chartwright.llm.documents import sanitise_text
from chartwright.llm.segments import (
    ID_TYPE,
    SegmentEncoder,
    broadcast_vocabulary,
    split_segments,
)

LEAF_SEGMENTS = 16
TREE_FIELDS = "char_sums array<int>, token_sums array<int>, n_tokens long"
CHARS, TOKENS = 0, 1

Edit = tuple[int, int, str]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_tokens`` using a tiktoken rank file, plus the ``char_sums`` and ``token_sums`` tree for later edits.

    Null or empty text has 0 tokens and a tree with one empty leaf. Long texts are never truncated. All rows are
    preserved, including duplicates, so empty input gives empty output. Other columns pass through unless their names
    collide with an output column.
    """
    broadcast_ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def count_batch(texts: pa.Array) -> list:
        sizes_per_text = _segment_sizes(
            load_codec(broadcast_ranks.value).encoder, texts
        )
        return _tree_columns(
            [
                CountTree.over(_build_leaves(segment_sizes))
                for segment_sizes in sizes_per_text
            ]
        )

    return with_arrow_columns(docs, [sanitise_text()], TREE_FIELDS, count_batch)


def apply_edits(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, tree and ``n_tokens``, and add ``n_reencoded``, in code points.

    ``edits`` is an array of ``(start, end, replacement)``. Positions are end-exclusive code point offsets into the
    original text, clamped to its bounds. Edits are applied in order of start, end and array index; where two overlap,
    the later one starts at the end of the earlier one. A null replacement is a deletion, an edit with a null position
    is skipped, and a row without edits is unchanged. An edited row is fully re-encoded if its tree is missing or does
    not match the text length.

    Null text is treated, and returned, as an empty string. All rows are preserved and edited independently, including
    duplicates, so empty input gives empty output. Other columns pass through unless their names collide with an
    output column.
    """
    broadcast_ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def edit_batch(
        texts: pa.Array, char_sums: pa.Array, token_sums: pa.Array, edits: pa.Array
    ) -> list:
        encoder = load_codec(broadcast_ranks.value).encoder
        rows = zip(
            python_values(texts),
            to_numpy_arrays(char_sums),
            to_numpy_arrays(token_sums),
            edits.to_pylist(),
        )
        new_texts, trees, n_reencoded = zip(
            *(_edit_document(encoder, *row) for row in rows)
        )
        return [new_texts, *_tree_columns(trees), n_reencoded]

    edits = F.col("edits").cast(
        "array<struct<start: long, end: long, replacement: string>>"
    )
    inputs = [sanitise_text(), F.col("char_sums"), F.col("token_sums"), edits]
    return with_arrow_columns(
        docs, inputs, f"text string, {TREE_FIELDS}, n_reencoded long", edit_batch
    )


class CountTree:
    """Segment tree in which ``sums[node]`` holds the code point and token counts of the node's subtree."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @property
    def width(self) -> int:
        return len(self.sums) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing the code point at or nearest to ``position``."""
        position = min(max(position, 0), int(self.sums[1, CHARS]) - 1)
        node = 1
        start = 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, CHARS]:
                start += int(self.sums[node, CHARS])
                node += 1
        return node - self.width, start, start + int(self.sums[node, CHARS])

    def replace(self, first: int, last: int, segment_sizes: np.ndarray) -> None:
        """Distribute new segments across leaves ``first`` to ``last``, adding leaves if they would grow too large."""
        low = self.width + first
        high = self.width + last + 1
        n_leaves = last + 1 - first
        if len(segment_sizes) > 2 * LEAF_SEGMENTS * n_leaves:
            self.sums = self.over(
                np.vstack(
                    [
                        self.sums[self.width : low],
                        _build_leaves(segment_sizes),
                        self.sums[high:],
                    ]
                )
            ).sums
            return
        self.sums[low:high] = [
            part.sum(axis=0) for part in np.array_split(segment_sizes, n_leaves)
        ]
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[low:high] = (
                self.sums[2 * low : 2 * high : 2]
                + self.sums[2 * low + 1 : 2 * high : 2]
            )


def _edit_document(
    encoder: SegmentEncoder,
    text: str,
    char_sums: np.ndarray,
    token_sums: np.ndarray,
    raw_edits: list[dict] | None,
) -> tuple[str, CountTree, int]:
    edits = list(_normalise_edits(raw_edits or [], len(text)))
    edited_text = _splice_edits(text, 0, len(text), edits)
    if (
        len(char_sums) < 2
        or len(char_sums) != len(token_sums)
        or (edits and char_sums[1] != len(text))
    ):
        [segment_sizes] = _segment_sizes(encoder, pa.array([edited_text]))
        return (
            edited_text,
            CountTree.over(_build_leaves(segment_sizes)),
            len(edited_text),
        )

    tree = CountTree(np.column_stack([char_sums, token_sums]))
    if not edits:
        return text, tree, 0
    regions = list(_find_affected_regions(tree, text, edits))
    sizes_per_region = _segment_sizes(
        encoder, pa.array([new_text for _, _, new_text in regions])
    )
    # Update right to left so that inserted leaves do not shift the indices of the remaining regions.
    for (first, last, _), segment_sizes in zip(
        reversed(regions), reversed(sizes_per_region)
    ):
        tree.replace(first, last, segment_sizes)
    return edited_text, tree, sum(len(new_text) for _, _, new_text in regions)


def _find_affected_regions(
    tree: CountTree, text: str, edits: list[Edit]
) -> Iterator[tuple[int, int, str]]:
    """Yield the first leaf, last leaf and new text of each run of leaves affected by the edits.

    Each edit's range is extended by one code point on either side. Both code points at a region boundary are therefore
    unchanged, so it remains a segment boundary.
    """
    left_leaves = [tree.locate(start - 1) for start, _, _ in edits]
    right_leaves = [tree.locate(end) for _, end, _ in edits]
    split_indices = [
        i for i in range(1, len(edits)) if left_leaves[i] > right_leaves[i - 1]
    ]
    for begin, stop in pairwise([0, *split_indices, len(edits)]):
        (first, start, _), (last, _, end) = left_leaves[begin], right_leaves[stop - 1]
        yield first, last, _splice_edits(text, start, end, edits[begin:stop])


def _normalise_edits(raw_edits: list[dict], text_length: int) -> Iterator[Edit]:
    valid_edits = [
        edit
        for edit in raw_edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        yield start, end, edit["replacement"] or ""


def _splice_edits(text: str, position: int, stop: int, edits: list[Edit]) -> str:
    parts = []
    for start, end, replacement in edits:
        parts += text[position:start], replacement
        position = end
    return "".join([*parts, text[position:stop]])


def _segment_sizes(encoder: SegmentEncoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the code point and token counts of each segment, as one array per text."""
    segments, offsets = split_segments(texts)
    char_counts = pc.utf8_length(segments.view(pa.large_string())).to_numpy()
    token_counts = (
        pc.binary_length(encoder.encode_segments(segments)).to_numpy()
        // ID_TYPE.itemsize
    )
    return np.split(np.column_stack([char_counts, token_counts]), offsets[1:-1])


def _build_leaves(segment_sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        segment_sizes, np.arange(0, len(segment_sizes), LEAF_SEGMENTS)
    )


def _tree_columns(trees: list[CountTree]) -> list:
    arrays = [
        to_arrow_lists([tree.sums[:, measure] for tree in trees])
        for measure in (CHARS, TOKENS)
    ]
    return [*arrays, [int(tree.sums[1, TOKENS]) for tree in trees]]
