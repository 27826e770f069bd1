"""Segment-based batch tokenisation that encodes repeated words only once.

A *boundary* occurs where whitespace follows non-whitespace, or ASCII punctuation follows an ASCII letter or digit. The
byte-level split pattern never matches or looks across a boundary. Each *segment* between two boundaries therefore
consists of whole pre-tokens, and a text's token ids are the concatenation of its segments' ids. Ids are packed as
little-endian unsigned 32-bit integers, matching the token file format.
"""

import os
import string
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from chartwright.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    python_values,
)

ID_TYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 << 20
SEGMENT_CACHE_SIZE = 1 << 20
MAX_CACHED_SEGMENT_LENGTH = 32

# Non-ASCII code points with the Unicode White_Space property.
MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_BYTES = [
    int.from_bytes(chr(code).encode()) for code in MULTIBYTE_SPACES
]

# A boundary occurs where the level increases between adjacent bytes. Unlisted bytes end a segment only before whitespace.
_LEVELS = {
    ord(char): level
    for level, chars in enumerate(
        [string.ascii_letters + string.digits, string.punctuation, string.whitespace]
    )
    for char in chars
}
_ENDING_LEVELS = bytes(_LEVELS.get(byte, 1) for byte in range(256))
_STARTING_LEVELS = bytes(_LEVELS.get(byte, 0) for byte in range(256))


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so the file does not need to exist on the executors."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes that a vocabulary may have."
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments, and return it with the offsets that delimit each text's segments."""
    data, offsets = flatten_binary_array(texts)
    raw = data.tobytes()
    end_levels, start_levels = (
        np.frombuffer(raw.translate(levels), np.uint8)
        for levels in (_ENDING_LEVELS, _STARTING_LEVELS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = start_levels[1:] > end_levels[:-1]

    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    trailing_bytes = sum(
        data[multibyte_ends - 1 - i].astype(np.int64) << 8 * i for i in range(3)
    )
    in_whitespace = np.isin(trailing_bytes, _MULTIBYTE_SPACE_BYTES) | np.isin(
        trailing_bytes & 0xFFFF, _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[multibyte_ends[in_whitespace]] = False

    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def join_segments(segments: Iterable[str], max_segments: int = 2048) -> Iterator[str]:
    """Concatenate consecutive segments into chunks of up to ``max_segments``, wherever this preserves their boundaries."""
    chunk = []
    for segment in segments:
        if chunk and (
            len(chunk) == max_segments
            or chunk[-1][-1].isspace()
            or segment[0] not in string.whitespace
        ):
            yield "".join(chunk)
            chunk = []
        chunk.append(segment)
    yield "".join(chunk)


class SegmentEncoder:
    """Batch encoder with a bounded segment cache. Only cache misses are passed to ``encode_fn``."""

    def __init__(self, encode_fn: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_each = encode_fn
        self._cache: dict[bytes, bytes] = {}

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        segments, text_offsets = split_segments(texts)
        ids, segment_offsets = flatten_binary_array(self.encode_segments(segments))
        return build_binary_array(ids, segment_offsets[text_offsets])

    def encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids for each segment."""
        dict_encoded = segments.dictionary_encode()
        distinct = python_values(dict_encoded.dictionary)
        if len(self._cache) > SEGMENT_CACHE_SIZE:
            self._cache.clear()
        packed_ids = list(map(self._cache.get, distinct))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_each([distinct[i].decode() for i in cache_misses]),
            strict=True,
        ):
            packed_ids[i] = struct.pack(f"<{len(ids)}I", *ids)
            if len(distinct[i]) <= MAX_CACHED_SEGMENT_LENGTH:
                self._cache[distinct[i]] = packed_ids[i]
        return pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
