"""Helpers for running Python on size-bounded Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chartwright.llm.documents import expand_struct
from chartwright.sources.folders import Location, TemporaryFolder
from chartwright.sources.scratch import get_shared_folder

SLICE_SIZE = 4 << 20

_shipped_app_ids: set[str] = set()


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    schema_ddl: str,
    batch_fn: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` using an Arrow UDF. Only ``input_cols`` are sent to Python.

    ``batch_fn`` takes one Arrow array per input column and returns one array or list per output field. Each call
    receives about ``SLICE_SIZE`` bytes or elements of the first input, and more only when a single value is larger.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in bounded_slices(batch.field(0)):
                results = zip(
                    batch_fn(*batch[batch_slice].flatten()), arrow_fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # Spark keeps idle workers alive, so unreleased Arrow memory would count against the executor's memory.
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(input_cols))
    )
    return expand_struct(
        df, F.arrow_udf(process_batches, schema)(input_struct), schema.names
    )


def bounded_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> list[slice]:
    """Return consecutive slices over a string or list array, each covering about ``target_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return python_values(texts.cast(pa.large_binary()))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the zero-based offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_arrow_lists(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    """Convert each Arrow list to a NumPy array. Nulls become empty arrays."""
    ends = np.cumsum(
        pc.list_value_length(list_array).fill_null(0).to_numpy(), dtype=np.int64
    ).tolist()
    values = pc.list_flatten(list_array).to_numpy()
    return [values[start:end] for start, end in pairwise([0, *ends])]


def ship_library(spark: SparkSession) -> None:
    """Make a source checkout importable on executors by zipping it to the shared folder, once per application."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    temp_folder = TemporaryFolder(spark, get_shared_folder(spark))
    zip_location = Location(
        spark, f"{temp_folder.absolute}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_location.publish_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.absolute)
    _shipped_app_ids.add(app_id)
