"""Intermediate results, stored as Parquet in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartwright.sources.folders import TemporaryFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartwright-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else a unique path in the shared folder. Neither is cleaned up."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is cleaned up when Spark exits or the scratch scope ends."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back.

    Unlike an RDD checkpoint, the copy is columnar and has accurate size statistics, so later steps benefit from
    column pruning and the planner can tell whether it is small enough to broadcast.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_count(
    rows: DataFrame, count_condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Like :func:`materialise`, but also count the rows matching ``count_condition`` during the write."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(observation, F.count_if(F.lit(count_condition)).alias("rows"))
    )
    return materialised_df, observation.get["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised inside the block when the block ends, instead of when Spark exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder.absolute)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action inside the block."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_path := _scoped_folder.get():
        return scoped_path
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            spark, get_shared_folder(spark)
        ).absolute
    return _application_folders[app_id]
