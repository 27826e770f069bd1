"""Backfill a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chartwright.sources.folders import Location
from chartwright.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def process_available_files(
    job: StreamingJob, warehouse: Warehouse, input_dir: str, schema: StructType
) -> None:
    """Resume the job from its checkpoint and block until it has processed all Parquet files currently in ``input_dir``."""
    stream_df = warehouse.spark.readStream.schema(schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    job(stream_df, warehouse).trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    arrival_col: str,
    job: StreamingJob,
    warehouse: Warehouse,
    num_batches: int = 3,
) -> None:
    """Replay ``df`` unchanged in roughly equal batches ordered by ``arrival_col``, restarting the job for each batch.

    Batches are staged once per job and warehouse, so calling this again only resumes an interrupted backfill.
    """
    spark = warehouse.spark
    replay_dir = f"{warehouse.root}/_replays/{job.__name__}"
    staging_dir = Location(spark, f"{replay_dir}/waiting")
    input_dir = Location(spark, f"{replay_dir}/inbox")
    if not staging_dir.exists():
        temp_dir = staging_dir.pending()
        df.withColumn(
            "wave", _replay_batch_index(df, arrival_col, num_batches)
        ).write.partitionBy("wave").parquet(temp_dir.absolute)
        staging_dir.publish(temp_dir)
    if input_dir.exists():
        process_available_files(job, warehouse, input_dir.absolute, df.schema)
    for partition in staging_dir.child_names():
        if partition.startswith("wave="):
            Location(spark, f"{input_dir.absolute}/{partition}").publish(
                Location(spark, f"{staging_dir.absolute}/{partition}")
            )
            process_available_files(job, warehouse, input_dir.absolute, df.schema)


def _replay_batch_index(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0] or []
    )
    return sum(
        (
            F.when(F.col(arrival_col) > boundary, 1).otherwise(0)
            for boundary in boundaries[:-1]
        ),
        F.lit(0),
    )
