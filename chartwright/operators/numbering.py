"""Distributed ranking and surrogate id assignment for groups of any size.

A ``row_number`` window sorts each group in a single task, which does not scale to a whole week or a whole table.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from chartwright.operators.relational import union_all
from chartwright.sources.scratch import materialise


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by`` per ``within`` group.

    Rows are range-partitioned into roughly equal parts, so a large group or a long run of ties in the
    leading column spans many tasks. A row's number is its position in its partition plus its group's row
    count in preceding partitions. The sorted rows are materialised because range boundaries are sampled and
    must not be recomputed. If ``order_by`` has no ties, the result does not depend on the partitioning.
    """
    sorted_df = materialise(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted_df.groupBy("_range", *within).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offset_df = (
        _with_group_offsets(sorted_df, stats, within)
        if within
        else _with_partition_offsets(sorted_df, stats)
    )
    return offset_df.select(
        *df.columns, (F.col("_position") + F.col("_shift") + start).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered as in :func:`number_rows`.

    For small limits, Spark keeps only each task's top rows before the shuffle, so no group is sorted in full.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, order_by, output_col, within).filter(
            F.col(output_col) <= limit
        )
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return (
        df.withColumn(output_col, rank)
        .filter(F.col(output_col) <= limit)
        .withColumn(output_col, F.col(output_col).cast("bigint"))
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Prepend an ``id`` column with consecutive values from ``start``, ordered by ``order_by``."""
    return number_rows(df, order_by, "id", start=start).select("id", *df.columns)


def next_id(*used: DataFrame) -> int:
    """Return the maximum id across the given single-column DataFrames plus one, or 1 if there are no ids."""
    max_id = union_all(ids.toDF("id") for ids in used).agg(F.max("id")).first()[0]
    return 1 if max_id is None else max_id + 1


def _with_group_offsets(
    df: DataFrame, stats: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add ``_shift``, the offset from position to zero-based row number, using ``stats`` per partition and group."""
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_rows")
    join_key = F.struct("_range", *within).alias("_piece")
    offsets = stats.select(join_key, (preceding_rows - F.col("_first")).alias("_shift"))
    # There are at most (partitions + groups) offsets, few enough to broadcast when grouping by date. For any other
    # grouping, the planner chooses the join strategy from their materialised size.
    by_date = [df.schema[column].dataType for column in within] == [DateType()]
    return df.select("*", join_key).join(
        F.broadcast(offsets) if by_date else materialise(offsets), "_piece"
    )


def _with_partition_offsets(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``_shift`` for ungrouped rows. With one offset per shuffle partition, an array lookup replaces the join."""
    offsets, preceding_rows = {}, 0
    for partition_id, row_count, first_position in sorted(stats.collect()):
        offsets[partition_id] = preceding_rows - first_position
        preceding_rows += row_count
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return df.withColumn(
        "_shift", F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_range")
    )
