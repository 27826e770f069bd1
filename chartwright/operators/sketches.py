"""Single-scan approximate aggregations over the feed that shuffle fixed-size sketches instead of rows.

Sketches are merged in two stages, first within each bucket of input partitions (the ``lane`` column) and then
across buckets, so no single task has to merge a sketch from every partition of a large table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions.text import split_on_commas
from chartwright.operators.normalise import split_artist_names
from chartwright.operators.relational import union_all

NUM_SKETCH_BUCKETS = 64
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.02%.
KLL_SIZE = 16384


def approx_distinct_catalog(staging: DataFrame) -> DataFrame:
    """Count rows and estimate distinct URIs, artists and labels per week, per month and overall."""
    tokens = _with_sketch_bucket(staging.dropna(subset="end_date")).select(
        "lane",
        "end_date",
        "uri",
        "source",
        F.posexplode_outer(split_on_commas("artist_names")).alias("pos", "token"),
    )
    is_first_token = F.zeroifnull("pos") == 0
    sketch_inputs = {
        "uri_count": F.when(is_first_token, F.col("uri")),
        "artist_count": F.trim("token"),
        "label_count": F.when(is_first_token, F.col("source")),
    }
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    weekly_sketches = tokens.groupBy("lane", "end_date").agg(
        F.count_if(is_first_token).alias("row_count"),
        *(
            F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS
            ).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = {
        "week": F.date_format("end_date", "yyyy-MM-dd"),
        "month": F.date_format("end_date", "yyyy-MM"),
        "all": F.lit("all"),
    }
    levels = F.array(
        *(
            F.struct(F.lit(level).alias("level"), expr.alias("period"))
            for level, expr in periods.items()
        )
    )
    # Emit the grand total row even when there is no weekly data.
    default_total = staging.sparkSession.sql(
        "SELECT 'all' AS level, 'all' AS period, 0L AS row_count"
    )
    return (
        union_all([weekly_sketches.select("*", F.inline(levels)), default_total])
        .groupBy("level", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_stream_thresholds(
    staging: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``streams`` per week. Each threshold is a value observed in that week."""
    partial_sketches = (
        _with_sketch_bucket(staging.dropna(subset=["end_date", "streams"]))
        .groupBy("lane", "end_date")
        .agg(F.kll_sketch_agg_bigint("streams", KLL_SIZE).alias("sketch"))
    )
    merged = partial_sketches.groupBy("end_date").agg(
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")
    )
    thresholds = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    estimates = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), thresholds.alias("threshold")
    )
    return merged.select(
        "end_date",
        F.kll_sketch_get_n_bigint("sketch").alias("row_count"),
        F.inline(estimates),
    ).select("end_date", "percentile", "row_count", "threshold")


def approx_frequent_artists(staging: DataFrame, share: float = 0.002) -> DataFrame:
    """Return ``(name, credits, total_credits)`` for frequently credited artists.

    Includes every name with at least ``share`` of the credits, and none with less than half that. The frequent-items
    sketch is sized for a maximum error of ``share / 5``, and the reporting threshold is ``0.75 * share``.
    """
    max_items_tracked = int(20 / share)
    top_k = int(2 / share)
    names = _with_sketch_bucket(split_artist_names(staging).filter(F.col("name") != ""))
    partial_sketches = names.groupBy("lane").agg(
        F.expr(f"approx_top_k_accumulate(name, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("credits"),
    )
    # Group by a constant so an empty feed returns no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("credits").alias("total_credits"),
    )
    estimates = merged.select(F.inline("top").alias("name", "credits"), "total_credits")
    return estimates.filter(F.col("credits") >= 0.75 * share * F.col("total_credits"))


def _with_sketch_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % NUM_SKETCH_BUCKETS)
