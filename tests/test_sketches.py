from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from chartwright.operators import sketches
from chartwright.schemas import STAGING
from tests.support import collect_sorted_rows, make_staging_df, week_end_date


def test_returns_grand_total_row_when_all_dates_are_null(spark):
    assert collect_sorted_rows(
        sketches.approx_distinct_catalog(make_staging_df(spark, {"uri": "t"}))
    ) == [("all", "all", 0, 0, 0, 0)]


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    row_count = 1_000_000
    artist_name = F.when(F.col("id") % 500 == 0, "frequent").when(
        F.col("id") % 1100 == 1, "rare"
    )
    staging_df = spark.range(row_count).select(
        "id",
        F.lit(week_end_date(0)).alias("end_date"),
        (F.col("id") * 7919 % row_count + 2**60).alias("streams"),
        F.col("id").cast("string").alias("uri"),
        F.lit("").alias("source"),
        artist_name.otherwise(F.col("id").cast("string")).alias("artist_names"),
    )
    for _, percentile, _, threshold in sketches.approx_stream_thresholds(
        staging_df
    ).collect():
        assert (
            abs(threshold - 2**60 - percentile * row_count // 100) <= 0.001 * row_count
        )
    [(artist, credit_count, _)] = sketches.approx_frequent_artists(staging_df).collect()
    assert (
        artist == "frequent"
        and abs(credit_count - row_count / 500) <= 0.001 * row_count
    )
    grand_total = (
        sketches.approx_distinct_catalog(staging_df).filter("level = 'all'").first()
    )
    assert (
        abs(grand_total.uri_count - row_count) <= 0.05 * row_count
        and grand_total.label_count == 1
    )
