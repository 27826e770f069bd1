"""Data skew tests: operators return exact results and balance work across tasks when one key has a third of the rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chartwright.operators import integrity
from chartwright.operators.chart_history import biggest_movers, song_rank_as_of
from chartwright.operators.movement import rank_weeks
from chartwright.operators.numbering import assign_ids, next_id, number_rows
from chartwright.operators.relational import concat_in_order, skew_join
from chartwright.operators.repair import find_duplicate_songs
from tests.support import (
    configured,
    get_final_plan,
    make_dataframe,
    sort_rows,
    collect_sorted_rows,
    week_end_date,
)

ROWS = 90_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Simulate large inputs by disabling auto-broadcast and partition coalescing and lowering the AQE skew thresholds."""
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with configured(spark, settings):
        yield


def make_skewed_key(otherwise):
    return F.when(F.col("id") % 3 == 0, 0).otherwise(otherwise)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_match_sort_order_regardless_of_partitioning(spark, partitions):
    choose = random.Random(partitions).choice
    rows = [
        (
            choose([None, "", "a", "b"]),
            choose([None, -(2**63), 0, 0, 0, 2**63 - 1]),
            key,
        )
        for key in range(600)
    ]
    groups = groupby(sort_rows(rows), key=lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group_rows in groups
        for row_number, row in enumerate(group_rows, 5)
    ]
    df = make_dataframe(spark, "kind string, value bigint, key int", rows).repartition(
        partitions
    )
    assert (
        collect_sorted_rows(
            number_rows(df, ["value", "key"], "n", within=["kind"], start=5)
        )
        == expected
    )


def test_new_ids_start_after_max_existing_id(spark):
    existing_ids = make_dataframe(spark, "id bigint", [(2**40,), (None,)])
    empty_df = make_dataframe(spark, "id bigint", [])
    names = make_dataframe(spark, "name string", [("🌙",), ("ｚ",), ("a",)])
    ids = assign_ids(names, ["name"], next_id(empty_df, existing_ids))
    assert collect_sorted_rows(ids) == [
        (2**40 + 1, "a"),
        (2**40 + 2, "ｚ"),
        (2**40 + 3, "🌙"),
    ]
    assert next_id(empty_df) == 1


def test_ranking_one_week_with_many_ties_distributes_sort_across_tasks(spark):
    totals = spark.range(ROWS).select(
        F.lit(week_end_date(0)).alias("end_date"),
        F.col("id").alias("song_id"),
        make_skewed_key(F.col("id")).alias("streams"),
    )
    ranks = rank_weeks(totals)
    rows_per_sort_task = (
        spark.read.parquet(*ranks.inputFiles()).groupBy("_metadata.file_name").count()
    )
    assert rows_per_sort_task.agg(F.max("count")).first()[0] < ROWS / 12
    tied_rank_offsets = (
        ranks.filter("streams = 0")
        .select(F.col("rank") - F.col("song_id") / 3)
        .distinct()
    )
    assert collect_sorted_rows(tied_rank_offsets) == [(2 * ROWS / 3 + 1,)]


def test_skew_join_to_aggregate_splits_skewed_partitions_unlike_plain_join(spark):
    df = spark.range(ROWS).withColumn("key", make_skewed_key(F.col("id")))
    min_ids = df.groupBy("key").agg(F.min("id").alias("first"))

    def get_join_plan(joined):
        return get_final_plan(
            joined.groupBy("key")
            .agg(F.max(F.col("id") - F.col("first")))
            .agg(F.max(F.struct("*")))
        )

    assert "skew=true" not in get_join_plan(df.join(min_ids, "key"))
    assert "skew=true" in get_join_plan(skew_join(df, min_ids, "key"))


def test_skew_join_is_null_safe_only_when_requested(spark):
    left = make_dataframe(
        spark, "key int, tag string", [(None, "none"), (0, "zero"), (1, "one")]
    )
    right = make_dataframe(spark, "key int, value int", [(None, 7), (0, 8)])
    assert collect_sorted_rows(skew_join(left, right, "key", "left")) == [
        (None, "none", None),
        (0, "zero", 8),
        (1, "one", None),
    ]
    assert collect_sorted_rows(skew_join(left, right, "key", "left_anti")) == [
        (None, "none"),
        (1, "one"),
    ]
    assert collect_sorted_rows(skew_join(left, right, "key", nulls_match=True)) == [
        (None, "none", 7),
        (0, "zero", 8),
    ]


def test_duplicate_detection_uses_skew_join_for_placeholder_title(spark):
    songs = spark.range(ROWS).select(
        "id", make_skewed_key(F.col("id")).cast("string"), F.lit(None).cast("bigint")
    )
    duplicates = find_duplicate_songs(
        songs.toDF("id", "track_name", "record_company_id")
    )
    assert "skew=true" in get_final_plan(duplicates)
    assert collect_sorted_rows(duplicates.groupBy("first_id").count()) == [
        (0, ROWS // 3 - 1)
    ]


def test_rank_lookup_uses_skew_join_and_biggest_movers_limits_before_shuffle(spark):
    ranks = spark.range(1, 3000).select(
        F.lit(week_end_date(0)) + F.col("id").cast("int") % 2 * 7,
        F.col("id") - 1,
        "id",
        "id",
    )
    ranks = ranks.toDF("end_date", "song_id", "streams", "rank")
    requests = spark.range(ROWS).select(
        "id", F.lit(week_end_date(2)), make_skewed_key(F.col("id"))
    )
    assert "skew=true" in get_final_plan(
        song_rank_as_of(requests.toDF("request_id", "find_date", "song_id"), ranks)
    )
    assert "row_number(), 10, Partial" in get_final_plan(biggest_movers(ranks))


def test_biggest_movers_with_large_limit_distributes_sort_across_tasks(spark):
    ranks = (
        spark.range(1, ROWS)
        .select(F.lit(week_end_date(0)), "id", "id", "id")
        .toDF("end_date", "song_id", "streams", "rank")
    )
    debuts = biggest_movers(ranks, places=ROWS // 2)
    assert debuts.filter("place = rank").count() == debuts.count() == ROWS // 2
    assert len(debuts.inputFiles()) > 12


def test_concat_preserves_order_across_chunks(spark):
    positions = [-(2**40), -1, 0, 1, 2**16 - 1, 2**16, 2**50]
    rows = [
        ("a", position, text, 1)
        for position, text in zip(positions, ["p", "q", None, "", "r", None, "s"])
    ]
    df = make_dataframe(
        spark,
        "key string, at bigint, text string, n int",
        [*reversed(rows), (None, 1, None, 1)],
    )
    concatenated = concat_in_order(df, ["key"], "at", {"text": "-"}, sums=["n"])
    assert collect_sorted_rows(concatenated) == [(None, None, 1), ("a", "p-q--r-s", 7)]


def test_primary_key_check_bounds_keys_per_task(spark, monkeypatch):
    monkeypatch.setattr(integrity, "KEYS_PER_TASK", 1000, raising=False)
    df = spark.range(ROWS).select(
        F.when(F.col("id") < 60_000, F.col("id") % 30_000).alias("key")
    )
    violations = integrity.check_primary_key(df, ["key"])
    assert collect_sorted_rows(violations) == [
        (None, 30_000, "null"),
        *((key, 2, "repeated") for key in range(30_000)),
    ]
    assert largest_task_share(violations) * 30_000 < 1000
