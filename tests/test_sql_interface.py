"""Tests that the SQL table functions scan only the required data and never return stale results."""

import re
import threading
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from chartwright import read_catalog
from chartwright.operators import charts, movement
from chartwright.plans import cleanup, facts, publishing
from chartwright.plans.sql_interface import register_sql_interface
from chartwright.queries import charts as chart_queries
from chartwright.queries import reports
from chartwright.schemas import DELETE_REQUESTS, FACT_UPDATES
from chartwright.sources.tables import working_warehouse
from tests.golden import EXPECTED_CHARTS
from tests.support import (
    make_catalog,
    configured,
    get_final_plan,
    make_dataframe,
    sort_rows,
    period,
    collect_sorted_rows,
    write_catalog,
    week_end_date,
)


def query_table_function(spark, function_name, week):
    return spark.sql(f"SELECT * FROM {function_name}(?, ?)", list(period(week)))


def test_scans_skip_later_weeks_and_unused_name_columns(spark, data_dir):
    plan = get_final_plan(chart_queries.chart_for_date(spark, data_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    fact_scans = [scan for scan in scans if "end_date#" in scan]
    assert fact_scans and all(
        "LessThanOrEqual(end_date,2022-06-09)" in scan for scan in fact_scans
    )
    assert not any("name#" in scan for scan in scans)


def test_fixed_range_ranking_matches_sort_based_ranking(spark, odd_dir):
    boundary_values = [
        None,
        None,
        -(2**63),
        -101,
        -100,
        -1,
        0,
        0,
        1,
        1000,
        1001,
        2**63 - 2,
        2**63 - 1,
    ]
    rows = [
        (week_end_date(0), (index - 6) * 50_000, streams)
        for index, streams in enumerate(boundary_values * 2)
    ]
    synthetic_df = make_dataframe(
        spark, "end_date date, song_id bigint, streams bigint", rows
    )
    for totals_df in (synthetic_df, charts.chart_entries(read_catalog(spark, odd_dir))):
        assert collect_sorted_rows(
            movement.rank_lazily(totals_df, ["end_date"])
        ) == collect_sorted_rows(movement.rank_weeks(totals_df))


def test_ranks_stay_exact_when_skewed_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(movement, "CELL_BITS", 2)
    streams = [None, 0, 1000, 1000, 1001, 1002, -5]
    rows = [
        (
            week_end_date(song % 2),
            song - 30,
            streams[song % 7] if song < 90 else 2 ** (song - 79),
        )
        for song in range(99)
    ]
    totals_df = make_dataframe(
        spark, "end_date date, song_id bigint, streams bigint", rows
    )
    assert collect_sorted_rows(
        movement.rank_lazily(totals_df, ["end_date"])
    ) == collect_sorted_rows(movement.rank_weeks(totals_df))


def test_history_is_aggregated_once_and_shuffled_once_for_ranking(spark, data_dir):
    register_sql_interface(working_warehouse(spark, data_dir, None))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            query_table_function(spark, "top_songs_week_full", 22).select(
                "song_id", "rank", "streams", "peak"
            )
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*streams#", plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\([^)]*_cell#", plan)) == 1


def test_empty_week_skips_ranking_and_invalid_facts_are_ignored(spark):
    dated_facts = [
        (1, 0, 5),
        (1, 0, 5),
        (2, 0, None),
        (None, 0, 9),
        (7, 0, 9),
        (1, 2, None),
        (2, 2, 1),
        (7, 3, 1),
    ]
    invalid_date_facts = [
        (20, 1, None, week_end_date(1), 1),
        (21, 2, period(1)[0], None, 1),
        (22, 2, period(1)[0], week_end_date(2), 1),
    ]
    catalog = make_catalog(
        spark,
        artists=[(1, None)],
        record_companies=[(1, None)],
        songs=[(1, None, 1), (2, "", 1)],
        song_artist=[(1, 1, 1), (2, 2, 1)],
        weeks_songs=[
            (n, song_id, *period(week), streams)
            for n, (song_id, week, streams) in enumerate(dated_facts)
        ]
        + invalid_date_facts,
    )
    register_sql_interface(catalog)
    assert collect_sorted_rows(
        query_table_function(spark, "top_songs_week_full", 2),
        "song_id",
        "rank",
        "streams",
        "type_move",
        "peak",
    ) == [
        (1, 1, None, "RE-ENTRY", 1),
        (2, 2, 1, "RE-ENTRY", 1),
    ]
    chart_df = query_table_function(spark, "top_songs_week_full", 1).select(
        "song_id", "rank"
    )
    assert "Window" not in get_final_plan(chart_df) and not chart_df.collect()


def test_live_sql_charts_queries_dates_sequentially(spark, empty_dir, monkeypatch):
    calling_threads = []

    def fake_sql_query(spark, day):
        calling_threads.append(threading.current_thread())
        return spark.range(1), spark.range(0)

    monkeypatch.setattr(chart_queries, "register_sql_interface", lambda warehouse: None)
    monkeypatch.setattr(chart_queries, "_asked_in_sql", fake_sql_query)
    assert chart_queries.live_sql_charts(spark, empty_dir).count() == 12
    assert calling_threads == [threading.current_thread()] * 12


def test_each_call_reads_latest_snapshot_at_call_time(spark, warehouse, repaired):
    register_sql_interface(warehouse)
    assert query_table_function(spark, "top_songs_week_full", 2).isEmpty()
    write_catalog(warehouse, repaired)
    pre_update_df = query_table_function(spark, "top_songs_week_full", 2)

    facts.upsert_facts(
        warehouse,
        make_dataframe(
            spark, FACT_UPDATES.ddl, [(1, 1, *period(2), 999, datetime(2022, 3, 1))]
        ),
    )
    cleanup.apply_delete_requests(
        warehouse, make_dataframe(spark, DELETE_REQUESTS.ddl, [(1, None, None, 6)])
    )
    for function_name in (
        "top_songs_week",
        "top_songs_week_moves",
        "top_songs_week_full",
    ):
        assert [
            row.song_id
            for row in query_table_function(spark, function_name, 2).collect()
        ] == [1, 2, 3, 10]
    assert collect_sorted_rows(pre_update_df) == sort_rows(EXPECTED_CHARTS[2])


def test_queries_fail_after_external_commit_until_reregistered(
    spark, warehouse, repaired
):
    write_catalog(warehouse, repaired)
    register_sql_interface(warehouse)
    warehouse.version_file(2).publish_text(warehouse.version_file(1).read_text())
    for week in (2, 9):
        with pytest.raises(PySparkException, match="newer version"):
            query_table_function(spark, "top_songs_week_full", week).collect()
    register_sql_interface(warehouse)
    assert collect_sorted_rows(
        query_table_function(spark, "top_songs_week_full", 2)
    ) == sort_rows(EXPECTED_CHARTS[2])


def test_reads_published_charts_instead_of_facts_when_up_to_date(
    spark, warehouse, repaired
):
    write_catalog(warehouse, repaired)
    register_sql_interface(warehouse)
    publishing.publish_charts(warehouse)
    chart_df = query_table_function(spark, "top_songs_week_full", 2)
    [scan] = [
        line
        for line in get_final_plan(chart_df).splitlines()
        if "FileScan parquet" in line
    ]
    assert [tuple(row) for row in chart_df.collect()] == EXPECTED_CHARTS[2]
    assert (
        "weekly_charts" in scan
        and f"= {week_end_date(2)})" in scan.partition("PartitionFilters")[2]
    )
    assert all(
        "weekly_charts" in path
        for path in reports.chart_runs(spark, warehouse.root).inputFiles()
    )
