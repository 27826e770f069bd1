"""Tests for physical plan properties that query results on small tables would not reveal."""

import re

import pytest

from chartwright import read_catalog
from chartwright.operators import charts
from chartwright.operators.movement import with_movement
from chartwright.operators.relational import anti_join_aggregated
from chartwright.queries import catalog, files, quality, repair, reports
from tests.support import get_final_plan, period, week_end_date


def find_file_scans(plan, column):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{column}#" in line
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    tables = read_catalog(spark, data_dir)
    [week_scan] = find_file_scans(
        get_final_plan(charts.week_entries(tables, *period(22))), "streams"
    )
    assert "EqualTo(end_date,2022-06-09)" in week_scan

    history_plan = get_final_plan(
        charts.chart_entries(tables, through=week_end_date(22))
    )
    [fact_scan] = find_file_scans(history_plan, "streams")
    assert "LessThanOrEqual(end_date,2022-06-09)" in fact_scan
    assert not find_file_scans(history_plan, "name")


def test_skewed_keys_are_aggregated_before_join(spark, data_dir):
    tables = read_catalog(spark, data_dir)
    song_counts_df = tables.weeks_songs.groupBy("song_id").count()
    for result_df in (
        charts.chart_entries(tables),
        anti_join_aggregated(song_counts_df, tables.song_artist, ["song_id"]),
    ):
        plan = get_final_plan(result_df)
        assert plan.index("Join") < plan.index("Aggregate")


def test_all_movement_columns_share_one_window_and_one_shuffle(spark):
    ranks_df = spark.range(10).selectExpr(
        "id % 3 AS song_id", "id AS rank", "date_add('2022-01-06', int(id)) AS end_date"
    )
    plan = get_final_plan(with_movement(ranks_df))
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("Window ")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "query",
    [catalog.split_artist_names, catalog.load_weekly_facts, quality.check_value_limits],
)
def test_row_level_queries_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_final_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        repair.repair_audit_counts,
        reports.debut_cohort_survival,
        reports.song_rank_as_of,
        files.find_resent_files,
    ],
)
def test_queries_avoid_cartesian_products_and_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_final_plan(query(spark, data_dir))
    )
