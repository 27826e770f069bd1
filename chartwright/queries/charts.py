"""Queries for the chart calendar, weekly song charts and rank history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.functions.weeks import FIRST_WEEK_END
from chartwright.operators import calendar, charts, movement
from chartwright.operators.relational import union_all
from chartwright.plans import cleanup, facts, publishing
from chartwright.plans.sql_interface import register_sql_interface
from chartwright.queries.defaults import (
    LOOKUP_DAY,
    TODAY,
    LIVE_CHART_DATES,
    WEEK_END,
    WEEK_START,
)
from chartwright.schemas import (
    ARTISTS,
    CATALOG_TABLES,
    CHART_REQUESTS,
    DELETE_REQUESTS,
    FACT_UPDATES,
    SONG_ARTIST,
    STAGING,
    WEEKLY_CHARTS,
    WEEKS_SONGS,
)
from chartwright.sources.scratch import materialise_with_count
from chartwright.sources.tables import (
    read_catalog,
    read_table,
    make_table_reader,
    working_warehouse,
)
from chartwright.sources.warehouse import Warehouse


def week_calendar(
    spark: SparkSession,
    data_dir: str,
    first_end: date = FIRST_WEEK_END,
    today: date = TODAY,
) -> DataFrame:
    """List every chart week up to ``today`` with its fact and staging row counts, to reveal missing weeks."""
    read = make_table_reader(spark, data_dir)
    return calendar.week_coverage(read(WEEKS_SONGS), read(STAGING), first_end, today)


def find_week_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested date to its chart week, using the calendar as of the day of the request."""
    requests = read_table(spark, data_dir, CHART_REQUESTS)
    resolved = calendar.find_week_by_date(
        requests, "find_date", today=F.col("requested_at").cast("date")
    )
    return resolved.select(
        "request_id", "find_date", "found_start_date", "found_end_date"
    )


def week_entries(
    spark: SparkSession, data_dir: str, start: date = WEEK_START, end: date = WEEK_END
) -> DataFrame:
    """Return one row per fact and credit for a period, with title, label and artist."""
    return charts.week_entries(read_catalog(spark, data_dir), start, end)


def song_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's artist names, concatenated in credit order."""
    read = make_table_reader(spark, data_dir)
    return charts.song_credits(read(SONG_ARTIST), read(ARTISTS)).drop("artist_ids")


def top_songs_week(
    spark: SparkSession, data_dir: str, start: date = WEEK_START, end: date = WEEK_END
) -> DataFrame:
    """Rank all songs in a period by streams."""
    return charts.top_songs_week(read_catalog(spark, data_dir), start, end)


def top_songs_week_moves(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2022, 1, 7),
    end: date = date(2022, 1, 13),
) -> DataFrame:
    """Return one week's chart with previous rank, rank change and movement type."""
    return charts.top_songs_week_moves(read_catalog(spark, data_dir), start, end)


def top_songs_week_full(
    spark: SparkSession, data_dir: str, start: date = WEEK_START, end: date = WEEK_END
) -> DataFrame:
    """Return one week's chart with previous rank, rank change, movement type and peak."""
    return charts.top_songs_week_full(read_catalog(spark, data_dir), start, end)


def top_charts(spark: SparkSession, data_dir: str, places: int = 200) -> DataFrame:
    """Return every week's top ``places`` entries, with moves, debuts and peaks computed within that cutoff."""
    return charts.top_charts(read_catalog(spark, data_dir), places)


def chart_for_date(
    spark: SparkSession, data_dir: str, day: date = LOOKUP_DAY, today: date = TODAY
) -> DataFrame:
    """Return the full chart for the week containing ``day``, using the SQL table functions."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.open()
    is_versioned = all(table in snapshot for table in CATALOG_TABLES)
    register_sql_interface(
        warehouse if is_versioned else read_catalog(spark, data_dir), today=today
    )
    return _asked_in_sql(spark, day)[1]


def live_sql_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the SQL functions once, then query four dates initially, after upserts and after deletes.

    A date whose week is unfinished or has no entries yields one row with null song columns.
    """
    warehouse = working_warehouse(spark, data_dir, output_dir)
    read = make_table_reader(spark, data_dir)
    register_sql_interface(warehouse)

    def query_chart(stage: str, day: date) -> DataFrame:
        week, chart = _asked_in_sql(spark, day)
        entries, entry_count = materialise_with_count(chart)
        df = entries if entry_count else union_all([entries, week])
        return df.select(
            F.lit(stage).alias("stage"), F.lit(day).alias("find_date"), "*"
        ).drop("found_start_date")

    def query_all_charts(stage: str) -> list[DataFrame]:
        # Each chart has a large query plan, so run them sequentially to limit driver memory usage.
        return [query_chart(stage, day) for day in LIVE_CHART_DATES]

    initial_charts = query_all_charts("stored")
    facts.upsert_facts(warehouse, read(FACT_UPDATES))
    updated_charts = query_all_charts("updated")
    cleanup.apply_delete_requests(warehouse, read(DELETE_REQUESTS))
    return union_all([*initial_charts, *updated_charts, *query_all_charts("deleted")])


def previous_ranks(
    spark: SparkSession, data_dir: str, end: date = WEEK_END
) -> DataFrame:
    """Return the rank history up to a week, once excluding and once including that week."""
    ranks = charts.weekly_ranks(read_catalog(spark, data_dir), end)
    return union_all(
        charts.ranks_up_to(ranks, end, flag).select(
            F.lit(flag).alias("include_week"), "*"
        )
        for flag in (False, True)
    )


def previous_ranks_inclusive(
    spark: SparkSession, data_dir: str, end: date = WEEK_END
) -> DataFrame:
    """Return the rank history up to and including a week."""
    return charts.previous_ranks_inclusive(read_catalog(spark, data_dir), end)


def best_prior_rank(
    spark: SparkSession, data_dir: str, end: date = WEEK_END
) -> DataFrame:
    """Return the best prior rank of each song that charted before a week."""
    return charts.best_prior_rank(read_catalog(spark, data_dir), end)


def peak_rank(spark: SparkSession, data_dir: str, end: date = WEEK_END) -> DataFrame:
    """Return each song's best rank up to and including a week."""
    return charts.peak_rank(read_catalog(spark, data_dir), end)


def best_prior_and_peak_rank(
    spark: SparkSession, data_dir: str, end: date = WEEK_END
) -> DataFrame:
    """Return each song's best rank before a week, its peak including that week, and the date of that peak."""
    return charts.best_prior_and_peak_rank(read_catalog(spark, data_dir), end)


def previous_week_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chart entry with the song's rank exactly seven days earlier."""
    return movement.with_previous_rank(
        charts.weekly_ranks(read_catalog(spark, data_dir))
    ).drop("streams")


def rank_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chart entry with its absolute week-over-week rank change."""
    return movement.with_rank_move(previous_week_rank(spark, data_dir))


def classify_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every chart entry as UP, DOWN, STOP, RE-ENTRY or NEW."""
    return movement.classify_move(
        movement.with_best_ranks(previous_week_rank(spark, data_dir))
    ).drop("peak")


def publish_all_weekly_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write every week's full chart, overwriting any previously published charts."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    publishing.publish_charts(warehouse)
    return warehouse.read(WEEKLY_CHARTS)


def refresh_restated_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending fact updates, refresh the published charts, and return entries whose rank or peak changed."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    if publishing.charts_are_outdated(warehouse.open()):
        publishing.publish_charts(warehouse)
    return publishing.restate_charts(
        warehouse, read_table(spark, data_dir, FACT_UPDATES)
    )


def _asked_in_sql(spark: SparkSession, day: date) -> tuple[DataFrame, DataFrame]:
    """Return the week containing ``day`` and its chart, using the SQL table functions."""
    week_bounds = (
        spark.sql("SELECT * FROM find_week_by_date(:day)", {"day": day})
        .first()
        .asDict()
    )
    week_sql = "SELECT date(:found_start_date) AS found_start_date, date(:found_end_date) AS found_end_date"
    chart_sql = f"""{week_sql}, song_id, rank, streams, previous, move, type_move, peak
        FROM top_songs_week_full(:found_start_date, :found_end_date)"""
    return spark.sql(week_sql, week_bounds), spark.sql(chart_sql, week_bounds)
