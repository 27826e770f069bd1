"""Expose the charts to SQL callers through a session-scoped view and table functions::

    SELECT * FROM week_calendar;
    SELECT * FROM find_week_by_date('2022-06-07');
    SELECT * FROM top_songs_week('2022-06-03', '2022-06-09');
    SELECT * FROM top_songs_week_moves('2022-06-03', '2022-06-09');
    SELECT * FROM top_songs_week_full('2022-06-03', '2022-06-09');
    SELECT * FROM previous_ranks('2022-06-09', true);

Registration triggers no computation. Each call reads the facts up to its end date, or a single week of the published
charts if they are up to date.
"""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.functions.weeks import FIRST_WEEK_END, is_calendar_week
from chartwright.operators.calendar import week_calendar
from chartwright.operators.charts import (
    CHART_COLUMNS,
    FULL_CHART_COLUMNS,
    period_details,
    period_ranks,
)
from chartwright.plans.publishing import charts_are_outdated
from chartwright.schemas import WEEKLY_CHARTS, Catalog
from chartwright.sources.warehouse import Draft, Warehouse, set_commit_listener

# Session config key listing the temporary views that the functions currently read.
VIEWS_SETTING = "spark.chartwright.sqlViews"

# A global aggregate returns one row of nulls when no week matches.
WEEK_LOOKUP = """
    SELECT max(date(start_date_week)) AS found_start_date, max(date(end_date_week)) AS found_end_date
    FROM week_calendar
    WHERE datediff(date(end_date_week), find_date) BETWEEN 0 AND 6"""

PLAIN_CHART = """
    SELECT * FROM {period_ranks} LEFT JOIN {period_details} USING (end_date, start_date, song_id)
    WHERE start_date = first_day AND end_date = last_day"""

# History is reduced to one row per song with map-side partial aggregation. The requested week yields one row, or
# none if it has no facts, in which case adaptive query execution skips ranking the history.
COMPUTED_CHART = """
    SELECT /*+ BROADCAST(asked_week) */ *, abs(previous - rank) AS move,
           CASE WHEN weeks = 1 THEN 'NEW' WHEN previous IS NULL THEN 'RE-ENTRY'
                WHEN rank < previous THEN 'UP' WHEN rank > previous THEN 'DOWN' ELSE 'STOP' END AS type_move
    FROM (
        SELECT start_date, max(end_date) AS end_date FROM {weekly_facts}
        WHERE start_date = first_day AND end_date <= last_day
        GROUP BY start_date
    ) AS asked_week
    JOIN (
        SELECT song_id, min(rank) AS peak, count(*) AS weeks, min(rank) FILTER (WHERE days_ago = 7) AS previous,
               min(rank) FILTER (WHERE days_ago = 0) AS rank, min(streams) FILTER (WHERE days_ago = 0) AS streams,
               min(end_date) FILTER (WHERE days_ago = 0) AS end_date
        FROM (SELECT *, datediff(last_day, end_date) AS days_ago FROM {weekly_ranks} WHERE end_date <= last_day)
        GROUP BY song_id
    ) USING (end_date)
    LEFT JOIN {period_details} USING (end_date, start_date, song_id)
    WHERE start_date = first_day AND end_date = last_day"""

PUBLISHED_CHART = "SELECT * FROM {weekly_ranks} WHERE end_date = last_day AND first_day = last_day - 6"

RANK_HISTORY = """
    SELECT song_id AS found_song_id, rank AS found_rank FROM {weekly_ranks}
    WHERE end_date <= if(include_week, last_day, last_day - 1)"""

# A union branch that returns no rows but fails if the warehouse has a newer version, even when the chart is empty.
VERSION_CHECK = """
    FROM ({latest_version})
    WHERE assert_true(version = {served}, 'The warehouse has a newer version. Call register_sql_interface again.')
          IS NOT NULL"""


def register_sql_interface(
    source: Warehouse | Catalog,
    first_end: date = FIRST_WEEK_END,
    today: date | None = None,
) -> None:
    """Create or replace the view and table functions. The calendar ends at ``today``, or by default at query time.

    With a warehouse, each call reads a consistent snapshot of the latest version. This application's commits are
    visible immediately. After another application commits, calls fail until re-registration to prevent stale reads.
    """
    spark = source.spark if isinstance(source, Warehouse) else source.songs.sparkSession
    week_calendar(spark, first_end, today).createOrReplaceTempView("week_calendar")
    _create_table_function(spark, "find_week_by_date(find_date DATE)", WEEK_LOOKUP)
    if isinstance(source, Catalog):
        set_commit_listener(spark, None)
        _register_functions(source, None, None, first_end)
        return

    def register_snapshot(snapshot: Draft) -> None:
        published = (
            None
            if charts_are_outdated(snapshot, first_end)
            else snapshot.read(WEEKLY_CHARTS)
        )
        check_sql = VERSION_CHECK.format(
            latest_version=source.latest_version_sql(), served=snapshot.version
        )
        _register_functions(snapshot.catalog(), published, check_sql, first_end)

    set_commit_listener(spark, (source, register_snapshot))
    register_snapshot(source.open())


def _register_functions(
    catalog: Catalog,
    published: DataFrame | None,
    check_sql: str | None,
    first_end: date,
) -> None:
    """Register the functions over uniquely named views, so that each function switches all its inputs atomically."""
    spark = catalog.songs.sparkSession
    # Filter before ranking. Otherwise the plan branches would differ, and each would rescan and reaggregate the facts.
    weekly_facts = catalog.weeks_songs.filter(
        is_calendar_week(F.col("start_date"), F.col("end_date"), first_end)
    )
    ranks = (
        period_ranks(replace(catalog, weeks_songs=weekly_facts))
        if published is None
        else published
    )
    views = _create_views(
        {
            "period_ranks": period_ranks(catalog),
            "period_details": period_details(catalog),
            "weekly_facts": weekly_facts,
            "weekly_ranks": ranks,
        }
    )
    full_chart_sql = COMPUTED_CHART if published is None else PUBLISHED_CHART
    chart_functions = {
        "top_songs_week": (CHART_COLUMNS, PLAIN_CHART),
        "top_songs_week_moves": (FULL_CHART_COLUMNS[:-1], full_chart_sql),
        "top_songs_week_full": (FULL_CHART_COLUMNS, full_chart_sql),
    }

    def with_version_check(query: str, num_columns: int) -> str:
        return (
            f"{query} UNION ALL SELECT {', '.join(['NULL'] * num_columns)} {check_sql}"
            if check_sql
            else query
        )

    for name, (columns, template) in chart_functions.items():
        body = with_version_check(
            f"SELECT {', '.join(columns)} FROM ({template.format(**views)})",
            len(columns),
        )
        _create_table_function(
            spark, f"{name}(first_day DATE, last_day DATE)", f"{body} ORDER BY rank"
        )
    history_sql = with_version_check(RANK_HISTORY.format(**views), num_columns=2)
    _create_table_function(
        spark,
        "previous_ranks(last_day DATE, include_week BOOLEAN DEFAULT false)",
        history_sql,
    )

    for stale_view in spark.conf.get(VIEWS_SETTING, "").split():
        spark.catalog.dropTempView(stale_view)
    spark.conf.set(VIEWS_SETTING, " ".join(views.values()))


def _create_views(dataframes: Mapping[str, DataFrame]) -> dict[str, str]:
    view_names = {prefix: f"{prefix}_{uuid.uuid4().hex[:12]}" for prefix in dataframes}
    for prefix, df in dataframes.items():
        df.createTempView(view_names[prefix])
    return view_names


def _create_table_function(spark: SparkSession, signature: str, body: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
    )
