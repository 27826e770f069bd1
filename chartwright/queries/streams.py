"""Streaming jobs, each backfilled from a stored table in several batches with a restart between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.operators.relational import union_all
from chartwright.schemas import (
    CHART_LINES,
    FACT_KEY,
    FACT_UPDATES,
    FEED_COLUMNS,
    NAME_TABLES,
    REJECTED_LINES,
    SONG_ARTIST,
    SONGS,
    STAGING,
    WEEKLY_CHARTS,
    WEEKS_SONGS,
)
from chartwright.sources.tables import output_warehouse, read_table, working_warehouse
from chartwright.streaming import charts, feed, updates
from chartwright.streaming.replay import replay


def stream_load_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming records, staging valid ones and quarantining invalid ones exactly once."""
    warehouse = output_warehouse(spark, output_dir)
    replay(
        read_table(spark, data_dir, CHART_LINES),
        "received_at",
        feed.load_lines,
        warehouse,
    )
    staged_df = warehouse.read(feed.STAGED_LINES).withColumn("accepted", F.lit(True))
    rejected_df = warehouse.read(REJECTED_LINES).select(
        "line_id", F.lit(False).alias("accepted")
    )
    return union_all([staged_df, rejected_df]).select(
        "line_id", "accepted", *FEED_COLUMNS
    )


def stream_new_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new artists and labels from the stream and return the names that were added."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    names_df = read_table(spark, data_dir, STAGING).select(
        "id", "artist_names", "source", "loaded_at"
    )
    replay(names_df, "loaded_at", feed.add_new_names, warehouse)
    initial_snapshot = warehouse.open(warehouse.open().progress.get(feed.NAMES_START))
    return union_all(
        warehouse.read(table)
        .join(initial_snapshot.read(table), "id", "left_anti")
        .select(F.lit(table.name).alias("table_name"), "name", "id")
        for table in NAME_TABLES
    )


def stream_weekly_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one total per song and week from a stream with reloaded, restated and late-arriving rows."""
    warehouse = output_warehouse(spark, output_dir)
    stream_counts_df = read_table(spark, data_dir, STAGING).select(
        *feed.TRACK_WEEKS.columns, "loaded_at"
    )
    replay(stream_counts_df, "loaded_at", feed.keep_weekly_facts, warehouse)
    return warehouse.read(feed.SONG_WEEKS)


def stream_label_weekly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running weekly totals per label, with subtotals for late-arriving rows."""
    warehouse = output_warehouse(spark, output_dir)
    stream_counts_df = read_table(spark, data_dir, STAGING).select(
        "source", "end_date", "streams", "loaded_at"
    )
    replay(stream_counts_df, "loaded_at", feed.keep_label_totals, warehouse)
    return warehouse.read(feed.LABEL_WEEKS)


def stream_track_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each URI's consecutive weeks on the chart. A late-arriving week can merge two streaks."""
    warehouse = output_warehouse(spark, output_dir)
    track_weeks_df = read_table(spark, data_dir, STAGING).select(
        "uri", "end_date", "loaded_at"
    )
    replay(track_weeks_df, "loaded_at", feed.track_streaks, warehouse)
    return feed.get_latest_streaks(warehouse.read(feed.STREAK_CHANGES))


def stream_fact_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest fact per song and period, handling duplicate and out-of-order updates."""
    warehouse = output_warehouse(spark, output_dir)
    replay(
        read_table(spark, data_dir, FACT_UPDATES),
        "update_id",
        updates.upsert_updates,
        warehouse,
    )
    return warehouse.read(updates.CURRENT_FACTS).select(
        *FACT_KEY, "update_id", "streams", "versions"
    )


def stream_full_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update all charts as facts stream in. A late-arriving fact revises its week and later moves and peaks."""
    warehouse = working_warehouse(
        spark, data_dir, output_dir, (*NAME_TABLES, SONGS, SONG_ARTIST)
    )
    replay(
        read_table(spark, data_dir, WEEKS_SONGS), "id", charts.keep_charts, warehouse
    )
    return warehouse.read(WEEKLY_CHARTS).drop(
        "track_name", "artist_names", "record_company_name"
    )


def stream_event_weekly_chart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank users by weekly event count, aggregated directly from a stream of timestamped events."""
    warehouse = output_warehouse(spark, output_dir)
    replay(
        read_table(spark, data_dir, charts.EVENTS),
        "event_id",
        charts.count_events,
        warehouse,
    )
    return charts.event_chart(warehouse)
