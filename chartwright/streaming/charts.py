"""Streaming jobs that incrementally update charts from facts or raw events."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartwright.concurrency import run_concurrently
from chartwright.functions.weeks import FIRST_WEEK_END, week_end_of
from chartwright.operators.movement import with_previous_rank, rank_weeks
from chartwright.plans.publishing import calendar_weeks_of, refresh_charts
from chartwright.schemas import WEEKS_SONGS, Table
from chartwright.sources.warehouse import Draft, Warehouse, weeks_of
from chartwright.streaming.sink import filter_unseen_rows, fold_into, warehouse_sink

EVENTS = Table(
    "events", {"event_id": "bigint", "ts": "timestamp_ntz", "user_id": "bigint"}
)
SEEN_EVENTS = Table("seen_events", {**EVENTS.columns, "end_date": "date"}, by_week=True)
USER_WEEKS = Table(
    "user_weeks",
    {"end_date": "date", "user_id": "bigint", "event_count": "bigint"},
    by_week=True,
)


def keep_charts(
    facts: DataFrame, warehouse: Warehouse, first_end: date = FIRST_WEEK_END
) -> DataStreamWriter:
    """Append each micro-batch to the fact table and refresh ``weekly_charts`` in the same commit."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        weeks, _ = run_concurrently(
            draft.spark,
            partial(calendar_weeks_of, batch_df, first_end),
            partial(draft.append, WEEKS_SONGS, batch_df),
        )
        refresh_charts(draft, weeks, first_end)

    return warehouse_sink(facts, warehouse, "full_charts", apply_batch)


def count_events(
    events: DataFrame, warehouse: Warehouse, first_end: date = FIRST_WEEK_END
) -> DataStreamWriter:
    """Maintain distinct event counts per user and week in ``user_weeks``. No time zone conversion is applied."""

    def sum_event_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("end_date", "user_id").agg(
            F.sum("event_count").alias("event_count")
        )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        weeks = weeks_of(batch_df)
        unseen_df = filter_unseen_rows(
            draft, SEEN_EVENTS, batch_df, list(SEEN_EVENTS.columns), weeks
        )
        run_concurrently(
            draft.spark,
            partial(
                fold_into,
                draft,
                USER_WEEKS,
                unseen_df.withColumn("event_count", F.lit(1)),
                weeks,
                sum_event_counts,
            ),
            partial(draft.append, SEEN_EVENTS, unseen_df),
        )

    end_date = week_end_of(F.col("ts").cast("date"), first_end).alias("end_date")
    valid_df = events.dropna(subset=["ts", "user_id"]).select(*EVENTS.columns, end_date)
    return warehouse_sink(valid_df, warehouse, "event_counts", apply_batch)


def event_chart(warehouse: Warehouse) -> DataFrame:
    """Rank users per week by the counts from :func:`count_events` and add their previous rank."""
    return with_previous_rank(
        rank_weeks(warehouse.read(USER_WEEKS), ["user_id"], "event_count"), ["user_id"]
    )
