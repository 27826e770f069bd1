"""Streaming jobs that process raw feed lines and staging rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartwright.functions.weeks import FIRST_WEEK_END, is_calendar_end
from chartwright.operators.deliveries import is_record, parse_records
from chartwright.operators.normalise import latest_track_weeks, song_week_totals
from chartwright.plans.normalising import add_unknown_names
from chartwright.schemas import FEED_COLUMNS, REJECTED_LINES, Table
from chartwright.sources.warehouse import Draft, Warehouse, weeks_of
from chartwright.streaming.sink import fold_into, warehouse_sink

SONG_WEEK_COLUMNS = {"track_name": "string", "source": "string", "end_date": "date"}
LABEL_METRICS = ("row_count", "streams", "late_rows", "late_streams")
STREAK_METRICS = ("weeks_charted", "run_count", "longest_run", "latest_run")

STAGED_LINES = Table("staged_lines", {"line_id": "bigint", **FEED_COLUMNS})
TRACK_WEEKS = Table(
    "track_weeks",
    {"uri": "string", **SONG_WEEK_COLUMNS, "id": "bigint", "streams": "bigint"},
    by_week=True,
)
SONG_WEEKS = Table(
    "song_weeks",
    {
        **SONG_WEEK_COLUMNS,
        "start_date": "date",
        "uri_count": "bigint",
        "streams": "bigint",
    },
    by_week=True,
)
LABEL_WEEKS = Table(
    "label_weeks",
    {"source": "string", "end_date": "date", **dict.fromkeys(LABEL_METRICS, "bigint")},
    by_week=True,
)
STREAK_CHANGES = Table(
    "streak_changes",
    {
        "uri": "string",
        **dict.fromkeys(STREAK_METRICS, "bigint"),
        "last_end_date": "date",
    },
)

LATE_AFTER_DAYS = 7
# Progress key that stores the warehouse version at which the new-names stream started.
NAMES_START = "new_names_start"


def load_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid records to ``staged_lines`` and invalid ones, with their text and reason, to ``rejected_lines``."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        is_valid = F.isnull("reason")
        draft.append_all(
            {
                STAGED_LINES: batch_df.filter(is_valid),
                REJECTED_LINES: batch_df.filter(~is_valid),
            }
        )

    return warehouse_sink(
        parse_records(lines.filter(is_record())), warehouse, "load_lines", apply_batch
    )


def add_new_names(staging: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append artist and label names not yet in the warehouse, assigning each a stable id."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.progress.setdefault(NAMES_START, draft.version)
        add_unknown_names(draft, batch_df)

    return warehouse_sink(
        staging.select("id", "artist_names", "source"),
        warehouse,
        "new_names",
        apply_batch,
    )


def keep_weekly_facts(staging: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain totals per song and week in ``song_weeks``, using only the latest row per URI and week."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        weeks = weeks_of(batch_df)
        fold_into(draft, TRACK_WEEKS, batch_df, weeks, latest_track_weeks)
        draft.replace_weeks(
            SONG_WEEKS, song_week_totals(draft.read(TRACK_WEEKS, weeks)), weeks
        )

    valid_df = staging.dropna(subset="end_date").select(*TRACK_WEEKS.columns)
    return warehouse_sink(valid_df, warehouse, "weekly_facts", apply_batch)


def keep_label_totals(staging: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain row and stream counts per label and week in ``label_weeks``, with subtotals for late-arriving data."""
    streams = F.coalesce("streams", F.lit(0))
    late_flag = (
        F.datediff(F.col("loaded_at").cast("date"), "end_date") > LATE_AFTER_DAYS
    ).cast("bigint")
    metrics_df = staging.dropna(subset="end_date").select(
        "source",
        "end_date",
        F.lit(1).alias("row_count"),
        streams.alias("streams"),
        late_flag.alias("late_rows"),
        (late_flag * streams).alias("late_streams"),
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("source", "end_date").agg(
            *(F.sum(name).alias(name) for name in LABEL_METRICS)
        )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        fold_into(draft, LABEL_WEEKS, batch_df, weeks_of(batch_df), sum_metrics)

    return warehouse_sink(metrics_df, warehouse, "label_totals", apply_batch)


def track_streaks(
    staging: DataFrame,
    warehouse: Warehouse,
    first_end: date = FIRST_WEEK_END,
    compact_every: int = 50,
) -> DataStreamWriter:
    """Append updated streak metrics to ``streak_changes`` for every URI in a micro-batch.

    A late-arriving week can merge two streaks, so each URI's full set of weeks is needed. That set is bounded by
    the date range and keyed by URI, which suits Spark's state store better than a table partitioned by week. The
    table is compacted every ``compact_every`` batches to remove superseded rows.
    """
    charted_df = staging.filter(
        F.isnotnull("uri") & is_calendar_end(F.col("end_date"), first_end)
    )
    history_df = charted_df.groupBy("uri").agg(
        F.sort_array(F.collect_set("end_date")).alias("weeks")
    )
    job_name = "track_streaks"

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(STREAK_CHANGES, batch_df)
        if (draft.progress[job_name] + 1) % compact_every == 0:
            draft.replace(
                STREAK_CHANGES, get_latest_streaks(draft.read(STREAK_CHANGES))
            )

    return warehouse_sink(
        _compute_streaks(history_df), warehouse, job_name, apply_batch
    ).outputMode("update")


def get_latest_streaks(changes_df: DataFrame) -> DataFrame:
    """Return the latest streak metrics per URI. Weeks are never removed, so the row with the most weeks is the latest."""
    latest = F.max(F.struct(*STREAK_METRICS, "last_end_date")).alias("latest")
    return changes_df.groupBy("uri").agg(latest).select("uri", "latest.*")


def _compute_streaks(history_df: DataFrame) -> DataFrame:
    """Compute streak metrics from each URI's sorted ``weeks`` array."""
    weeks = F.col("weeks")
    ends = F.col("run_ends")
    lengths = F.col("run_lengths")
    run_ends = F.transform(
        weeks,
        lambda week, i: F.when(
            ~F.get(weeks, i + 1).eqNullSafe(F.date_add(week, 7)), i + 1
        ),
    )
    run_lengths = F.transform(
        ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
    )
    return (
        history_df.withColumn("run_ends", F.array_compact(run_ends))
        .withColumn("run_lengths", run_lengths)
        .select(
            "uri",
            F.array_size(weeks).alias("weeks_charted"),
            F.array_size(lengths).alias("run_count"),
            F.array_max(lengths).alias("longest_run"),
            F.element_at(lengths, -1).alias("latest_run"),
            F.array_max(weeks).alias("last_end_date"),
        )
    )
