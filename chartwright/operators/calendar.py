"""The calendar of chart weeks. A week is included from its end date onwards."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.functions.weeks import (
    FIRST_WEEK_END,
    is_calendar_end,
    is_calendar_week,
    week_end_of,
    week_start,
)


def week_calendar(
    spark: SparkSession,
    first_week_end: date = FIRST_WEEK_END,
    today: date | None = None,
) -> DataFrame:
    """Return ``(start_date_week, end_date_week)`` as ISO strings per completed week; ``today`` defaults to the current date."""
    first_date = F.lit(first_week_end)
    last_date = _date_or_today(today)
    end_dates = F.when(
        first_date <= last_date,
        F.sequence(first_date, last_date, F.expr("INTERVAL 7 DAYS")),
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(end_dates).alias("end_date"))
        .select(
            week_start("end_date").cast("string").alias("start_date_week"),
            F.col("end_date").cast("string").alias("end_date_week"),
        )
    )


def find_week_by_date(
    df: DataFrame,
    date_col: str,
    first_week_end: date = FIRST_WEEK_END,
    today: Column | date | None = None,
) -> DataFrame:
    """Add ``found_start_date`` and ``found_end_date`` of the completed calendar week containing ``date_col``, or nulls."""
    end_date = week_end_of(date_col, first_week_end)
    found_end_date = F.when(
        end_date.between(F.lit(first_week_end), _date_or_today(today)), end_date
    )
    return df.withColumns(
        {
            "found_start_date": week_start(found_end_date),
            "found_end_date": found_end_date,
        }
    )


def week_coverage(
    facts: DataFrame,
    staging: DataFrame,
    first_week_end: date = FIRST_WEEK_END,
    today: date | None = None,
) -> DataFrame:
    """Return the calendar with each week's ``stored_facts`` and ``staged_rows`` counts, using 0 for missing weeks."""
    end_date = F.col("end_date")
    rows_by_metric = {
        "stored_facts": facts.filter(
            is_calendar_week(F.col("start_date"), end_date, first_week_end)
        ),
        "staged_rows": staging.filter(is_calendar_end(end_date, first_week_end)),
    }
    weeks = week_calendar(facts.sparkSession, first_week_end, today)
    for name, df in rows_by_metric.items():
        weekly_counts = (
            df.groupBy(end_date)
            .count()
            .select(end_date.cast("string"), "count")
            .toDF("end_date_week", name)
        )
        weeks = weeks.join(weekly_counts, "end_date_week", "left")
    return weeks.select("start_date_week", "end_date_week", *rows_by_metric).fillna(0)


def _date_or_today(today: Column | date | None) -> Column:
    return F.current_date() if today is None else F.lit(today)
