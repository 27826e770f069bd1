"""Date arithmetic for chart weeks, which are identified by their end date and run Friday to Thursday by default."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# End date (a Thursday) of the first week in the chart calendar.
FIRST_WEEK_END = date(2022, 1, 6)


def week_start(end_date: Column | str) -> Column:
    """Return the start date of the seven-day period ending on ``end_date``."""
    return F.date_sub(end_date, 6)


def days_to_week_end(
    day: Column | str, first_week_end: date = FIRST_WEEK_END
) -> Column:
    """Return the number of days (0 to 6) from ``day`` to the end of its week."""
    return F.pmod(F.datediff(F.lit(first_week_end), day), F.lit(7))


def week_end_of(day: Column | str, first_week_end: date = FIRST_WEEK_END) -> Column:
    """Return the end date of the week containing ``day``, even if that week predates the chart calendar."""
    return F.date_add(day, days_to_week_end(day, first_week_end))


def weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of whole weeks from ``start_date`` to ``end_date``."""
    return (F.datediff(end_date, start_date) / 7).cast("int")


def is_calendar_end(end_date: Column, first_week_end: date = FIRST_WEEK_END) -> Column:
    """Check whether a week in the chart calendar ends on ``end_date``."""
    return (end_date >= F.lit(first_week_end)) & (
        days_to_week_end(end_date, first_week_end) == 0
    )


def is_calendar_week(
    start_date: Column, end_date: Column, first_week_end: date = FIRST_WEEK_END
) -> Column:
    """Check whether the period from ``start_date`` to ``end_date`` is exactly one week in the chart calendar."""
    return is_calendar_end(end_date, first_week_end) & (
        start_date == week_start(end_date)
    )


def is_calendar_period(
    start_date: date, end_date: date, first_week_end: date = FIRST_WEEK_END
) -> bool:
    """Apply the :func:`is_calendar_week` check to Python dates instead of columns."""
    return (
        end_date >= first_week_end
        and (end_date - first_week_end).days % 7 == 0
        and (start_date, end_date) == period_ending(end_date)
    )


def period_ending(end_date: date) -> tuple[date, date]:
    """Return the start and end dates of the seven-day period ending on ``end_date``."""
    return end_date - timedelta(days=6), end_date
