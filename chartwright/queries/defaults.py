"""Default date parameters for queries."""

from datetime import date

WEEK_START = date(2022, 6, 3)
WEEK_END = date(2022, 6, 9)
LOOKUP_DAY = date(2022, 6, 7)
TODAY = date(2023, 7, 25)
LIVE_CHART_DATES = (
    date(2023, 1, 3),
    date(2023, 1, 10),
    date(2024, 2, 27),
    date(2999, 1, 1),
)
TRAINING_CUTOFF = date(2023, 3, 30)
