"""Golden test data: a synthetic twelve-row feed and its manually computed expected charts.

Covers all five movement classes, a tie, a missing week, a title shared by two labels and a changed artist credit.
"""

from tests.support import make_staging_df, week_end_date

FEED = [
    ("t:a", "Ana", "Alpha", "Red", 900, week_end_date(0)),
    ("t:b", "Bo, Ana", "Beta", "Blue", 800, week_end_date(0)),
    ("t:g", "Cy", "Gamma", "Red", 700, week_end_date(0)),
    ("t:b", "Bo, Ana", "Beta", "Blue", 950, week_end_date(1)),
    ("t:a", "Ana", "Alpha", "Red", 850, week_end_date(1)),
    ("t:d", "Dee, The Third", "Delta", "Blue", 600, week_end_date(1)),
    ("t:b", "Bo, Ana", "Beta", "Blue", 990, week_end_date(2)),
    ("t:d", "Dee, The Third", "Delta", "Blue", 800, week_end_date(2)),
    ("t:g", "Cy", "Gamma", "Red", 700, week_end_date(2)),
    ("t:e", "Eñe", "Alpha", "Blue", 700, week_end_date(2)),
    ("t:a", "Ana, Zed", "Alpha", "Red", 500, week_end_date(2)),
    ("t:b", "Bo, Ana", "Beta", "Blue", 400, week_end_date(4)),
]

EXPECTED_CHARTS = {
    0: [
        (1, 1, "Alpha", "Ana", "Red", 900, None, None, "NEW", 1),
        (2, 2, "Beta", "Bo, Ana", "Blue", 800, None, None, "NEW", 2),
        (3, 3, "Gamma", "Cy", "Red", 700, None, None, "NEW", 3),
    ],
    1: [
        (2, 1, "Beta", "Bo, Ana", "Blue", 950, 2, 1, "UP", 1),
        (1, 2, "Alpha", "Ana", "Red", 850, 1, 1, "DOWN", 1),
        (6, 3, "Delta", "Dee, The Third", "Blue", 600, None, None, "NEW", 3),
    ],
    2: [
        (2, 1, "Beta", "Bo, Ana", "Blue", 990, 1, 0, "STOP", 1),
        (6, 2, "Delta", "Dee, The Third", "Blue", 800, 3, 1, "UP", 2),
        (3, 3, "Gamma", "Cy", "Red", 700, None, None, "RE-ENTRY", 3),
        (10, 4, "Alpha", "Eñe", "Blue", 700, None, None, "NEW", 4),
        (1, 5, "Alpha", "Ana", "Red", 500, 2, 3, "DOWN", 1),
    ],
    3: [],
    4: [(2, 1, "Beta", "Bo, Ana", "Blue", 400, None, None, "RE-ENTRY", 1)],
}


def golden_staging(spark):
    columns = ("uri", "artist_names", "track_name", "source", "streams", "end_date")
    return make_staging_df(spark, *(dict(zip(columns, row)) for row in FEED))
