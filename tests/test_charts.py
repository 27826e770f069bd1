from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from chartwright.operators import calendar, charts
from chartwright.plans.sql_interface import register_sql_interface
from tests.golden import EXPECTED_CHARTS
from tests.support import (
    make_catalog,
    configured,
    make_dataframe,
    period,
    collect_sorted_rows,
    week_end_date,
)

MONDAY_TO_SUNDAY = (date(2022, 1, 3), date(2022, 1, 9))


def collect_chart_rows(chart):
    return [tuple(row) for row in chart.collect()]


@pytest.fixture(scope="module")
def awkward(spark):
    """Songs 1 to 3 can chart. Song 4 has no label, 5 an unknown label, 6 an unknown artist, and 7 does not exist."""
    streams_by_song = {1: 10, 2: None, 3: 10, 4: 99, 5: 99, 6: 99, 7: 99, None: 99}
    facts = [
        (song_id, *period(1), streams) for song_id, streams in streams_by_song.items()
    ]
    facts += [(3, *period(1), 5), (1, *MONDAY_TO_SUNDAY, 1), (3, *period(-1), 1)]
    return make_catalog(
        spark,
        artists=[(1, "Ana"), (2, None), (3, "")],
        record_companies=[(1, "Red")],
        songs=[
            (1, "a", 1),
            (2, None, 1),
            (3, "c", 1),
            (4, "d", None),
            (5, "e", 9),
            (6, "f", 1),
        ],
        song_artist=[
            (9, 1, 1),
            (8, 1, 3),
            (7, 1, 1),
            (6, 2, 2),
            (5, 3, 1),
            (4, 4, 1),
            (3, 5, 1),
            (2, 6, 9),
            (1, 7, 1),
        ],
        weeks_songs=[(fact_id, *fact) for fact_id, fact in enumerate(facts)],
    )


@pytest.mark.parametrize("number", EXPECTED_CHARTS)
def test_full_chart_matches_golden_chart_in_rank_order(repaired, number):
    assert (
        collect_chart_rows(charts.top_songs_week_full(repaired, *period(number)))
        == EXPECTED_CHARTS[number]
    )


def test_basic_and_moves_charts_match_leading_columns_of_full_chart(repaired):
    assert collect_chart_rows(charts.top_songs_week(repaired, *period(2))) == [
        row[:6] for row in EXPECTED_CHARTS[2]
    ]
    assert collect_chart_rows(charts.top_songs_week_moves(repaired, *period(2))) == [
        row[:9] for row in EXPECTED_CHARTS[2]
    ]


def test_full_chart_excludes_ineligible_songs_and_off_calendar_history(awkward):
    assert collect_chart_rows(charts.top_songs_week_full(awkward, *period(1))) == [
        (2, 1, None, None, "Red", None, None, None, "NEW", 1),
        (3, 2, "c", "Ana", "Red", 15, None, None, "NEW", 2),
        (1, 3, "a", "Ana, , Ana", "Red", 10, None, None, "NEW", 3),
    ]


def test_only_basic_chart_supports_arbitrary_periods(awkward):
    assert collect_sorted_rows(
        charts.top_songs_week(awkward, *MONDAY_TO_SUNDAY), "song_id", "rank"
    ) == [(1, 1)]
    for start, end in (MONDAY_TO_SUNDAY, period(-1), (period(0)[0], week_end_date(1))):
        assert charts.top_songs_week_full(awkward, start, end).isEmpty()


def test_rank_history_keeps_duplicate_rows_and_may_be_empty(repaired):
    before_third_week = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (6, 3)]
    assert (
        collect_sorted_rows(
            charts.previous_ranks(repaired, week_end_date(2), include_week=None)
        )
        == before_third_week
    )
    assert (
        collect_sorted_rows(
            charts.previous_ranks_inclusive(repaired, week_end_date(2))
        ).count((2, 1))
        == 2
    )
    assert charts.previous_ranks(repaired, week_end_date(0)).isEmpty()


def test_calendar_can_be_anchored_on_another_weekday(repaired):
    shifted = repaired.weeks_songs.withColumns(
        {name: F.date_add(name, 3) for name in ("start_date", "end_date")}
    )
    catalog = replace(repaired, weeks_songs=shifted)
    chart = charts.top_songs_week_full(
        catalog, date(2022, 1, 17), date(2022, 1, 23), first_end=date(2022, 1, 9)
    )
    assert collect_chart_rows(chart) == EXPECTED_CHARTS[2]


def test_calendar_contains_only_completed_weeks(spark):
    weeks = collect_sorted_rows(calendar.week_calendar(spark, today=date(2022, 6, 12)))
    assert (len(weeks), weeks[0], weeks[-1]) == (
        23,
        ("2021-12-31", "2022-01-06"),
        ("2022-06-03", "2022-06-09"),
    )
    assert calendar.week_calendar(spark, today=date(2022, 1, 5)).isEmpty()
    assert calendar.week_calendar(spark).count() > len(weeks)


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago", "Pacific/Kiritimati"])
def test_week_lookup_keeps_unmatched_rows_in_any_time_zone(spark, zone):
    expected = {
        None: (None, None),
        date(2021, 12, 30): (None, None),
        date(2021, 12, 31): period(0),
        date(2022, 6, 3): period(22),
        date(2022, 6, 9): period(22),
        date(2022, 6, 10): (None, None),
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        days = make_dataframe(spark, "day date", [(day,) for day in expected])
        result = calendar.find_week_by_date(days, "day", today=date(2022, 6, 12))
        assert {day: (start, end) for day, start, end in result.collect()} == expected
        end_dates = collect_sorted_rows(
            calendar.week_calendar(spark, today=week_end_date(60)), "end_date_week"
        )
        assert end_dates == [(str(week_end_date(week)),) for week in range(61)]


def test_sql_interface_matches_dataframe_api(spark, repaired, awkward):
    register_sql_interface(awkward, today=week_end_date(5))
    assert (
        len(
            collect_chart_rows(
                spark.sql("SELECT * FROM top_songs_week(?, ?)", list(MONDAY_TO_SUNDAY))
            )
        )
        == 1
    )
    assert (
        collect_chart_rows(
            spark.sql("SELECT * FROM top_songs_week_full(?, ?)", list(MONDAY_TO_SUNDAY))
        )
        == []
    )

    register_sql_interface(repaired, today=week_end_date(5))
    expected = {
        "week_calendar LIMIT 1": [("2021-12-31", "2022-01-06")],
        "find_week_by_date('2022-01-14')": [period(2)],
        "find_week_by_date('2022-02-11')": [(None, None)],
        "find_week_by_date(NULL)": [(None, None)],
        "top_songs_week('2022-01-14', '2022-01-20')": [
            row[:6] for row in EXPECTED_CHARTS[2]
        ],
        "top_songs_week_moves('2022-01-14', '2022-01-20')": [
            row[:9] for row in EXPECTED_CHARTS[2]
        ],
        "top_songs_week_full('2022-01-14', '2022-01-20')": EXPECTED_CHARTS[2],
        "previous_ranks('2022-01-06')": [],
        "previous_ranks('2022-01-06', NULL)": [],
        "previous_ranks('2022-01-06', true) ORDER BY 1": [(1, 1), (2, 2), (3, 3)],
    }
    assert {
        call: collect_chart_rows(spark.sql(f"SELECT * FROM {call}"))
        for call in expected
    } == expected
