"""Tests comparing reports with hand-calculated values, mostly using the golden dataset."""

from datetime import datetime

import pytest

from chartwright import Warehouse
from chartwright.operators import chart_history, deliveries, feed_quality, track_history
from chartwright.plans import publishing, restoring
from chartwright.queries import charts, repair, reports
from chartwright.schemas import (
    CHART_LINES,
    CHART_REQUESTS,
    SONG_ARTIST,
    SONGS,
    WEEKLY_CHARTS,
)
from tests.support import (
    make_catalog,
    make_dataframe,
    period,
    collect_sorted_rows,
    make_staging_df,
    write_catalog,
    week_end_date,
)


def write_catalog_to_folder(catalog, path):
    warehouse = Warehouse(catalog.songs.sparkSession, str(path))
    write_catalog(warehouse, catalog)
    return warehouse.root


@pytest.fixture(scope="module")
def golden(repaired, tmp_path_factory):
    return write_catalog_to_folder(repaired, tmp_path_factory.mktemp("golden"))


def test_song_chart_summary(spark, golden):
    assert collect_sorted_rows(reports.song_chart_summary(spark, golden)) == [
        (1, week_end_date(0), week_end_date(2), 1, 3, 1, 1, 0, 2250),
        (2, week_end_date(0), week_end_date(4), 2, 4, 1, 3, 1, 3140),
        (3, week_end_date(0), week_end_date(2), 3, 2, 3, 2, 1, 1400),
        (6, week_end_date(1), week_end_date(2), 3, 2, 2, 1, 0, 1400),
        (10, week_end_date(2), week_end_date(2), 4, 1, 4, 1, 0, 700),
    ]


def test_chart_runs_and_number_one_streaks(spark, golden):
    runs = collect_sorted_rows(
        reports.chart_runs(spark, golden), "song_id", "run_no", "rank_path"
    )
    rank_paths = {1: ["1-2-5"], 2: ["2-1-1", "1"], 3: ["3", "3"], 6: ["3-2"], 10: ["4"]}
    assert runs == [
        (song_id, *run)
        for song_id in rank_paths
        for run in enumerate(rank_paths[song_id], 1)
    ]
    assert collect_sorted_rows(reports.number_one_reigns(spark, golden)) == [
        (1, 1, week_end_date(0), week_end_date(0), 1, 900),
        (2, 1, week_end_date(1), week_end_date(2), 2, 1940),
        (2, 2, week_end_date(4), week_end_date(4), 1, 400),
    ]


def test_missing_week_produces_no_dropouts(spark, golden):
    assert collect_sorted_rows(reports.chart_dropouts(spark, golden)) == [
        (week_end_date(1), 3, 3, 3, 1, week_end_date(2))
    ]


def test_biggest_movers(spark, golden):
    assert collect_sorted_rows(
        reports.biggest_movers(spark, golden, places=1),
        "end_date",
        "type_move",
        "song_id",
        "move",
    ) == [
        (week_end_date(0), "NEW", 1, None),
        (week_end_date(1), "DOWN", 1, 1),
        (week_end_date(1), "NEW", 6, None),
        (week_end_date(1), "UP", 2, 1),
        (week_end_date(2), "DOWN", 1, 3),
        (week_end_date(2), "NEW", 10, None),
        (week_end_date(2), "RE-ENTRY", 3, None),
        (week_end_date(2), "UP", 6, 1),
        (week_end_date(4), "RE-ENTRY", 2, None),
    ]


def test_weekly_turnover(spark, golden):
    assert collect_sorted_rows(reports.weekly_turnover(spark, golden)) == [
        (week_end_date(0), 3, 0, 0, 0, 0, 3, None),
        (week_end_date(1), 3, 1, 1, 0, 0, 1, 1),
        (week_end_date(2), 5, 1, 1, 1, 1, 1, 4 / 3),
        (week_end_date(4), 1, 0, 0, 0, 1, 0, None),
    ]


def test_year_end_chart_breaks_ties_by_lowest_song_id(spark, golden):
    chart = collect_sorted_rows(
        reports.year_end_chart(spark, golden), "rank", "song_id", "streams"
    )
    assert chart == [
        (1, 2, 3140),
        (2, 1, 2250),
        (3, 3, 1400),
        (4, 6, 1400),
        (5, 10, 700),
    ]


def test_cohort_survival(spark, golden):
    shares = {
        0: {0: 1, 1: 2 / 3, 2: 1, 4: 1 / 3},
        1: {0: 1, 1: 1, 3: 0},
        2: {0: 1, 2: 0},
    }
    expected = [
        (week_end_date(debut), offset, share)
        for debut, curve in shares.items()
        for offset, share in curve.items()
    ]
    assert (
        collect_sorted_rows(
            reports.debut_cohort_survival(spark, golden),
            "debut_end_date",
            "weeks_after",
            "share",
        )
        == expected
    )


def test_song_rank_as_of_date(spark):
    entries = [(week_end_date(0), 3, 7, 3), (week_end_date(2), 3, 9, 1)]
    ranks_df = make_dataframe(
        spark, "end_date date, song_id long, streams long, rank long", entries
    )
    as_of_dates = [week_end_date(-1), week_end_date(0), week_end_date(1), period(2)[0]]
    requests_df = make_dataframe(
        spark,
        CHART_REQUESTS.ddl,
        [(request_id, day, 3, None) for request_id, day in enumerate(as_of_dates)],
    )
    actual = collect_sorted_rows(
        chart_history.song_rank_as_of(requests_df, ranks_df),
        "request_id",
        "rank",
        "on_chart",
    )
    assert actual == [(0, None, False), (1, 3, True), (2, 3, False), (3, 1, True)]


def test_artist_career_totals_and_weekly_chart(spark, golden):
    careers_df = reports.artist_career_totals(spark, golden)
    assert collect_sorted_rows(careers_df.drop("artist_id")) == [
        ("Ana", 2, 1, 2, 4, 5390, 1),
        ("Bo", 1, 1, 1, 4, 3140, 1),
        ("Cy", 1, 1, 1, 2, 1400, 3),
        ("Dee", 1, 1, 1, 2, 1400, 2),
        ("Eñe", 1, 1, 1, 1, 700, 4),
        ("The Third", 1, 0, 1, 2, 1400, 2),
        ("Zed", 0, 0, 0, 0, 0, None),
    ]
    chart_df = reports.artist_weekly_chart(spark, golden).filter(
        f"end_date = '{week_end_date(1)}'"
    )
    joined_df = chart_df.join(
        careers_df.select("artist_id", "artist_name"), "artist_id"
    )
    assert collect_sorted_rows(
        joined_df, "rank", "artist_name", "streams", "type_move"
    ) == [
        (1, "Ana", 1800, "STOP"),
        (2, "Bo", 950, "STOP"),
        (3, "Dee", 600, "NEW"),
        (4, "The Third", 600, "NEW"),
    ]


def test_label_shares(spark, golden):
    shares_df = reports.label_weekly_share(spark, golden).filter(
        f"end_date = '{week_end_date(2)}'"
    )
    assert collect_sorted_rows(shares_df, "song_count", "best_rank", "share") == [
        (2, 3, 1200 / 3690),
        (3, 1, 2490 / 3690),
    ]


def test_song_is_marked_new_on_first_entry_into_top_n(spark, golden):
    top_two_df = charts.top_charts(spark, golden, places=2).filter(
        f"end_date = '{week_end_date(2)}'"
    )
    assert collect_sorted_rows(top_two_df, "rank", "track_name", "type_move") == [
        (1, "Beta", "STOP"),
        (2, "Delta", "NEW"),
    ]


def test_repair_reports_lost_credits_and_chart_impact(spark, unrepaired, tmp_path):
    folder = write_catalog_to_folder(unrepaired, tmp_path)
    lost_credits_df = repair.credits_lost_in_repair(spark, folder)
    assert collect_sorted_rows(
        lost_credits_df, "song_id", "artist_name", "lost_credits", "left_uncredited"
    ) == [(1, "Zed", 1, True)]
    assert collect_sorted_rows(repair.repair_chart_impact(spark, folder)) == [
        (week_end_date(0), 3, 3, 3, 3, 0),
        (week_end_date(1), 3, 3, 3, 1, 0),
        (week_end_date(2), 5, 5, 5, 1, 0),
        (week_end_date(4), 1, 1, 1, 0, 0),
    ]


def test_flags_names_always_followed_by_same_comma_suffix(spark):
    artist_lists = [
        "Dee, The Third",
        "Ana, Dee,The Third",
        "Bo, Cy",
        "Bo, Cy",
        "Bo",
        "Eve, Zed",
    ]
    staging_df = make_staging_df(
        spark,
        *(
            {"track_name": str(index), "artist_names": names}
            for index, names in enumerate(artist_lists)
        ),
    )
    assert collect_sorted_rows(feed_quality.find_suspect_comma_names(staging_df)) == [
        ("Dee", "The Third", 2)
    ]


def test_reconciles_published_figures_with_previous_week(spark):
    columns = ("end_date", "rank", "previous_rank", "peak_rank", "weeks_on_chart")
    rows = [
        (week_end_date(0), 5, -1, 5, 1),
        (week_end_date(1), 3, 5, 3, 2),
        (week_end_date(2), 4, 2, 4, 3),
        (week_end_date(4), 9, 9, 9, 9),
    ]
    mismatches_df = feed_quality.reconcile_published_figures(
        make_staging_df(spark, *(dict(zip(columns, row), uri="t") for row in rows))
    )
    assert collect_sorted_rows(mismatches_df.drop("uri", "end_date")) == [
        (3, "peak_rank", 4, 3),
        (3, "previous_rank", 2, 3),
    ]


def test_detects_duplicate_files_regardless_of_record_order(spark):
    files = {"first": "xy", "again": "yx", "longer": "xyy", "bare": "", "void": ""}
    lines = [
        (0, name, line_number, line, datetime(2022, 1, day))
        for day, (name, records) in enumerate(files.items(), 1)
        for line_number, line in enumerate([name, *records], 1)
    ]
    actual = collect_sorted_rows(
        deliveries.find_resent_files(make_dataframe(spark, CHART_LINES.ddl, lines))
    )
    assert actual[0] == ("again", 2, "first")
    assert actual[1:] == [
        ("bare", 0, None),
        ("first", 2, None),
        ("longer", 3, None),
        ("void", 0, None),
    ]


def test_creates_track_version_for_each_attribute_change(spark):
    rows = [
        (0, "Ana,Bo"),
        (1, "superseded"),
        (1, " Ana, Bo"),
        (3, "Ana, Bo"),
        (4, ""),
        (5, None),
        (6, "Ana, Bo"),
    ]
    staging_df = make_staging_df(
        spark,
        *(
            {"uri": "t", "end_date": week_end_date(week), "artist_names": names}
            for week, names in rows
        ),
    )
    assert collect_sorted_rows(
        track_history.build_track_versions(staging_df).drop(
            "uri", "track_name", "source"
        )
    ) == [
        (1, "Ana, Bo", week_end_date(0), week_end_date(4), 3),
        (2, None, week_end_date(4), week_end_date(6), 2),
        (3, "Ana, Bo", week_end_date(6), None, 1),
    ]


def test_restore_integrity_preserves_charts_and_is_idempotent(spark, warehouse):
    invalid_catalog = make_catalog(
        spark,
        artists=[(1, "Ana"), (2, "Ana")],
        record_companies=[(1, ""), (2, ""), (3, None), (4, None)],
        songs=[(1, "a", 2), (2, "orphan", 9)],
        song_artist=[(1, 1, 2), (2, 2, 2), (3, None, None)],
        weeks_songs=[
            (1, 1, *period(0), 5),
            (2, 1, *period(0), 6),
            (3, 2, *period(0), 7),
            (4, 1, None, week_end_date(0), 8),
        ],
    )
    write_catalog(warehouse, invalid_catalog)
    publishing.publish_charts(warehouse)
    published = collect_sorted_rows(warehouse.read(WEEKLY_CHARTS))

    assert collect_sorted_rows(
        restoring.restore_integrity(warehouse).filter(
            "outcome != 'kept' OR streams IS NOT NULL"
        )
    ) == [
        ("artists", 2, "merged", 1, None),
        ("record_companies", 2, "merged", 1, None),
        ("song_artist", 2, "quarantined", None, None),
        ("songs", 2, "quarantined", None, None),
        ("weeks_songs", 1, "kept", 1, 11),
        ("weeks_songs", 2, "merged", 1, None),
        ("weeks_songs", 3, "quarantined", None, None),
        ("weeks_songs", 4, "kept", 4, 8),
    ]
    assert collect_sorted_rows(warehouse.read(SONGS)) == [(1, "a", 1)]
    assert collect_sorted_rows(
        warehouse.read(restoring.QUARANTINE_TABLES[SONG_ARTIST])
    ) == [(2, 2, 2, "song_id")]
    assert collect_sorted_rows(
        restoring.restore_integrity(warehouse).select("outcome").distinct()
    ) == [("kept",)]
    assert warehouse.versions() == [1, 2, 3]
    publishing.publish_charts(warehouse)
    assert collect_sorted_rows(warehouse.read(WEEKLY_CHARTS)) == published
