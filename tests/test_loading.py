"""File ingestion tests using synthetic feed files."""

from datetime import datetime

from chartwright.plans import cleanup, end_to_end, facts, loading
from chartwright.schemas import (
    DELETE_REQUESTS,
    FACT_UPDATES,
    RECORD_COMPANIES,
    SONGS,
    WEEKLY_CHARTS,
    WEEKS_SONGS,
)
from tests.golden import EXPECTED_CHARTS, FEED
from tests.support import (
    configured,
    make_dataframe,
    sort_rows,
    period,
    collect_sorted_rows,
    week_end_date,
)


def write_feed_file(input_dir, name, *streams):
    input_dir.mkdir(exist_ok=True)
    (input_dir / name).write_text(
        "header\n" + "".join(f"1,u,a,t,s,,,,{count},2022-01-06\n" for count in streams)
    )


def test_files_are_loaded_exactly_once_despite_interruption(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    write_feed_file(input_dir, "first [1].csv", 2, 1)
    write_feed_file(input_dir, "bad.csv", 5, "many", "more")
    loading.load_files(warehouse, str(input_dir))
    write_feed_file(input_dir, "second.csv", 2, 1)
    write_feed_file(input_dir, "header only.csv")

    loading.prepare_load(warehouse, str(input_dir))
    assert warehouse.read(loading.FILE_STAGING).count() == 2
    loading.load_files(warehouse, str(input_dir))
    loading.load_files(warehouse, str(input_dir))

    assert warehouse.versions() == [1, 2]
    assert collect_sorted_rows(
        warehouse.read(loading.FILE_STAGING), "id", "streams"
    ) == [(1, 1), (2, 2), (3, 1), (4, 2)]
    assert collect_sorted_rows(loading.build_load_report(warehouse)) == [
        ("bad.csv", "rejected", 2, 0, 0),
        ("first [1].csv", "loaded", 0, 2, 3),
        ("header only.csv", "loaded", 0, 0, 0),
        ("second.csv", "loaded", 0, 2, 3),
    ]
    assert collect_sorted_rows(warehouse.read(loading.REJECTED_FILES)) == [
        ("bad.csv", 1, 3, "integer", "1,u,a,t,s,,,,many,2022-01-06"),
        ("bad.csv", 1, 4, "integer", "1,u,a,t,s,,,,more,2022-01-06"),
    ]


def test_corrected_files_replace_only_their_own_rows(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    write_feed_file(input_dir, "untouched.csv", 1)
    loading.load_files(warehouse, str(input_dir))
    initial_files = set(warehouse.read(loading.FILE_STAGING).inputFiles())
    for name, streams in {
        "same.csv": 2,
        "spoilt.csv": 3,
        "changed.csv": 4,
        "emptied.csv": 5,
        "fixed.csv": "x",
    }.items():
        write_feed_file(input_dir, name, streams)
    loading.load_files(warehouse, str(input_dir))

    for name, streams in {
        "same.csv": 2,
        "spoilt.csv": "x",
        "changed.csv": 6,
        "fixed.csv": 7,
        "_2.csv": 8,
    }.items():
        write_feed_file(input_dir, name, streams)
    write_feed_file(input_dir, "emptied.csv")
    loading.prepare_load(warehouse, str(input_dir))
    assert warehouse.read(loading.FILE_STAGING).count() == 5
    for _ in range(2):
        loading.load_files(warehouse, str(input_dir))

    assert warehouse.versions() == [1, 2, 3]
    assert collect_sorted_rows(
        warehouse.read(loading.FILE_STAGING), "id", "streams"
    ) == [(n, n) for n in (1, 2, 3, 6, 7)]
    assert initial_files < set(warehouse.read(loading.FILE_STAGING).inputFiles())
    assert collect_sorted_rows(
        loading.build_load_report(warehouse).filter("status != 'loaded'")
    ) == [
        ("_2.csv", "hidden", 0, 0, 0),
        ("spoilt.csv", "rejected", 1, 1, 3),
    ]


def test_file_arriving_during_load_is_staged_once(warehouse, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    original_list_files = loading.list_files
    write_feed_file(input_dir, "early.csv", 1)

    def list_then_add_file(*args):
        listing = original_list_files(*args)
        write_feed_file(input_dir, "meanwhile.csv", 2)
        return listing

    monkeypatch.setattr(loading, "list_files", list_then_add_file)
    for _ in range(2):
        loading.load_files(warehouse, str(input_dir))
    assert collect_sorted_rows(
        warehouse.read(loading.FILE_STAGING), "id", "streams"
    ) == [(1, 1), (2, 2)]


def test_same_named_files_in_different_directories_are_loaded_separately(
    warehouse, tmp_path
):
    input_dir = tmp_path / "in box"
    for directory, streams in (
        (input_dir, 1),
        (input_dir / "list 1", 2),
        (input_dir / "list 2", 3),
    ):
        write_feed_file(directory, "week.csv", streams)
        loading.load_files(warehouse, f"{input_dir}/")
    loaded = collect_sorted_rows(
        warehouse.read(loading.FILE_STAGING), "streams", "file_name"
    )
    assert loaded == [(1, "week.csv"), (2, "list 1/week.csv"), (3, "list 2/week.csv")]


def write_golden_feed_file(input_dir, name, row_indices):
    input_dir.mkdir(exist_ok=True)
    records = [
        '{},{},"{}",{},{},,,,{},{}'.format(index, *FEED[index]) for index in row_indices
    ]
    (input_dir / name).write_text("\n".join(["header", *records]), encoding="utf-8")


def test_weekly_updates_with_late_and_resent_files_produce_golden_charts(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_golden_feed_file(input_dir, "first.csv", [0, 1, 2, 4, 5, 6, 7, 8, 9, 10])
    end_to_end.update_from_files(spark, str(input_dir), warehouse.root)
    first_week_files = warehouse.read(WEEKLY_CHARTS, [week_end_date(0)]).inputFiles()

    write_golden_feed_file(input_dir, "late.csv", [3, 11])
    write_golden_feed_file(input_dir, "resent.csv", [4, 5])
    for _ in range(2):
        published = end_to_end.update_from_files(spark, str(input_dir), warehouse.root)
    expected = sort_rows(
        (week_end_date(week), *row[1:])
        for week, chart in EXPECTED_CHARTS.items()
        for row in chart
    )
    assert collect_sorted_rows(published.drop("song_id")) == expected
    assert (
        warehouse.read(WEEKLY_CHARTS, [week_end_date(0)]).inputFiles()
        == first_week_files
    )
    assert warehouse.versions() == [1, 2]


def write_songs_feed_file(input_dir, name, *songs):
    input_dir.mkdir(exist_ok=True)
    records = [
        f"1,{name}/{title},Ana,{title},{label},,,,{streams},{week_end_date(0)}"
        for title, label, streams in songs
    ]
    (input_dir / name).write_text("\n".join(["header", *records]))


def test_late_file_preserves_prior_merges_upserts_and_deletes(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_songs_feed_file(
        input_dir,
        "first.csv",
        ("Alpha", "Red", 900),
        ("Beta", "RED", 800),
        ("Gamma", "Red", 700),
    )
    end_to_end.update_from_files(spark, str(input_dir), warehouse.root)
    cleanup.merge_name_variants(warehouse)
    facts.upsert_facts(
        warehouse,
        make_dataframe(
            spark, FACT_UPDATES.ddl, [(1, 1, *period(0), 5, datetime(2022, 3, 1))]
        ),
    )
    cleanup.apply_delete_requests(
        warehouse, make_dataframe(spark, DELETE_REQUESTS.ddl, [(1, None, None, 3)])
    )
    facts_before = collect_sorted_rows(warehouse.read(WEEKS_SONGS))

    write_songs_feed_file(input_dir, "late.csv", ("Delta", "Red", 600))
    published = end_to_end.update_from_files(spark, str(input_dir), warehouse.root)
    assert collect_sorted_rows(warehouse.read(WEEKS_SONGS))[:-1] == facts_before
    assert collect_sorted_rows(published, "rank", "track_name", "streams") == [
        (1, "Beta", 800),
        (2, "Delta", 600),
        (3, "Alpha", 5),
    ]
    assert collect_sorted_rows(warehouse.read(RECORD_COMPANIES), "name") == [("Red",)]


def test_corrected_file_updates_charts_and_leaves_no_scratch_files(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "shared"

    def update_and_collect_charts():
        with configured(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            return collect_sorted_rows(
                end_to_end.update_from_files(spark, str(input_dir), warehouse.root),
                "track_name",
                "streams",
            )

    write_songs_feed_file(input_dir, "a.csv", ("Alpha", "Red", 1))
    write_songs_feed_file(
        input_dir,
        "b.csv",
        ("Alpha", "Red", 20),
        ("Beta", "Red", 30),
        ("Gamma", "Red", 40),
    )
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        assert update_and_collect_charts() == [
            ("Alpha", 21),
            ("Beta", 30),
            ("Gamma", 40),
        ]
        write_songs_feed_file(input_dir, "b.csv")
        assert update_and_collect_charts() == [("Alpha", 1)]
        write_songs_feed_file(input_dir, "b.csv", ("Beta", "Red", 35))
        assert update_and_collect_charts() == [("Alpha", 1), ("Beta", 35)]
    assert not list(checkpoint_dir.iterdir())


def test_chart_from_files_matches_golden_chart(spark, warehouse, repaired, tmp_path):
    write_golden_feed_file(tmp_path / "inbox", "all.csv", range(len(FEED)))
    chart = end_to_end.chart_from_files(
        spark, str(tmp_path / "inbox"), warehouse.root, week_end_date(2)
    )
    assert [tuple(row) for row in chart.collect()] == EXPECTED_CHARTS[2]
    assert collect_sorted_rows(warehouse.read(SONGS)) == collect_sorted_rows(
        repaired.songs
    )
