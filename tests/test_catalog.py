from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartwright.operators import integrity, normalise, repair
from chartwright.operators.charts import top_songs_week_full
from chartwright.plans import cleanup, normalising
from chartwright.schemas import (
    ARTISTS,
    DELETE_REQUESTS,
    RECORD_COMPANIES,
    VALUE_LIMITS,
    WEEKS_SONGS,
)
from chartwright.sources.warehouse import Draft
from tests.golden import EXPECTED_CHARTS, golden_staging
from tests.support import (
    make_catalog,
    collect_catalog,
    with_read_counter,
    make_dataframe,
    period,
    collect_sorted_rows,
    make_staging_df,
    write_catalog,
    week_end_date,
)


def count_table_rows(catalog):
    return [len(rows) for rows in collect_catalog(catalog).values()]


@pytest.fixture
def colliding(spark):
    """Catalog where canonical song 1 has no facts and both of its duplicates have a fact in the same week."""
    return make_catalog(
        spark,
        songs=[(1, None, None), (2, None, None), (3, None, None), (4, "", None)],
        song_artist=[(1, 1, 7), (2, 2, 8)],
        weeks_songs=[
            (1, 2, *period(0), 5),
            (2, 3, *period(0), 6),
            (3, 2, None, week_end_date(0), 1),
            (4, 3, None, week_end_date(0), 1),
        ],
    )


@pytest.fixture
def odd_batch(spark):
    """Batch with a song whose first row lacks artists, a song with no title or label, and a duplicate row."""
    columns = ("id", "track_name", "source", "artist_names", "end_date", "streams")
    rows = [
        (1, "A", "Red", None, week_end_date(0), 1),
        (2, "A", "Red", "Bo, Ana", week_end_date(1), 2),
        (3, "A", "Red", "Bo, Ana", week_end_date(1), 3),
        (4, None, None, "Ana", week_end_date(0), 4),
        (5, "", "", "Cy,Bo", week_end_date(1), None),
        (5, "", "", "Cy,Bo", week_end_date(1), None),
        (6, "B", "Blue", "Dee", None, 6),
    ]
    return make_staging_df(spark, *(dict(zip(columns, row)) for row in rows))


def test_golden_feed_normalises_and_repairs(unrepaired, repaired):
    assert [name for _, name in collect_sorted_rows(unrepaired.artists)] == [
        "Ana",
        "Bo",
        "Cy",
        "Dee",
        "The Third",
        "Eñe",
        "Zed",
    ]
    assert (count_table_rows(unrepaired), count_table_rows(repaired)) == (
        [7, 2, 12, 19, 12],
        [7, 2, 5, 7, 12],
    )
    groups = repair.song_merge_groups(unrepaired.songs, unrepaired.weeks_songs)
    assert [ids for _, ids in collect_sorted_rows(groups, "first_id", "ids")] == [
        "1,5,11",
        "2,4,7,12",
        "3,9",
        "6,8",
        "10",
    ]
    assert collect_sorted_rows(
        repair.repair_audit_counts(unrepaired.weeks_songs, unrepaired.songs)
    ) == [(12, 7, 7, 0)]
    assert collect_sorted_rows(
        repair.repair_audit_counts(repaired.weeks_songs, repaired.songs)
    ) == [(5, 0, 0, 0)]
    integrity.validate_constraints(repaired)


def test_artist_names_split_on_every_comma_and_trim_only_spaces(spark):
    staging = make_staging_df(
        spark,
        *({"artist_names": names} for names in ("A, A", "A,", " \tB\xa0 ", "", None))
    )
    assert collect_sorted_rows(normalise.split_artist_names(staging)) == [
        (1, 1, "A", "A"),
        (1, 2, " A", "A"),
        (2, 1, "A", "A"),
        (2, 2, "", ""),
        (3, 1, " \tB\xa0 ", "\tB\xa0"),
    ]


def test_labels_are_not_trimmed_and_extraction_is_idempotent(spark):
    staging = make_staging_df(
        spark, *({"source": source} for source in ("Red ", None, "Red", ""))
    )
    existing_labels = make_dataframe(
        spark, RECORD_COMPANIES.ddl, [(4, "Red"), (7, None)]
    )
    labels = normalise.extract_record_companies(staging, existing_labels)
    assert collect_sorted_rows(labels) == [(4, "Red"), (7, None), (8, "Red "), (9, "")]
    assert collect_sorted_rows(
        normalise.extract_record_companies(staging, labels)
    ) == collect_sorted_rows(labels)


def test_incremental_batches_produce_golden_chart_and_are_idempotent(spark, warehouse):
    staging = golden_staging(spark)
    second_batch = staging.filter("id > 3").union(
        make_staging_df(spark, {"id": 13, "track_name": "Undated"})
    )
    normalising.append_batch(warehouse, staging.filter("id <= 3"))
    normalising.append_batch(warehouse, second_batch)
    merged = collect_catalog(warehouse.catalog())
    chart = top_songs_week_full(warehouse.catalog(), *period(2))
    assert [row[1:] for row in chart.collect()] == [
        row[1:] for row in EXPECTED_CHARTS[2]
    ]

    assert set(
        collect_sorted_rows(normalising.append_batch(warehouse, second_batch), "action")
    ) == {("update",)}
    assert collect_catalog(warehouse.catalog()) == merged
    assert collect_sorted_rows(warehouse.read(normalising.UNDATED_ROWS), "id") == [
        (13,)
    ]


def test_append_batch_scans_input_once_for_names_and_songs(spark, warehouse, odd_batch):
    existing_tables = {
        "songs": [(1, None, None)],
        "weeks_songs": [(n, 1, *period(n // 3), 9) for n in (1, 2, 7)],
    }
    write_catalog(warehouse, make_catalog(spark, **existing_tables))
    batch, rows_read = with_read_counter(odd_batch)
    normalising.append_batch(warehouse, batch)
    assert collect_catalog(warehouse.catalog()) == {
        "artists": [(1, "Bo"), (2, "Ana"), (3, "Cy")],
        "record_companies": [(1, "Red"), (2, "")],
        "songs": [(1, None, None), (2, "A", 1), (3, "", 2)],
        "song_artist": [(1, 3, 3), (2, 3, 1)],
        "weeks_songs": [
            (1, 1, *period(0), 4),
            (7, 1, *period(2), 9),
            (8, 2, *period(0), 1),
            (9, 2, *period(1), 3),
            (10, 3, *period(1), None),
        ],
    }
    # One scan each for names and songs, totals, weeks, and undated rows.
    assert rows_read.value == 4 * odd_batch.count()


def test_rebuild_scans_staging_once_for_dimensions_and_once_for_facts(
    warehouse, odd_batch
):
    staging, rows_read = with_read_counter(odd_batch)
    normalising.rebuild_catalog(warehouse, staging, merge_duplicates=True)
    assert collect_catalog(warehouse.catalog()) == collect_catalog(
        normalise.normalise_merged(
            odd_batch, normalise.deduplicate_staged_songs(odd_batch)
        )
    )
    assert rows_read.value == 2 * odd_batch.count()


def test_new_ids_do_not_collide_with_dangling_foreign_keys(spark, warehouse):
    orphan_rows = {
        "songs": [(1, "A", 5)],
        "song_artist": [(1, 8, 3)],
        "weeks_songs": [(1, 9, *period(0), 1)],
    }
    write_catalog(warehouse, make_catalog(spark, **orphan_rows))
    batch = make_staging_df(
        spark,
        {
            "artist_names": "Ana",
            "track_name": "A",
            "source": "Red",
            "end_date": week_end_date(0),
        },
    )
    normalising.append_batch(warehouse, batch)
    assert [rows[-1] for rows in collect_catalog(warehouse.catalog()).values()] == [
        (4, "Ana"),
        (6, "Red"),
        (10, "A", 6),
        (2, 10, 4),
        (2, 10, *period(0), None),
    ]


def test_remap_facts_raises_on_conflict_unless_summing(colliding):
    with pytest.raises(integrity.IntegrityError):
        repair.remap_facts(colliding.weeks_songs, colliding.songs)
    summed = repair.remap_facts(
        colliding.weeks_songs, colliding.songs, on_conflict="sum"
    )
    assert collect_sorted_rows(summed) == [
        (1, 1, *period(0), 11),
        (3, 1, None, week_end_date(0), 1),
        (4, 1, None, week_end_date(0), 1),
    ]


def test_failed_strict_repair_commits_nothing_and_repair_is_idempotent(
    warehouse, colliding
):
    write_catalog(warehouse, colliding)
    with pytest.raises(integrity.IntegrityError):
        cleanup.merge_duplicate_songs(warehouse, strict=True)
    assert warehouse.versions() == [1]

    cleanup.merge_duplicate_songs(warehouse)
    assert warehouse.open().summary == {"duplicate_songs": 2}
    first_result = collect_catalog(warehouse.catalog())
    assert (first_result["songs"], first_result["song_artist"]) == (
        [(1, None, None), (4, "", None)],
        [(1, 1, 7)],
    )
    cleanup.merge_duplicate_songs(warehouse)
    assert collect_catalog(warehouse.catalog()) == first_result


def test_merge_name_variants_remaps_credits_and_songs(spark, warehouse):
    variants = make_catalog(
        spark,
        artists=[(1, "\u00c9n"), (2, " E\u0301N\t"), (3, "En")],
        record_companies=[(1, "Red Tapes"), (2, "red\xa0 tapes")],
        songs=[(1, "a", 2), (2, "b", None)],
        song_artist=[(1, 1, 2), (2, 1, 3)],
    )
    write_catalog(warehouse, variants)
    cleanup.merge_name_variants(warehouse)
    assert collect_catalog(warehouse.catalog()) == {
        "artists": [(1, "\u00c9n"), (3, "En")],
        "record_companies": [(1, "Red Tapes")],
        "songs": [(1, "a", 1), (2, "b", None)],
        "song_artist": [(1, 1, 1), (2, 1, 3)],
        "weeks_songs": [],
    }


def test_label_delete_cascades_to_songs_but_not_artists(repaired):
    assert count_table_rows(
        integrity.cascade_delete(repaired, RECORD_COMPANIES, F.col("name") == "Red")
    ) == [7, 1, 3, 5, 7]


def test_interrupted_delete_preserves_previous_version(
    spark, warehouse, repaired, monkeypatch
):
    def fail_commit(draft):
        raise InterruptedError

    write_catalog(warehouse, repaired)
    requests = make_dataframe(
        spark, DELETE_REQUESTS.ddl, [(1, 1, None, None), (2, None, 2, 99)]
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Draft, "commit", fail_commit)
        cleanup.apply_delete_requests(warehouse, requests)
    assert collect_catalog(warehouse.catalog()) == collect_catalog(repaired)

    cleanup.apply_delete_requests(warehouse, requests)
    assert count_table_rows(warehouse.catalog()) == [6, 1, 3, 4, 7]
    integrity.validate_constraints(warehouse.catalog())


def test_validation_reports_every_constraint_violation(spark, repaired):
    artists = repaired.artists.union(
        make_dataframe(spark, ARTISTS.ddl, [(1, "Ana"), (None, None), (20, None)])
    )
    orphans = [(30, 99, None, None, 1), (31, None, None, None, 1)]
    facts = repaired.weeks_songs.union(make_dataframe(spark, WEEKS_SONGS.ddl, orphans))
    with pytest.raises(integrity.IntegrityError) as exc_info:
        integrity.validate_constraints(
            replace(repaired, artists=artists, weeks_songs=facts)
        )
    assert str(exc_info.value).split("; ") == [
        "foreign key weeks_songs.song_id: 1 broken",
        "primary key of artists: 2 broken",
        "unique key of artists: 1 broken",
    ]


def test_numeric_key_constraints_are_validated_in_one_table_scan(spark):
    invalid_rows = [
        (1, 1, *period(0), 1),
        (2, 1, *period(0), 1),
        (2, 1, *period(1), 1),
        (None, -65, *period(0), 1),
    ]
    exempt_rows = [
        (3, 1, None, week_end_date(0), 1),
        (4, 1, None, week_end_date(0), 1),
        (5, None, *period(0), 1),
        (6, None, *period(0), 1),
    ]
    catalog = make_catalog(
        spark,
        songs=[(1, None, None), (1, "", 4), (None, "a", 4)],
        song_artist=[(1, None, None), (2, 1, 64), (3, 65, 0)],
        weeks_songs=invalid_rows + exempt_rows,
    )
    facts, rows_read = with_read_counter(catalog.weeks_songs)
    with pytest.raises(integrity.IntegrityError) as exc_info:
        integrity.validate_constraints(replace(catalog, weeks_songs=facts))
    assert str(exc_info.value).split("; ") == [
        "foreign key song_artist.artist_id: 2 broken",
        "foreign key song_artist.song_id: 1 broken",
        "foreign key songs.record_company_id: 1 broken",
        "foreign key weeks_songs.song_id: 1 broken",
        "primary key of songs: 2 broken",
        "primary key of weeks_songs: 2 broken",
        "unique key of weeks_songs: 1 broken",
    ]
    assert rows_read.value == len(invalid_rows + exempt_rows)


def test_limits_count_code_points_and_are_inclusive(spark):
    artists = make_dataframe(
        spark, ARTISTS.ddl, [(1, "🌙" * 120), (2, "x" * 120 + " "), (3, None)]
    )
    assert collect_sorted_rows(
        integrity.check_value_limits(artists, VALUE_LIMITS[ARTISTS])
    ) == [(2, "name", 121, 120)]
