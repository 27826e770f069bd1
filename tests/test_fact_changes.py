from datetime import datetime

from chartwright import read_catalog, read_table
from chartwright.operators import movement
from chartwright.plans import cleanup, facts, publishing
from chartwright.schemas import (
    DELETE_REQUESTS,
    FACT_UPDATES,
    REJECTED_UPDATES,
    SONGS,
    WEEKLY_CHARTS,
    WEEKS_SONGS,
)
from tests.golden import EXPECTED_CHARTS
from tests.support import (
    make_dataframe,
    sort_rows,
    period,
    collect_sorted_rows,
    write_catalog,
    week_end_date,
)


def test_batch_insert_matches_sequential_inserts(spark, warehouse, odd_dir):
    write_catalog(warehouse, read_catalog(spark, odd_dir))
    updates = read_table(spark, odd_dir, FACT_UPDATES)
    expected_facts = collect_sorted_rows(warehouse.read(WEEKS_SONGS))
    song_ids = {row.id for row in warehouse.read(SONGS).collect()}
    expected_rejects = []
    for update_id, *key, streams, _ in sorted(
        set(updates.collect()), key=lambda row: (row.received_at, row.update_id)
    ):
        if streams is not None and not -(2**31) <= streams < 2**31:
            expected_rejects.append((update_id, "out_of_range"))
        elif key[0] is not None and key[0] not in song_ids:
            expected_rejects.append((update_id, "unknown_song"))
        elif None not in key and any(list(fact[1:4]) == key for fact in expected_facts):
            expected_rejects.append((update_id, "duplicate"))
        else:
            expected_facts.append((expected_facts[-1][0] + 1, *key, streams))

    facts.insert_facts(warehouse, updates)
    assert collect_sorted_rows(warehouse.read(WEEKS_SONGS)) == expected_facts
    assert collect_sorted_rows(
        warehouse.read(REJECTED_UPDATES), "update_id", "reason"
    ) == sorted(expected_rejects)


def test_upsert_is_idempotent_for_facts_and_rejected_updates(spark, warehouse, odd_dir):
    write_catalog(warehouse, read_catalog(spark, odd_dir))
    states = []
    for _ in range(2):
        facts.upsert_facts(warehouse, read_table(spark, odd_dir, FACT_UPDATES))
        states.append(
            (
                collect_sorted_rows(warehouse.read(WEEKS_SONGS)),
                collect_sorted_rows(warehouse.read(REJECTED_UPDATES)),
            )
        )
    stored, rejected = states[0]
    assert states[1] == states[0]
    assert len({fact[0] for fact in stored}) == len(stored)
    assert {update[-1] for update in rejected} == {"null_key", "unknown_song"}


def test_backfill_writes_reported_changes_and_is_idempotent(
    spark, warehouse, odd_dir, caplog
):
    write_catalog(warehouse, read_catalog(spark, odd_dir))
    with caplog.at_level("INFO", "chartwright"):
        result = facts.backfill_start_dates(warehouse)
    assert f"of {result.filter('changed').count()} facts" in caplog.text
    assert collect_sorted_rows(warehouse.read(WEEKS_SONGS)) == collect_sorted_rows(
        result.drop("changed")
    )
    assert facts.backfill_start_dates(warehouse).filter("changed").isEmpty()
    assert warehouse.versions() == [1, 2]


def test_restatement_matches_rebuild_without_rewriting_earlier_partitions(
    spark, warehouse, repaired
):
    write_catalog(warehouse, repaired)
    publishing.publish_charts(warehouse)
    expected = sort_rows(
        (week_end_date(week), *row)
        for week, chart in EXPECTED_CHARTS.items()
        for row in chart
    )
    assert collect_sorted_rows(warehouse.read(WEEKLY_CHARTS)) == expected
    first_week_files = warehouse.read(WEEKLY_CHARTS, [week_end_date(0)]).inputFiles()

    late_updates = [
        (1, 3, *period(1), 999, datetime(2022, 3, 1)),
        (2, 2, *period(3), 1, datetime(2022, 3, 1)),
    ]
    changes = publishing.restate_charts(
        warehouse, make_dataframe(spark, FACT_UPDATES.ddl, late_updates)
    )
    assert collect_sorted_rows(changes.filter("song_id = 3")) == [
        (week_end_date(1), 3, None, 1, None, 1),
        (week_end_date(2), 3, 3, 3, 3, 1),
    ]
    assert (
        warehouse.read(WEEKLY_CHARTS, [week_end_date(0)]).inputFiles()
        == first_week_files
    )
    assert collect_sorted_rows(
        warehouse.read(WEEKLY_CHARTS, [week_end_date(4)]), "type_move"
    ) == [("STOP",)]

    restated = collect_sorted_rows(warehouse.read(WEEKLY_CHARTS))
    publishing.publish_charts(warehouse)
    assert collect_sorted_rows(warehouse.read(WEEKLY_CHARTS)) == restated


def test_restating_recent_week_passes_one_prior_row_per_song_to_window(
    spark, warehouse, repaired, monkeypatch
):
    write_catalog(warehouse, repaired)
    publishing.publish_charts(warehouse)
    window_input_rows = []
    original_with_movement = movement.with_movement

    def with_movement_spy(ranked, *args):
        window_input_rows.extend(collect_sorted_rows(ranked, "song_id", "end_date"))
        return original_with_movement(ranked, *args)

    monkeypatch.setattr(movement, "with_movement", with_movement_spy)
    publishing.restate_charts(
        warehouse,
        make_dataframe(
            spark, FACT_UPDATES.ddl, [(1, 1, *period(4), 9, datetime(2022, 3, 1))]
        ),
    )
    assert window_input_rows == [
        (1, week_end_date(2)),
        (1, week_end_date(4)),
        (2, week_end_date(2)),
        (2, week_end_date(4)),
    ]
    assert collect_sorted_rows(
        warehouse.read(WEEKLY_CHARTS, [week_end_date(4)]), "song_id", "rank", "peak"
    ) == [(1, 2, 1), (2, 1, 1)]


def test_restatement_rebuilds_stale_charts_after_delete(spark, warehouse, repaired):
    write_catalog(warehouse, repaired)
    publishing.publish_charts(warehouse)
    assert not publishing.charts_are_outdated(warehouse.open())
    cleanup.apply_delete_requests(
        warehouse, make_dataframe(spark, DELETE_REQUESTS.ddl, [(1, None, None, 1)])
    )
    assert publishing.charts_are_outdated(warehouse.open())

    publishing.restate_charts(
        warehouse,
        make_dataframe(
            spark, FACT_UPDATES.ddl, [(1, 2, *period(4), 1, datetime(2022, 3, 1))]
        ),
    )
    assert collect_sorted_rows(
        warehouse.read(WEEKLY_CHARTS, [week_end_date(0)]), "song_id", "rank"
    ) == [(2, 1), (3, 2)]
    assert not publishing.charts_are_outdated(warehouse.open())
