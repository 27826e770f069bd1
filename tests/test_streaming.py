"""Streaming results do not depend on arrival order, batch borders, crashes or restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chartwright import Warehouse, read_table
from chartwright.queries import streams, streams_sql
from chartwright.schemas import (
    ARTISTS,
    FACT_UPDATES,
    RECORD_COMPANIES,
    REJECTED_UPDATES,
)
from chartwright.sources.warehouse import Draft
from chartwright.streaming import feed, updates
from chartwright.streaming.replay import process_available_files
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    make_staging_df,
    week_end_date,
)

SQL_BY_JOB = {
    streams.stream_load_lines: streams_sql.VALIDATED_LINES_SQL,
    streams.stream_new_names: streams_sql.UNKNOWN_NAMES_SQL,
    streams.stream_weekly_facts: streams_sql.SONG_WEEK_TOTALS_SQL,
    streams.stream_label_weekly_totals: streams_sql.LABEL_WEEK_TOTALS_SQL,
    streams.stream_track_streaks: streams_sql.TRACK_STREAKS_SQL,
    streams.stream_fact_upserts: streams_sql.LATEST_FACTS_SQL,
    streams.stream_full_charts: streams_sql.ALL_MOVES_SQL,
    streams.stream_event_weekly_chart: streams_sql.EVENT_CHARTS_SQL,
}


def ingest_micro_batch(rows, job, warehouse, inbox):
    rows.write.mode("append").parquet(inbox)
    process_available_files(job, warehouse, inbox, rows.schema)


@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_random_batches_with_crashes_before_and_after_a_commit(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    commit = Draft.commit

    def crash_before_commit(draft):
        raise InterruptedError

    def crash_after_commit(draft):
        commit(draft)
        raise InterruptedError

    def unlucky_replay(rows, arrival, job, warehouse):
        first, second = rows.randomSplit([1.0, 1.0], seed=7)
        for batch, crash in (
            (first, crash_before_commit),
            (rows.limit(0), crash_after_commit),
        ):
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patched.setattr(Draft, "commit", crash)
                ingest_micro_batch(batch, job, warehouse, str(tmp_path))
        ingest_micro_batch(second, job, warehouse, str(tmp_path))

    monkeypatch.setattr(streams, "replay", unlucky_replay)
    assert_matches_sql(query(spark, odd_dir).drop("id"), odd_dir, SQL_BY_JOB[query])


@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_an_interrupted_backfill_resumes_and_a_finished_one_adds_nothing(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    commit = Draft.commit

    def crash_in_second_batch(draft):
        if Warehouse(spark, str(tmp_path)).open().progress:
            raise InterruptedError
        commit(draft)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patched.setattr(Draft, "commit", crash_in_second_batch)
        query(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            query(spark, odd_dir, str(tmp_path)).drop("id"), odd_dir, SQL_BY_JOB[query]
        )


def test_new_names_get_unique_ids_that_never_change(spark, tables, tmp_path):
    added = streams.stream_new_names(spark, tables, str(tmp_path))
    assert_matches_sql(added.drop("id"), tables, streams_sql.UNKNOWN_NAMES_SQL)
    warehouse = Warehouse(spark, str(tmp_path))
    for table in (ARTISTS, RECORD_COMPANIES):
        history = [
            collect_sorted_rows(warehouse.open(version).read(table))
            for version in warehouse.versions()
        ]
        assert all(set(earlier) <= set(history[-1]) for earlier in history)
        assert len(dict(history[-1])) == len(history[-1])


def test_a_late_week_joins_two_runs_and_only_its_uri_is_written_until_the_log_is_compacted(
    spark, warehouse, tmp_path
):
    job = partial(feed.track_streaks, compact_every=3)

    def arrive(*entries):
        rows = make_staging_df(
            spark,
            *(
                {"uri": uri, "end_date": week_end_date(number)}
                for uri, number in entries
            )
        )
        ingest_micro_batch(rows, job, warehouse, str(tmp_path / "inbox"))
        return collect_sorted_rows(
            feed.get_latest_streaks(warehouse.read(feed.STREAK_CHANGES)).filter(
                F.col("uri") == "a"
            )
        )

    assert arrive(("a", 0), ("a", 1), ("a", 3), ("b", 0)) == [
        ("a", 3, 2, 2, 1, week_end_date(3))
    ]
    assert arrive(("a", 2), ("a", 1)) == [("a", 4, 1, 4, 4, week_end_date(3))]
    assert collect_sorted_rows(warehouse.read(feed.STREAK_CHANGES), "uri") == [
        ("a",),
        ("a",),
        ("b",),
    ]
    assert arrive(("a", 9)) == [("a", 5, 2, 4, 1, week_end_date(9))]
    assert collect_sorted_rows(warehouse.read(feed.STREAK_CHANGES), "uri") == [
        ("a",),
        ("b",),
    ]


def test_delivering_all_updates_again_changes_nothing(
    spark, warehouse, odd_dir, tmp_path
):
    states = []
    for _ in range(2):
        ingest_micro_batch(
            read_table(spark, odd_dir, FACT_UPDATES),
            updates.upsert_updates,
            warehouse,
            str(tmp_path / "inbox"),
        )
        states.append(
            [
                collect_sorted_rows(warehouse.read(table))
                for table in (updates.CURRENT_FACTS, REJECTED_UPDATES)
            ]
        )
    assert all(states[0])
    assert states[1] == states[0]
