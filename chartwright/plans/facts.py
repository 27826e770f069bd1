"""Upsert, insert and backfill jobs for the fact table."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.functions.weeks import week_start
from chartwright.operators import upserts
from chartwright.operators.normalise import backfill_start_date
from chartwright.operators.numbering import next_id
from chartwright.schemas import FACT_KEY, REJECTED_UPDATES, SONGS, WEEKS_SONGS
from chartwright.sources.scratch import materialise
from chartwright.sources.warehouse import Draft, Warehouse, weeks_of

log = logging.getLogger(__name__)


def merge_facts(
    draft: Draft, changes: DataFrame, key: Sequence[str], dates: DataFrame | None = None
) -> DataFrame:
    """Upsert one change per key, overwriting only affected weeks; return the changes with ``id`` and ``stored_id``.

    To avoid evaluating ``changes`` twice, pass any DataFrame with the same end dates as ``dates``.
    """
    weeks, start_id = run_concurrently(
        draft.spark,
        partial(weeks_of, changes if dates is None else dates),
        partial(next_id, draft.read(WEEKS_SONGS).select("id")),
    )
    existing_facts = draft.read(WEEKS_SONGS, weeks)
    changes_with_ids = upserts.assign_fact_ids(changes, existing_facts, key, start_id)
    draft.replace_weeks(
        WEEKS_SONGS, upserts.apply_changes(existing_facts, changes_with_ids, key), weeks
    )
    return changes_with_ids


def apply_updates(draft: Draft, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update per song and period using :func:`merge_facts`.

    Updates with a null key or an unknown song are written to ``rejected_updates``.
    """
    validated = materialise(upserts.validate_updates(updates, draft.read(SONGS)))
    merged, _ = run_concurrently(
        draft.spark,
        partial(
            merge_facts,
            draft,
            upserts.get_latest_updates(validated.filter(F.isnull("reason"))),
            FACT_KEY,
        ),
        partial(
            draft.append_missing, REJECTED_UPDATES, validated.dropna(subset="reason")
        ),
    )
    return merged


def upsert_facts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Run :func:`apply_updates`, commit, and return every fact with its ``action``: insert, update or keep."""
    draft = warehouse.open()
    merged = apply_updates(draft, updates)
    draft.commit()

    actions = merged.select(
        "id",
        F.when(F.isnull("stored_id"), "insert").otherwise("update").alias("action"),
    )
    facts = (
        draft.read(WEEKS_SONGS).join(actions, "id", "left").fillna({"action": "keep"})
    )
    stored_id = F.when(F.col("action") != "insert", F.col("id")).alias("stored_id")
    return facts.select(stored_id, *FACT_KEY, "streams", "action")


def insert_facts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Append the updates that satisfy the table constraints; return every update's ``outcome`` and ``fact_id``.

    Rejected rows are written to ``rejected_updates``. Existing facts are never modified.
    """
    draft = warehouse.open()
    weeks, start_id = run_concurrently(
        draft.spark,
        partial(weeks_of, updates),
        partial(next_id, draft.read(WEEKS_SONGS).select("id")),
    )
    classified = upserts.classify_inserts(
        updates, draft.read(WEEKS_SONGS, weeks), draft.read(SONGS), start_id
    )
    accepted = classified.dropna(subset="fact_id").withColumnRenamed("fact_id", "id")
    rejected = classified.filter(F.col("outcome") != "inserted").withColumnRenamed(
        "outcome", "reason"
    )
    run_concurrently(
        draft.spark,
        partial(draft.append, WEEKS_SONGS, accepted),
        partial(draft.append_missing, REJECTED_UPDATES, rejected),
    )
    draft.commit()
    return classified.select("update_id", "outcome", "fact_id")


def backfill_start_dates(warehouse: Warehouse) -> DataFrame:
    """Set each ``start_date`` to six days before ``end_date``, and return all facts with a ``changed`` flag.

    Idempotent: only weeks with an incorrect start date are overwritten, so a rerun commits no new version.
    """
    draft = warehouse.open()
    needs_backfill = ~F.col("start_date").eqNullSafe(week_start("end_date"))
    facts = draft.read(WEEKS_SONGS).withColumn("changed", needs_backfill)
    changed_counts_by_week = dict(
        facts.filter("changed").groupBy("end_date").count().collect()
    )
    changed_count = sum(changed_counts_by_week.values())
    log.info("Changing the start date of %d facts", changed_count)
    if weeks := list(changed_counts_by_week):
        draft.replace_weeks(
            WEEKS_SONGS, backfill_start_date(draft.read(WEEKS_SONGS, weeks)), weeks
        )
        draft.commit(changed_start_dates=changed_count)
    return backfill_start_date(facts)
