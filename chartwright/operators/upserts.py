"""Validation, insert and upsert logic for the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.operators.numbering import assign_ids, number_rows
from chartwright.operators.relational import (
    select_ids_as,
    skew_join,
    anti_join_aggregated,
)
from chartwright.schemas import FACT_KEY, INT32_RANGE
from chartwright.sources.scratch import materialise

ARRIVAL_ORDER = ("received_at", "update_id")


def has_null_key() -> Column:
    """Return a predicate that is true when ``song_id``, ``start_date`` or ``end_date`` is null."""
    return F.isnull("song_id") | F.isnull("start_date") | F.isnull("end_date")


def get_latest_updates(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest update received per song and period, even if its streams are null, plus any ``extra_aggs``."""
    latest = F.max(F.struct(*ARRIVAL_ORDER, "streams")).alias("latest")
    return (
        updates.groupBy(*FACT_KEY)
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def validate_updates(updates: DataFrame, songs: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column: ``null_key``, ``unknown_song``, or null for valid updates."""
    reason = F.when(has_null_key(), "null_key").when(
        F.col("unknown_song"), "unknown_song"
    )
    return _flag_unknown_songs(updates, songs).select(
        *updates.columns, reason.alias("reason")
    )


def assign_fact_ids(
    changes: DataFrame, facts: DataFrame, key: Sequence[str], start_id: int
) -> DataFrame:
    """Assign a fact ``id`` to each change. Expects one change per key.

    Matched changes reuse ``stored_id``, the lowest existing id for their key. The rest get new ids from ``start_id``.
    """
    existing_ids = facts.groupBy(*key).agg(F.min("id").alias("stored_id"))
    joined = materialise(changes.join(existing_ids, list(key), "left"))
    updates = joined.filter(F.isnotnull("stored_id")).withColumn(
        "id", F.col("stored_id")
    )
    return updates.unionByName(
        assign_ids(joined.filter(F.isnull("stored_id")), key, start_id)
    )


def apply_changes(
    facts: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert the output of :func:`assign_fact_ids`, replacing all existing facts with a matching key."""
    updates = changes.filter(F.isnotnull("stored_id"))
    unchanged = skew_join(facts, updates.select(*key), key, "left_anti")
    return unchanged.unionByName(changes.select(*facts.columns))


def classify_inserts(
    updates: DataFrame, facts: DataFrame, songs: DataFrame, start_id: int
) -> DataFrame:
    """Simulate inserting each distinct update in arrival order, adding its ``outcome`` and ``fact_id``.

    The outcome is ``out_of_range``, ``unknown_song``, ``duplicate`` or ``inserted``. Rejected rows do not block
    later ones, so the first valid row for each new key is inserted. This allows sequential insert semantics to be
    computed with an aggregation.
    """
    is_out_of_range = ~F.col("streams").between(*INT32_RANGE)
    rejection_reason = F.when(is_out_of_range, "out_of_range").when(
        F.col("unknown_song"), "unknown_song"
    )
    validated = materialise(
        _flag_unknown_songs(updates.distinct(), songs).withColumn(
            "refusal", rejection_reason
        )
    )
    candidates = validated.filter(F.isnull("refusal") & ~has_null_key())
    earliest = candidates.groupBy(*FACT_KEY).agg(
        F.min(F.struct(*ARRIVAL_ORDER))["update_id"].alias("update_id")
    )
    to_insert = anti_join_aggregated(earliest, facts, FACT_KEY).select(
        "update_id", F.lit(True).alias("wins")
    )
    outcome = F.coalesce(
        "refusal",
        F.when(has_null_key() | F.col("wins"), "inserted"),
        F.lit("duplicate"),
    )
    classified = materialise(
        validated.join(to_insert, "update_id", "left").select(
            *updates.columns, outcome.alias("outcome")
        )
    )
    is_inserted = F.col("outcome") == "inserted"
    inserted = number_rows(
        classified.filter(is_inserted), ARRIVAL_ORDER, "fact_id", start=start_id
    )
    return inserted.unionByName(
        classified.filter(~is_inserted), allowMissingColumns=True
    )


def _flag_unknown_songs(updates: DataFrame, songs: DataFrame) -> DataFrame:
    song_ids = select_ids_as(songs, "song_id").withColumn("known", F.lit(True))
    joined = skew_join(updates, song_ids, "song_id", "left")
    return joined.withColumn("unknown_song", F.isnotnull("song_id") & F.isnull("known"))
