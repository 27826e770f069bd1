"""Normalise staging rows into catalog tables, as a full rebuild or an incremental merge."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.operators import normalise
from chartwright.operators.integrity import validate_constraints
from chartwright.operators.numbering import next_id, number_rows
from chartwright.operators.relational import skew_join
from chartwright.operators.repair import group_songs_by_key
from chartwright.plans.facts import merge_facts
from chartwright.schemas import (
    ARTISTS,
    CATALOG_TABLES,
    FOREIGN_KEYS,
    RECORD_COMPANIES,
    SONG_ARTIST,
    SONG_KEY,
    SONGS,
    STAGED_SONG_KEY,
    STAGING,
    WEEKS_SONGS,
    Table,
)
from chartwright.sources.scratch import materialise, scratch_scope
from chartwright.sources.warehouse import Draft, Warehouse, Weeks

UNDATED_ROWS = Table("undated_rows", STAGING.columns)
NEW_NAME_EXTRACTORS = {
    ARTISTS: normalise.new_artists,
    RECORD_COMPANIES: normalise.new_record_companies,
}


def rebuild_catalog(
    warehouse: Warehouse, staging: DataFrame, merge_duplicates: bool = False
) -> None:
    """Rebuild the five catalog tables from ``staging``, committing only if the written tables pass validation."""
    draft = warehouse.open()
    with scratch_scope(draft.spark):
        if merge_duplicates:
            listings = materialise(normalise.deduplicate_listings(staging))
            catalog = normalise.normalise_merged(
                staging,
                materialise(normalise.deduplicate_staged_songs(listings)),
                listings,
            )
        else:
            catalog = normalise.normalise(staging)
        draft.replace_all({table: catalog[table] for table in CATALOG_TABLES})
    validate_constraints(draft.catalog())
    draft.commit()


def append_new_names(
    warehouse: Warehouse, table: Table, staging: DataFrame
) -> DataFrame:
    """Append new staged names to the artist or label table, and return the table with an ``is_new`` flag."""
    draft = warehouse.open()
    existing = draft.read(table)
    first_new_id = next_id(existing.select("id"))
    with scratch_scope(draft.spark):
        draft.append(table, NEW_NAME_EXTRACTORS[table](staging, existing, first_new_id))
    draft.commit()
    return draft.read(table).withColumn("is_new", F.col("id") >= first_new_id)


def add_unknown_names(draft: Draft, staging: DataFrame) -> None:
    """Append staged artists and labels missing from the draft, assigning ids that are not yet referenced."""

    def append_names(table: Table) -> None:
        draft.append(
            table,
            NEW_NAME_EXTRACTORS[table](
                staging, draft.read(table), unused_id(draft, table)
            ),
        )

    run_concurrently(
        draft.spark, *(partial(append_names, table) for table in NEW_NAME_EXTRACTORS)
    )


def unused_id(draft: Draft, table: Table) -> int:
    """Return an id above the table's ids and all foreign keys to it, so that orphans never match a new row."""
    referenced_ids = [
        draft.read(key.child).select(key.column)
        for key in FOREIGN_KEYS
        if key.parent is table
    ]
    return next_id(draft.read(table).select("id"), *referenced_ids)


def append_batch(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Run :func:`merge_batch`, commit, and return each staged song and week with its ``action``: insert or update."""
    draft = warehouse.open()
    merged = merge_batch(draft, staging)
    draft.commit()
    action = F.when(F.isnull("stored_id"), "insert").otherwise("update").alias("action")
    return merged.select(
        *STAGED_SONG_KEY,
        "end_date",
        "start_date",
        "streams",
        "stored_song_id",
        "song_id",
        action
    )


def merge_batch(draft: Draft, staging: DataFrame) -> DataFrame:
    """Upsert staged weeks into the catalog and return the resulting facts.

    Existing artists, labels and songs keep their ids, and only new ones are appended. Only the weeks in
    the batch are rewritten. Rows without an end date go to ``undated_rows``. The merge is idempotent.
    """
    dated_rows = staging.dropna(subset="end_date")
    listings = materialise(normalise.deduplicate_listings(dated_rows))
    run_concurrently(
        draft.spark,
        partial(add_unknown_names, draft, listings),
        partial(
            draft.append_missing, UNDATED_ROWS, staging.filter(F.isnull("end_date"))
        ),
    )
    songs = _append_new_songs(draft, listings)
    totals = normalise.song_week_totals(normalise.latest_track_weeks(dated_rows)).drop(
        "id", "uri_count"
    )
    changes = skew_join(totals, songs, STAGED_SONG_KEY, nulls_match=True)
    return merge_facts(draft, changes, ("song_id", "end_date"), dates=dated_rows)


def withdraw_facts(draft: Draft, song_weeks: DataFrame, weeks: Weeks) -> DataFrame:
    """Delete and return the facts that :func:`merge_batch` wrote for the given titles, sources and end dates."""
    with_label_ids = normalise.with_label_id(song_weeks, draft.read(RECORD_COMPANIES))
    resolved = with_label_ids.filter(
        F.isnull("source") | F.isnotnull("record_company_id")
    )
    songs = skew_join(
        resolved, group_songs_by_key(draft.read(SONGS)), SONG_KEY, nulls_match=True
    )
    delete_keys = materialise(
        songs.select(F.col("first_id").alias("song_id"), "end_date")
    )
    existing_facts = draft.read(WEEKS_SONGS, weeks)
    draft.replace_weeks(
        WEEKS_SONGS,
        skew_join(existing_facts, delete_keys, delete_keys.columns, "left_anti"),
        weeks,
    )
    return skew_join(existing_facts, delete_keys, delete_keys.columns, "left_semi")


def _append_new_songs(draft: Draft, staging: DataFrame) -> DataFrame:
    """Append new songs with their credits; return each staged song's ``stored_song_id`` and ``song_id``."""
    staged_songs = normalise.with_label_id(
        normalise.deduplicate_staged_songs(staging), draft.read(RECORD_COMPANIES)
    )
    stored_songs = group_songs_by_key(draft.read(SONGS)).select(
        *SONG_KEY, F.col("first_id").alias("stored_song_id")
    )
    joined, first_song_id, first_credit_id = run_concurrently(
        draft.spark,
        partial(
            materialise,
            skew_join(staged_songs, stored_songs, SONG_KEY, "left", nulls_match=True),
        ),
        partial(unused_id, draft, SONGS),
        partial(unused_id, draft, SONG_ARTIST),
    )
    matched_songs = joined.dropna(subset="stored_song_id").withColumn(
        "song_id", F.col("stored_song_id")
    )
    new_songs = number_rows(
        joined.filter(F.isnull("stored_song_id")),
        ["id"],
        "song_id",
        start=first_song_id,
    )
    songs_to_insert = new_songs.withColumn("id", F.col("song_id"))
    credits = normalise.link_song_artists(
        songs_to_insert, draft.read(ARTISTS), first_credit_id
    )
    draft.append_all({SONGS: songs_to_insert, SONG_ARTIST: credits})
    return matched_songs.unionByName(new_songs).select(
        *STAGED_SONG_KEY, "stored_song_id", "song_id"
    )
