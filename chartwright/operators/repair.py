"""Detect and merge duplicate songs.

Songs are deduplicated on title and label using null-safe equality, and the record with the lowest id is the
survivor. A placeholder title can heavily skew the table, so these operators aggregate and join back instead of
using a window function.
"""

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.charts import join_credit_artists
from chartwright.operators.integrity import IntegrityError, check_unique
from chartwright.operators.relational import (
    concat_in_order,
    select_ids_as,
    replace_ids,
    skew_join,
    union_all,
)
from chartwright.operators.upserts import has_null_key
from chartwright.schemas import FACT_KEY, SONG_KEY, Catalog

OnConflict = Literal["error", "sum"]


def group_songs_by_key(songs: DataFrame) -> DataFrame:
    """Return the survivor id (``first_id``) and row count (``copies``) for each title and label."""
    return songs.groupBy(*SONG_KEY).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )


def map_songs_to_survivors(songs: DataFrame) -> DataFrame:
    """Return a ``(song_id, first_id)`` mapping for every song, including survivors."""
    joined = skew_join(songs, group_songs_by_key(songs), SONG_KEY, nulls_match=True)
    return joined.select(F.col("id").alias("song_id"), "first_id")


def find_duplicate_songs(songs: DataFrame) -> DataFrame:
    """Return the duplicate songs to remove, each with its survivor's id as ``first_id``."""
    duplicate_groups = (
        group_songs_by_key(songs).filter(F.col("copies") > 1).drop("copies")
    )
    return skew_join(songs, duplicate_groups, SONG_KEY, nulls_match=True).filter(
        F.col("id") != F.col("first_id")
    )


def count_duplicate_songs(songs: DataFrame) -> DataFrame:
    """Return a single row with ``n``, the number of songs that a repair would delete."""
    return group_songs_by_key(songs).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("n")
    )


def count_stale_facts(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Return a single row with ``n``, the number of facts that reference a duplicate or missing song."""
    return repair_audit_counts(facts, songs).select(F.col("stale_facts").alias("n"))


def repair_audit_counts(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Return a single row with ``song_count``, ``duplicate_songs``, ``stale_facts`` and its subset ``orphan_facts``."""
    groups = group_songs_by_key(songs)
    counts_by_id = (
        union_all(
            [
                songs.select("id", F.lit(1).alias("songs")),
                groups.select(
                    F.col("first_id").alias("id"), F.lit(1).alias("survivors")
                ),
                facts.select(
                    F.col("song_id").alias("id"), F.lit(1).alias("facts")
                ).dropna(),
            ]
        )
        .groupBy("id")
        .agg(*(F.count(name).alias(name) for name in ("songs", "survivors", "facts")))
    )
    metrics = {
        "song_count": F.col("songs"),
        "duplicate_songs": F.col("songs") - F.col("survivors"),
        "stale_facts": F.when(F.col("survivors") == 0, F.col("facts")),
        "orphan_facts": F.when(F.col("songs") == 0, F.col("facts")),
    }
    return counts_by_id.agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in metrics.items()
        )
    )


def song_merge_groups(songs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return ``first_id``, ``fact_count`` and ``ids`` (one song id per fact) for each title and label with facts."""
    fact_counts = facts.groupBy(F.col("song_id").alias("id")).agg(
        F.count("*").alias("fact_count")
    )
    repeated_ids = F.repeat(
        F.concat(F.lit(","), "id"), (F.col("fact_count") - 1).cast("int")
    )
    songs_with_facts = songs.join(fact_counts, "id").withColumn(
        "ids", F.concat("id", repeated_ids)
    )
    groups = concat_in_order(
        songs_with_facts, SONG_KEY, "id", {"ids": ","}, sums=["fact_count"]
    )
    first_id = F.substring_index("ids", ",", 1).cast("bigint").alias("first_id")
    return groups.select(first_id, *SONG_KEY, "ids", "fact_count")


def remap_song_ids(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap each ``song_id`` to its survivor, keeping the old value as ``original_id``. Unknown ids are unchanged."""
    return replace_ids(
        df.withColumn("original_id", F.col("song_id")),
        "song_id",
        duplicates.select("id", "first_id"),
    )


def resolve_collisions(facts: DataFrame, on_conflict: OnConflict) -> DataFrame:
    """Return one fact per song and period, with the source row count in ``merged_facts``.

    On a key conflict, ``"error"`` raises :class:`IntegrityError`, while ``"sum"`` sums the streams and keeps the
    lowest id. Facts with a null song or date never conflict.
    """
    if on_conflict == "error":
        if collision := check_unique(facts, FACT_KEY).first():
            raise IntegrityError(
                f"Merging would give one song and period several facts: {collision.asDict()}"
            )
        return facts.select(
            "id", *FACT_KEY, "streams", F.lit(1).cast("bigint").alias("merged_facts")
        )
    if on_conflict != "sum":
        raise ValueError(f"on_conflict must be 'error' or 'sum', not {on_conflict!r}")
    return (
        facts.groupBy(*FACT_KEY, F.when(has_null_key(), F.col("id")).alias("_alone"))
        .agg(
            F.min("id").alias("id"),
            F.sum("streams").alias("streams"),
            F.count("*").alias("merged_facts"),
        )
        .select("id", *FACT_KEY, "streams", "merged_facts")
    )


def remap_facts(
    facts: DataFrame, songs: DataFrame, on_conflict: OnConflict = "error"
) -> DataFrame:
    """Remap facts to their surviving songs and resolve any resulting key conflicts."""
    return resolve_collisions(
        remap_song_ids(facts, find_duplicate_songs(songs)), on_conflict
    ).drop("merged_facts")


def delete_duplicate_songs(
    catalog: Catalog, duplicates: DataFrame | None = None
) -> Catalog:
    """Return the catalog without duplicate songs, cascading to their credits and any facts not yet remapped."""
    if duplicates is None:
        duplicates = find_duplicate_songs(catalog.songs)
    duplicate_ids = select_ids_as(duplicates, "song_id")
    return replace(
        catalog,
        songs=catalog.songs.join(duplicates.select("id"), "id", "left_anti"),
        song_artist=skew_join(
            catalog.song_artist, duplicate_ids, "song_id", "left_anti"
        ),
        weeks_songs=skew_join(
            catalog.weeks_songs, duplicate_ids, "song_id", "left_anti"
        ),
    )


def find_remap_conflicts(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Find songs and periods that would have multiple facts after a merge. ``same_streams`` suggests a double load."""
    non_null_count = F.count("streams")
    same_streams = (non_null_count == 0) | (
        (non_null_count == F.count("*")) & (F.min("streams") == F.max("streams"))
    )
    return (
        remap_song_ids(facts.dropna(subset=list(FACT_KEY)), find_duplicate_songs(songs))
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("fact_count"),
            F.count_distinct("original_id").alias("song_count"),
            F.min("id").alias("first_fact_id"),
            F.sum("streams").alias("total_streams"),
            same_streams.alias("same_streams"),
        )
        .filter(F.col("fact_count") > 1)
    )


def find_credits_lost_in_repair(
    songs: DataFrame, song_artist: DataFrame, artists: DataFrame
) -> DataFrame:
    """Find artists credited on a duplicate but not on its survivor, flagging those who would lose all credits."""
    credits = skew_join(
        join_credit_artists(song_artist, artists),
        map_songs_to_survivors(songs),
        "song_id",
    )
    per_song = credits.groupBy(
        F.col("first_id").alias("song_id"), "artist_id", "artist_name"
    ).agg(
        F.count("*").alias("lost_credits"),
        F.bool_or(F.col("song_id") == F.col("first_id")).alias("kept"),
    )
    per_artist = per_song.groupBy("artist_id").agg(
        (~F.bool_or("kept")).alias("left_uncredited")
    )
    return skew_join(
        per_song.filter(~F.col("kept")).drop("kept"), per_artist, "artist_id"
    )
