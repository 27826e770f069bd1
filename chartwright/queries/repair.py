"""Queries that audit, deduplicate and delete songs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.operators import repair
from chartwright.operators.chart_history import compare_charts
from chartwright.operators.charts import weekly_ranks
from chartwright.operators.relational import union_all
from chartwright.plans import cleanup, restoring
from chartwright.schemas import DELETE_REQUESTS, SONG_ARTIST, SONGS, WEEKS_SONGS
from chartwright.sources.tables import (
    read_catalog,
    read_table,
    make_table_reader,
    working_warehouse,
)


def find_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate songs by title and label, each with the canonical (earliest) song it merges into."""
    return repair.find_duplicate_songs(read_table(spark, data_dir, SONGS))


def count_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate songs that a repair would delete."""
    return repair.count_duplicate_songs(read_table(spark, data_dir, SONGS))


def count_stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that reference a duplicate or missing song."""
    read = make_table_reader(spark, data_dir)
    return repair.count_stale_facts(read(WEEKS_SONGS), read(SONGS))


def repair_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs, duplicates, stale facts and orphan facts for auditing before and after a repair."""
    read = make_table_reader(spark, data_dir)
    return repair.repair_audit_counts(read(WEEKS_SONGS), read(SONGS))


def song_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the song ids referenced by facts, grouped by title and label."""
    read = make_table_reader(spark, data_dir)
    return repair.song_merge_groups(read(SONGS), read(WEEKS_SONGS))


def remap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts whose key (song and period) would conflict once duplicate songs are merged."""
    read = make_table_reader(spark, data_dir)
    return repair.find_remap_conflicts(read(WEEKS_SONGS), read(SONGS))


def remap_facts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Remap each fact to its canonical song. On a key conflict, sum the streams, or fail if ``strict`` is set."""
    read = make_table_reader(spark, data_dir)
    return repair.remap_facts(
        read(WEEKS_SONGS), read(SONGS), "error" if strict else "sum"
    )


def delete_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs, credits and facts that remain if duplicates are deleted without remapping their facts."""
    remaining = repair.delete_duplicate_songs(read_catalog(spark, data_dir))
    return union_all(
        remaining[table].select(F.lit(table.name).alias("table_name"), "id")
        for table in (SONGS, SONG_ARTIST, WEEKS_SONGS)
    )


def credits_lost_in_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist credits that a merge drops because only the canonical song's credits are retained."""
    catalog = read_catalog(spark, data_dir)
    return repair.find_credits_lost_in_repair(
        catalog.songs, catalog.song_artist, catalog.artists
    )


def repair_chart_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's entries, debuts and ranks before and after merging duplicate songs."""
    stored = read_catalog(spark, data_dir)
    merged = replace(
        stored,
        weeks_songs=repair.remap_song_ids(
            stored.weeks_songs, repair.find_duplicate_songs(stored.songs)
        ),
    )
    return compare_charts(
        *run_concurrently(
            spark, partial(weekly_ranks, stored), partial(weekly_ranks, merged)
        )
    )


def repair_duplicate_songs(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge duplicate songs in one commit. On a fact key conflict, sum the streams, or fail if ``strict`` is set."""
    return cleanup.merge_duplicate_songs(
        working_warehouse(spark, data_dir, output_dir), strict
    )


def merge_name_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge artist and label names that differ only in case, whitespace or Unicode form; return the removed rows."""
    return cleanup.merge_name_variants(working_warehouse(spark, data_dir, output_dir))


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested labels, artists and songs, cascading to all dependent rows."""
    warehouse = working_warehouse(spark, data_dir, output_dir)
    return cleanup.apply_delete_requests(
        warehouse, read_table(spark, data_dir, DELETE_REQUESTS)
    )


def restore_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rows that violate a unique key, quarantine orphans and return the outcome for each row."""
    return restoring.restore_integrity(working_warehouse(spark, data_dir, output_dir))
