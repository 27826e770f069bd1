"""Catalog cleanup jobs: deduplicate songs and names, and process delete requests."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.operators import integrity, repair
from chartwright.operators.feed_quality import find_name_variants
from chartwright.operators.relational import (
    select_ids_as,
    replace_ids,
    skew_join,
    union_all,
)
from chartwright.schemas import (
    ARTISTS,
    CATALOG_TABLES,
    FOREIGN_KEYS,
    NAME_TABLES,
    RECORD_COMPANIES,
    SONG_ARTIST,
    SONGS,
    WEEKS_SONGS,
    Table,
)
from chartwright.sources.scratch import materialise_with_count
from chartwright.sources.warehouse import Warehouse, in_weeks, weeks_of

log = logging.getLogger(__name__)

# Fact table schema written by a repair; merged_facts is the number of source facts in each row.
REPAIRED_FACTS = Table(
    WEEKS_SONGS.name, {**WEEKS_SONGS.columns, "merged_facts": "bigint"}, by_week=True
)
TARGET_COLUMNS = {
    RECORD_COMPANIES: "record_company_id",
    ARTISTS: "artist_id",
    SONGS: "song_id",
}


def merge_duplicate_songs(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Remap all facts to surviving songs, then delete the duplicates and their credits.

    Conflicting facts are summed; with ``strict``, a conflict raises ``IntegrityError`` and nothing is committed.
    Returns the repaired fact table with ``merged_facts`` and each song's remaining ``credit_count``.
    """
    draft = warehouse.open()
    catalog = draft.catalog()
    duplicates, count = materialise_with_count(
        repair.find_duplicate_songs(catalog.songs).select("id", "first_id")
    )
    log.info("Merging %d duplicate songs", count)

    remapped_facts = repair.remap_song_ids(catalog.weeks_songs, duplicates)
    draft.replace(
        REPAIRED_FACTS,
        repair.resolve_collisions(remapped_facts, "error" if strict else "sum"),
    )
    facts = draft.read(REPAIRED_FACTS)
    if stale_count := skew_join(
        facts, select_ids_as(duplicates, "song_id"), "song_id", "left_semi"
    ).count():
        raise integrity.IntegrityError(
            f"{stale_count} facts still point at duplicate songs"
        )

    repaired = repair.delete_duplicate_songs(catalog, duplicates)
    draft.replace_all({SONGS: repaired.songs, SONG_ARTIST: repaired.song_artist})
    draft.commit(duplicate_songs=count)

    credit_counts = (
        draft.read(SONG_ARTIST)
        .groupBy("song_id")
        .agg(F.count("*").alias("credit_count"))
    )
    return skew_join(facts, credit_counts, "song_id", "left").fillna(
        {"credit_count": 0}
    )


def merge_name_variants(warehouse: Warehouse) -> DataFrame:
    """Merge spelling variants of each artist and label into the first record, remapping their credits and songs.

    Returns ``(table_name, id, name, first_id, moved_rows)`` for each removed name. Merging labels can create
    duplicate songs, so run this before :func:`merge_duplicate_songs`.
    """
    draft = warehouse.open()
    catalog = draft.catalog()
    variants, count = materialise_with_count(
        find_name_variants(catalog).filter(F.col("id") != F.col("first_id"))
    )
    updated_tables, reports = {}, []
    for child, column, parent in (
        fk for fk in FOREIGN_KEYS if fk.parent in NAME_TABLES
    ):
        duplicates = variants.filter(F.col("table_name") == parent.name)
        updated_tables[parent] = catalog[parent].join(duplicates, "id", "left_anti")
        updated_tables[child] = replace_ids(
            catalog[child], column, duplicates.select("id", "first_id")
        )
        reference_counts = (
            catalog[child]
            .groupBy(F.col(column).alias("id"))
            .agg(F.count("*").alias("moved_rows"))
        )
        reports.append(
            duplicates.join(reference_counts, "id", "left").fillna({"moved_rows": 0})
        )
    draft.replace_all(updated_tables)
    draft.commit(merged_names=count)
    return union_all(reports).select(
        "table_name", "id", "name", "first_id", "moved_rows"
    )


def apply_delete_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Cascade-delete the requested labels, artists and songs, and return every row's ``outcome``."""
    draft = warehouse.open()
    targets = {
        table: requests.select(F.col(column).alias("id"))
        for table, column in TARGET_COLUMNS.items()
    }
    outcomes = integrity.mark_deletions(draft.catalog(), targets)
    remaining = integrity.drop_deleted_rows(outcomes)

    def overwrite_affected_weeks() -> None:
        weeks = weeks_of(outcomes.weeks_songs.filter(F.col("outcome") != "kept"))
        draft.replace_weeks(
            WEEKS_SONGS, remaining.weeks_songs.filter(in_weeks(weeks)), weeks
        )

    non_fact_tables = {
        table: remaining[table] for table in CATALOG_TABLES if table is not WEEKS_SONGS
    }
    run_concurrently(
        draft.spark,
        partial(draft.replace_all, non_fact_tables),
        overwrite_affected_weeks,
    )
    draft.commit()
    return union_all(
        outcomes[table].select(F.lit(table.name).alias("table_name"), "id", "outcome")
        for table in CATALOG_TABLES
    )
