"""Idempotent, atomic ingestion of CSV files into the staging table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.operators.numbering import assign_ids, next_id
from chartwright.operators.relational import skew_join
from chartwright.schemas import FEED_COLUMNS, STAGING, Table
from chartwright.sources.csv_files import (
    ParsedCsvFiles,
    list_hidden_files,
    list_files,
    read_deliveries,
)
from chartwright.sources.scratch import (
    materialise,
    materialise_with_count,
    scratch_scope,
)
from chartwright.sources.warehouse import Draft, Warehouse

# Staging schema written by this job, which adds each row's source file name.
FILE_STAGING = Table(STAGING.name, {**STAGING.columns, "file_name": "string"})
# Audit log with one row per file load attempt, including the warehouse version that accepted or rejected it.
FILE_LOADS = Table(
    "file_loads",
    {
        "file_name": "string",
        "version": "bigint",
        "status": "string",
        "bad_lines": "bigint",
        "stamp": "bigint",
        "digest": "bigint",
    },
)
REJECTED_FILES = Table(
    "rejected_files",
    {
        "file_name": "string",
        "version": "bigint",
        "line_no": "bigint",
        "reason": "string",
        "line": "string",
    },
)
# Songs and weeks with staged rows deleted by a file correction, retained until the catalog is updated.
WITHDRAWN_SONG_WEEKS = Table(
    "withdrawn_song_weeks",
    {"track_name": "string", "source": "string", "end_date": "date"},
)
# Progress key for the staging id high-water mark. Lower ids are never reused, even if their rows were deleted.
NEXT_STAGING_ID = "first_free_staging_id"
HIDDEN_FILE_FINGERPRINT = 0

# Order by row content so that ids are deterministic regardless of how files are listed or split.
ID_ORDER = (
    "end_date",
    *(name for name in FEED_COLUMNS if name != "end_date"),
    "file_name",
)


def prepare_load(warehouse: Warehouse, inbox: str) -> Draft | None:
    """Stage the new and modified files in ``inbox`` and return the uncommitted draft.

    A valid file replaces any rows staged under its name, unless its content is unchanged. A file with invalid lines
    leaves staging untouched, and those lines are written to ``rejected_files``. Files that Spark skips because of
    their name are recorded as ``hidden``. Rows and their audit records are committed atomically, so an interrupted
    load has no effect and is safe to retry. Returns ``None`` if no file has changed since the last load.
    """
    draft = warehouse.open()
    with scratch_scope(draft.spark):
        # Fingerprint files before reading them, so a file modified in between is reprocessed by the next load.
        listing = list_files(draft.spark, inbox)
        get_fingerprints = partial(_get_file_fingerprints, listing, inbox)
        if FILE_LOADS in draft:
            changed_files = get_fingerprints().join(
                get_latest_file_states(draft), ["file_name", "stamp"], "left_anti"
            )
            fingerprints, changed_count = materialise_with_count(changed_files)
            if not changed_count:
                return None
            parsed = read_deliveries(
                draft.spark,
                inbox,
                only=listing.join(fingerprints, "file_name", "left_semi"),
            )
        else:
            fingerprints, parsed = run_concurrently(
                draft.spark,
                get_fingerprints,
                partial(read_deliveries, draft.spark, inbox),
            )
        start_id = next_id(draft.read(STAGING).select("id")) if STAGING in draft else 1
        draft.progress[NEXT_STAGING_ID] = max(
            start_id, draft.progress.get(NEXT_STAGING_ID, start_id)
        )
        _stage_files(draft, fingerprints, parsed)
    return draft


def load_files(warehouse: Warehouse, inbox: str) -> None:
    """Load the new and modified files in ``inbox``. No version is committed if there are none."""
    if draft := prepare_load(warehouse, inbox):
        draft.commit()


def get_latest_file_states(draft: Draft) -> DataFrame:
    """Return each file's latest ``status``, ``bad_lines`` and ``stamp``, and the ``staged_digest`` of its rows."""
    version = F.zeroifnull("version")
    loaded_version = F.when(F.col("status") == "loaded", version)
    latest_values = [
        F.max_by(name, version).alias(name) for name in ("status", "bad_lines", "stamp")
    ]
    staged_digest = F.max_by(F.zeroifnull("digest"), loaded_version).alias(
        "staged_digest"
    )
    return (
        draft.read(FILE_LOADS).groupBy("file_name").agg(*latest_values, staged_digest)
    )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Report each file's latest ``status`` and ``bad_lines``, with its ``staged_rows`` and ``staged_streams``."""
    draft = warehouse.open()
    staged_totals = (
        draft.read(FILE_STAGING)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("staged_rows"), F.sum("streams").alias("staged_streams")
        )
    )
    return (
        get_latest_file_states(draft)
        .select("file_name", "status", "bad_lines")
        .join(staged_totals, "file_name", "left")
        .fillna(0)
    )


def _get_file_fingerprints(listing: DataFrame, inbox: str) -> DataFrame:
    """Return one fingerprint (``stamp``) per ``file_name``, including hidden files."""
    spark = listing.sparkSession
    fingerprints = listing.groupBy("file_name").agg(F.bit_xor("stamp").alias("stamp"))
    hidden = [
        (name, HIDDEN_FILE_FINGERPRINT) for name in list_hidden_files(spark, inbox)
    ]
    return (
        fingerprints.union(spark.createDataFrame(hidden, fingerprints.schema))
        if hidden
        else fingerprints
    )


def _stage_files(draft: Draft, fingerprints: DataFrame, parsed: ParsedCsvFiles) -> None:
    """Classify the files in ``fingerprints`` and write their accepted rows, invalid lines and audit records.

    The initial load has no previous state to compare against, so it processes every file that was read.
    """
    version = F.lit(draft.version + 1)
    error_counts = parsed.bad.groupBy("file_name").agg(F.count("*").alias("bad_lines"))
    status = (
        F.when(F.isnull("digest"), "hidden")
        .when(F.isnull("bad_lines"), "loaded")
        .otherwise("rejected")
    )
    files = (
        fingerprints.join(
            parsed.files, "file_name", "left" if FILE_LOADS in draft else "full"
        )
        .filter(F.isnotnull("digest") | (F.col("stamp") == HIDDEN_FILE_FINGERPRINT))
        .join(error_counts, "file_name", "left")
        .withColumns(
            {
                "status": status,
                "bad_lines": F.zeroifnull("bad_lines"),
                "version": version,
            }
        )
    )
    if FILE_LOADS in draft:
        files = _withdraw_superseded_rows(draft, files)
        accepted = skew_join(
            parsed.good,
            files.filter("is_taken").select("file_name"),
            "file_name",
            "left_semi",
        )
        rejected = skew_join(
            parsed.bad, files.select("file_name"), "file_name", "left_semi"
        )
    else:
        accepted, rejected = (
            skew_join(parsed.good, error_counts, "file_name", "left_anti"),
            parsed.bad,
        )

    def append_rows() -> None:
        sort_cols = [F.asc_nulls_last(name) for name in ID_ORDER]
        rows = assign_ids(
            accepted.select(*ID_ORDER), sort_cols, draft.progress[NEXT_STAGING_ID]
        )
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        draft.append(FILE_STAGING, rows.withColumn("loaded_at", now))

    audit_records = {
        FILE_LOADS: files,
        REJECTED_FILES: rejected.withColumn("version", version),
    }
    run_concurrently(draft.spark, append_rows, partial(draft.append_all, audit_records))


def _withdraw_superseded_rows(draft: Draft, files: DataFrame) -> DataFrame:
    """Flag valid files with new content as ``is_taken`` and delete their previously staged rows."""
    joined = files.join(
        get_latest_file_states(draft).select("file_name", "staged_digest"),
        "file_name",
        "left",
    )
    should_stage = (F.col("status") == "loaded") & ~F.col("digest").eqNullSafe(
        F.col("staged_digest")
    )
    is_correction = should_stage & F.isnotnull("staged_digest")
    flagged, correction_count = materialise_with_count(
        joined.withColumn("is_taken", should_stage), is_correction
    )
    if correction_count:
        superseded = draft.delete(
            FILE_STAGING, materialise(flagged.filter(is_correction).select("file_name"))
        )
        draft.append(
            WITHDRAWN_SONG_WEEKS, WITHDRAWN_SONG_WEEKS.conform(superseded).distinct()
        )
    return flagged
