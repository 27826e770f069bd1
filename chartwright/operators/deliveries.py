"""Validation of delivered files, given as rows of ``file_name``, ``line_no`` and ``line``. Line 1 is the header."""

from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.functions.records import (
    unquote_field,
    has_valid_quoting,
    split_raw_fields,
    try_cast_field,
)
from chartwright.operators.relational import skew_join
from chartwright.schemas import FEED_COLUMNS


def is_record() -> Column:
    """Return whether a line is a data record rather than the file header."""
    return F.col("line_no") != 1


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``reason`` and the ten typed feed columns.

    ``reason`` is null for a valid record. For an invalid record it names the first failed check (``quoting``,
    ``field_count``, ``integer`` or ``date``), and the feed columns are null.
    """
    *steps, generator = _parsing_steps()
    # The generator blocks predicate pushdown. A filter pushed through a projection would re-split the line per use.
    return reduce(lambda df, step: df.withColumns(step), steps, lines).select(
        *lines.columns, generator
    )


def find_invalid_records(lines: DataFrame) -> DataFrame:
    """Return the records that would fail a load, each with its ``reason``."""
    return (
        parse_records(lines.filter(is_record()))
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def split_by_arrival(
    lines: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split lines into files received before ``cutoff_date`` and the rest, using each file's latest ``received_at``."""
    late_files = (
        lines.filter(F.col("received_at").cast("date") >= cutoff_date)
        .select("file_name")
        .distinct()
    )
    return skew_join(lines, late_files, "file_name", "left_anti"), skew_join(
        lines, late_files, "file_name", "left_semi"
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, record_count, copy_of)``. A duplicate's ``copy_of`` is the earliest file with its records.

    A file's fingerprint is the sum of 120 bits of each record's SHA-256. The sum is order-independent, reflects
    duplicate records and supports partial aggregation, so no file is ever shuffled to a single task.
    """
    hashed = lines.withColumn("digest", F.when(is_record(), F.sha2("line", 256)))
    digest_chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28, 0)")
        for start in (1, 16)
    ]
    files = hashed.groupBy("file_name").agg(
        F.count("digest").alias("record_count"),
        F.concat_ws(
            "/", *(F.sum(chunk).cast("string") for chunk in digest_chunks)
        ).alias("fingerprint"),
        F.max("received_at").alias("arrived_at"),
    )
    dedup_key = ["record_count", "fingerprint"]
    originals = files.groupBy(*dedup_key).agg(
        F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original")
    )
    is_duplicate = (F.col("record_count") > 0) & (
        F.col("original") != F.col("file_name")
    )
    return skew_join(files, originals, dedup_key).select(
        "file_name",
        "record_count",
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
    )


@cache
def _parsing_steps() -> tuple:
    """Build the projections and final generator for :func:`parse_records`. Cached because they are slow to build."""
    line, fields = F.col("line"), F.col("_fields")
    string_cols = {
        f"_{name}": unquote_field(F.get(fields, i))
        for i, name in enumerate(FEED_COLUMNS)
    }
    typed_cols = {
        name: try_cast_field(F.col(f"_{name}"), dtype)
        for name, dtype in FEED_COLUMNS.items()
    }

    def has_cast_failure(*dtypes: str) -> Column:
        names = [name for name, dtype in FEED_COLUMNS.items() if dtype in dtypes]
        return F.expr(
            " OR ".join(f"_{name} IS NOT NULL AND {name} IS NULL" for name in names)
        )

    reason = (
        F.when(~has_valid_quoting(line, fields), "quoting")
        .when(F.array_size(fields) != len(FEED_COLUMNS), "field_count")
        .when(has_cast_failure("int", "bigint"), "integer")
        .when(has_cast_failure("date"), "date")
    )
    values_sql = ", ".join(
        f"if(reason IS NULL, {name}, NULL) AS {name}" for name in FEED_COLUMNS
    )
    generator = F.expr(f"inline(array(struct(reason, {values_sql})))")
    return (
        {"_fields": split_raw_fields(line)},
        string_cols,
        typed_cols,
        {"reason": reason},
        generator,
    )
