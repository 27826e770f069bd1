"""Read and write deliveries: UTF-8 CSV files with one header line.

A delivery is either a single file or a ``file_name=<name>`` folder of consecutive part files, which lets multiple
tasks write one large logical file. Records end with LF or CRLF, and quoted fields may span lines.

Spark's multi-line CSV reader processes each file in a single task. This module reads files as plain text, which is
splittable at any size, and parses each line within its input partition. Only lines that are not valid records on
their own are shuffled, to be reassembled into multi-line records or reported as invalid.
"""

import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwright.functions.records import (
    unquote_field,
    has_odd_quotes,
    has_valid_quoting,
    quote_field,
)
from chartwright.operators.deliveries import is_record, parse_records
from chartwright.operators.relational import concat_in_order, skew_join, union_all
from chartwright.schemas import FEED_COLUMNS
from chartwright.sources.folders import Location
from chartwright.sources.scratch import materialise, materialise_with_count
from chartwright.sources.warehouse import NULL_PARTITION

# Split offsets (one small row per input split) are broadcast up to this many splits, about 128 TB of text.
MAX_BROADCAST_SPLITS = 1_000_000
PATH_BUCKETS = 1 << 16
# A record with malformed quoting is written as this marker followed by its original text in one quoted field.
VERBATIM_PREFIX = "<verbatim>,"


class ParsedCsvFiles(NamedTuple):
    """The parsed contents of a folder. ``file_name`` is the path relative to that folder.

    ``files`` is ``(file_name, digest)`` with a checksum of the content. ``good`` is ``file_name`` and the ten feed
    columns per valid record. ``bad`` is ``(file_name, line_no, reason, line)`` with the original text, where
    ``line_no`` counts the header as 1 and then each record once, however many lines it spans.
    """

    files: DataFrame
    good: DataFrame
    bad: DataFrame


def read_deliveries(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> ParsedCsvFiles:
    """Read all deliveries in a folder, or at least the files in ``only``, a listing in :func:`list_files` format.

    The file list is never collected to the driver: the scan is pruned by a bounded set of path hash buckets.
    """
    text_df = _read_text_lines(spark, folder)
    if only is not None:
        buckets = [
            str(row[0])
            for row in only.select(F.expr(_path_bucket_expr("path")))
            .distinct()
            .collect()
        ]
        text_df = text_df.filter(
            f"{_path_bucket_expr('_metadata.file_path')} IN ({', '.join(buckets) or 'NULL'})"
        )
    return _parse_csv_files(text_df, _get_folder_depth(spark, folder))


def load_weekly_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the ten typed feed columns of every record. Any action on the result fails if a record is invalid."""
    _, valid_df, invalid_df = _parse_csv_files(_read_text_lines(spark, paths), depth=0)
    error_message = F.format_string(
        "%s, line %d: bad %s", "file_name", "line_no", "reason"
    )
    return union_all(
        [invalid_df.filter(F.raise_error(error_message).isNull()), valid_df]
    ).select(*FEED_COLUMNS)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, path, stamp)`` per file without opening it. ``stamp`` hashes its path, size and mtime."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    path = F.col("_metadata.file_path")
    fingerprint = F.xxhash64(path, "length", "modificationTime")
    file_name = _extract_file_name(path, _get_folder_depth(spark, folder))
    return listing_df.select(file_name, path, fingerprint).toDF(
        "file_name", "path", "stamp"
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV files that Spark ignores because their name starts with an underscore or a dot."""
    root, hidden_files = Location(spark, folder), []
    for depth in count():
        if not root.has_match("[!_.]*/" * depth + "*"):
            return hidden_files
        hidden_files += root.matches("[!_.]*/" * depth + "[_.]*.[cC][sS][vV]")


def write_csv_files(lines_df: DataFrame, folder: str) -> None:
    """Write ``(file_name, line_no, line)`` rows to a folder as CSV deliveries, each with the standard header."""
    format_csv_lines(lines_df).write.mode("append").partitionBy("file_name").text(
        folder, lineSep="\r\n"
    )


def format_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line)`` rows, including headers, in write order.

    Records with malformed quoting are escaped; otherwise two adjacent ones could be read back as one valid record.
    """
    line = F.col("line")
    is_well_formed = ~line.rlike('["\r\n]') | has_valid_quoting(line)
    records_df = lines_df.filter(is_record()).select(
        "file_name",
        "line_no",
        F.when(is_well_formed, line)
        .otherwise(F.concat(F.lit(VERBATIM_PREFIX), quote_field(line)))
        .alias("line"),
    )
    headers_df = (
        lines_df.select("file_name")
        .distinct()
        .withColumn("line", F.lit(",".join(FEED_COLUMNS)))
    )
    sort_cols = ["file_name", F.asc_nulls_first("line_no")]
    # Set the partition count so AQE cannot coalesce the write tasks: data size understates the cost of opening files.
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_all([records_df, headers_df])
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("line_no")
    )


def _read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(paths, lineSep="\n")


def _parse_csv_files(text_df: DataFrame, depth: int) -> ParsedCsvFiles:
    lines_df, files_df = _parse_and_number_lines(text_df, depth)
    lines_df = lines_df.filter(is_record())
    single_line_df = lines_df.filter(F.isnull("reason"))
    has_gap = F.col("last_no") - F.col("first_no") >= F.col("lines")
    records_df, gap_count = materialise_with_count(
        _assemble_records(_assign_record_boundaries(lines_df.dropna(subset="reason"))),
        has_gap,
    )
    if gap_count:
        # Some lines looked like records but are inside a quoted field, so reassemble the enclosing records.
        join_keys = ["file_name", "line_no"]
        spanned_line_no = F.explode(F.sequence("first_no", "last_no")).alias("line_no")
        spanned_df = materialise(
            records_df.filter(has_gap).select(
                "file_name", "first_no", "last_no", spanned_line_no
            )
        )
        records_df = materialise(
            records_df.filter(~has_gap).union(
                _assemble_records(lines_df.join(spanned_df, join_keys))
            )
        )
        single_line_df = single_line_df.join(spanned_df, join_keys, "left_anti")
    valid_df = union_all(
        [single_line_df, records_df.filter(F.isnull("reason"))]
    ).select("file_name", *FEED_COLUMNS)
    invalid_df = (
        _with_record_numbers(records_df)
        .dropna(subset="reason")
        .select("file_name", "line_no", "reason", "line")
    )
    return ParsedCsvFiles(files_df, valid_df, invalid_df)


def _parse_and_number_lines(
    text_df: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered physical lines, each parsed as a standalone record, and each file's digest.

    ``flip`` marks a line with an odd number of quotes, which toggles the quote state. Lines and toggles are counted
    per input split and accumulated across splits. ``flips_before`` counts the toggles in earlier splits,
    excluding the header's.
    """
    raw_line = F.col("value")
    indexed_df = text_df.select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        has_odd_quotes(raw_line).cast("long").alias("flip"),
        F.xxhash64(raw_line).alias("hash"),
        raw_line.alias("raw"),
        _strip_carriage_return(raw_line).alias("line"),
    )
    lines_df = materialise(parse_records(indexed_df).drop("line"))

    split_stats_df = lines_df.groupBy("split").agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first"),
        F.sum("flip").alias("flips"),
        F.min_by("flip", "position").alias("first_flip"),
    )
    file_window = Window.partitionBy("file_name").orderBy(
        F.length("split.file_path"), "split"
    )
    prior_toggles = (
        F.sum("flips").over(file_window)
        - F.col("flips")
        - F.first("first_flip").over(file_window)
    )
    offsets_df, split_count = materialise_with_count(
        split_stats_df.withColumn(
            "file_name", _extract_file_name(F.col("split.file_path"), depth)
        ).select(
            "split",
            "file_name",
            (
                F.sum("lines").over(file_window) - F.col("lines") - F.col("first") + 1
            ).alias("shift"),
            F.greatest(prior_toggles, F.lit(0)).alias("flips_before"),
        )
    )
    numbered_df = lines_df.join(
        F.broadcast(offsets_df) if split_count <= MAX_BROADCAST_SPLITS else offsets_df,
        "split",
    )
    numbered_df = numbered_df.withColumn("line_no", F.col("position") + F.col("shift"))
    return numbered_df, numbered_df.groupBy("file_name").agg(
        F.bit_xor(F.xxhash64("hash", "line_no")).alias("digest")
    )


def _assign_record_boundaries(invalid_lines_df: DataFrame) -> DataFrame:
    """Add ``first_no`` and ``last_no``, the first and last line numbers of the record each line belongs to.

    A *span* runs from a line that opens quotes to the one that closes them. A record truncated inside quotes would
    consume the rest of its file, so a span counts as one record only if it closes and all of its quoting is valid.
    """
    toggle_count = F.col("flips_before") + F.sum("flip").over(
        Window.partitionBy("split").orderBy("line_no")
    )
    starts_quoted = (F.col("flips") - F.col("flip")) % 2 == 1
    ends_quoted = F.col("flips") % 2 == 1
    span_id = F.when(
        starts_quoted | ends_quoted, F.shiftright(F.col("flips") - F.col("flip"), 1)
    )
    tagged_df = invalid_lines_df.withColumn("flips", toggle_count).withColumn(
        "span", span_id
    )

    quote, raw_line = F.lit('"'), F.col("raw")
    closed_line = F.when(ends_quoted, F.concat(raw_line, quote)).otherwise(
        _strip_carriage_return(raw_line)
    )
    is_well_formed = F.bool_and(
        has_valid_quoting(
            F.when(starts_quoted, F.concat(quote, closed_line)).otherwise(closed_line)
        )
    )
    is_one_record = is_well_formed & F.bool_or(~ends_quoted)
    boundaries = {"first_no": F.min("line_no"), "last_no": F.max("line_no")}
    spans_df = tagged_df.groupBy("file_name", "span").agg(
        *(F.when(is_one_record, expr).alias(name) for name, expr in boundaries.items())
    )
    joined_df = skew_join(tagged_df, spans_df, ["file_name", "span"], "left")
    return joined_df.withColumns(
        {name: F.coalesce(name, "line_no") for name in boundaries}
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate and parse the lines of each record, storing the line count in ``lines``."""
    record_key = ["file_name", "first_no", "last_no"]
    records_df = concat_in_order(
        lines_df.withColumn("lines", F.lit(1)),
        record_key,
        "line_no",
        {"raw": "\n"},
        sums=["lines"],
    )
    return parse_records(
        records_df.withColumn("line", _restore_original_line(F.col("raw"))).drop("raw")
    )


def _with_record_numbers(records_df: DataFrame) -> DataFrame:
    """Add ``line_no``: a record's first line number minus earlier continuation lines, summed in bounded chunks."""
    chunked_df = records_df.withColumns(
        {"chunk": F.shiftright("first_no", 16), "extra": F.col("lines") - 1}
    )
    chunk_totals_df = chunked_df.groupBy("file_name", "chunk").agg(
        F.sum("extra").alias("extra")
    )

    def count_prior_continuations(order_col: str, *partition_cols: str) -> Column:
        return F.sum("extra").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("extra")

    offsets_df = chunk_totals_df.select(
        "file_name",
        "chunk",
        count_prior_continuations("chunk", "file_name").alias("carried"),
    )
    line_no = (
        F.col("first_no")
        - F.col("carried")
        - count_prior_continuations("first_no", "file_name", "chunk")
    )
    return chunked_df.join(offsets_df, ["file_name", "chunk"], "left").withColumn(
        "line_no", line_no
    )


def _restore_original_line(raw_line: Column) -> Column:
    line = _strip_carriage_return(raw_line)
    unquoted = unquote_field(F.substr(line, F.lit(len(VERBATIM_PREFIX) + 1)))
    return F.when(
        line.startswith(VERBATIM_PREFIX) & ~has_valid_quoting(unquoted), unquoted
    ).otherwise(line)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _path_bucket_expr(path_col: str) -> str:
    return f"pmod(hash({path_col}), {PATH_BUCKETS})"


def _get_folder_depth(spark: SparkSession, folder: str) -> int:
    return len(re.findall("[^/]+", Location(spark, folder).absolute))


def _extract_file_name(uri: Column, depth: int) -> Column:
    """Return the ``file_name=`` partition value, or else the file's URI without its first ``depth`` segments."""

    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(uri, "/file_name=([^/]+)/[^/]+$", 1)
    return (
        F.when(
            partition_value == "",
            percent_decode(F.regexp_replace(uri, f"^([^/]+/+){{{depth}}}", "")),
        )
        .when(partition_value == NULL_PARTITION, "")
        .otherwise(percent_decode(percent_decode(partition_value)))
    )
