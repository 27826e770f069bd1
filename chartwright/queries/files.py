"""Queries that validate and load the delivered CSV files, whose raw lines are stored in ``chart_lines``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwright.operators import deliveries
from chartwright.plans import end_to_end, loading
from chartwright.queries.defaults import WEEK_END
from chartwright.schemas import CHART_LINES, REJECTED_LINES
from chartwright.sources.csv_files import write_csv_files
from chartwright.sources.scratch import new_scratch_path
from chartwright.sources.tables import output_warehouse, read_table


def validate_weekly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return invalid lines with their rejection reason, and write them with their raw text to ``rejected_lines``."""
    draft = output_warehouse(spark, output_dir).open()
    draft.replace(
        REJECTED_LINES,
        deliveries.find_invalid_records(read_table(spark, data_dir, CHART_LINES)),
    )
    draft.commit()
    return draft.read(REJECTED_LINES).select(
        "line_id", "file_name", "line_no", "reason"
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name, whose records a load would stage twice."""
    return deliveries.find_resent_files(read_table(spark, data_dir, CHART_LINES))


def load_weekly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files into a typed staging table, rejecting any file that has an invalid line."""
    warehouse = output_warehouse(spark, output_dir)
    loading.load_files(
        warehouse, _write_csv_inbox(read_table(spark, data_dir, CHART_LINES))
    )
    return warehouse.read(loading.FILE_STAGING).drop("loaded_at")


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    stopped_on: date = date(2022, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate recovery from a load interrupted before its commit, and report staged totals per file.

    The first run writes the files that arrived before ``stopped_on`` but never commits. The second run
    loads all files, and the third is a no-op.
    """
    warehouse = output_warehouse(spark, output_dir)
    early_lines, late_lines = deliveries.split_by_arrival(
        read_table(spark, data_dir, CHART_LINES), stopped_on
    )
    inbox_dir = _write_csv_inbox(early_lines)
    loading.prepare_load(warehouse, inbox_dir)

    write_csv_files(late_lines, inbox_dir)
    loading.load_files(warehouse, inbox_dir)
    loading.load_files(warehouse, inbox_dir)
    return loading.build_load_report(warehouse).drop("bad_lines")


def files_to_full_chart(
    spark: SparkSession,
    data_dir: str,
    end: date = WEEK_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one week's full chart from the delivered files: load, normalise, deduplicate, validate and rank."""
    inbox_dir = _write_csv_inbox(read_table(spark, data_dir, CHART_LINES))
    return end_to_end.chart_from_files(
        spark, inbox_dir, output_warehouse(spark, output_dir).root, end
    )


def update_charts_from_files(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2022, 12, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish charts from the files that arrived before ``first_run``, then update them with the later files."""
    warehouse_root = output_warehouse(spark, output_dir).root
    early_lines, late_lines = deliveries.split_by_arrival(
        read_table(spark, data_dir, CHART_LINES), first_run
    )
    inbox_dir = _write_csv_inbox(early_lines)
    end_to_end.update_from_files(spark, inbox_dir, warehouse_root)
    write_csv_files(late_lines, inbox_dir)
    return end_to_end.update_from_files(spark, inbox_dir, warehouse_root)


def _write_csv_inbox(lines: DataFrame) -> str:
    inbox_dir = new_scratch_path(lines.sparkSession)
    write_csv_files(lines, inbox_dir)
    return inbox_dir
