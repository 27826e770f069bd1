"""Queries that modify the fact table."""

from pyspark.sql import DataFrame, SparkSession

from chartwright.plans import facts
from chartwright.schemas import FACT_UPDATES
from chartwright.sources.tables import read_table, working_warehouse


def backfill_start_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each fact's ``start_date`` to six days before its ``end_date`` and flag the changed rows."""
    return facts.backfill_start_dates(working_warehouse(spark, data_dir, output_dir))


def upsert_weekly_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert stream counts into the fact table, using the latest update for each song and period."""
    return facts.upsert_facts(
        working_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, FACT_UPDATES),
    )


def insert_checked_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append updates that satisfy the fact table's constraints and quarantine the rest with a rejection reason."""
    return facts.insert_facts(
        working_warehouse(spark, data_dir, output_dir),
        read_table(spark, data_dir, FACT_UPDATES),
    )
