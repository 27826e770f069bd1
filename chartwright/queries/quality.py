"""Data quality checks for the staging and warehouse tables. A passing check returns no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.operators import feed_quality, integrity
from chartwright.operators.relational import union_all
from chartwright.schemas import (
    CATALOG_TABLES,
    FACT_KEY,
    FACT_UPDATES,
    STAGING,
    VALUE_LIMITS,
)
from chartwright.sources.tables import read_catalog, read_table, make_table_reader


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate values in each table's primary key and in the feed's natural key (URI and week)."""
    read = make_table_reader(spark, data_dir)
    table_keys = [(table, ["id"]) for table in (STAGING, *CATALOG_TABLES)]
    table_keys += [(FACT_UPDATES, ["update_id"]), (STAGING, ["uri", "end_date"])]
    return union_all(
        integrity.check_primary_key(read(table), key_columns)
        .withColumnRenamed("update_id", "id")
        .withColumn("key_name", F.lit(f"{table.name}.{'+'.join(key_columns)}"))
        for table, key_columns in table_keys
    ).select("key_name", "id", "uri", "end_date", "n", "problem")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate artist names, label names and fact keys (song and period)."""
    violations = integrity.find_unique_key_violations(read_catalog(spark, data_dir))
    return violations.select("table_name", "first_id", "name", *FACT_KEY, "n")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that reference a missing label, song or artist."""
    return integrity.find_foreign_key_violations(read_catalog(spark, data_dir))


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings that exceed their declared length and stream counts that are out of range."""
    read = make_table_reader(spark, data_dir)
    return union_all(
        integrity.check_value_limits(read(table), limits).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, limits in VALUE_LIMITS.items()
    )


def uncharted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts that are excluded from the charts, with the reason for each."""
    return integrity.find_uncharted_facts(read_catalog(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist and label names that differ only in case, whitespace or Unicode normalisation form."""
    return feed_quality.find_name_variants(read_catalog(spark, data_dir))


def suspect_comma_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag artist names that probably contain a comma and were incorrectly split into two artists."""
    return feed_quality.find_suspect_comma_names(read_table(spark, data_dir, STAGING))


def reconcile_published_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's previous rank, peak rank and weeks on chart against its row for the previous week."""
    return feed_quality.reconcile_published_figures(
        read_table(spark, data_dir, STAGING)
    )
