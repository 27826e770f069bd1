"""Repair unique key and foreign key violations in the stored tables, and report the outcome for every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.integrity import check_unique, validate_constraints
from chartwright.operators.relational import skew_join, union_all
from chartwright.schemas import CATALOG_TABLES, FOREIGN_KEYS, UNIQUE_KEYS, Table
from chartwright.sources.scratch import materialise
from chartwright.sources.warehouse import Warehouse

# One quarantine table per child table, holding each original orphan row and its first invalid foreign key column.
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}", {**table.columns, "failed_column": "string"}
    )
    for table in {key.child for key in FOREIGN_KEYS}
}


def restore_integrity(warehouse: Warehouse) -> DataFrame:
    """Quarantine orphans and deduplicate by unique key in one commit, which is skipped if the catalog is valid.

    Duplicates merge into the smallest id, foreign keys are remapped, and the streams of merged facts are summed. Return
    ``(table_name, id, outcome, final_id, streams)`` for every row, with ``streams`` set only for kept facts.
    """
    draft = warehouse.open()
    resolved: dict[Table, DataFrame] = {}
    for table in CATALOG_TABLES:
        resolved[table] = materialise(
            _merge_duplicate_rows(
                _remap_foreign_keys(draft.read(table), table, resolved), table
            )
        )
    outcomes = union_all(
        df.withColumn("table_name", F.lit(table.name)).drop("was")
        for table, df in resolved.items()
    )

    if not outcomes.filter("outcome != 'kept'").isEmpty():
        draft.replace_all(
            {table: df.filter("outcome = 'kept'") for table, df in resolved.items()}
        )
        orphans = {
            table: resolved[table].dropna(subset="failed_column")
            for table in QUARANTINE_TABLES
        }
        draft.append_all(
            {
                QUARANTINE_TABLES[table]: df.select("was.*", "failed_column")
                for table, df in orphans.items()
            }
        )
        validate_constraints(draft.catalog())
        draft.commit()
    streams = F.when(F.col("outcome") == "kept", F.col("streams")).alias("streams")
    return outcomes.select("table_name", "id", "outcome", "final_id", streams)


def _remap_foreign_keys(
    df: DataFrame, table: Table, parents: dict[Table, DataFrame]
) -> DataFrame:
    """Remap foreign keys to final parent ids. ``was`` holds the original row, and ``failed_column`` flags orphans."""
    df = df.withColumns(
        {"was": F.struct(*table.columns), "failed_column": F.lit(None).cast("string")}
    )
    for _, column, parent in (key for key in FOREIGN_KEYS if key.child is table):
        is_orphan = F.isnotnull(column) & F.isnull("parent_id")
        df = (
            skew_join(
                df,
                parents[parent].select("id", "final_id").toDF(column, "parent_id"),
                column,
                "left",
            )
            .withColumn(
                "failed_column", F.coalesce("failed_column", F.when(is_orphan, column))
            )
            .withColumn(column, F.col("parent_id"))
            .drop("parent_id")
        )
    return df


def _merge_duplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Add ``final_id`` and ``outcome``, and sum streams across facts that share a unique key."""
    is_valid = F.isnull("failed_column")
    final_id = F.col("id")
    if key := UNIQUE_KEYS.get(table):
        aggregations = (
            [F.sum("streams").alias("total")] if "streams" in table.columns else []
        )
        df = skew_join(df, check_unique(df, key, *aggregations), key, "left")
        df = (
            df.withColumn("streams", F.coalesce("total", "streams"))
            if aggregations
            else df
        )
        final_id = F.coalesce("first_id", "id")
    outcome = (
        F.when(~is_valid, "quarantined")
        .when(final_id == F.col("id"), "kept")
        .otherwise("merged")
    )
    return df.withColumns({"final_id": F.when(is_valid, final_id), "outcome": outcome})
