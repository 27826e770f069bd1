"""Read and write the declared tables. A data folder contains ``<name>.parquet`` tables, a warehouse or both."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chartwright.schemas import CATALOG_TABLES, Catalog, Table
from chartwright.sources.scratch import resolve_output_folder
from chartwright.sources.warehouse import Warehouse


def make_table_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[Table], DataFrame]:
    """Return a reader that applies each table's declared schema. All warehouse reads use the same snapshot."""
    snapshot = Warehouse(spark, data_dir).open()

    def read(table: Table) -> DataFrame:
        if table in snapshot:
            return snapshot.read(table)
        return spark.read.schema(table.ddl).parquet(_parquet_path(data_dir, table))

    return read


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a data folder, raising an error if it does not exist."""
    return make_table_reader(spark, data_dir)(table)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the five catalog tables from a data folder."""
    return Catalog.of(make_table_reader(spark, data_dir))


def write_tables(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame], append: bool = False
) -> None:
    """Overwrite or append to the tables in a single commit, creating any that do not exist."""
    transaction = warehouse.open()
    if append:
        transaction.append_all(tables)
    else:
        transaction.replace_all(tables)
    transaction.commit()


def output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse at ``output_dir``, or a new one in the shared folder."""
    return Warehouse(spark, resolve_output_folder(spark, output_dir))


def working_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Iterable[Table] = CATALOG_TABLES,
) -> Warehouse:
    """Return the warehouse a job writes to. A new one is seeded with the ``data_dir`` tables as its first version."""
    warehouse = output_warehouse(spark, output_dir)
    transaction = warehouse.open()
    if transaction.version:
        return warehouse
    source_snapshot = Warehouse(spark, data_dir).open()
    for table in tables:
        if table in source_snapshot:
            transaction.replace(table, source_snapshot.read(table))
        else:
            transaction.link(table, _parquet_path(data_dir, table))
    transaction.commit()
    return warehouse


def _parquet_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"
