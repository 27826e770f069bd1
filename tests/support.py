"""Helpers for building small test tables and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartwright.schemas import CATALOG_TABLES, STAGING, Catalog
from chartwright.sources.tables import write_tables

SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def week_end_date(week_index):
    """Return the last day of the calendar week with the given zero-based index."""
    return date(2022, 1, 6) + timedelta(weeks=week_index)


def period(week_index):
    return week_end_date(week_index) - timedelta(days=6), week_end_date(week_index)


def make_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_staging_df(spark, *rows):
    """Build a staging DataFrame from partial row dicts. IDs default to a sequence starting at 1."""
    records = [
        {"id": row_id, "loaded_at": datetime(2022, 1, 7), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return make_dataframe(
        spark,
        STAGING.ddl,
        [[row.get(name) for name in STAGING.columns] for row in records],
    )


def make_catalog(spark, **rows):
    """Build a catalog from lists of tuples keyed by table name. Omitted tables are empty."""
    return Catalog.of(
        lambda table: make_dataframe(spark, table.ddl, rows.get(table.name, []))
    )


def write_catalog(warehouse, catalog):
    write_tables(warehouse, {table: catalog[table] for table in CATALOG_TABLES})


def collect_catalog(catalog):
    return {table.name: collect_sorted_rows(catalog[table]) for table in CATALOG_TABLES}


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def with_read_counter(rows):
    """Return an equivalent DataFrame and an accumulator that counts row reads."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)
    counting_rdd = rows.rdd.map(lambda row: read_counter.add(1) or row)
    return rows.sparkSession.createDataFrame(counting_rdd, rows.schema), read_counter


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its (column, type) pairs and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        return list(zip(result.columns, map(str, result.types))), sort_rows(
            result.fetchall()
        )


def assert_matches_sql(df, data_dir, sql):
    expected_schema, expected = run_sql(data_dir, sql)
    assert [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    actual = collect_sorted_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert row == approx_row, f"{row} instead of {expected_row}"
