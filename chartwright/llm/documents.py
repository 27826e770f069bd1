"""Shared helpers for corpus operators: word patterns, output columns, row keys and materialisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartwright.sources.scratch import freeing_shuffles, materialise

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE_CHARS}]+"


def sanitise_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Append a struct's fields as columns called ``names``, replacing any existing columns with those names.

    The fields are produced by a generator, so the optimizer cannot inline their expressions into a downstream filter
    or lambda. Each is evaluated once per row regardless of how it is used.
    """
    rename_map = {unique_column_name(df, f"new_{name}"): name for name in names}
    return (
        df.select("*", F.inline(F.array(struct)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def with_row_key(docs_df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique row key of type long that is stable across recomputation.

    Uses ``doc_id`` if it is integral, unique and non-null. Otherwise, generates a surrogate key and materialises the
    rows once.
    """
    if isinstance(docs_df.select("doc_id").schema[0].dataType, IntegralType):
        id_counts_df = docs_df.select("doc_id").groupBy("doc_id").count()
        if not id_counts_df.filter((F.col("count") > 1) | F.isnull("doc_id")).count():
            return docs_df.withColumn(key_col, F.col("doc_id").cast("long"))
    keyed_df = docs_df.withColumn(key_col, F.monotonically_increasing_id())
    safe_names = [f"column_{index}" for index in range(len(keyed_df.columns))]
    return materialise(keyed_df.toDF(*safe_names)).toDF(*keyed_df.columns)


def settle(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result in the shared folder and let Spark clean up unneeded shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialise(df)
