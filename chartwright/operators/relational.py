"""Join and aggregation helpers that handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings whose positions differ only in these low bits are concatenated by the same task.
CHUNK_BITS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that stays eligible for AQE skew join optimisation.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and the next operator
    does not reuse the join's partitioning. Aggregating on the join key just before or after the join silently
    disables this. Null-safe keys are hashed as separate expressions, so this join does not share a shuffle with
    either aggregation. A side that is measured to be small is still broadcast.
    """
    key_aliases = {
        key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()]
    if not nulls_match:
        conditions += [f"`{alias}` IS NOT NULL" for alias in key_aliases.values()]
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the next join is broadcast.

    Broadcasts go through the driver and are chosen by on-disk table size, which greatly underestimates the
    broadcast size of id columns. In a loop, the broadcast is also repeated on every iteration.
    """
    return df.hint("merge")


def anti_join_aggregated(
    aggregated: DataFrame, other: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``aggregated`` that have no matching key in ``other``.

    Spark pushes a semi or anti join below an aggregation when it expects to broadcast the other side. If that side
    turns out to be too large, the join shuffles the raw, skewed rows. Inner and outer joins are not pushed down.
    """
    other_keys = other.select(*join_keys).distinct().withColumn("_found", F.lit(True))
    return (
        aggregated.join(other_keys, list(join_keys), "left")
        .filter(F.isnull("_found"))
        .select(*aggregated.columns)
    )


def select_ids_as(df: DataFrame, column: str) -> DataFrame:
    """Select ``id``, aliased to the given foreign key column name."""
    return df.select(F.col("id").alias(column))


def replace_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using a two-column DataFrame of (old, new) ids, leaving unmapped values unchanged."""
    joined = skew_join(df, id_mapping.toDF(column, "_new_id"), column, "left")
    return joined.withColumn(column, F.coalesce("_new_id", column)).drop("_new_id")


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    separators: Mapping[str, str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Per key, concatenate each string column's non-null values with its separator and sum the ``sums`` columns.

    ``position_col`` is an integer sort column that is unique within each key. Adjacent positions are first
    aggregated into bounded chunks, so sorting a hot key is distributed across many tasks and the final task
    only receives the partial results.
    """

    def ordered_concat(column: str, order_col: str) -> Column:
        values = F.collect_list(
            F.when(F.isnotnull(column), F.struct(order_col, column))
        )
        return F.when(
            F.array_size(values) > 0,
            F.array_join(F.sort_array(values)[column], separators[column]),
        )

    def build_agg_exprs(order_col: str) -> list[Column]:
        concat_exprs = [
            ordered_concat(column, order_col).alias(column) for column in separators
        ]
        return concat_exprs + [F.sum(column).alias(column) for column in sums]

    chunks = df.groupBy(
        *keys, F.shiftright(position_col, CHUNK_BITS).alias("_chunk")
    ).agg(*build_agg_exprs(position_col))
    return chunks.groupBy(*keys).agg(*build_agg_exprs("_chunk"))
