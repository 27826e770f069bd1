"""Key, referential integrity and size constraints. Files do not enforce them, so each check returns its violations."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartwright.functions.bits import block_of, mask_agg
from chartwright.functions.weeks import FIRST_WEEK_END, is_calendar_week
from chartwright.operators.relational import select_ids_as, skew_join, union_all
from chartwright.schemas import (
    CATALOG_TABLES,
    FOREIGN_KEYS,
    NAME_TABLES,
    UNIQUE_KEYS,
    Catalog,
    Table,
)
from chartwright.sources.scratch import materialise

KEYS_PER_TASK = 500_000
# Catalog constraints. During validation, each is identified by its index in RULES.
KEY_RULES = (
    *(f"primary key of {table.name}" for table in CATALOG_TABLES),
    *(f"unique key of {table.name}" for table in UNIQUE_KEYS),
)
RULES = (
    *KEY_RULES,
    *(f"foreign key {key.child.name}.{key.column}" for key in FOREIGN_KEYS),
)


class IntegrityError(Exception):
    """Raised when tables about to be published violate a constraint."""


def check_primary_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``(*key, n, problem)`` for keys that contain a ``null`` or, failing that, are ``repeated``.

    Nearly every row is its own group, so the aggregation needs far more memory than its shuffle size suggests. The
    partition count therefore scales with the row count. Likely hot keys are counted before the shuffle to avoid skew.
    """
    keys = rows.select(*key)
    key_hash = F.xxhash64(*key)
    hot_hashes, row_count = (
        keys.select(key_hash.alias("hash"))
        .freqItems(["hash"])
        .crossJoin(keys.groupBy().count())
        .first()
    )
    num_partitions = max(
        row_count // KEYS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    subsets = keys.filter(key_hash.isin(hot_hashes)), keys.filter(
        ~key_hash.isin(hot_hashes)
    ).repartition(num_partitions, *key)
    key_counts = union_all(
        subset.groupBy(*key).agg(F.count("*").alias("n")) for subset in subsets
    )
    has_null = F.array_contains(F.array(*(F.isnull(column) for column in key)), True)
    problem = F.when(has_null, "null").when(F.col("n") > 1, "repeated")
    return key_counts.withColumn("problem", problem).dropna(subset="problem")


def check_unique(rows: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return ``(*key, first_id, n, *aggregates)`` for duplicate keys. Keys containing a null are ignored."""
    groups = rows.dropna(subset=list(key)).groupBy(*key)
    return groups.agg(
        F.min("id").alias("first_id"), F.count("*").alias("n"), *aggregates
    ).filter(F.col("n") > 1)


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the orphaned rows of ``child``, whose non-null ``column`` matches no id in ``parent``."""
    return skew_join(
        child.dropna(subset=column), select_ids_as(parent, column), column, "left_anti"
    )


def check_value_limits(
    rows: DataFrame, limits: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return ``(id, column_name, actual, allowed)`` per string length or number outside its (min, max), in one scan."""
    violations = []
    for column, (minimum, maximum) in limits.items():
        actual = (
            F.length(column)
            if rows.schema[column].dataType == StringType()
            else F.col(column)
        )
        violation = F.struct(
            F.lit(column).alias("column_name"),
            actual.cast("bigint").alias("actual"),
            F.when(actual < minimum, minimum)
            .otherwise(maximum)
            .cast("bigint")
            .alias("allowed"),
        )
        violations.append(F.when(~actual.between(minimum, maximum), violation))
    invalid_rows = rows.filter(F.coalesce(*violations).isNotNull())
    return invalid_rows.select("id", F.inline(F.array(*violations))).dropna(
        subset="column_name"
    )


def find_foreign_key_violations(catalog: Catalog) -> DataFrame:
    """Return ``(table_name, column_name, id, missing_id)`` for every foreign key value with no parent row."""
    return union_all(
        check_foreign_key(catalog[child], column, catalog[parent]).select(
            F.lit(child.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "id",
            F.col(column).alias("missing_id"),
        )
        for child, column, parent in FOREIGN_KEYS
    )


def find_unique_key_violations(catalog: Catalog) -> DataFrame:
    """Run :func:`check_unique` on each unique key in the catalog and tag the results with ``table_name``."""
    return union_all(
        check_unique(catalog[table], key).withColumn("table_name", F.lit(table.name))
        for table, key in UNIQUE_KEYS.items()
    )


def validate_constraints(catalog: Catalog) -> None:
    """Raise :class:`IntegrityError` if any primary key, unique key or foreign key constraint is violated.

    This runs on every catalog rebuild and only needs counts, so it shuffles id bitmasks instead of rows. A single
    scan of each table covers all of its numeric key constraints.
    """
    rule_keys = union_all(
        _explode_keys_by_rule(catalog[table], table) for table in CATALOG_TABLES
    )
    blocks = rule_keys.withColumn("either", F.coalesce("held", "wanted")).groupBy(
        "rule", block_of("either"), "rest"
    )
    is_foreign_key = F.col("rule") >= len(KEY_RULES)
    invalid_key_count = F.count("*") - F.zeroifnull(F.bit_count(mask_agg("held")))
    violation_counts = [
        blocks.agg(
            F.when(is_foreign_key, _count_missing_ids("wanted", "held"))
            .otherwise(invalid_key_count)
            .alias("n")
        )
    ]
    for table in NAME_TABLES:
        duplicates = _count_duplicate_rows(
            catalog[table].dropna(subset=list(UNIQUE_KEYS[table])), UNIQUE_KEYS[table]
        )
        violation_counts.append(
            duplicates.withColumn(
                "rule", F.lit(RULES.index(f"unique key of {table.name}"))
            )
        )
    if (
        violations := union_all(violation_counts)
        .filter("n > 0")
        .groupBy("rule")
        .sum("n")
        .collect()
    ):
        named_violations = sorted(
            (RULES[rule_index], count) for rule_index, count in violations
        )
        raise IntegrityError(
            "; ".join(f"{rule}: {count} broken" for rule, count in named_violations)
        )


def mark_deletions(catalog: Catalog, targets: Mapping[Table, DataFrame]) -> Catalog:
    """Mark each row with the ``outcome`` of deleting the ids in ``targets``: ``requested``, ``cascaded`` or ``kept``.

    Deletes cascade along foreign keys, but only from existing rows. Unknown target ids and null or dangling
    foreign keys do not trigger a cascade.
    """
    parents = {key.parent for key in FOREIGN_KEYS}
    marked: dict[Table, DataFrame] = {}
    deleted_ids: dict[Table, DataFrame] = {}
    for table in CATALOG_TABLES:
        causes = (
            [("id", targets[table].select("id").distinct(), "requested")]
            if table in targets
            else []
        )
        causes += [
            (key.column, deleted_ids[key.parent], "cascaded")
            for key in FOREIGN_KEYS
            if key.child is table
        ]
        rows = catalog[table]
        for column, ids, outcome in causes:
            rows = skew_join(
                rows,
                select_ids_as(ids, column).withColumn(f"_by_{column}", F.lit(outcome)),
                column,
                "left",
            )
        first_cause = F.coalesce(
            *(f"_by_{column}" for column, _, _ in causes), F.lit("kept")
        )
        marked[table] = rows.select(
            *catalog[table].columns, first_cause.alias("outcome")
        )
        if table in parents:
            deleted_ids[table] = materialise(
                marked[table].filter(F.col("outcome") != "kept").select("id")
            )
    return Catalog.of(marked.get)


def drop_deleted_rows(marked: Catalog) -> Catalog:
    """Drop the rows that :func:`mark_deletions` marked for deletion, along with the ``outcome`` column."""
    return Catalog.of(
        lambda table: marked[table].filter(F.col("outcome") == "kept").drop("outcome")
    )


def cascade_delete(catalog: Catalog, table: Table, predicate: Column) -> Catalog:
    """Return the catalog without the rows of ``table`` that match ``predicate`` or any rows that depend on them."""
    return drop_deleted_rows(
        mark_deletions(catalog, {table: catalog[table].filter(predicate)})
    )


def find_uncharted_facts(
    catalog: Catalog, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return the facts excluded from every calendar week's chart, each with the first ``reason`` that applies."""
    labels = select_ids_as(catalog.record_companies, "record_company_id").withColumn(
        "labelled", F.lit(True)
    )
    credits = skew_join(
        catalog.song_artist,
        select_ids_as(catalog.artists, "artist_id"),
        "artist_id",
        "left_semi",
    )
    credited_songs = (
        credits.select(F.col("song_id").alias("id"))
        .distinct()
        .withColumn("credited", F.lit(True))
    )
    songs = (
        skew_join(catalog.songs, labels, "record_company_id", "left")
        .join(credited_songs, "id", "left")
        .select(
            F.col("id").alias("song_id"),
            F.lit(True).alias("known"),
            "labelled",
            "credited",
        )
    )
    start = F.col("start_date")
    end = F.col("end_date")
    reason = (
        F.when(F.isnull("known"), "no_song")
        .when(F.isnull("labelled"), "no_label")
        .when(F.isnull("credited"), "no_artist")
        .when(start.isNull() | end.isNull(), "no_dates")
        .when(~is_calendar_week(start, end, first_end), "off_calendar")
    )
    joined = skew_join(catalog.weeks_songs, songs, "song_id", "left")
    return joined.select(
        "id", "song_id", "end_date", "streams", reason.alias("reason")
    ).dropna(subset="reason")


def _explode_keys_by_rule(rows: DataFrame, table: Table) -> DataFrame:
    """Emit each row once per numeric key ``rule``, with its own key in ``held`` or its parent's id in ``wanted``.

    ``rest`` holds the remaining columns of a composite key.
    """

    def build_entry(rule: str, **values: Column) -> Column:
        fields = (
            F.lit(values.get(name)).alias(name) for name in ("held", "wanted", "rest")
        )
        return F.struct(F.lit(RULES.index(rule)).alias("rule"), *fields)

    entries = [build_entry(f"primary key of {table.name}", held=F.col("id"))]
    for child, column, parent in FOREIGN_KEYS:
        rule = f"foreign key {child.name}.{column}"
        if table is parent:
            entries.append(build_entry(rule, held=F.col("id")))
        if table is child:
            entries.append(build_entry(rule, wanted=F.col(column)))
    if table in UNIQUE_KEYS and table not in NAME_TABLES:
        first_col, *other_cols = key = UNIQUE_KEYS[table]
        unique_entry = build_entry(
            f"unique key of {table.name}",
            held=F.col(first_col),
            rest=F.struct(*other_cols),
        )
        entries.append(F.when(reduce(and_, map(F.isnotnull, key)), unique_entry))
    return rows.select(F.inline(F.array(*entries))).filter(F.isnotnull("rule"))


def _count_duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the number of duplicate rows ``n`` for each key, excluding the first occurrence."""
    return rows.groupBy(*key).agg((F.count("*") - 1).alias("n")).select("n")


def _count_missing_ids(wanted: str, held: str) -> Column:
    """Return an aggregate counting the distinct non-null ``wanted`` values missing from ``held`` within a block."""
    return F.bit_count(
        mask_agg(wanted).bitwiseAND(F.bitwise_not(F.zeroifnull(mask_agg(held))))
    )
