"""Data quality checks for errors in names and published figures that key constraints and size limits do not catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions.text import split_on_commas, normalise_name
from chartwright.operators.relational import skew_join, union_all
from chartwright.schemas import NAME_TABLES, STAGED_SONG_KEY, Catalog
from chartwright.sources.scratch import materialise


def find_suspect_comma_names(staging: DataFrame, min_songs: int = 2) -> DataFrame:
    """Return ``(head, tail, song_count)`` for tokens that are always followed by the same other token.

    Such a pair is probably a single artist whose name contains a comma.
    """
    tokenised = staging.select(
        *STAGED_SONG_KEY, split_on_commas("artist_names").alias("head")
    )
    next_tokens = F.slice("head", 2, F.array_size("head")).alias("tail")
    pairs = tokenised.select(
        *STAGED_SONG_KEY, F.inline(F.arrays_zip("head", next_tokens))
    ).select(
        *STAGED_SONG_KEY,
        F.trim("head").alias("head"),
        F.coalesce(F.trim("tail"), F.lit("")).alias("tail"),
    )
    pair_counts = (
        pairs.filter(F.col("head") != "").distinct().groupBy("head", "tail").count()
    )
    return (
        pair_counts.groupBy("head")
        .agg(
            F.count("*").alias("tails"),
            F.max("tail").alias("tail"),
            F.max("count").alias("song_count"),
        )
        .filter((F.col("tails") == 1) & (F.col("song_count") >= min_songs))
        .filter((F.col("tail") != "") & (F.col("tail") != F.col("head")))
        .drop("tails")
    )


def find_name_variants(catalog: Catalog) -> DataFrame:
    """Find artists and labels that share a normalised name (``match_name``) with another row of the same table.

    Returns ``(table_name, id, name, match_name)`` plus each group's ``first_id`` and ``group_size``.
    """
    names = union_all(
        catalog[table].select(F.lit(table.name).alias("table_name"), "*")
        for table in NAME_TABLES
    )
    key = ["table_name", "match_name"]
    normalised = materialise(
        names.dropna(subset="name").withColumn("match_name", normalise_name("name"))
    )
    groups = normalised.groupBy(*key).agg(
        F.min("id").alias("first_id"), F.count("*").alias("group_size")
    )
    return skew_join(
        normalised,
        groups.filter((F.col("match_name") != "") & (F.col("group_size") > 1)),
        key,
    )


def reconcile_published_figures(staging: DataFrame) -> DataFrame:
    """Return published figures that are inconsistent with the publisher's row for the same uri seven days earlier."""
    figure_cols = ("rank", "previous_rank", "peak_rank", "weeks_on_chart")
    latest = (
        staging.dropna(subset=["uri", "end_date"])
        .groupBy("uri", "end_date")
        .agg(
            F.max("id").alias("id"),
            *(F.max_by(name, "id").cast("bigint").alias(name) for name in figure_cols),
        )
    )
    # Use a range frame because rows with off-calendar dates can fall between two consecutive weeks.
    previous_week = (
        Window.partitionBy("uri").orderBy(F.unix_date("end_date")).rangeBetween(-7, -7)
    )
    with_previous = latest.withColumns(
        {f"last_{name}": F.max(name).over(previous_week) for name in figure_cols}
    )
    rank = F.col("rank")
    previous_peak = F.col("last_peak_rank")
    expected = {
        "previous_rank": F.col("last_rank"),
        "peak_rank": F.when(rank < previous_peak, rank).when(
            rank >= previous_peak, previous_peak
        ),
        "weeks_on_chart": F.col("last_weeks_on_chart") + 1,
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("figure"),
            F.col(name).alias("published"),
            value.alias("expected"),
        )
        for name, value in expected.items()
    ]
    return (
        with_previous.select("id", "uri", "end_date", F.inline(F.array(*comparisons)))
        .filter(
            F.isnotnull("expected") & ~F.col("published").eqNullSafe(F.col("expected"))
        )
        .select("id", "figure", "uri", "end_date", "published", "expected")
    )
