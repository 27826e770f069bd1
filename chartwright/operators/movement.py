"""Weekly ranks and week-over-week rank movement for any entity with one measure per week.

``keys`` lists the columns that identify the ranked entity: a song by default, or an artist, a product or a
user. The input has one row per key and ``end_date``, so each per-key window partition is bounded by the
number of weeks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartwright.operators.numbering import top_n_per_group, number_rows
from chartwright.operators.relational import union_all

SONG_ID_KEY = ("song_id",)
# In rank_lazily, each window partition holds at most 2**CELL_BITS songs.
CELL_BITS = 16


def history_window(keys: Sequence[str] = SONG_ID_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``end_date``."""
    return Window.partitionBy(*keys).orderBy("end_date")


def cumulative_window(keys: Sequence[str] = SONG_ID_KEY) -> WindowSpec:
    """Return a window over each key's weeks up to and including the current one."""
    return history_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def rank_weeks(
    totals: DataFrame,
    keys: Sequence[str] = SONG_ID_KEY,
    measure: str = "streams",
    period: Sequence[str] = ("end_date",),
) -> DataFrame:
    """Add ``rank``, 1..n per week, ordered by ``measure`` descending with nulls first and ties broken by key."""
    return number_rows(
        totals, [F.desc_nulls_first(measure), *keys], "rank", within=period
    )


def rank_top(
    totals: DataFrame,
    places: int,
    keys: Sequence[str] = SONG_ID_KEY,
    measure: str = "streams",
) -> DataFrame:
    """Return the top ``places`` rows per week, ranked as in :func:`rank_weeks`."""
    return top_n_per_group(
        totals, [F.desc_nulls_first(measure), *keys], "rank", ["end_date"], places
    )


def rank_lazily(totals: DataFrame, period: Sequence[str]) -> DataFrame:
    """Rank songs like :func:`rank_weeks`, in a single lazy plan that allows predicate pushdown on the period.

    Uses fixed buckets instead of sampled ranges: *bands* of stream counts within 2% of each other. An oversized band
    is split into *cells* by stream count and song id range, and any other band is a single cell. A rank is the row
    count of the preceding bands and cells plus the row's position within its own cell.
    """
    log_bucket = F.floor(
        64 * F.log1p(F.abs(F.col("streams").cast("double")))
    ) * F.signum("streams").cast("int")
    banded = totals.withColumn("_band", F.coalesce(log_bucket, F.lit(2**31)))
    band_key = [*period, "_band"]
    cell_key = [*period, "_band", "_cell"]

    def row_offset(partition_by: Sequence[str], *order_by: Column | str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - F.col("count")

    is_oversized = (F.col("count") > 2**CELL_BITS).alias("_is_crowded")
    band_offset = row_offset(period, F.desc("_band")).alias("_before_band")
    bands = (
        banded.groupBy(*band_key).count().select(*band_key, is_oversized, band_offset)
    )
    cell_id = F.struct("streams", F.shiftright("song_id", CELL_BITS).alias("block"))
    # Safe to broadcast: the bigint range spans fewer than 5,600 bands per period, regardless of row count.
    bucketed = banded.join(F.broadcast(bands), band_key).withColumn(
        "_cell", F.when(F.col("_is_crowded"), cell_id)
    )

    # In an oversized band, each cell's offset is added to its window as one row, so period filters still push down.
    cell_counts = bucketed.filter("_is_crowded").groupBy(*cell_key).count()
    offsets = cell_counts.select(
        *cell_key,
        row_offset(band_key, F.desc("_cell.streams"), "_cell.block").alias("_rows")
    )
    order_by = (
        F.asc_nulls_first("_before_band"),
        F.desc_nulls_first("streams"),
        "song_id",
    )
    window = (
        Window.partitionBy(*cell_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Spark keeps the aliases of a union's first input. Aliasing its columns here lets all branches share one scan.
    songs = bucketed.toDF(*bucketed.columns).withColumn("_rows", F.lit(1))
    rank = (F.col("_before_band") + F.sum("_rows").over(window)).alias("rank")
    return (
        union_all([songs, offsets])
        .select(*totals.columns, rank)
        .filter(F.isnotnull("rank"))
    )


def with_previous_rank(
    ranked: DataFrame, keys: Sequence[str] = SONG_ID_KEY
) -> DataFrame:
    """Add ``previous``, the rank exactly seven days earlier. Older appearances are ignored."""
    window = history_window(keys)
    charted_last_week = F.datediff("end_date", F.lag("end_date").over(window)) == 7
    return ranked.withColumn(
        "previous", F.when(charted_last_week, F.lag("rank").over(window))
    )


def with_best_ranks(
    ranked: DataFrame, keys: Sequence[str] = SONG_ID_KEY, held: str = "rank"
) -> DataFrame:
    """Add ``best_prior_rank``, the minimum of ``held`` over prior weeks, and ``peak``, which includes this week."""
    best_prior = F.min(held).over(
        history_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranked.withColumn("best_prior_rank", best_prior).withColumn(
        "peak", F.least("best_prior_rank", "rank")
    )


def with_rank_move(ranked: DataFrame) -> DataFrame:
    """Add ``move``, the absolute difference between ``previous`` and ``rank``."""
    return ranked.withColumn("move", F.abs(F.col("previous") - F.col("rank")))


def classify_move(ranked: DataFrame) -> DataFrame:
    """Add ``type_move``: UP, DOWN or STOP relative to ``previous``, or RE-ENTRY or NEW if ``previous`` is null."""
    rank, previous = F.col("rank"), F.col("previous")
    entry_type = F.when(F.col("best_prior_rank").isNull(), "NEW").otherwise("RE-ENTRY")
    direction = (
        F.when(rank < previous, "UP").when(rank > previous, "DOWN").otherwise("STOP")
    )
    return ranked.withColumn(
        "type_move", F.when(previous.isNull(), entry_type).otherwise(direction)
    )


def with_movement(
    ranked: DataFrame, keys: Sequence[str] = SONG_ID_KEY, held: str = "rank"
) -> DataFrame:
    """Add ``previous``, ``move``, ``type_move`` and ``peak`` to every week, with one shuffle and one sort."""
    movement = classify_move(
        with_rank_move(with_best_ranks(with_previous_rank(ranked, keys), keys, held))
    )
    return movement.select(*ranked.columns, "previous", "move", "type_move", "peak")


def with_incremental_movement(
    ranked: DataFrame, history: DataFrame, keys: Sequence[str] = SONG_ID_KEY
) -> DataFrame:
    """Apply :func:`with_movement` to the weeks after ``history``, which is pre-aggregated to one row per key."""
    prior_state = history.groupBy(*keys).agg(
        F.max("end_date").alias("end_date"),
        F.max_by("rank", "end_date").alias("rank"),
        F.min("rank").alias("_held"),
    )
    new_weeks = ranked.withColumns({"_held": F.col("rank"), "_is_own": F.lit(True)})
    return (
        with_movement(union_all([new_weeks, prior_state]), keys, "_held")
        .filter("_is_own")
        .drop("_held", "_is_own")
    )
