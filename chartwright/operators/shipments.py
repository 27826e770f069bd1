"""Physical sales chart that maps products to songs, brands to labels and units shipped to streams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions.weeks import period_ending, week_end_of
from chartwright.operators.movement import rank_weeks, with_movement
from chartwright.operators.relational import skew_join
from chartwright.schemas import STAGED_SONG_KEY, Table

LINEITEM = Table(
    "lineitem",
    {"l_partkey": "bigint", "l_quantity": "double", "l_shipdate": "timestamp_ntz"},
)
PART = Table("part", {"p_partkey": "bigint", "p_name": "string", "p_brand": "string"})

# Quantities whose absolute value exceeds this limit are treated as corrupt.
MAX_QUANTITY = 1e9


def shipments_chart(lineitem: DataFrame, part: DataFrame, first_end: date) -> DataFrame:
    """Rank all (product name, brand) pairs by whole units per week, starting with the week ending on ``first_end``."""
    start_date, _ = period_ending(first_end)
    ship_date = F.col("l_shipdate").cast("date")
    quantity = F.col("l_quantity")
    valid_shipments = lineitem.filter(
        (ship_date >= start_date) & quantity.between(-MAX_QUANTITY, MAX_QUANTITY)
    )
    products = (
        part.select("p_partkey", "p_name", "p_brand")
        .toDF("l_partkey", *STAGED_SONG_KEY)
        .dropna()
    )
    totals = (
        skew_join(valid_shipments, products, "l_partkey")
        .groupBy(week_end_of(ship_date, first_end).alias("end_date"), *STAGED_SONG_KEY)
        .agg(F.sum(F.floor(quantity)).alias("streams"))
    )
    return with_movement(rank_weeks(totals, STAGED_SONG_KEY), STAGED_SONG_KEY)
