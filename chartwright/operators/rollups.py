"""Artist-level and label-level rollups of the song charts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions.bits import block_of, mask_agg
from chartwright.functions.weeks import FIRST_WEEK_END, weeks_between
from chartwright.operators.chart_history import total_streams
from chartwright.operators.charts import (
    calendar_totals,
    chartable_songs,
    join_credit_artists,
    weekly_ranks,
)
from chartwright.operators.movement import rank_weeks, with_movement
from chartwright.operators.relational import skew_join
from chartwright.schemas import Catalog

TOP_RANKS = 10


def artist_weekly_chart(
    catalog: Catalog, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Rank artists by weekly streams, counting each charted song's full streams once per credited artist."""
    credits = (
        join_credit_artists(catalog.song_artist, catalog.artists)
        .select("song_id", "artist_id")
        .distinct()
    )
    totals = (
        skew_join(weekly_ranks(catalog, first_end=first_end), credits, "song_id")
        .groupBy("end_date", "artist_id")
        .agg(
            F.count("*").alias("song_count"),
            F.min("rank").alias("best_song_rank"),
            F.sum("streams").alias("streams"),
        )
    )
    return with_movement(rank_weeks(totals, ["artist_id"]), ["artist_id"]).drop("move")


def artist_career_totals(
    catalog: Catalog, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Compute each artist's career chart statistics, overall and as lead, with zero counts if they never charted.

    Each song's weeks are packed into 64-week bitmasks before the join fans them out to its artists. An artist's
    distinct week count is then the bit count of the OR-ed masks, which requires far fewer rows.
    """
    week_index = weeks_between(F.lit(first_end), "end_date")
    ranks = weekly_ranks(catalog, first_end=first_end).withColumn("week", week_index)
    song_spans = ranks.groupBy("song_id", block_of("week").alias("span")).agg(
        mask_agg("week").alias("weeks"),
        total_streams().alias("streams"),
        F.min("rank").alias("peak"),
    )
    song_stats = song_spans.groupBy("song_id").agg(
        F.sum("streams").alias("streams"), F.min("peak").alias("peak")
    )

    credits = (
        join_credit_artists(catalog.song_artist, catalog.artists)
        .groupBy("song_id", "artist_id")
        .agg(F.min("credit_id").alias("credit_id"))
    )
    lead_artists = credits.groupBy("song_id").agg(
        F.min_by("artist_id", "credit_id").alias("lead_id")
    )
    artist_stats = (
        skew_join(credits, song_stats.join(lead_artists, "song_id"), "song_id")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("song_count"),
            F.count_if(F.col("artist_id") == F.col("lead_id")).alias("lead_songs"),
            F.count_if(F.col("peak") <= TOP_RANKS).alias("top_10_songs"),
            F.sum("streams").alias("streams"),
            F.min("peak").alias("peak"),
        )
    )
    weeks_charted = (
        skew_join(credits, song_spans, "song_id")
        .groupBy("artist_id", "span")
        .agg(F.bit_count(F.bit_or("weeks")).alias("weeks"))
        .groupBy("artist_id")
        .agg(F.sum("weeks").alias("weeks_charted"))
    )
    count_cols = [
        "song_count",
        "lead_songs",
        "top_10_songs",
        "weeks_charted",
        "streams",
    ]
    artists = catalog.artists.select("id", "name").toDF("artist_id", "artist_name")
    careers = artists.join(
        artist_stats.join(weeks_charted, "artist_id"), "artist_id", "left"
    ).fillna(0, count_cols)
    return careers.select("artist_id", "artist_name", *count_cols, "peak")


def label_weekly_share(catalog: Catalog, first_end: date = FIRST_WEEK_END) -> DataFrame:
    """Compute each label's weekly charted song count, best rank and stream share (null if the week's total is 0)."""
    ranks = rank_weeks(
        calendar_totals(catalog.weeks_songs, chartable_songs(catalog), first_end)
    )
    label_stats = ranks.groupBy("end_date", "record_company_id").agg(
        F.count("*").alias("song_count"),
        F.count_if(F.col("rank") <= TOP_RANKS).alias("top_10_songs"),
        F.min("rank").alias("best_rank"),
        total_streams().alias("streams"),
    )
    # Safe to broadcast: there is only one row per week.
    weekly_totals = F.broadcast(
        ranks.groupBy("end_date").agg(total_streams().alias("week_streams"))
    )
    shares = label_stats.join(weekly_totals, "end_date").withColumn(
        "share", F.try_divide("streams", "week_streams")
    )
    return shares.drop("week_streams")
