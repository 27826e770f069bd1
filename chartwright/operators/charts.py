"""Song charts.

A song can chart if it exists, its label exists and at least one of its credited artists exists. Other
songs are filtered out before ranking, so ranks have no gaps. Facts for the same song and period are summed.
Historical weeks are ranked using only ids and numbers; titles and names are joined only to the output rows.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.functions.weeks import (
    FIRST_WEEK_END,
    is_calendar_week,
    is_calendar_period,
)
from chartwright.operators.movement import (
    rank_lazily,
    rank_top,
    rank_weeks,
    with_movement,
)
from chartwright.operators.relational import concat_in_order, select_ids_as, skew_join
from chartwright.schemas import Catalog
from chartwright.sources.scratch import materialise

CHART_COLUMNS = (
    "song_id",
    "rank",
    "track_name",
    "artist_names",
    "record_company_name",
    "streams",
)
FULL_CHART_COLUMNS = (*CHART_COLUMNS, "previous", "move", "type_move", "peak")
PERIOD_COLUMNS = ("end_date", "start_date")


def join_credit_artists(song_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Return ``(credit_id, song_id, artist_id, artist_name)`` for credits with a song id and an existing artist."""
    credits = song_artist.filter(F.col("song_id").isNotNull()).withColumnRenamed(
        "id", "credit_id"
    )
    return skew_join(
        credits,
        artists.select("id", "name").toDF("artist_id", "artist_name"),
        "artist_id",
    )


def song_credits(song_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate ``artist_names``, ``artist_ids`` and ``credit_count`` per song, keeping credit order and duplicates."""
    credits = join_credit_artists(song_artist, artists).select(
        "song_id",
        "credit_id",
        F.col("artist_name").alias("artist_names"),
        F.col("artist_id").cast("string").alias("artist_ids"),
        F.lit(1).alias("credit_count"),
    )
    separators = {"artist_names": ", ", "artist_ids": ","}
    return concat_in_order(
        credits, ["song_id"], "credit_id", separators, sums=["credit_count"]
    )


def join_song_labels(catalog: Catalog, how: str = "inner") -> DataFrame:
    """Return ``(song_id, track_name, record_company_id, record_company_name)``. A left join keeps unlabelled songs."""
    labels = catalog.record_companies.select("id", "name").toDF(
        "record_company_id", "record_company_name"
    )
    return skew_join(
        catalog.songs.withColumnRenamed("id", "song_id"),
        labels,
        "record_company_id",
        how,
    )


def chartable_songs(catalog: Catalog) -> DataFrame:
    """Return ``(song_id, record_company_id)`` for the songs eligible to chart."""
    labels = select_ids_as(catalog.record_companies, "record_company_id")
    songs = skew_join(catalog.songs, labels, "record_company_id", "left_semi")
    credits = skew_join(
        catalog.song_artist,
        select_ids_as(catalog.artists, "artist_id"),
        "artist_id",
        "left_semi",
    )
    return songs.select(F.col("id").alias("song_id"), "record_company_id").join(
        credits.select("song_id").distinct(), "song_id", "left_semi"
    )


def song_details(catalog: Catalog, only: DataFrame | None = None) -> DataFrame:
    """Return the title, artists and label of chartable songs, optionally limited to the distinct ids in ``only``."""
    if only is not None:
        catalog = replace(
            catalog,
            songs=catalog.songs.join(
                only.select(F.col("song_id").alias("id")), "id", "left_semi"
            ),
            song_artist=skew_join(
                catalog.song_artist, only.select("song_id"), "song_id", "left_semi"
            ),
        )
    return (
        join_song_labels(catalog)
        .join(song_credits(catalog.song_artist, catalog.artists), "song_id")
        .select("song_id", "track_name", "artist_names", "record_company_name")
    )


def filter_facts_by_period(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Return the facts whose start and end dates both match exactly."""
    return facts.filter((F.col("start_date") == start) & (F.col("end_date") == end))


def calendar_totals(
    facts: DataFrame, songs: DataFrame, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Sum ``streams`` by calendar week ``end_date`` for each song in ``songs``, which must be distinct.

    An inner join is used because Spark could push a semi join below the aggregation that removes skew from hot songs.
    """
    totals = _song_totals(
        facts.filter(
            is_calendar_week(F.col("start_date"), F.col("end_date"), first_end)
        )
    )
    return totals.join(songs, "song_id").select("end_date", *songs.columns, "streams")


def chart_entries(
    catalog: Catalog, through: date | None = None, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return unranked ``(end_date, song_id, streams)`` for every chart up to and including ``through``."""
    facts = (
        catalog.weeks_songs
        if through is None
        else catalog.weeks_songs.filter(F.col("end_date") <= through)
    )
    return calendar_totals(facts, chartable_songs(catalog).select("song_id"), first_end)


def weekly_ranks(
    catalog: Catalog, through: date | None = None, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return ``(end_date, song_id, streams, rank)`` for every chart up to ``through``, ranked in a single sort."""
    return rank_weeks(chart_entries(catalog, through, first_end))


def period_ranks(catalog: Catalog) -> DataFrame:
    """Return :func:`weekly_ranks` plus ``start_date`` for any period. Periods the caller filters out are not ranked."""
    dated_facts = catalog.weeks_songs.dropna(subset=list(PERIOD_COLUMNS))
    totals = dated_facts.groupBy(*PERIOD_COLUMNS, "song_id").agg(
        F.sum("streams").alias("streams")
    )
    return rank_lazily(
        totals.join(chartable_songs(catalog).select("song_id"), "song_id"),
        PERIOD_COLUMNS,
    )


def period_details(catalog: Catalog) -> DataFrame:
    """Return :func:`song_details` per period and song, so that a period filter is pushed down to limit the songs.

    The final aggregation groups only by period and song, which lets Spark eliminate a left join with unused columns.
    """
    key = [*PERIOD_COLUMNS, "song_id"]
    detail_cols = ["track_name", "record_company_name"]
    period_songs = (
        catalog.weeks_songs.select(*key)
        .distinct()
        .join(join_song_labels(catalog), "song_id")
    )
    credits = skew_join(
        period_songs,
        join_credit_artists(catalog.song_artist, catalog.artists),
        "song_id",
    )
    artist_lists = concat_in_order(
        credits, [*key, *detail_cols], "credit_id", {"artist_name": ", "}
    )
    details = artist_lists.groupBy(*key).agg(
        *(F.max(name) for name in (*detail_cols, "artist_name"))
    )
    return details.toDF(*key, *detail_cols, "artist_names")


def week_entries(catalog: Catalog, start: date, end: date) -> DataFrame:
    """Return one row per fact and song credit in the period, where the song, label and artist all exist."""
    facts = filter_facts_by_period(catalog.weeks_songs, start, end).withColumnRenamed(
        "id", "fact_id"
    )
    # The plain and null-safe joins use separate shuffles, so Spark can split a hot song's skewed partition in both.
    labelled_facts = facts.join(join_song_labels(catalog), "song_id")
    return skew_join(
        labelled_facts,
        join_credit_artists(catalog.song_artist, catalog.artists),
        "song_id",
    ).select(
        "fact_id",
        "credit_id",
        "song_id",
        "track_name",
        "record_company_name",
        "artist_name",
        "streams",
    )


def top_songs_week(catalog: Catalog, start: date, end: date) -> DataFrame:
    """Return the complete chart for a period, ordered by rank. The period need not be a calendar week."""
    totals = _song_totals(filter_facts_by_period(catalog.weeks_songs, start, end))
    entries = totals.join(song_details(catalog, only=totals), "song_id")
    return rank_weeks(entries).select(*CHART_COLUMNS).orderBy("rank")


def top_songs_week_full(
    catalog: Catalog, start: date, end: date, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return a calendar week's chart with movement and peak, ordered by rank. Other periods return no rows."""
    if not is_calendar_period(start, end, first_end):
        catalog = replace(catalog, weeks_songs=catalog.weeks_songs.limit(0))
    song_ids = (
        filter_facts_by_period(catalog.weeks_songs, start, end)
        .select("song_id")
        .distinct()
    )
    ranks, details = run_concurrently(
        song_ids.sparkSession,
        lambda: weekly_ranks(catalog, end, first_end),
        lambda: materialise(song_details(catalog, only=song_ids)),
    )
    # Earlier weeks must be ranked over all their songs before the history is filtered to this week's songs.
    chart = with_movement(ranks.join(details, "song_id", "left_semi")).filter(
        F.col("end_date") == end
    )
    return chart.join(details, "song_id").select(*FULL_CHART_COLUMNS).orderBy("rank")


def top_songs_week_moves(
    catalog: Catalog, start: date, end: date, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return :func:`top_songs_week_full` without the ``peak`` column."""
    return top_songs_week_full(catalog, start, end, first_end).drop("peak")


def top_charts(
    catalog: Catalog, places: int, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return each week's top ``places`` songs with all chart columns. NEW and RE-ENTRY are relative to that cutoff."""
    ranks = materialise(rank_top(chart_entries(catalog, first_end=first_end), places))
    details = song_details(catalog, only=ranks.select("song_id").distinct())
    return (
        with_movement(ranks)
        .join(details, "song_id")
        .select("end_date", *FULL_CHART_COLUMNS)
    )


def ranks_up_to(ranks: DataFrame, end: date, include_week: bool | None) -> DataFrame:
    """Return ``(found_song_id, found_rank)`` for the weeks before ``end``, plus ``end`` itself if ``include_week``."""
    return ranks.filter(F.col("end_date") <= _last_day(end, include_week)).select(
        F.col("song_id").alias("found_song_id"), F.col("rank").alias("found_rank")
    )


def previous_ranks(
    catalog: Catalog,
    end: date,
    include_week: bool | None = False,
    first_end: date = FIRST_WEEK_END,
) -> DataFrame:
    """Return all ranks before ``end``, one row per song and week. ``include_week=None`` is treated as false."""
    return ranks_up_to(
        weekly_ranks(catalog, _last_day(end, include_week), first_end),
        end,
        include_week,
    )


def previous_ranks_inclusive(
    catalog: Catalog, end: date, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return all ranks on or before ``end``."""
    return previous_ranks(catalog, end, True, first_end)


def best_prior_and_peak_rank(
    catalog: Catalog, end: date, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return each charted song's best rank before ``end``, its peak through ``end`` and the week it first peaked."""
    return (
        weekly_ranks(catalog, end, first_end)
        .groupBy("song_id")
        .agg(
            F.min(F.when(F.col("end_date") < end, F.col("rank"))).alias(
                "best_prior_rank"
            ),
            F.min("rank").alias("peak"),
            F.min(F.struct("rank", "end_date"))["end_date"].alias("peak_end_date"),
        )
    )


def best_prior_rank(
    catalog: Catalog, end: date, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return ``(song_id, best_prior_rank)`` for the songs that charted before ``end``."""
    return peak_rank(catalog, _last_day(end, False), first_end).withColumnRenamed(
        "peak", "best_prior_rank"
    )


def peak_rank(
    catalog: Catalog, end: date, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Return ``(song_id, peak)`` for the songs that charted on or before ``end``."""
    return best_prior_and_peak_rank(catalog, end, first_end).select("song_id", "peak")


def _song_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("end_date", "song_id").agg(F.sum("streams").alias("streams"))


def _last_day(end: date, include_week: bool | None) -> date:
    return end if include_week else end - timedelta(days=1)
