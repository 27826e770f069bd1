"""Normalise staged rows into artists, labels, songs, credits and facts. All string comparisons are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.functions.text import split_on_commas
from chartwright.functions.weeks import week_start
from chartwright.operators.numbering import assign_ids, next_id
from chartwright.operators.relational import skew_join, anti_join_aggregated
from chartwright.schemas import STAGED_SONG_KEY, Catalog

TRACK_WEEK_KEY = ("uri", *STAGED_SONG_KEY, "end_date")


def split_artist_names(staging: DataFrame) -> DataFrame:
    """Explode comma-separated artists into ``(id, pos, raw_name, name)``. ``name`` is trimmed of spaces only."""
    tokens = staging.select(
        "id", F.posexplode(split_on_commas("artist_names")).alias("index", "raw_name")
    )
    return tokens.select(
        "id",
        (F.col("index") + 1).alias("pos"),
        "raw_name",
        F.trim("raw_name").alias("name"),
    )


def new_artists(
    staging: DataFrame, stored: DataFrame | None = None, start: int | None = None
) -> DataFrame:
    """Return ``(id, name)`` for new artists, numbered in first-seen order from ``start`` or after the stored ids."""
    # Pack (id, pos) into one number so that min() uses hash aggregation; a struct would sort every token.
    sort_key = F.col("id").cast("decimal(19, 0)") * 2**31 + F.col("pos")
    return _extract_new_names(
        split_artist_names(staging).select("name", sort_key.alias("seen")),
        stored,
        start,
    )


def new_record_companies(
    staging: DataFrame, stored: DataFrame | None = None, start: int | None = None
) -> DataFrame:
    """Return new labels, numbered as in :func:`new_artists`. Names are the untrimmed, non-null ``source`` values."""
    occurrences = (
        staging.filter(F.col("source").isNotNull())
        .select("source", "id")
        .toDF("name", "seen")
    )
    return _extract_new_names(occurrences, stored, start)


def extract_artists(staging: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the artist table with new staged names appended. Stored rows are unchanged."""
    new_rows = new_artists(staging, stored)
    return new_rows if stored is None else stored.unionByName(new_rows)


def extract_record_companies(
    staging: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the label table with new staged sources appended. Stored rows are unchanged."""
    new_rows = new_record_companies(staging, stored)
    return new_rows if stored is None else stored.unionByName(new_rows)


def with_label_id(df: DataFrame, record_companies: DataFrame) -> DataFrame:
    """Add the ``record_company_id`` of each row's ``source``, null if no label has that name."""
    return skew_join(
        df,
        _ids_by_name(record_companies).toDF("source", "record_company_id"),
        "source",
        "left",
    )


def extract_songs(staging: DataFrame, record_companies: DataFrame) -> DataFrame:
    """Return one song per staged row, reusing the row's id."""
    return with_label_id(staging, record_companies).select(
        "id", "track_name", "record_company_id"
    )


def link_song_artists(
    staging: DataFrame, artists: DataFrame, start: int = 1
) -> DataFrame:
    """Return one credit per artist token, with ids in credit order. Unmatched names get a null ``artist_id``."""
    tokens = skew_join(
        split_artist_names(staging),
        _ids_by_name(artists).toDF("name", "artist_id"),
        "name",
        "left",
    )
    credits = tokens.select(F.col("id").alias("song_id"), "pos", "artist_id")
    return assign_ids(credits, ["song_id", "pos"], start).drop("pos")


def load_weekly_facts(staging: DataFrame) -> DataFrame:
    """Return one fact per staged row, referencing that row's song, with a null ``start_date`` to backfill later."""
    null_start_date = F.lit(None).cast("date").alias("start_date")
    return staging.select(
        "id", F.col("id").alias("song_id"), null_start_date, "end_date", "streams"
    )


def backfill_start_date(facts: DataFrame) -> DataFrame:
    """Set ``start_date`` to six days before ``end_date`` on every row, overwriting any existing value."""
    return facts.withColumn("start_date", week_start("end_date"))


def normalise(staging: DataFrame) -> Catalog:
    """Build a new catalog with one song and one fact per staged row, without deduplicating."""
    return _build_catalog(staging, staging, load_weekly_facts(staging))


def normalise_merged(
    staging: DataFrame, songs: DataFrame, listings: DataFrame | None = None
) -> Catalog:
    """Build a new deduplicated catalog. ``songs`` is the result of :func:`deduplicate_staged_songs` on ``staging``.

    Its charts match those of :func:`normalise` followed by a repair, with reloaded rows counted once. It avoids
    creating per-row songs and credits, most of which the repair would delete. Artists and labels are extracted
    from ``listings``, the result of :func:`deduplicate_listings` on ``staging``, if provided.
    """
    song_ids = songs.select(*STAGED_SONG_KEY, F.col("id").alias("song_id"))
    facts = skew_join(
        song_week_totals(latest_track_weeks(staging)),
        song_ids,
        STAGED_SONG_KEY,
        nulls_match=True,
    )
    name_source = staging if listings is None else listings
    return _build_catalog(
        name_source,
        songs,
        facts.select("id", "song_id", "start_date", "end_date", "streams"),
    )


def deduplicate_listings(staging: DataFrame) -> DataFrame:
    """Deduplicate by title, source and artist list, keeping the minimum ``id``.

    The same listing repeats week after week. The result can replace ``staging`` wherever only first occurrences
    matter, such as when extracting new names or in :func:`deduplicate_staged_songs`.
    """
    return staging.groupBy(*STAGED_SONG_KEY, "artist_names").agg(
        F.min("id").alias("id")
    )


def deduplicate_staged_songs(staging: DataFrame) -> DataFrame:
    """Deduplicate by title and source, keeping the first row's ``id`` and ``artist_names`` (the song's credits)."""
    return staging.groupBy(*STAGED_SONG_KEY).agg(
        F.min("id").alias("id"), F.min_by("artist_names", "id").alias("artist_names")
    )


def latest_track_weeks(staging: DataFrame) -> DataFrame:
    """Return the latest ``id`` and ``streams`` per uri, song and week, so a reload supersedes earlier rows."""
    return staging.groupBy(*TRACK_WEEK_KEY).agg(
        F.max("id").alias("id"), F.max_by("streams", "id").alias("streams")
    )


def song_week_totals(track_weeks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`latest_track_weeks` across uris to one row per song and week."""
    return backfill_start_date(
        track_weeks.groupBy(*STAGED_SONG_KEY, "end_date").agg(
            F.min("id").alias("id"),
            F.count("*").alias("uri_count"),
            F.sum("streams").alias("streams"),
        )
    )


def _build_catalog(
    staging: DataFrame, song_rows: DataFrame, facts: DataFrame
) -> Catalog:
    artists, labels = run_concurrently(
        staging.sparkSession,
        lambda: extract_artists(staging),
        lambda: extract_record_companies(staging),
    )
    return Catalog(
        artists=artists,
        record_companies=labels,
        songs=extract_songs(song_rows, labels),
        song_artist=link_song_artists(song_rows, artists),
        weeks_songs=backfill_start_date(facts),
    )


def _extract_new_names(
    occurrences: DataFrame, stored: DataFrame | None, start: int | None
) -> DataFrame:
    names = occurrences.groupBy("name").agg(F.min("seen").alias("seen"))
    if stored is not None:
        names = anti_join_aggregated(names, stored, ["name"])
    if start is None:
        start = 1 if stored is None else next_id(stored.select("id"))
    return assign_ids(names, ["seen"], start).select("id", "name")


def _ids_by_name(names: DataFrame) -> DataFrame:
    """Return a ``(name, id)`` lookup table. Duplicate names resolve to their minimum id."""
    return names.groupBy("name").agg(F.min("id").alias("id"))
