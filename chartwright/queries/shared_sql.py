"""Common table expressions (CTEs) shared by the DuckDB queries."""


def tokens(source_table: str = "staging") -> str:
    """Build the ``tokens`` CTE: one row per source row and artist token, with ``pos``, ``raw_name`` and ``name``."""
    return f"""
tokens AS (
    SELECT *, trim(raw_name, ' ') AS name
    FROM (
        SELECT *, unnest(string_split(artist_names, ',')) AS raw_name,
               generate_subscripts(string_split(artist_names, ','), 1)::INTEGER AS pos
        FROM {source_table} WHERE artist_names <> ''
    )
)"""


def build_ranks_cte(fact_table: str = "weeks_songs", name: str = "ranks") -> str:
    """Build a CTE with the ``end_date``, ``song_id``, ``streams`` and ``rank`` of each calendar week's chart."""
    return f"""
{name} AS (
    SELECT end_date, song_id, sum(streams)::BIGINT AS streams,
           row_number() OVER (PARTITION BY end_date ORDER BY sum(streams) DESC NULLS FIRST, song_id) AS rank
    FROM {fact_table}
    WHERE {IS_CALENDAR_WEEK} AND song_id IN ({CHARTABLE_SONGS})
    GROUP BY end_date, song_id
)"""


def build_moves_cte(
    join_key: str = "song_id", ranked: str = "ranks", name: str = "moves"
) -> str:
    """Build a self-join CTE that adds ``previous``, ``best_prior_rank``, ``move``, ``type_move`` and ``peak``."""
    return f"""
{name} AS (
    SELECT *, abs(previous - rank) AS move,
           CASE WHEN best_prior_rank IS NULL THEN 'NEW' WHEN previous IS NULL THEN 'RE-ENTRY'
                WHEN rank < previous THEN 'UP' WHEN rank > previous THEN 'DOWN' ELSE 'STOP' END AS type_move,
           least(rank, best_prior_rank) AS peak
    FROM (
        SELECT this.*, min(past.rank) FILTER (past.end_date = this.end_date - 7) AS previous,
               min(past.rank) FILTER (past.end_date < this.end_date) AS best_prior_rank
        FROM {ranked} this JOIN {ranked} past USING ({join_key})
        GROUP BY ALL
    )
)"""


IS_CALENDAR_WEEK = "(isodow(end_date) = 4 AND end_date >= DATE '2022-01-06' AND start_date = end_date - 6)"

CHARTABLE_SONGS = """
    SELECT id FROM songs
    WHERE record_company_id IN (SELECT id FROM record_companies)
      AND id IN (SELECT song_id FROM song_artist WHERE artist_id IN (SELECT id FROM artists))"""

SONG_DETAILS_CTE = """
details AS (
    SELECT id AS song_id, track_name,
           (SELECT string_agg(name, ', ' ORDER BY credit.id)
            FROM song_artist credit JOIN artists ON artists.id = artist_id WHERE song_id = songs.id) AS artist_names,
           (SELECT name FROM record_companies WHERE id = record_company_id) AS record_company_name
    FROM songs
)"""

SURVIVORS_CTE = """
survivors AS (SELECT *, min(id) OVER (PARTITION BY track_name, record_company_id) AS first_id FROM songs)"""

REMAPPED_FACTS_CTE = f"""{SURVIVORS_CTE},
repointed AS (
    SELECT fact.id, coalesce(first_id, song_id) AS song_id, song_id AS original_id, start_date, end_date, streams
    FROM weeks_songs fact LEFT JOIN survivors ON survivors.id = song_id
)"""

SONG_ARTISTS_CTE = """
casts AS (
    SELECT DISTINCT song_id, artist_id FROM song_artist
    WHERE song_id IN (SELECT id FROM songs) AND artist_id IN (SELECT id FROM artists)
)"""

LATEST_UPDATES_CTE = """
latest AS (
    SELECT * FROM fact_updates
    WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id, start_date, end_date ORDER BY received_at DESC, update_id DESC) = 1
)"""

SONG_WEEKS_CTE = """
song_weeks AS (
    SELECT track_name, source, end_date, end_date - 6 AS start_date,
           count(*) AS uri_count, sum(streams)::BIGINT AS streams
    FROM staging
    WHERE end_date IS NOT NULL AND id IN (SELECT max(id) FROM staging GROUP BY uri, track_name, source, end_date)
    GROUP BY track_name, source, end_date
)"""
