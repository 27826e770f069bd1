"""DuckDB reference SQL for the calendar and chart queries, using their default dates."""

from chartwright.queries.shared_sql import (
    CHARTABLE_SONGS,
    SONG_DETAILS_CTE,
    LATEST_UPDATES_CTE,
    build_moves_cte,
    build_ranks_cte,
)

_MOVES_CTE = f"WITH {build_ranks_cte()}, {build_moves_cte()}"

WEEK_COVERAGE_SQL = """
WITH weeks AS (SELECT DATE '2022-01-06' + days::INTEGER AS last_day FROM range(0, 1000, 7) AS steps(days))
SELECT (last_day - 6)::VARCHAR AS start_date_week, last_day::VARCHAR AS end_date_week,
       (SELECT count(*) FROM weeks_songs WHERE end_date = last_day AND start_date = last_day - 6) AS stored_facts,
       (SELECT count(*) FROM staging WHERE end_date = last_day) AS staged_rows
FROM weeks WHERE last_day <= DATE '2023-07-25'"""

REQUESTED_WEEKS_SQL = """
WITH asked AS (SELECT *, find_date + ((11 - isodow(find_date)) % 7)::INTEGER AS thursday FROM chart_requests),
found AS (
    SELECT *, if(thursday BETWEEN DATE '2022-01-06' AND requested_at::DATE, thursday, NULL) AS last_day FROM asked
)
SELECT request_id, find_date, last_day - 6 AS found_start_date, last_day AS found_end_date FROM found"""

WEEK_ENTRIES_SQL = """
SELECT fact.id AS fact_id, credit.id AS credit_id, song_id, track_name,
       record_companies.name AS record_company_name, artists.name AS artist_name, streams
FROM weeks_songs fact JOIN song_artist credit USING (song_id), artists, songs, record_companies
WHERE artists.id = artist_id AND songs.id = song_id AND record_companies.id = record_company_id
  AND start_date = DATE '2022-06-03' AND end_date = DATE '2022-06-09'"""

SONG_CREDITS_SQL = """
SELECT song_id, string_agg(name, ', ' ORDER BY credit.id) AS artist_names, count(*) AS credit_count
FROM song_artist credit JOIN artists ON artists.id = artist_id WHERE song_id IS NOT NULL GROUP BY song_id"""

PLAIN_CHART_SQL = f"""
WITH {SONG_DETAILS_CTE},
totals AS (
    SELECT song_id, sum(streams)::BIGINT AS streams FROM weeks_songs
    WHERE start_date = DATE '2022-06-03' AND end_date = DATE '2022-06-09' AND song_id IN ({CHARTABLE_SONGS})
    GROUP BY song_id
)
SELECT song_id, row_number() OVER (ORDER BY streams DESC NULLS FIRST, song_id) AS rank,
       track_name, artist_names, record_company_name, streams
FROM totals JOIN details USING (song_id)"""

ALL_CHARTS_SQL = f"""
{_MOVES_CTE}, {SONG_DETAILS_CTE}
SELECT end_date, song_id, rank, track_name, artist_names, record_company_name, streams, previous, move, type_move, peak
FROM moves JOIN details USING (song_id)"""

FULL_CHART_SQL = f"SELECT * EXCLUDE (end_date) FROM ({ALL_CHARTS_SQL}) WHERE end_date = DATE '2022-06-09'"

CHART_WITH_MOVES_SQL = f"SELECT * EXCLUDE (end_date, peak) FROM ({ALL_CHARTS_SQL}) WHERE end_date = DATE '2022-01-13'"

TOP_200_CHARTS_SQL = f"""
WITH {build_ranks_cte()}, listed AS (SELECT * FROM ranks WHERE rank <= 200), {build_moves_cte(ranked="listed")}, {SONG_DETAILS_CTE}
SELECT end_date, song_id, rank, track_name, artist_names, record_company_name, streams, previous, move, type_move, peak
FROM moves JOIN details USING (song_id)"""

CHART_FOR_DATE_SQL = f"""
{_MOVES_CTE}
SELECT end_date - 6 AS found_start_date, end_date AS found_end_date,
       song_id, rank, streams, previous, move, type_move, peak
FROM moves WHERE DATE '2022-06-07' BETWEEN end_date - 6 AND end_date"""

RANK_HISTORY_SQL = f"""
WITH {build_ranks_cte()}
SELECT false AS include_week, song_id AS found_song_id, rank AS found_rank FROM ranks WHERE end_date < DATE '2022-06-09'
UNION ALL
SELECT true, song_id, rank FROM ranks WHERE end_date <= DATE '2022-06-09'"""

INCLUSIVE_RANK_HISTORY_SQL = (
    f"SELECT found_song_id, found_rank FROM ({RANK_HISTORY_SQL}) WHERE include_week"
)

BEST_RANKS_SQL = f"""
WITH {build_ranks_cte()}
SELECT song_id, min(rank) FILTER (end_date < DATE '2022-06-09') AS best_prior_rank, min(rank) AS peak,
       first(end_date ORDER BY rank, end_date) AS peak_end_date
FROM ranks WHERE end_date <= DATE '2022-06-09' GROUP BY song_id"""

BEST_PRIOR_RANKS_SQL = f"SELECT song_id, best_prior_rank FROM ({BEST_RANKS_SQL}) WHERE best_prior_rank IS NOT NULL"

PEAK_RANKS_SQL = f"SELECT song_id, peak FROM ({BEST_RANKS_SQL})"

PREVIOUS_WEEK_RANKS_SQL = (
    f"{_MOVES_CTE} SELECT end_date, song_id, rank, previous FROM moves"
)

RANK_MOVES_SQL = (
    f"{_MOVES_CTE} SELECT end_date, song_id, rank, previous, move FROM moves"
)

MOVE_CLASSES_SQL = f"{_MOVES_CTE} SELECT end_date, song_id, rank, previous, best_prior_rank, type_move FROM moves"

RESTATED_ENTRIES_SQL = f"""
WITH {LATEST_UPDATES_CTE},
restated AS (
    SELECT song_id, start_date, end_date, streams
    FROM weeks_songs ANTI JOIN latest USING (song_id, start_date, end_date)
    UNION ALL
    SELECT song_id, start_date, end_date, streams FROM latest
),
{build_ranks_cte()}, {build_moves_cte(name="was")}, {build_ranks_cte("restated", "new_ranks")}, {build_moves_cte(ranked="new_ranks", name="now")}
SELECT end_date, song_id, was.rank AS old_rank, now.rank AS new_rank, was.peak AS old_peak, now.peak AS new_peak
FROM now LEFT JOIN was USING (end_date, song_id)
WHERE old_rank IS DISTINCT FROM new_rank OR old_peak IS DISTINCT FROM new_peak"""

LIVE_CHARTS_SQL = f"""
WITH {LATEST_UPDATES_CTE},
updated_facts AS (
    SELECT song_id, start_date, end_date, streams
    FROM weeks_songs ANTI JOIN latest USING (song_id, start_date, end_date)
    UNION ALL
    SELECT song_id, start_date, end_date, streams FROM latest
),
remaining_facts AS (
    SELECT * FROM updated_facts ANTI JOIN delete_requests USING (song_id)
    WHERE song_id IN (SELECT id FROM songs ANTI JOIN delete_requests USING (record_company_id))
      AND song_id IN (
          SELECT song_id FROM song_artist ANTI JOIN delete_requests USING (artist_id)
          WHERE artist_id IN (SELECT id FROM artists)
      )
),
{build_ranks_cte()}, {build_moves_cte(name="at_first")},
{build_ranks_cte("updated_facts", "updated_ranks")}, {build_moves_cte(ranked="updated_ranks", name="updated")},
{build_ranks_cte("remaining_facts", "remaining_ranks")}, {build_moves_cte(ranked="remaining_ranks", name="remaining")},
charts AS (
    SELECT 'stored' AS stage, * FROM at_first
    UNION ALL SELECT 'updated', * FROM updated
    UNION ALL SELECT 'deleted', * FROM remaining
),
asked AS (
    SELECT stage, find_date, find_date + ((11 - isodow(find_date)) % 7)::INTEGER AS thursday,
           if(thursday <= current_date, thursday, NULL) AS end_date
    FROM unnest(['stored', 'updated', 'deleted']) stages(stage),
         unnest(['2023-01-03', '2023-01-10', '2024-02-27', '2999-01-01']::DATE[]) days(find_date)
)
SELECT stage, find_date, end_date AS found_end_date, song_id, rank, streams, previous, move, type_move, peak
FROM asked LEFT JOIN charts USING (stage, end_date)"""
