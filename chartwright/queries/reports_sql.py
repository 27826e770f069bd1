"""DuckDB reference SQL for the chart history reports."""

from chartwright.queries.shared_sql import (
    SONG_ARTISTS_CTE,
    build_moves_cte,
    build_ranks_cte,
)

_MOVES_CTE = f"WITH {build_ranks_cte()}, {build_moves_cte()}"
_TOTAL_STREAMS_EXPR = "coalesce(sum(streams), 0)::BIGINT"

SONG_CAREERS_SQL = f"""
{_MOVES_CTE}
SELECT song_id, min(end_date) AS debut_end_date, max(end_date) AS last_end_date,
       min(rank) FILTER (type_move = 'NEW') AS debut_rank, count(*) AS weeks_charted, min(rank) AS peak,
       count(*) FILTER (rank = (SELECT min(rank) FROM ranks WHERE song_id = moves.song_id)) AS weeks_at_peak,
       count(*) FILTER (type_move = 'RE-ENTRY') AS re_entries, {_TOTAL_STREAMS_EXPR} AS total_streams
FROM moves GROUP BY song_id"""

CHART_RUNS_SQL = f"""
WITH {build_ranks_cte()},
islands AS (
    SELECT *, end_date - 7 * row_number() OVER (PARTITION BY song_id ORDER BY end_date)::INTEGER AS run FROM ranks
)
SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY run) AS run_no, min(end_date) AS first_end_date,
       max(end_date) AS last_end_date, count(*) AS weeks, min(rank) AS best_rank, {_TOTAL_STREAMS_EXPR} AS streams,
       string_agg(rank::VARCHAR, '-' ORDER BY end_date) AS rank_path
FROM islands GROUP BY song_id, run"""

NUMBER_ONE_REIGNS_SQL = f"""
{_MOVES_CTE},
leaders AS (
    SELECT *, count(*) FILTER (previous IS DISTINCT FROM 1) OVER (PARTITION BY song_id ORDER BY end_date) AS run_no
    FROM moves WHERE rank = 1
)
SELECT song_id, run_no, min(end_date) AS first_end_date, max(end_date) AS last_end_date, count(*) AS weeks,
       {_TOTAL_STREAMS_EXPR} AS streams
FROM leaders GROUP BY song_id, run_no"""

DROPOUTS_SQL = f"""
{_MOVES_CTE}
SELECT * FROM (
    SELECT end_date + 7 AS end_date, song_id, rank AS previous, peak,
           (SELECT count(*) FROM ranks WHERE song_id = moves.song_id AND end_date <= moves.end_date) AS weeks_charted,
           (SELECT min(end_date) FROM ranks WHERE song_id = moves.song_id AND end_date > moves.end_date)
           AS return_end_date
    FROM moves
) ANTI JOIN ranks USING (end_date, song_id)
WHERE end_date IN (SELECT end_date FROM ranks)"""

BIGGEST_MOVERS_SQL = f"""
{_MOVES_CTE}
SELECT end_date, type_move,
       row_number() OVER (PARTITION BY end_date, type_move ORDER BY move DESC, rank)::INTEGER AS place,
       song_id, rank, previous, move
FROM moves WHERE type_move <> 'STOP' QUALIFY place <= 10"""

TURNOVER_SQL = f"""
{_MOVES_CTE}
SELECT end_date, count(*) AS entries, count(*) FILTER (type_move = 'UP') AS up_count,
       count(*) FILTER (type_move = 'DOWN') AS down_count, count(*) FILTER (type_move = 'STOP') AS stop_count,
       count(*) FILTER (type_move = 'RE-ENTRY') AS re_entry_count, count(*) FILTER (type_move = 'NEW') AS new_count,
       avg(move) AS mean_move
FROM moves GROUP BY end_date"""

YEAR_END_CHART_SQL = f"""
WITH {build_ranks_cte()}
SELECT year(end_date)::INTEGER AS chart_year, song_id,
       row_number() OVER (PARTITION BY chart_year ORDER BY {_TOTAL_STREAMS_EXPR} DESC, song_id) AS rank,
       {_TOTAL_STREAMS_EXPR} AS streams, count(*) AS weeks_charted, min(ranks.rank) AS peak
FROM ranks GROUP BY chart_year, song_id"""

COHORT_SURVIVAL_SQL = f"""
WITH {build_ranks_cte()},
debuts AS (SELECT song_id, min(end_date) AS debut_end_date FROM ranks GROUP BY song_id)
SELECT debut_end_date, ((end_date - debut_end_date) // 7)::INTEGER AS weeks_after, count(*) AS cohort_songs,
       count(rank) AS charted_songs, count(rank) / count(*) AS share
FROM debuts JOIN (SELECT DISTINCT end_date FROM ranks) ON end_date >= debut_end_date
LEFT JOIN ranks USING (song_id, end_date)
GROUP BY debut_end_date, end_date"""

RANKS_AS_OF_SQL = f"""
WITH {build_ranks_cte()}
SELECT request_id, request.song_id, end_date, rank, streams, coalesce(find_date <= end_date, false) AS on_chart
FROM chart_requests request LEFT JOIN ranks ON ranks.song_id = request.song_id AND end_date - 6 <= find_date
WHERE request.song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_date DESC) = 1"""

ARTIST_CHARTS_SQL = f"""
WITH {build_ranks_cte()}, {SONG_ARTISTS_CTE},
artist_ranks AS (
    SELECT end_date, artist_id, count(*) AS song_count, min(ranks.rank) AS best_song_rank,
           sum(streams)::BIGINT AS streams,
           row_number() OVER (PARTITION BY end_date ORDER BY sum(streams) DESC NULLS FIRST, artist_id) AS rank
    FROM ranks JOIN casts USING (song_id) GROUP BY end_date, artist_id
), {build_moves_cte("artist_id", "artist_ranks")}
SELECT * EXCLUDE (best_prior_rank, move) FROM moves"""

ARTIST_CAREERS_SQL = f"""
WITH {build_ranks_cte()}, {SONG_ARTISTS_CTE},
leads AS (
    SELECT song_id, first(artist_id ORDER BY id) AS lead_id
    FROM song_artist WHERE artist_id IN (SELECT id FROM artists) GROUP BY song_id
)
SELECT id AS artist_id, name AS artist_name, count(DISTINCT song_id) AS song_count,
       count(DISTINCT song_id) FILTER (lead_id = id) AS lead_songs,
       count(DISTINCT song_id) FILTER (rank <= 10) AS top_10_songs,
       count(DISTINCT end_date) AS weeks_charted, {_TOTAL_STREAMS_EXPR} AS streams, min(rank) AS peak
FROM artists LEFT JOIN (FROM casts JOIN ranks USING (song_id) JOIN leads USING (song_id)) ON artist_id = id
GROUP BY id, name"""

LABEL_SHARES_SQL = f"""
WITH {build_ranks_cte()}
SELECT end_date, record_company_id, count(*) AS song_count, count(*) FILTER (rank <= 10) AS top_10_songs,
       min(rank) AS best_rank, {_TOTAL_STREAMS_EXPR} AS streams,
       {_TOTAL_STREAMS_EXPR} / nullif(sum({_TOTAL_STREAMS_EXPR}) OVER (PARTITION BY end_date), 0) AS share
FROM ranks JOIN songs ON id = song_id GROUP BY end_date, record_company_id"""

SHIPMENT_CHARTS_SQL = f"""
WITH shipped AS (
    SELECT l_shipdate::DATE + ((11 - isodow(l_shipdate)) % 7)::INTEGER AS end_date, p_name AS track_name,
           p_brand AS source, sum(floor(l_quantity)::BIGINT)::BIGINT AS streams
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_name IS NOT NULL AND p_brand IS NOT NULL AND l_quantity BETWEEN -1e9 AND 1e9
    GROUP BY ALL
),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY end_date ORDER BY streams DESC, track_name, source) AS rank
    FROM shipped WHERE end_date >= DATE '1995-01-05'
), {build_moves_cte("track_name, source")}
SELECT * EXCLUDE (best_prior_rank) FROM moves"""
