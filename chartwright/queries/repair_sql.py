"""DuckDB reference SQL for the queries that deduplicate and delete songs."""

from chartwright.queries.quality_sql import NAME_VARIANTS_SQL
from chartwright.queries.shared_sql import (
    REMAPPED_FACTS_CTE,
    SURVIVORS_CTE,
    build_moves_cte,
    build_ranks_cte,
)

_MERGED_FACTS_CTE = f"""{REMAPPED_FACTS_CTE},
merged AS (
    SELECT min(id) AS id, song_id, start_date, end_date, sum(streams)::BIGINT AS streams, count(*) AS merged_facts
    FROM repointed WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    GROUP BY song_id, start_date, end_date
    UNION ALL
    SELECT id, song_id, start_date, end_date, streams, 1
    FROM repointed WHERE song_id IS NULL OR start_date IS NULL OR end_date IS NULL
)"""

DUPLICATE_SONGS_SQL = (
    f"WITH {SURVIVORS_CTE} SELECT * FROM survivors WHERE id <> first_id"
)

AUDIT_COUNTS_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT (SELECT count(*) FROM songs) AS song_count,
       (SELECT count(*) FROM survivors WHERE id <> first_id) AS duplicate_songs,
       count(*) FILTER (first_id IS DISTINCT FROM song_id) AS stale_facts,
       count(*) FILTER (first_id IS NULL) AS orphan_facts
FROM weeks_songs LEFT JOIN survivors ON survivors.id = song_id
WHERE song_id IS NOT NULL"""

DUPLICATE_COUNT_SQL = f"SELECT duplicate_songs AS n FROM ({AUDIT_COUNTS_SQL})"

STALE_FACT_COUNT_SQL = f"SELECT stale_facts AS n FROM ({AUDIT_COUNTS_SQL})"

MERGE_GROUPS_SQL = """
SELECT min(song_id) AS first_id, track_name, record_company_id,
       string_agg(song_id::VARCHAR, ',' ORDER BY song_id) AS ids, count(*) AS fact_count
FROM weeks_songs JOIN songs ON songs.id = song_id
GROUP BY ALL"""

REMAP_CONFLICTS_SQL = f"""
WITH {REMAPPED_FACTS_CTE}
SELECT song_id, start_date, end_date, count(*) AS fact_count, count(DISTINCT original_id) AS song_count,
       min(id) AS first_fact_id, sum(streams)::BIGINT AS total_streams, count(DISTINCT [streams]) = 1 AS same_streams
FROM repointed WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY song_id, start_date, end_date HAVING count(*) > 1"""

REMAPPED_FACTS_SQL = (
    f"WITH {_MERGED_FACTS_CTE} SELECT * EXCLUDE (merged_facts) FROM merged"
)

REPAIRED_FACTS_SQL = f"""
WITH {_MERGED_FACTS_CTE}
SELECT *, (SELECT count(*) FROM song_artist WHERE song_id = merged.song_id) AS credit_count FROM merged"""

ROWS_WITHOUT_DUPLICATES_SQL = f"""
WITH {SURVIVORS_CTE},
gone AS (SELECT id AS song_id FROM survivors WHERE id <> first_id)
SELECT 'songs' AS table_name, id FROM survivors WHERE id = first_id
UNION ALL SELECT 'song_artist', id FROM song_artist ANTI JOIN gone USING (song_id)
UNION ALL SELECT 'weeks_songs', id FROM weeks_songs ANTI JOIN gone USING (song_id)"""

LOST_CREDITS_SQL = f"""
WITH {SURVIVORS_CTE},
credits AS (
    SELECT song_id, first_id, artist_id, name
    FROM song_artist JOIN survivors ON survivors.id = song_id JOIN artists ON artists.id = artist_id
),
kept AS (SELECT first_id, artist_id FROM credits WHERE song_id = first_id)
SELECT first_id AS song_id, artist_id, name AS artist_name, count(*) AS lost_credits,
       artist_id NOT IN (SELECT artist_id FROM kept) AS left_uncredited
FROM credits ANTI JOIN kept USING (first_id, artist_id)
GROUP BY first_id, artist_id, name"""

CHART_IMPACT_SQL = f"""
WITH {REMAPPED_FACTS_CTE}, {build_ranks_cte()}, {build_moves_cte(name="stored")},
{build_ranks_cte("repointed", "merged_ranks")}, {build_moves_cte(ranked="merged_ranks", name="merged")}
SELECT end_date, count(stored.rank) AS entries_before, count(merged.rank) AS entries_after,
       count(*) FILTER (stored.type_move = 'NEW') AS new_before,
       count(*) FILTER (merged.type_move = 'NEW') AS new_after,
       count(*) FILTER (stored.rank <> merged.rank) AS rank_changes
FROM stored FULL JOIN merged USING (end_date, song_id)
GROUP BY end_date"""

MERGED_NAMES_SQL = f"""
WITH uses AS (
    SELECT 'artists' AS table_name, artist_id AS id FROM song_artist
    UNION ALL SELECT 'record_companies', record_company_id FROM songs
)
SELECT table_name, id, name, first_id, count(uses.id) AS moved_rows
FROM ({NAME_VARIANTS_SQL}) LEFT JOIN uses USING (table_name, id) WHERE id <> first_id GROUP BY ALL"""

DELETION_OUTCOMES_SQL = """
WITH gone_labels AS (SELECT id FROM record_companies WHERE id IN (SELECT record_company_id FROM delete_requests)),
gone_artists AS (SELECT id FROM artists WHERE id IN (SELECT artist_id FROM delete_requests)),
song_outcomes AS (
    SELECT id, CASE WHEN id IN (SELECT song_id FROM delete_requests) THEN 'requested'
                    WHEN record_company_id IN (FROM gone_labels) THEN 'cascaded' ELSE 'kept' END AS outcome
    FROM songs
),
gone_songs AS (SELECT id FROM song_outcomes WHERE outcome <> 'kept')
SELECT 'songs' AS table_name, id, outcome FROM song_outcomes
UNION ALL SELECT 'artists', id, if(id IN (FROM gone_artists), 'requested', 'kept') FROM artists
UNION ALL SELECT 'record_companies', id, if(id IN (FROM gone_labels), 'requested', 'kept') FROM record_companies
UNION ALL SELECT 'weeks_songs', id, if(song_id IN (FROM gone_songs), 'cascaded', 'kept') FROM weeks_songs
UNION ALL
SELECT 'song_artist', id, if(song_id IN (FROM gone_songs) OR artist_id IN (FROM gone_artists), 'cascaded', 'kept')
FROM song_artist"""

RESTORED_ROWS_SQL = """
WITH sound_songs AS (
    SELECT id FROM songs WHERE record_company_id IS NULL OR record_company_id IN (SELECT id FROM record_companies)
),
final AS (
    SELECT 'artists' AS table_name, id, if(name IS NULL, id, min(id) OVER (PARTITION BY name)) AS final_id,
           NULL::BIGINT AS streams
    FROM artists
    UNION ALL
    SELECT 'record_companies', id, if(name IS NULL, id, min(id) OVER (PARTITION BY name)), NULL FROM record_companies
    UNION ALL
    SELECT 'songs', id, if(id IN (FROM sound_songs), id, NULL), NULL FROM songs
    UNION ALL
    SELECT 'song_artist', id, if((song_id IS NULL OR song_id IN (FROM sound_songs))
                                 AND (artist_id IS NULL OR artist_id IN (SELECT id FROM artists)), id, NULL), NULL
    FROM song_artist
    UNION ALL
    SELECT 'weeks_songs', id, if(song_id IS NULL OR song_id IN (FROM sound_songs), min(id) OVER same_key, NULL),
           (sum(streams) OVER same_key)::BIGINT
    FROM weeks_songs
    WINDOW same_key AS (
        PARTITION BY song_id, start_date, end_date, if(song_id IS NULL OR start_date IS NULL OR end_date IS NULL, id, 0)
    )
)
SELECT table_name, id, CASE WHEN final_id IS NULL THEN 'quarantined' WHEN final_id = id THEN 'kept' ELSE 'merged' END
       AS outcome, final_id, if(final_id = id, streams, NULL) AS streams
FROM final"""
