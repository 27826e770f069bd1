"""DuckDB reference SQL for the queries that modify the fact table."""

from chartwright.queries.shared_sql import LATEST_UPDATES_CTE

BACKFILLED_FACTS_SQL = """
SELECT id, song_id, end_date - 6 AS start_date, end_date, streams, start_date IS DISTINCT FROM end_date - 6 AS changed
FROM weeks_songs"""

UPSERTED_FACTS_SQL = f"""
WITH {LATEST_UPDATES_CTE},
valid AS (SELECT * FROM latest WHERE song_id IN (SELECT id FROM songs))
SELECT id AS stored_id, song_id, start_date, end_date, streams, 'keep' AS action
FROM weeks_songs ANTI JOIN valid USING (song_id, start_date, end_date)
UNION ALL
SELECT min(id), song_id, start_date, end_date, valid.streams, if(min(id) IS NULL, 'insert', 'update')
FROM valid LEFT JOIN weeks_songs USING (song_id, start_date, end_date)
GROUP BY song_id, start_date, end_date, valid.streams"""

INSERT_OUTCOMES_SQL = """
WITH tried AS (
    SELECT DISTINCT *, CASE WHEN streams NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
                            WHEN song_id IS NOT NULL AND song_id NOT IN (SELECT id FROM songs) THEN 'unknown_song'
                       END AS refusal
    FROM fact_updates
),
judged AS (
    SELECT update_id, received_at, coalesce(refusal, if(
        EXISTS (
            FROM weeks_songs WHERE song_id = this.song_id AND start_date = this.start_date AND end_date = this.end_date
        ) OR EXISTS (
            FROM tried WHERE song_id = this.song_id AND start_date = this.start_date AND end_date = this.end_date
              AND refusal IS NULL AND (received_at, update_id) < (this.received_at, this.update_id)
        ), 'duplicate', 'inserted')) AS outcome
    FROM tried this
)
SELECT update_id, outcome,
       CASE WHEN outcome = 'inserted' THEN (SELECT coalesce(max(id), 0) FROM weeks_songs)
            + row_number() OVER (PARTITION BY outcome ORDER BY received_at, update_id) END AS fact_id
FROM judged"""
