"""DuckDB SQL for the expected results of the streaming jobs once all input has been processed."""

from chartwright.queries.files_sql import PARSED_LINES_CTE
from chartwright.queries.shared_sql import (
    LATEST_UPDATES_CTE,
    SONG_WEEKS_CTE,
    build_moves_cte,
    build_ranks_cte,
    tokens,
)

VALIDATED_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, true AS accepted, * EXCLUDE (line_id, file_name, line_no, reason) FROM parsed WHERE reason IS NULL
UNION ALL BY NAME
SELECT line_id, false AS accepted FROM parsed WHERE reason IS NOT NULL"""

# IDs are omitted because they depend on the batch in which a name first arrives.
UNKNOWN_NAMES_SQL = f"""
WITH {tokens()}
SELECT 'artists' AS table_name, name FROM tokens ANTI JOIN artists USING (name)
UNION
SELECT 'record_companies', source FROM staging ANTI JOIN record_companies ON name = source WHERE source IS NOT NULL"""

SONG_WEEK_TOTALS_SQL = f"WITH {SONG_WEEKS_CTE} SELECT * FROM song_weeks"

LABEL_WEEK_TOTALS_SQL = """
SELECT source, end_date, count(*) AS row_count, coalesce(sum(streams), 0)::BIGINT AS streams,
       count(*) FILTER (loaded_at::DATE > end_date + 7) AS late_rows,
       coalesce(sum(streams) FILTER (loaded_at::DATE > end_date + 7), 0)::BIGINT AS late_streams
FROM staging WHERE end_date IS NOT NULL GROUP BY source, end_date"""

TRACK_STREAKS_SQL = """
WITH weeks AS (
    SELECT DISTINCT uri, end_date, end_date - 7 * dense_rank() OVER (PARTITION BY uri ORDER BY end_date)::INTEGER AS run
    FROM staging WHERE uri IS NOT NULL AND isodow(end_date) = 4 AND end_date >= DATE '2022-01-06'
),
runs AS (SELECT uri, count(*) AS length, max(end_date) AS last_day FROM weeks GROUP BY uri, run)
SELECT uri, sum(length)::BIGINT AS weeks_charted, count(*) AS run_count, max(length) AS longest_run,
       arg_max(length, last_day) AS latest_run, max(last_day) AS last_end_date
FROM runs GROUP BY uri"""

LATEST_FACTS_SQL = f"""
WITH {LATEST_UPDATES_CTE}
SELECT song_id, start_date, end_date, latest.update_id, latest.streams,
       count(DISTINCT fact_updates.update_id) AS versions
FROM latest JOIN fact_updates USING (song_id, start_date, end_date) GROUP BY ALL"""

ALL_MOVES_SQL = f"""
WITH {build_ranks_cte()}, {build_moves_cte()}
SELECT end_date, song_id, rank, streams, previous, move, type_move, peak FROM moves"""

EVENT_CHARTS_SQL = f"""
WITH counts AS (
    SELECT ts::DATE + ((11 - isodow(ts)) % 7)::INTEGER AS end_date, user_id, count(*) AS event_count
    FROM (SELECT DISTINCT event_id, ts, user_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
    GROUP BY ALL
),
ranks AS (SELECT *, row_number() OVER (PARTITION BY end_date ORDER BY event_count DESC, user_id) AS rank FROM counts),
{build_moves_cte("user_id")}
SELECT end_date, user_id, event_count, rank, previous FROM moves"""
