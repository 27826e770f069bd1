"""DuckDB reference SQL for the file validation and loading queries."""

from chartwright.queries.shared_sql import build_moves_cte

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_FEED_COLUMNS_SQL = "rank, uri, artist_names, track_name, source, peak_rank, previous_rank, weeks_on_chart, streams, end_date"

PARSED_LINES_CTE = f"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
    ) AS f
    FROM chart_lines WHERE line_no <> 1
),
parsed AS (
    SELECT line_id, file_name, line_no,
           TRY_CAST(f[1] AS INTEGER) AS rank, f[2] AS uri, f[3] AS artist_names, f[4] AS track_name, f[5] AS source,
           TRY_CAST(f[6] AS INTEGER) AS peak_rank, TRY_CAST(f[7] AS INTEGER) AS previous_rank,
           TRY_CAST(f[8] AS INTEGER) AS weeks_on_chart, TRY_CAST(f[9] AS BIGINT) AS streams,
           TRY_CAST(f[10] AS DATE) AS end_date,
           CASE WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
                WHEN len(f) <> 10 THEN 'field_count'
                WHEN list_count([rank, peak_rank, previous_rank, weeks_on_chart, streams])
                     < list_count(f[1:1] || f[6:9])
                  OR len(list_filter(f[1:1] || f[6:9], lambda n: NOT regexp_full_match(n, '[+-]?[0-9]+'))) > 0
                THEN 'integer'
                WHEN NOT regexp_full_match(f[10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR f[10] LIKE '0000%'
                  OR (f[10] IS NOT NULL AND end_date IS NULL)
                THEN 'date' END AS reason
    FROM split
)"""

_LOADED_ROWS_CTE = f"""{PARSED_LINES_CTE},
rejected AS (SELECT file_name FROM parsed WHERE reason IS NOT NULL),
loaded AS (
    SELECT row_number() OVER (ORDER BY end_date, {_FEED_COLUMNS_SQL}, file_name) AS id, {_FEED_COLUMNS_SQL}, file_name
    FROM parsed ANTI JOIN rejected USING (file_name)
)"""


def _build_charts_cte(staging_table: str) -> str:
    """Build the ``charts`` CTE: every week's full chart, using each song's lowest staging id as its ``song_id``."""
    return f"""
counted AS (
    SELECT min(id) OVER (PARTITION BY track_name, source) AS song_id, end_date, streams FROM {staging_table}
    QUALIFY id = max(id) OVER (PARTITION BY uri, track_name, source, end_date)
),
ranks AS (
    SELECT end_date, song_id, sum(streams)::BIGINT AS streams,
           row_number() OVER (PARTITION BY end_date ORDER BY sum(streams) DESC NULLS FIRST, song_id) AS rank
    FROM counted
    WHERE isodow(end_date) = 4 AND end_date >= DATE '2022-01-06'
      AND song_id IN (SELECT id FROM {staging_table} WHERE source IS NOT NULL AND artist_names <> '')
    GROUP BY end_date, song_id
), {build_moves_cte()},
charts AS (
    SELECT moves.end_date, song_id, moves.rank, track_name,
           array_to_string(list_transform(string_split(artist_names, ','), lambda name: trim(name, ' ')), ', ')
           AS artist_names, source AS record_company_name, moves.streams, previous, move, type_move, peak
    FROM moves JOIN {staging_table} ON id = song_id
)"""


BAD_LINES_SQL = f"WITH {PARSED_LINES_CTE} SELECT line_id, file_name, line_no, reason FROM parsed WHERE reason IS NOT NULL"

RESENT_FILES_SQL = """
WITH files AS (
    SELECT file_name, count(*) FILTER (line_no <> 1) AS record_count, max(received_at) AS arrived_at,
           list(line ORDER BY line) FILTER (line_no <> 1) AS records
    FROM chart_lines GROUP BY file_name
)
SELECT file_name, record_count,
       CASE WHEN record_count > 0
            THEN nullif(first(file_name) OVER (PARTITION BY records ORDER BY arrived_at, file_name), file_name)
       END AS copy_of
FROM files"""

LOADED_ROWS_SQL = f"WITH {_LOADED_ROWS_CTE} SELECT * FROM loaded"

LOAD_REPORT_SQL = f"""
WITH {_LOADED_ROWS_CTE}
SELECT file_name, if(file_name IN (SELECT file_name FROM rejected), 'rejected', 'loaded') AS status,
       count(id) AS staged_rows, coalesce(sum(streams), 0)::BIGINT AS staged_streams
FROM (SELECT DISTINCT file_name FROM chart_lines) LEFT JOIN loaded USING (file_name)
GROUP BY file_name"""

CHART_FROM_FILES_SQL = f"""
WITH {_LOADED_ROWS_CTE}, {_build_charts_cte("loaded")}
SELECT * EXCLUDE (end_date) FROM charts WHERE end_date = DATE '2022-06-09'"""

CHARTS_AFTER_TWO_LOADS_SQL = f"""
WITH {_LOADED_ROWS_CTE},
late AS (SELECT file_name FROM chart_lines WHERE received_at >= DATE '2022-12-01'),
staged AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY file_name IN (FROM late), id) AS id)
    FROM loaded WHERE end_date IS NOT NULL
),
song_ids AS (
    SELECT min(id) AS song_id, row_number() OVER (ORDER BY min(id)) AS dense_id FROM staged GROUP BY track_name, source
), {_build_charts_cte("staged")}
SELECT charts.* REPLACE (dense_id AS song_id) FROM charts JOIN song_ids USING (song_id)"""
