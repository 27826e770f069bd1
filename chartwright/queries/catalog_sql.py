"""DuckDB reference SQL for the queries that build the catalog."""

from chartwright.queries.shared_sql import SONG_WEEKS_CTE, tokens
from chartwright.schemas import CATALOG_TABLES, STAGING

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{data_type.removesuffix("_ntz")}' AS data_type,
       count(*) AS row_count, count(*) - count({column}) AS null_count,
       {f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"}::BIGINT AS total_length
FROM {table.name}"""
    for table in (STAGING, *CATALOG_TABLES)
    for column, data_type in table.columns.items()
)

ARRIVAL_IDS_SQL = """
SELECT id AS staging_id, (SELECT coalesce(max(id), 0) FROM songs) + row_number() OVER (ORDER BY loaded_at, id) AS new_id
FROM staging"""

ARTIST_TOKENS_SQL = f"WITH {tokens()} SELECT id, pos, raw_name, name FROM tokens"

EXTENDED_ARTISTS_SQL = f"""
WITH {tokens()}
SELECT id, name, false AS is_new FROM artists
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM artists) + row_number() OVER (ORDER BY min([id, pos])), name, true
FROM tokens ANTI JOIN artists USING (name) GROUP BY name"""

EXTENDED_LABELS_SQL = """
SELECT id, name, false AS is_new FROM record_companies
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM record_companies) + row_number() OVER (ORDER BY min(id)), source, true
FROM staging ANTI JOIN record_companies ON name = source WHERE source IS NOT NULL GROUP BY source"""

STAGED_SONGS_SQL = """
SELECT id, track_name, (SELECT min(id) FROM record_companies WHERE name = source) AS record_company_id FROM staging"""

STAGED_CREDITS_SQL = f"""
WITH {tokens()}
SELECT row_number() OVER (ORDER BY tokens.id, pos) AS id, tokens.id AS song_id,
       (SELECT min(id) FROM artists WHERE artists.name = tokens.name) AS artist_id
FROM tokens"""

STAGED_FACTS_SQL = (
    "SELECT id, id AS song_id, NULL::DATE AS start_date, end_date, streams FROM staging"
)

NORMALISED_SONGS_SQL = f"""
WITH {tokens()},
names AS (SELECT name, row_number() OVER (ORDER BY min([id, pos])) AS artist_id FROM tokens GROUP BY name),
sources AS (
    SELECT source, row_number() OVER (ORDER BY min(id)) AS record_company_id
    FROM staging WHERE source IS NOT NULL GROUP BY source
),
credits AS (
    SELECT id, string_agg(artist_id::VARCHAR, ',' ORDER BY pos) AS artist_ids,
           string_agg(name, ', ' ORDER BY pos) AS artist_names
    FROM tokens JOIN names USING (name) GROUP BY id
)
SELECT id AS song_id, track_name, record_company_id, source AS record_company_name, artist_ids, credits.artist_names,
       end_date - 6 AS start_date, end_date, streams
FROM staging LEFT JOIN sources USING (source) LEFT JOIN credits USING (id)"""

MERGED_BATCH_SQL = f"""
WITH {SONG_WEEKS_CTE},
staged AS (
    SELECT track_name, source, min(id) AS first_row,
           (SELECT min(id) FROM record_companies WHERE name = source) AS label_id
    FROM staging WHERE end_date IS NOT NULL GROUP BY track_name, source
),
matched AS (
    SELECT staged.track_name, source, first_row,
           min(id) FILTER (source IS NULL OR label_id IS NOT NULL) AS stored_song_id
    FROM staged LEFT JOIN songs
      ON songs.track_name IS NOT DISTINCT FROM staged.track_name AND record_company_id IS NOT DISTINCT FROM label_id
    GROUP BY ALL
),
used AS (SELECT id FROM songs UNION SELECT song_id FROM song_artist UNION SELECT song_id FROM weeks_songs),
numbered AS (
    SELECT *, coalesce(
        stored_song_id,
        (SELECT coalesce(max(id), 0) FROM used) + row_number() OVER (PARTITION BY stored_song_id ORDER BY first_row)
    ) AS song_id
    FROM matched
)
SELECT week.track_name, week.source, end_date, start_date, streams, stored_song_id, song_id,
       if(EXISTS (FROM weeks_songs fact WHERE fact.song_id = stored_song_id AND fact.end_date = week.end_date),
          'update', 'insert') AS action
FROM song_weeks week JOIN numbered
  ON numbered.track_name IS NOT DISTINCT FROM week.track_name AND numbered.source IS NOT DISTINCT FROM week.source"""

TRACK_VERSIONS_SQL = """
WITH counted AS (
    SELECT uri, end_date, track_name, source,
           array_to_string([trim(name, ' ') FOR name IN string_split(nullif(artist_names, ''), ',')], ', ')
           AS artist_names
    FROM staging WHERE uri IS NOT NULL AND end_date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY uri, end_date)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY uri ORDER BY end_date)
            - row_number() OVER (PARTITION BY uri, track_name, source, artist_names ORDER BY end_date) AS island
    FROM counted
)
SELECT uri, row_number() OVER in_time AS version_no, track_name, source, artist_names,
       min(end_date) AS valid_from, lead(min(end_date)) OVER in_time AS valid_to, count(*) AS row_count
FROM islands GROUP BY uri, track_name, source, artist_names, island
WINDOW in_time AS (PARTITION BY uri ORDER BY min(end_date))"""
