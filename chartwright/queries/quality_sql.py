"""DuckDB reference SQL for the data quality checks."""

from chartwright.queries.shared_sql import CHARTABLE_SONGS, IS_CALENDAR_WEEK, tokens

_PRIMARY_KEYS = (
    "staging.id",
    "artists.id",
    "record_companies.id",
    "songs.id",
    "song_artist.id",
    "weeks_songs.id",
    "fact_updates.update_id",
)
_FOREIGN_KEYS = (
    ("songs", "record_company_id", "record_companies"),
    ("song_artist", "song_id", "songs"),
    ("song_artist", "artist_id", "artists"),
    ("weeks_songs", "song_id", "songs"),
)
_LENGTH_LIMITS = (
    ("staging", "uri", 255),
    ("staging", "artist_names", 355),
    ("staging", "track_name", 355),
    ("staging", "source", 255),
    ("artists", "name", 120),
    ("record_companies", "name", 120),
    ("songs", "track_name", 355),
)

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'staging.uri+end_date' AS key_name, NULL::BIGINT AS id, uri, end_date, count(*) AS n,
       if(uri IS NULL OR end_date IS NULL, 'null', 'repeated') AS problem
FROM staging GROUP BY uri, end_date HAVING n > 1 OR problem = 'null'""" + "".join(
    f"""
UNION ALL SELECT '{key}', {key}, NULL, NULL, count(*), if({key} IS NULL, 'null', 'repeated')
FROM {key.split(".")[0]} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for key in _PRIMARY_KEYS
)

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT 'weeks_songs' AS table_name, min(id) AS first_id, NULL AS name, song_id, start_date, end_date, count(*) AS n
    FROM weeks_songs WHERE song_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    GROUP BY song_id, start_date, end_date
    UNION ALL
    SELECT 'artists', min(id), name, NULL, NULL, NULL, count(name) FROM artists GROUP BY name
    UNION ALL
    SELECT 'record_companies', min(id), name, NULL, NULL, NULL, count(name) FROM record_companies GROUP BY name
) WHERE n > 1"""

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{child}' AS table_name, '{column}' AS column_name, id, {column} AS missing_id
FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"""
    for child, column, parent in _FOREIGN_KEYS
)

OVERSIZED_VALUES_SQL = " UNION ALL ".join(
    [
        f"""
SELECT '{table}' AS table_name, id, '{column}' AS column_name, length({column}) AS actual, {max_len}::BIGINT AS allowed
FROM {table} WHERE length({column}) > {max_len}"""
        for table, column, max_len in _LENGTH_LIMITS
    ]
    + [
        f"""
SELECT '{table}', id, 'streams', streams, if(streams < 0, -2147483648, 2147483647)
FROM {table} WHERE streams IS NOT NULL AND TRY_CAST(streams AS INTEGER) IS NULL"""
        for table in ("staging", "weeks_songs")
    ]
)

UNCHARTED_FACTS_SQL = f"""
SELECT fact.id, song_id, end_date, streams,
       CASE WHEN songs.id IS NULL THEN 'no_song' WHEN record_companies.id IS NULL THEN 'no_label'
            WHEN song_id NOT IN ({CHARTABLE_SONGS}) THEN 'no_artist'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'no_dates'
            WHEN NOT {IS_CALENDAR_WEEK} THEN 'off_calendar' END AS reason
FROM weeks_songs fact LEFT JOIN songs ON songs.id = song_id
LEFT JOIN record_companies ON record_companies.id = record_company_id
WHERE reason IS NOT NULL"""

NAME_VARIANTS_SQL = r"""
WITH names AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ') AS match_name
    FROM (SELECT 'artists' AS table_name, * FROM artists UNION ALL SELECT 'record_companies', * FROM record_companies)
)
SELECT *, min(id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM names WHERE match_name <> ''
WINDOW alike AS (PARTITION BY table_name, match_name) QUALIFY group_size > 1"""

SUSPECT_COMMA_NAMES_SQL = f"""
WITH {tokens()},
followed AS (SELECT *, lead(name, 1, '') OVER (PARTITION BY id ORDER BY pos) AS next_name FROM tokens)
SELECT name AS head, min(next_name) AS tail, count(DISTINCT [track_name, source]) AS song_count
FROM followed WHERE name <> '' GROUP BY name
HAVING tail = max(next_name) AND tail NOT IN ('', name) AND song_count >= 2"""

RECONCILIATION_MISMATCHES_SQL = """
WITH counted AS (SELECT * FROM staging QUALIFY id = max(id) OVER (PARTITION BY uri, end_date)),
figures AS (
    SELECT this.id, unnest(['previous_rank', 'peak_rank', 'weeks_on_chart']) AS figure, this.uri, this.end_date,
           unnest([this.previous_rank, this.peak_rank, this.weeks_on_chart])::BIGINT AS published,
           unnest([
               past.rank,
               if(past.peak_rank IS NULL OR this.rank IS NULL, NULL, least(past.peak_rank, this.rank)),
               past.weeks_on_chart::BIGINT + 1
           ]) AS expected
    FROM counted this JOIN counted past ON past.uri = this.uri AND past.end_date = this.end_date - 7
)
SELECT * FROM figures WHERE expected IS NOT NULL AND published IS DISTINCT FROM expected"""
