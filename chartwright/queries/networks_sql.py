"""What the network queries return, in DuckDB SQL."""

from chartwright.queries.shared_sql import SONG_ARTISTS_CTE

_LINKS_CTE = f"""{SONG_ARTISTS_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT this.artist_id, other.artist_id AS partner_id
    FROM casts this JOIN casts other USING (song_id) WHERE this.artist_id <> other.artist_id
)"""

COLLABORATIONS_SQL = f"""
WITH {SONG_ARTISTS_CTE}
SELECT this.artist_id AS artist_a, other.artist_id AS artist_b,
       count(DISTINCT (track_name, record_company_id)) AS shared_songs,
       coalesce(sum((SELECT sum(streams) FROM weeks_songs WHERE song_id = songs.id)), 0)::BIGINT AS streams
FROM casts this JOIN casts other USING (song_id) JOIN songs ON id = song_id
WHERE this.artist_id < other.artist_id GROUP BY artist_a, artist_b"""

ARTIST_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reached AS (
    SELECT id AS artist_id, id AS origin FROM artists
    WHERE id NOT IN (SELECT artist_id FROM links WHERE partner_id < artist_id)
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (artist_id) WHERE origin < partner_id
)
SELECT artist_id, min(origin) AS circle_id, count(*) OVER (PARTITION BY min(origin)) AS circle_size
FROM reached GROUP BY artist_id"""

DISTANCES_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reached(artist_id, distance, via_artist_id) USING KEY (artist_id) AS (
    (SELECT id, 0, NULL::BIGINT FROM artists LEFT JOIN casts ON artist_id = id
     GROUP BY id ORDER BY count(song_id) DESC, id LIMIT 1)
    UNION ALL
    SELECT partner_id, min(distance) + 1, min(artist_id) FROM reached JOIN links USING (artist_id)
    WHERE partner_id NOT IN (SELECT artist_id FROM recurring.reached) GROUP BY partner_id
)
SELECT id AS artist_id, distance, via_artist_id FROM artists LEFT JOIN reached ON artist_id = id"""

IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE releases AS (
    SELECT uri, track_name, source, min(id) AS id FROM staging
    WHERE uri IS NOT NULL AND track_name IS NOT NULL AND source IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT this.id, other.id AS linked_id FROM releases this JOIN releases other USING (uri)
    UNION
    SELECT this.id, other.id FROM releases this JOIN releases other USING (track_name, source)
),
reached AS (
    SELECT id, id AS origin FROM releases
    UNION
    SELECT linked_id, origin FROM reached JOIN links USING (id) WHERE origin < linked_id
)
SELECT uri, track_name, source, cluster_id, count(DISTINCT uri) OVER members AS uri_count,
       count(DISTINCT (track_name, source)) OVER members AS song_count
FROM releases JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY cluster_id)"""

INFLUENCE_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
degrees AS (SELECT artist_id, count(*) AS partners, (count(*) OVER ())::DOUBLE AS n FROM links GROUP BY artist_id),
scores AS (
    SELECT 0 AS step, artist_id, 1 / n AS score FROM degrees
    UNION ALL
    SELECT step + 1, partner_id, 0.15 / n + 0.85 * sum(score / partners)
    FROM scores JOIN degrees USING (artist_id) JOIN links USING (artist_id)
    WHERE step < 20 GROUP BY step, partner_id, n
)
SELECT artist_id, partners, score FROM scores JOIN degrees USING (artist_id) WHERE step = 20"""

# Every qualifying pair. The query searches by hashing and may miss a few below similarity 1.
ALL_SIMILAR_TITLES_SQL = """
WITH titles AS (
    SELECT min(id) AS id, record_company_id, lower(track_name) AS title
    FROM songs GROUP BY track_name, record_company_id
),
pieces AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
        SELECT DISTINCT id, record_company_id, substr(title, unnest(range(1, length(title) - 1)), 3) AS piece
        FROM titles
    )
)
SELECT a.id AS song_a, b.id AS song_b, record_company_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b USING (record_company_id, piece) WHERE a.id < b.id
GROUP BY a.id, b.id, record_company_id, a.size, b.size HAVING similarity >= 0.7"""
