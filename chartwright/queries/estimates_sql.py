"""DuckDB reference SQL computing exact values for the sketch estimates and regression fits."""

from chartwright.queries.shared_sql import tokens

TRACK_POINTS_SQL = """
SELECT uri, end_date, streams FROM staging WHERE uri IS NOT NULL AND isodow(end_date) = 4 AND streams > 0
QUALIFY id = max(id) OVER (PARTITION BY uri, end_date)"""

DECAY_RATES_SQL = f"""
WITH known AS ({TRACK_POINTS_SQL}),
peaks AS (SELECT uri, first(end_date ORDER BY streams DESC, end_date) AS peak_end_date FROM known GROUP BY uri)
SELECT uri, peak_end_date, count(*) AS points,
       exp(regr_slope(ln(streams), (end_date - peak_end_date) / 7)) AS weekly_factor,
       exp(regr_intercept(ln(streams), (end_date - peak_end_date) / 7)) AS fitted_peak
FROM known JOIN peaks USING (uri) WHERE end_date >= peak_end_date
GROUP BY uri, peak_end_date HAVING count(*) >= 4"""

EXACT_DISTINCT_COUNTS_SQL = f"""
WITH {tokens()},
periods AS (
    SELECT id, uri, source, unnest(['week', 'month', 'all']) AS level,
           unnest([end_date::VARCHAR, strftime(end_date, '%Y-%m'), 'all']) AS period
    FROM staging WHERE end_date IS NOT NULL
    UNION ALL SELECT NULL, NULL, NULL, 'all', 'all'
)
SELECT level, period, count(DISTINCT id) AS row_count, count(DISTINCT uri) AS uri_count,
       count(DISTINCT name) AS artist_count, count(DISTINCT source) AS label_count
FROM periods LEFT JOIN (SELECT id, name FROM tokens) USING (id) GROUP BY level, period"""

EXACT_CREDIT_COUNTS_SQL = f"WITH {tokens()} SELECT name, count(*) AS credits FROM tokens WHERE name <> '' GROUP BY name"
