"""Exact reference queries for the summaries, in DuckDB SQL as in :mod:`tierlake.layers.sql`."""

HEAVY_ROUTES = """
SELECT pu_location_id, do_location_id, count(*) AS approx_trips,
    sum(count(*)) OVER ()::BIGINT AS all_trips
FROM trip_history WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2 QUALIFY 500 * approx_trips >= all_trips
"""

DISTINCT_IDS = """
SELECT CASE grouping(hour, day) WHEN 1 THEN 'hour' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour, day) AS period_start, count(*) AS row_count, count(DISTINCT trip_id) AS trips,
    count(DISTINCT nullif(event_id, '')) AS events
FROM (
    SELECT *, date_trunc('hour', ingest_ts) AS hour, date_trunc('day', ingest_ts) AS day
    FROM bronze_trips)
GROUP BY GROUPING SETS ((hour), (day), ())
"""
