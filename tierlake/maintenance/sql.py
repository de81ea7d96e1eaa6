"""Expected results of the maintenance jobs in DuckDB SQL, as in :mod:`tierlake.layers.sql`."""

from tierlake.layers.sql import (
    ARRIVAL_ORDER_COLUMNS,
    IS_VALID,
    INGESTED_EVENTS,
    KAFKA_POSITION_COLUMNS,
    UPDATABLE_COLUMNS,
    TRIP_COLUMNS,
    VALID_BRONZE,
    hourly_demand_sql,
    normalize_json_object_sql,
    trip_id,
)
from tierlake.quality.sql import FAILED_CHECKS

# Stored trips have a null ingest_ts and take precedence over bronze reports on event-time ties.
ALL_REPORTS = (
    f"SELECT {TRIP_COLUMNS} FROM trip_history UNION ALL BY NAME {VALID_BRONZE}"
)

_LATEST_FIRST = f"event_ts_parsed DESC, ingest_ts NULLS FIRST, {KAFKA_POSITION_COLUMNS}"

MERGED_TRIPS = f"""
SELECT {TRIP_COLUMNS}, CASE WHEN ingest_ts IS NULL THEN 'kept'
    WHEN trip_id IN (SELECT trip_id FROM trip_history) THEN 'updated'
    ELSE 'inserted' END AS action
FROM ({ALL_REPORTS})
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_LATEST_FIRST}) = 1
"""

MERGED_TRIPS_WITH_WRITES = f"""
WITH days AS (
    SELECT trip_id, ingest_ts::DATE AS day, max(event_ts_parsed) AS latest
    FROM ({ALL_REPORTS}) GROUP BY 1, 2
),
advances AS (
    SELECT trip_id, day IS NOT NULL AND coalesce(latest > max(latest) OVER (
        PARTITION BY trip_id ORDER BY day NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS written
    FROM days
)
SELECT {TRIP_COLUMNS}, writes FROM ({MERGED_TRIPS})
JOIN (SELECT trip_id, count(*) FILTER (written)::INTEGER AS writes FROM advances GROUP BY 1)
USING (trip_id)
"""

BACKFILLED_TRIPS = f"""
SELECT {TRIP_COLUMNS} FROM ({INGESTED_EVENTS})
WHERE {IS_VALID} AND trip_id NOT IN (SELECT trip_id FROM trip_history)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_ts_parsed, event_id) = 1
"""

MERGE_CHANGES = f"""
WITH merged AS ({MERGED_TRIPS})
SELECT {TRIP_COLUMNS}, if(action = 'inserted', 'insert', 'update_after') AS change_type
FROM merged WHERE action <> 'kept'
UNION ALL
SELECT {TRIP_COLUMNS}, 'update_before' FROM trip_history
WHERE trip_id IN (SELECT trip_id FROM merged WHERE action = 'updated')
"""

VERSION_SUMMARIES = f"""
WITH merges AS (
    SELECT 0 AS version_no, 'load' AS operation, NULL::DATE AS ingest_day
    UNION ALL
    SELECT row_number() OVER (ORDER BY day), 'merge', day
    FROM (SELECT DISTINCT ingest_ts::DATE AS day FROM bronze_trips)
),
contents AS (
    SELECT * FROM merges LEFT JOIN ({ALL_REPORTS})
    ON ingest_ts IS NULL OR ingest_ts::DATE <= ingest_day
    QUALIFY row_number() OVER (PARTITION BY version_no, trip_id ORDER BY {_LATEST_FIRST}) = 1
),
versions AS (
    SELECT version_no::INTEGER AS version_no, operation, ingest_day, count(trip_id) AS trips,
        coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
        coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0) AS tips,
        max(event_ts_parsed) AS latest_event_ts
    FROM contents GROUP BY 1, 2, 3
)
SELECT * FROM versions
UNION ALL
SELECT (SELECT max(version_no) + 1 FROM versions), 'restore', NULL,
    trips, passengers, tips, latest_event_ts
FROM versions WHERE version_no = (SELECT least(2, max(version_no)) FROM versions)
"""

REFRESHED_DEMAND = f"""
WITH changes AS ({MERGE_CHANGES})
SELECT *, EXISTS (
    SELECT 1 FROM changes WHERE date_trunc('hour', event_ts_parsed) = gold.hour_start
        AND changes.pu_location_id IS NOT DISTINCT FROM gold.pu_location_id) AS refreshed
FROM ({hourly_demand_sql(f"({MERGED_TRIPS})")}) AS gold
"""

ID_MAPPING = f"""
SELECT trip_id, new_trip_id,
    row_number() OVER (PARTITION BY new_trip_id ORDER BY event_ts_parsed, trip_id) = 1 AS survivor,
    count(*) OVER (PARTITION BY new_trip_id) AS merged_rows
FROM (
    SELECT *, {trip_id("epoch_us(pickup_ts_parsed)", "epoch_us(dropoff_ts_parsed)")} AS new_trip_id
    FROM trip_history)
"""

TRIP_REVISIONS = f"""
WITH reports AS (
    {VALID_BRONZE}
    QUALIFY row_number() OVER (PARTITION BY trip_id, event_ts_parsed ORDER BY {ARRIVAL_ORDER_COLUMNS}) = 1
),
compared AS (
    SELECT *, ({UPDATABLE_COLUMNS}) IS DISTINCT FROM lag(({UPDATABLE_COLUMNS})) OVER along_trip AS revised
    FROM reports WINDOW along_trip AS (PARTITION BY trip_id ORDER BY event_ts_parsed)
),
numbered AS (
    SELECT *, count(*) FILTER (revised) OVER (PARTITION BY trip_id ORDER BY event_ts_parsed)
        AS revision_no
    FROM compared
),
starts AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id, revision_no) AS reports
    FROM numbered QUALIFY revised
)
SELECT trip_id, revision_no::INTEGER AS revision_no, {UPDATABLE_COLUMNS}, event_ts_parsed AS valid_from,
    lead(event_ts_parsed) OVER (PARTITION BY trip_id ORDER BY revision_no) AS valid_to, reports
FROM starts
"""

BRONZE_SNAPSHOT = """
SELECT * FROM bronze_trips WHERE ingest_ts <= TIMESTAMPTZ '2025-03-27 12:00:00+00'
"""

DAILY_BRONZE_VOLUME = """
SELECT ingest_ts::DATE AS ingest_day, count(*) AS row_count, count(DISTINCT trip_id) AS trip_ids,
    coalesce(sum(strlen(raw_json)), 0)::BIGINT AS raw_bytes
FROM bronze_trips GROUP BY 1
"""

RETAINED_DAYS = """
SELECT ingest_ts::DATE AS ingest_day, count(*) FILTER (NOT kept) AS deleted_rows,
    count(*) FILTER (kept) AS kept_rows, min(ingest_ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ingest_ts >= TIMESTAMPTZ '2025-03-26 12:00:00+00' AS kept FROM bronze_trips)
GROUP BY 1
"""

NEW_FIELD_VALUES = f"""
SELECT {KAFKA_POSITION_COLUMNS}, ingest_ts, trip_id,
    CASE WHEN json_type(object, '$.congestion_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (object ->> '$.congestion_fee')::DOUBLE END AS congestion_fee,
    object ->> '$.app_version' AS app_version
FROM (SELECT *, {normalize_json_object_sql("raw_json")} AS object FROM bronze_trips)
"""

PLAUSIBLE_TRIP_DEMAND = f"""
WITH impossible AS (
    FROM ({FAILED_CHECKS}) WHERE check_name IN ('non_finite', 'too_long', 'too_fast')
)
{hourly_demand_sql("trip_history ANTI JOIN impossible USING (trip_id)")}
"""

ERASED_HOURS = """
WITH due AS (FROM deletion_requests WHERE action = 'erase' AND requested_at < '2025-04-01'),
stored AS (
    SELECT 'bronze' AS layer, ingest_ts AS moment, trip_id, passenger_count,
        if(event_id IS NULL, string_split(raw_json, '"')[2:-2], [event_id]) AS mentions
    FROM bronze_trips
    UNION ALL
    SELECT unnest(['silver', 'gold']), event_ts_parsed, trip_id, passenger_count, [event_id]
    FROM trip_history
),
marked AS (
    SELECT *, coalesce(
        list_has_any(mentions, (SELECT list(event_id) FROM due WHERE event_id <> '')), false) AS hit
    FROM stored
),
doomed AS (
    FROM (SELECT trip_id FROM due UNION SELECT trip_id FROM marked WHERE hit)
    WHERE trip_id NOT IN ('', sha256(repeat('|', 10)))
),
decided AS (SELECT *, hit OR trip_id IN (FROM doomed) AS gone FROM marked)
SELECT layer, date_trunc('hour', moment) AS hour_start, count(*) FILTER (NOT gone) AS kept,
    count(*) FILTER (gone) AS erased,
    coalesce(sum(passenger_count) FILTER (NOT gone), 0)::BIGINT AS passengers
FROM decided GROUP BY layer, hour_start
"""
