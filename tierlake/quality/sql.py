"""DuckDB reference queries for the data quality jobs, as in :mod:`tierlake.layers.sql`."""

from tierlake.layers.sql import (
    ARRIVAL_ORDER_COLUMNS,
    FAILED_RULES,
    IS_VALID,
    INGESTED_MESSAGES,
    MESSAGE_JSON_ENTRIES,
    PAYLOAD_COLUMNS,
    KAFKA_POSITION_COLUMNS,
    UPDATABLE_COLUMNS,
    VALID_BRONZE,
)

QUARANTINED_ROWS = f"""
SELECT {KAFKA_POSITION_COLUMNS}, ingest_ts, trip_id, raw_json,
    array_to_string({FAILED_RULES}, ',') AS failed_rules
FROM bronze_trips WHERE NOT {IS_VALID}
"""

RELEASE_OUTCOMES = f"""
WITH stored AS (SELECT trip_id FROM bronze_trips WHERE {IS_VALID}),
corrected AS (
    SELECT * REPLACE (nullif(passenger_count, 0) AS passenger_count)
    FROM bronze_trips WHERE NOT {IS_VALID}
)
SELECT {KAFKA_POSITION_COLUMNS}, ingest_ts, trip_id,
    CASE WHEN NOT {IS_VALID} THEN 'held'
        WHEN trip_id IN (FROM stored)
            OR row_number() OVER (PARTITION BY trip_id, {IS_VALID} ORDER BY {ARRIVAL_ORDER_COLUMNS}) > 1
        THEN 'duplicate'
        ELSE 'released' END AS outcome,
    array_to_string({FAILED_RULES}, ',') AS failed_rules,
    (trip_id IN (FROM stored) OR bool_or({IS_VALID}) OVER (PARTITION BY trip_id))::BIGINT
        AS silver_rows
FROM corrected
"""

DEAD_LETTERS = rf"""
SELECT {KAFKA_POSITION_COLUMNS},
    CASE WHEN msg_value IS NULL THEN 'no_value'
        WHEN regexp_full_match(try(decode(msg_value)), '[ \t\r\n]*') THEN 'blank'
        WHEN object IS NULL THEN 'not_object'
        WHEN event_id IS NULL THEN 'no_event_id'
        ELSE 'no_event_ts' END AS reason,
    octet_length(msg_value) AS value_bytes, sha256(msg_value) AS value_sha256
FROM ({INGESTED_MESSAGES}) WHERE NOT parse_ok
"""

GATED_LOADS = f"""
WITH judged AS (
    SELECT *, date_trunc('hour', ingest_ts) AS ingest_hour, {IS_VALID} AS valid FROM bronze_trips
),
gated AS (
    SELECT *, 5 * count(*) FILTER (NOT valid) OVER load <= count(*) OVER load AS published
    FROM judged WINDOW load AS (PARTITION BY ingest_hour, vendor_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id, valid, published ORDER BY {ARRIVAL_ORDER_COLUMNS}) AS place
    FROM gated
)
SELECT ingest_hour, vendor_id, count(*) AS row_count, count(*) FILTER (NOT valid) AS invalid_rows,
    published, count(*) FILTER (valid AND published AND place = 1) AS silver_rows
FROM ranked GROUP BY ingest_hour, vendor_id, published
"""

RULE_SUMMARY = f"""
SELECT ingest_ts::DATE AS ingest_day, vendor_id, rule_name, count(*) AS checked_rows,
    count(*) FILTER (list_contains(failed, rule_name)) AS failed_rows,
    count(*) FILTER (failed = [rule_name]) AS failed_alone,
    failed_rows / checked_rows AS failed_share
FROM (
    SELECT ingest_ts, vendor_id, {FAILED_RULES} AS failed, unnest(['parse_ok', 'event_ts',
        'time_order', 'fare', 'tip', 'total', 'distance', 'passengers']) AS rule_name
    FROM bronze_trips)
GROUP BY 1, 2, 3
"""

RECONCILIATION = f"""
WITH classed AS (
    SELECT *, CASE WHEN NOT parse_ok THEN 'unparsed'
        WHEN NOT valid THEN 'rejected'
        WHEN trip_id IN (SELECT trip_id FROM trip_history) THEN 'stored'
        WHEN row_number() OVER (PARTITION BY trip_id, valid ORDER BY {ARRIVAL_ORDER_COLUMNS}) > 1 THEN 'repeat'
        ELSE 'new' END AS class
    FROM (SELECT *, {IS_VALID} AS valid FROM bronze_trips)
)
SELECT ingest_ts::DATE AS ingest_day, kafka_topic, kafka_partition, count(*) AS bronze_rows,
    count(*) FILTER (class = 'unparsed') AS unparsed,
    count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'stored') AS already_stored,
    count(*) FILTER (class = 'repeat') AS repeats,
    count(*) FILTER (class = 'new') AS new_trips,
    coalesce(sum(total_amount) FILTER (class = 'new' AND isfinite(total_amount)), 0) AS new_revenue
FROM classed GROUP BY 1, 2, 3
"""

FIELD_USAGE = f"""
WITH landed AS (
    SELECT {KAFKA_POSITION_COLUMNS}, kafka_timestamp, to_json(struct_pack({PAYLOAD_COLUMNS})) AS decoded
    FROM ({INGESTED_MESSAGES})
)
SELECT key AS field_name, list_contains(json_keys(decoded), key) AS declared, count(*) AS messages,
    count(*) FILTER (type = 'NULL') AS null_values,
    count(*) FILTER (type <> 'NULL' AND json_type(decoded, '/' || key) = 'NULL') AS wrong_type,
    min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM ({MESSAGE_JSON_ENTRIES}) JOIN landed USING ({KAFKA_POSITION_COLUMNS}) GROUP BY 1, 2
"""

_NUMERIC_COLUMNS = (
    "vendor_id, pu_location_id, do_location_id, passenger_count, trip_distance, "
    "fare_amount, tip_amount, total_amount, payment_type, ratecode_id"
)

COLUMN_PROFILE = f"""
SELECT ingest_day, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM (
    SELECT ingest_ts::DATE AS ingest_day, unnest(split('{_NUMERIC_COLUMNS}', ', ')) AS column_name,
        unnest([{_NUMERIC_COLUMNS}]::DOUBLE[]) AS value
    FROM bronze_trips)
GROUP BY 1, 2
"""

DISTANCE_DRIFT = f"""
WITH shares AS (
    SELECT ingest_ts::DATE AS ingest_day, vendor_id, bin, count(*) AS n,
        (count(*) FILTER (bin = len([b FOR b IN [1, 2, 3, 5, 8] IF trip_distance >= b])) + 0.5)
            / (n + 3) AS share
    FROM (SELECT *, unnest(range(6)) AS bin
        FROM ({VALID_BRONZE} UNION ALL BY NAME SELECT * FROM trip_history))
    WHERE vendor_id IS NOT NULL AND isfinite(trip_distance) GROUP BY 1, 2, 3
)
SELECT day.ingest_day, vendor_id, day.n AS day_rows, coalesce(usual.n, 0) AS baseline_rows,
    sum((day.share - usual.share) * ln(day.share / usual.share)) AS psi, psi > 0.2 AS drifted
FROM (SELECT * FROM shares WHERE ingest_day IS NOT NULL) AS day
LEFT JOIN (SELECT * FROM shares WHERE ingest_day IS NULL) AS usual USING (vendor_id, bin)
GROUP BY 1, 2, 3, 4
"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in UPDATABLE_COLUMNS.split(", ")
)

ID_COLLISIONS = f"""
SELECT trip_id, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
    count(DISTINCT ({UPDATABLE_COLUMNS})) AS variants, concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields,
    bool_and(coalesce(vendor_id, pu_location_id, do_location_id, total_amount) IS NULL
        AND concat(pickup_ts, dropoff_ts) = '') AS blank_identity
FROM ({VALID_BRONZE}) GROUP BY 1
HAVING variants > 1 OR blank_identity AND event_ids > 1
"""

FAILED_CHECKS = """
SELECT * FROM (
    SELECT trip_id, unnest([
        CASE WHEN pu_location_id IS NOT NULL AND pu_location_id NOT IN (
            SELECT location_id FROM taxi_zones) THEN 'unknown_pickup_zone' END,
        CASE WHEN do_location_id IS NOT NULL AND do_location_id NOT IN (
            SELECT location_id FROM taxi_zones) THEN 'unknown_dropoff_zone' END,
        CASE WHEN NOT isfinite(trip_distance) OR NOT amounts_finite THEN 'non_finite' END,
        CASE WHEN amounts_finite AND total_amount - fare_amount - tip_amount
            NOT BETWEEN -0.005 AND 2.505 THEN 'total_mismatch' END,
        CASE WHEN seconds > 3 * 3600 THEN 'too_long' END,
        CASE WHEN seconds > 0 AND isfinite(trip_distance) AND 36 * trip_distance > seconds
            THEN 'too_fast' END]) AS check_name
    FROM (
        SELECT *, (epoch_us(dropoff_ts_parsed) - epoch_us(pickup_ts_parsed)) / 1e6 AS seconds,
            isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(total_amount)
                AS amounts_finite
        FROM trip_history))
WHERE check_name IS NOT NULL
"""

NEAR_DUPLICATE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.trip_id, b.trip_id AS other
    FROM trip_history AS a JOIN trip_history AS b
    USING (vendor_id, pu_location_id, do_location_id, total_amount)
    WHERE a.trip_id <> b.trip_id AND isfinite(total_amount)
        AND abs(epoch_us(a.pickup_ts_parsed) - epoch_us(b.pickup_ts_parsed)) <= 60000000
        AND abs(epoch_us(a.dropoff_ts_parsed) - epoch_us(b.dropoff_ts_parsed)) <= 60000000
),
reach AS (
    SELECT trip_id, other FROM links
    UNION
    SELECT reach.trip_id, links.other FROM reach JOIN links ON reach.other = links.trip_id
)
SELECT trip_id, group_id, group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY event_ts_parsed, trip_id) = 1 AS survivor
FROM (SELECT trip_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1)
JOIN trip_history USING (trip_id)
"""

FIELD_OUTAGES = """
WITH fields AS (
    UNPIVOT (
        SELECT date_trunc('hour', ingest_ts) AS ingest_hour, vendor_id,
            coalesce(COLUMNS('^(pickup|dropoff)_ts$') = '', true),
            coalesce(COLUMNS('_(location_id|count|distance|amount|type)$|ratecode') = 0, true)
        FROM bronze_trips WHERE parse_ok AND vendor_id IS NOT NULL)
    ON COLUMNS(* EXCLUDE (ingest_hour, vendor_id)) INTO NAME field_name VALUE blank
),
hours AS (
    SELECT ingest_hour, vendor_id, count(*) AS row_count, field_name,
        count(*) FILTER (blank) AS blank_rows,
        (sum(blank_rows) OVER feed - blank_rows + 1) / (sum(row_count) OVER feed - row_count + 2)
            AS usual_share
    FROM fields GROUP BY ingest_hour, vendor_id, field_name
    WINDOW feed AS (PARTITION BY vendor_id, field_name)
)
SELECT *, (blank_rows - row_count * usual_share)
    / sqrt(row_count * usual_share * (1 - usual_share)) AS deviations
FROM hours
WHERE blank_rows >= 5 AND blank_rows / row_count - usual_share >= 0.25 AND deviations >= 6
"""
