"""DuckDB SQL equivalents of the monitoring jobs, following :mod:`tierlake.layers.sql`."""

from tierlake.layers.sql import (
    ARRIVAL_ORDER_COLUMNS,
    KAFKA_POSITION_COLUMNS,
    VALID_BRONZE,
    parse_timestamp_sql,
)

DUPLICATE_CAUSES = f"""
WITH kinds AS (
    SELECT ingest_ts::DATE AS ingest_day, vendor_id,
        CASE WHEN row_number() OVER (PARTITION BY {KAFKA_POSITION_COLUMNS} ORDER BY ingest_ts) > 1 THEN 'reread'
            WHEN event_id <> ''
                AND row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER_COLUMNS}) > 1 THEN 'retry'
            WHEN row_number() OVER (PARTITION BY trip_id ORDER BY {ARRIVAL_ORDER_COLUMNS}) > 1 THEN 'resend'
            ELSE 'first' END AS kind
    FROM bronze_trips WHERE parse_ok
)
SELECT ingest_day, vendor_id, kind, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ingest_day, vendor_id) AS share
FROM kinds GROUP BY 1, 2, 3
"""

OFFSET_ANOMALIES = f"""
WITH landings AS (SELECT {KAFKA_POSITION_COLUMNS}, count(*) AS n FROM bronze_trips GROUP BY 1, 2, 3)
SELECT kafka_topic, kafka_partition, kafka_offset + 1 AS first_offset,
    lead(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) - 1
        AS last_offset,
    'missing' AS problem, last_offset - first_offset + 1 AS offsets, 0::BIGINT AS extra_rows
FROM landings QUALIFY offsets > 0
UNION ALL
SELECT kafka_topic, kafka_partition, min(kafka_offset), max(kafka_offset), 'repeated', count(*),
    sum(n - 1)::BIGINT
FROM (
    SELECT *, kafka_offset - row_number() OVER (
        PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) AS run
    FROM landings WHERE n > 1)
GROUP BY kafka_topic, kafka_partition, run
"""

PARTITION_LOAD = """
WITH top_keys AS (
    SELECT topic, msg_partition, decode(msg_key) AS top_key, count(*) AS n
    FROM trip_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY n DESC, msg_key) = 1
)
SELECT topic, msg_partition, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
    top_key, coalesce(n, 0) AS top_key_messages,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM trip_messages LEFT JOIN top_keys USING (topic, msg_partition)
GROUP BY topic, msg_partition, top_key, n
"""


def nearest_rank_percentile(column: str, percent: int) -> str:
    """Build SQL for the smallest non-null value with at least ``percent``% at or below it."""
    return f"list({column} ORDER BY {column} NULLS LAST)[(count({column}) * {percent} + 99) // 100]"


DELAY_PERCENTILES = f"""
SELECT date_trunc('hour', ingest_ts) AS ingest_hour, vendor_id, count(*) AS row_count,
    count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay > 3600000000) AS over_hour_rows,
    {nearest_rank_percentile("delay", 50)} AS p50_us, {nearest_rank_percentile("delay", 95)} AS p95_us,
    {nearest_rank_percentile("delay", 99)} AS p99_us, max(delay) AS max_us
FROM (SELECT *, epoch_us(ingest_ts) - epoch_us(event_ts_parsed) AS delay FROM bronze_trips)
WHERE delay IS NOT NULL GROUP BY 1, 2
"""

WATERMARK_LOSSES = f"""
WITH reports AS (
    SELECT trip_id, event_ts_parsed, max(event_ts_parsed) OVER (
        ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM ({VALID_BRONZE}) WHERE event_ts_parsed <= ingest_ts + INTERVAL 10 MINUTE
),
judged AS (
    SELECT delay_minutes, trip_id,
        coalesce(event_ts_parsed <= front - to_minutes(delay_minutes), false) AS late
    FROM (SELECT unnest([10, 30, 60, 360, 1440, 4320]) AS delay_minutes) LEFT JOIN reports ON true
)
SELECT delay_minutes, count(trip_id) AS row_count, count(*) FILTER (late) AS late_rows,
    count(DISTINCT trip_id) AS trips,
    trips - count(DISTINCT trip_id) FILTER (NOT late) AS lost_trips
FROM judged GROUP BY 1
"""

VENDOR_SILENCES = """
SELECT vendor_id, ingest_ts AS silent_from,
    lead(ingest_ts) OVER (PARTITION BY vendor_id ORDER BY ingest_ts) AS resumed_at
FROM (SELECT DISTINCT vendor_id, ingest_ts FROM bronze_trips WHERE vendor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(ingest_ts) FROM bronze_trips))
    > silent_from + INTERVAL 30 MINUTE
"""


def _json_bigint(path: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '$.{path}' AS BIGINT) END"""


LOG_RECORDS = f"""
SELECT run_id, line_no, record ->> 'event' AS event, record ->> 'query' AS query_name,
    {parse_timestamp_sql("(record ->> 'timestamp')")} AS logged_at, record ->> 'error' AS error,
    {_json_bigint("batch_id")} AS batch_id, {_json_bigint("num_input_rows")} AS num_input_rows,
    try_cast(record ->> 'input_rps' AS DOUBLE) AS input_rps,
    try_cast(record ->> 'processed_rps' AS DOUBLE) AS processed_rps,
    {_json_bigint("duration_ms.triggerExecution")} AS batch_ms
FROM (SELECT DISTINCT run_id, line_no, try_cast(log_text AS JSON) AS record FROM run_logs)
"""

BATCH_METRICS = f"""
SELECT run_id, line_no, query_name, logged_at, batch_id, num_input_rows, input_rps, processed_rps,
    batch_ms, CASE WHEN row_number() OVER along_run > 1
        THEN greatest(batch_id - lag(batch_id) OVER along_run - 1, 0) END AS skipped_before
FROM ({LOG_RECORDS}) WHERE event = 'stream_batch_completed' AND batch_id IS NOT NULL
WINDOW along_run AS (PARTITION BY run_id ORDER BY line_no)
"""

SLOW_BATCH_STREAKS = f"""
SELECT run_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS batches,
    coalesce(sum(num_input_rows), 0)::BIGINT AS input_rows, max(batch_ms) AS max_batch_ms,
    sum(batch_ms - 10000)::BIGINT AS behind_ms
FROM (
    SELECT *, count(*) FILTER (coalesce(batch_ms, 0) <= 10000)
        OVER (PARTITION BY run_id ORDER BY line_no) AS spell
    FROM ({BATCH_METRICS}))
WHERE batch_ms > 10000 GROUP BY run_id, spell HAVING batches >= 3
"""

RUN_SUMMARIES = f"""
WITH records AS (
    SELECT *, CASE event WHEN 'stream_failed' THEN 'failed'
        WHEN 'stream_stopped_unexpectedly' THEN 'stopped_unexpectedly'
        WHEN 'stream_terminated_cleanly' THEN 'clean' END AS ending
    FROM ({LOG_RECORDS}) WHERE query_name IS NOT NULL AND logged_at IS NOT NULL
),
runs AS (
    SELECT run_id, first(query_name ORDER BY line_no) AS query_name,
        min(logged_at) AS first_at, max(logged_at) AS last_at,
        count(*) FILTER (event = 'stream_batch_completed') AS batches,
        coalesce(sum(num_input_rows) FILTER (event = 'stream_batch_completed'), 0)::BIGINT
            AS input_rows,
        coalesce(last(ending ORDER BY line_no) FILTER (ending IS NOT NULL), 'unknown') AS outcome,
        CASE WHEN outcome = 'failed' THEN last(split(error, chr(10))[1] ORDER BY line_no)
            FILTER (ending IS NOT NULL) END AS cause
    FROM records GROUP BY 1
)
SELECT *, epoch_us(lead(first_at) OVER (PARTITION BY query_name ORDER BY first_at, run_id))
    - epoch_us(last_at) AS downtime_us
FROM runs
"""

STREAM_CAPACITY = f"""
WITH fits AS (
    SELECT query_name, count(*) AS batches, avg(num_input_rows) AS mean_rows,
        avg(batch_ms) AS mean_ms, regr_r2(batch_ms, num_input_rows) AS explained,
        covar_pop(batch_ms, num_input_rows) / nullif(var_pop(num_input_rows), 0) AS ms_per_row
    FROM ({BATCH_METRICS})
    WHERE query_name IS NOT NULL AND num_input_rows IS NOT NULL AND batch_ms IS NOT NULL
    GROUP BY 1
)
SELECT query_name, batches, mean_rows, mean_ms - ms_per_row * mean_rows AS fixed_ms, ms_per_row,
    explained, CASE WHEN ms_per_row > 0 AND fixed_ms < 10000
        THEN (10000 - fixed_ms) / ms_per_row END AS rows_per_trigger,
    rows_per_trigger / nullif(mean_rows, 0) AS headroom
FROM fits
"""

INGEST_BACKLOG = f"""
WITH messages AS (
    SELECT {KAFKA_POSITION_COLUMNS}, min(ingest_ts) AS landed_at,
        least(min(kafka_timestamp), landed_at) AS sent_at,
        date_trunc('hour', sent_at) AS sent_in, date_trunc('hour', landed_at) AS landed_in
    FROM bronze_trips GROUP BY {KAFKA_POSITION_COLUMNS} HAVING count(kafka_timestamp) > 0
),
hours AS (
    SELECT DISTINCT kafka_topic, kafka_partition, unnest([sent_in, landed_in]) AS hour_start
    FROM messages
)
SELECT kafka_topic, kafka_partition, hour_start, count(*) FILTER (sent_in = hour_start) AS sent,
    count(*) FILTER (landed_in = hour_start) AS landed,
    max(epoch_us(landed_at) - epoch_us(sent_at)) FILTER (landed_in = hour_start) AS longest_wait_us,
    count(*) FILTER (landed_in > hour_start) AS backlog
FROM hours JOIN messages USING (kafka_topic, kafka_partition)
WHERE hour_start BETWEEN sent_in AND landed_in GROUP BY 1, 2, 3
"""

KEY_ORDER = f"""
WITH messages AS (
    SELECT {KAFKA_POSITION_COLUMNS}, kafka_key, epoch_us(min(event_ts_parsed)) AS happened,
        lag(happened) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_key
            ORDER BY kafka_offset) - happened AS step_back
    FROM bronze_trips WHERE kafka_key IS NOT NULL AND event_ts_parsed IS NOT NULL
    GROUP BY {KAFKA_POSITION_COLUMNS}, kafka_key
)
SELECT kafka_topic, kafka_key, count(*) AS messages, count(DISTINCT kafka_partition) AS partitions,
    count(*) FILTER (step_back > 0) AS steps_back,
    coalesce(max(step_back) FILTER (step_back > 0), 0) AS longest_step_back_us
FROM messages GROUP BY 1, 2
"""

RESTATED_METRICS = """
WITH judged AS (
    SELECT *, date_trunc('hour', event_ts_parsed) AS hour,
        silver_ingest_ts >= hour + to_minutes(60 + wait_minutes) AS late
    FROM (SELECT *, unnest([0, 10, 60, 360, 1440]) AS wait_minutes FROM trip_history)
)
SELECT hour::DATE AS event_day, wait_minutes, count(DISTINCT (hour, pu_location_id)) AS figures,
    count(DISTINCT (hour, pu_location_id)) FILTER (late) AS restated_figures, count(*) AS trips,
    count(*) FILTER (late) AS late_trips,
    coalesce(sum(total_amount) FILTER (late AND isfinite(total_amount)), 0) AS late_revenue
FROM judged GROUP BY 1, 2
"""

REPLAY_RANGES = """
SELECT date_trunc('hour', event_ts_parsed) AS hour_start, kafka_topic, kafka_partition,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    count(DISTINCT kafka_offset) AS messages,
    messages / (last_offset::HUGEINT - first_offset + 1) AS useful_share
FROM bronze_trips WHERE event_ts_parsed IS NOT NULL GROUP BY 1, 2, 3
"""

TRIGGER_COSTS = """
WITH waits AS (
    SELECT *, trigger_seconds::BIGINT * 1000000 AS length,
        length - (sent % length + length) % length AS wait
    FROM (
        SELECT unnest([1, 10, 60, 300, 1800]) AS trigger_seconds, epoch_us(msg_timestamp) AS sent,
            coalesce(octet_length(msg_value), 0) AS size
        FROM trip_messages WHERE msg_timestamp IS NOT NULL)
),
batches AS (
    SELECT trigger_seconds, count(*) AS messages, sum(size)::BIGINT AS size, sum(wait) AS wait
    FROM waits GROUP BY trigger_seconds, sent + waits.wait
)
SELECT trigger_seconds, count(*) AS batches, avg(messages) AS mean_rows, max(messages) AS max_rows,
    avg(size) AS mean_bytes, max(size) AS max_bytes,
    sum(wait) / sum(messages) / 1e6 AS mean_wait_seconds
FROM batches GROUP BY 1
"""
