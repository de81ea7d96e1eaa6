"""DuckDB reference queries for the expected drill results; see :mod:`tierlake.layers.sql`."""

from tierlake.layers.sql import (
    IS_VALID,
    INGESTED_MESSAGES,
    KAFKA_POSITION_COLUMNS,
    VALID_BRONZE,
)

MESSAGES_WITH_PAUSE_FLAG = f"""
SELECT *, coalesce(kafka_offset >= min(kafka_offset)
    FILTER (kafka_timestamp >= TIMESTAMPTZ '2025-03-31 00:00:00+00')
    OVER (PARTITION BY kafka_topic, kafka_partition), false) AS after_pause
FROM ({INGESTED_MESSAGES})
"""

MESSAGES_BY_RUN = f"""
SELECT {KAFKA_POSITION_COLUMNS}, parse_ok, trip_id, if(after_pause, 2, 1) AS run_no FROM ({MESSAGES_WITH_PAUSE_FLAG})
"""

MESSAGES_AFTER_BACKLOG = f"""
SELECT {KAFKA_POSITION_COLUMNS}, kafka_timestamp, parse_ok, trip_id FROM ({MESSAGES_WITH_PAUSE_FLAG}) WHERE after_pause
"""

RECOVERED_PARTITIONS = f"""
SELECT kafka_topic, kafka_partition, count(*) FILTER (NOT after_pause) AS kept_rows,
    count(*) FILTER (after_pause) AS added_rows, count(*) AS distinct_offsets,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM ({MESSAGES_WITH_PAUSE_FLAG}) GROUP BY 1, 2
"""

PARTITIONS_BY_WRITER = f"""
SELECT kafka_topic, kafka_partition, if(kafka_partition % 2 = 0, 'even', 'odd') AS writer,
    count(*) AS row_count, count(*) AS distinct_offsets, count(*) FILTER (parse_ok) AS parsed_rows
FROM ({INGESTED_MESSAGES}) GROUP BY 1, 2
"""

# The queries below return all candidate rows; silver deduplication keeps one per trip.

ELIGIBLE_ACROSS_RESTART = f"""
WITH reports AS (
    SELECT *, if(ingest_ts < TIMESTAMPTZ '2025-03-27 00:00:00+00', 1, 2) AS run_no
    FROM ({VALID_BRONZE})
)
SELECT trip_id, run_no, event_id, event_ts_parsed FROM reports
WHERE run_no = 1 OR coalesce(event_ts_parsed > (
    SELECT date_trunc('millisecond', max(event_ts_parsed)) - INTERVAL 1 HOUR
    FROM reports WHERE run_no = 1), true)
QUALIFY run_no = min(run_no) OVER (PARTITION BY trip_id)
"""


def _eligible_by_daily_batch_sql(predicate: str) -> str:
    return f"""
    WITH batched AS (
        SELECT *, ingest_ts::DATE AS ingest_day,
            dense_rank() OVER (ORDER BY ingest_ts::DATE) AS batch
        FROM bronze_trips
    ),
    accepted AS (SELECT * FROM batched WHERE {predicate}),
    fronts AS (SELECT batch, max(event_ts_parsed) AS newest FROM accepted GROUP BY 1)
    SELECT trip_id, ingest_day, event_id, event_ts_parsed FROM accepted
    WHERE coalesce(event_ts_parsed > (
        SELECT date_trunc('millisecond', max(newest)) - INTERVAL 1 HOUR
        FROM fronts WHERE fronts.batch <= accepted.batch - 2), true)
    QUALIFY batch = min(batch) OVER (PARTITION BY trip_id)"""


ELIGIBLE_ON_TIME = _eligible_by_daily_batch_sql(IS_VALID)

_PASSES_GUARD = f"{IS_VALID} AND event_ts_parsed <= ingest_ts + INTERVAL 10 MINUTE"

ELIGIBLE_UNDER_GUARD = _eligible_by_daily_batch_sql(_PASSES_GUARD)

# The run that writes a trip does not depend on which duplicate is kept.
RECOVERED_TRIPS = f"""
SELECT trip_id, min(run_no) AS run_no FROM (
    SELECT trip_id, 1 AS run_no FROM ({ELIGIBLE_ON_TIME})
    UNION ALL SELECT trip_id, 2 FROM bronze_trips WHERE {_PASSES_GUARD})
GROUP BY 1
"""
