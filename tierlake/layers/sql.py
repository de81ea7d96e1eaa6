"""What the layer jobs return, stated in DuckDB SQL over the source tables, in time zone UTC.

These statements are written for clarity, not for scale, and share no code with the jobs. The
tests compare the two.
"""

TRIP_COLUMNS = """trip_id, event_id, vendor_id, pu_location_id, do_location_id, passenger_count,
    trip_distance, fare_amount, tip_amount, total_amount, payment_type, ratecode_id,
    event_ts_parsed, pickup_ts_parsed, dropoff_ts_parsed"""

KAFKA_POSITION_COLUMNS = "kafka_topic, kafka_partition, kafka_offset"

ARRIVAL_ORDER_COLUMNS = f"ingest_ts, {KAFKA_POSITION_COLUMNS}"

FAILED_RULES = """list_filter([
    CASE WHEN NOT parse_ok THEN 'parse_ok' END,
    CASE WHEN event_ts_parsed IS NULL THEN 'event_ts' END,
    CASE WHEN pickup_ts_parsed > dropoff_ts_parsed THEN 'time_order' END,
    CASE WHEN fare_amount < 0 THEN 'fare' END,
    CASE WHEN tip_amount < 0 THEN 'tip' END,
    CASE WHEN total_amount < 0 THEN 'total' END,
    CASE WHEN trip_distance < 0 THEN 'distance' END,
    CASE WHEN passenger_count <= 0 THEN 'passengers' END
], lambda rule: rule IS NOT NULL)"""

UPDATABLE_COLUMNS = (
    "passenger_count, trip_distance, fare_amount, tip_amount, payment_type, ratecode_id"
)

IS_VALID = f"(len({FAILED_RULES}) = 0)"

DEMAND_AGGREGATES = """count(*) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers"""

REVENUE_AGGREGATE = "coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0)"

TOTAL_AMOUNT_AS_STRING = r"""CASE
    WHEN isnan(total_amount) THEN 'NaN'
    WHEN isinf(total_amount) THEN if(total_amount > 0, 'Infinity', '-Infinity')
    WHEN total_amount = 0 OR abs(total_amount) >= 0.001 AND abs(total_amount) < 1e7
        THEN total_amount::VARCHAR
    ELSE regexp_replace(
        list_filter(
            [printf('%.' || digits || 'e', total_amount) FOR digits IN range(1, 17)],
            lambda text: text::DOUBLE = total_amount)[1],
        'e\+?(-?)0*', 'E\1')
END"""


def trip_id(pickup: str, dropoff: str) -> str:
    """The content id, given the two times as they enter it."""
    return f"""sha256(concat(vendor_id, '||', {pickup}, '||', {dropoff}, '||',
        pu_location_id, '||', do_location_id, '||', {TOTAL_AMOUNT_AS_STRING}))"""


def parse_timestamp_sql(text: str) -> str:
    """A time text that starts with a full date, as an instant."""
    return rf"""CASE WHEN regexp_matches({text}, '^\s*\d{{4}}-\d\d?-\d')
        THEN try_cast(trim({text}) AS TIMESTAMPTZ) END"""


def normalize_json_object_sql(text: str) -> str:
    """JSON object text without single quotes or trailing words; null if it is no object."""
    cut = rf"regexp_extract({text}, '(?s)^\s*\{{.*\}}')"
    return f"""list_filter([{cut}, replace({cut}, '''', '"')], lambda form: json_valid(form))[1]"""


def _extract_field_sql(name: str, sql_type: str) -> str:
    readings = {
        "VARCHAR": "text",
        "INTEGER": "CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS INTEGER) END",
        "DOUBLE": """CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR text IN ('NaN', 'Infinity', '-Infinity') THEN text::DOUBLE END""",
    }
    return f"any_value({readings[sql_type]}) FILTER (key = '{name}') AS {name}"


_PAYLOAD_TYPES = {
    "event_id": "VARCHAR",
    "event_ts": "VARCHAR",
    "vendor_id": "INTEGER",
    "pickup_ts": "VARCHAR",
    "dropoff_ts": "VARCHAR",
    "pu_location_id": "INTEGER",
    "do_location_id": "INTEGER",
    "passenger_count": "INTEGER",
    "trip_distance": "DOUBLE",
    "fare_amount": "DOUBLE",
    "tip_amount": "DOUBLE",
    "total_amount": "DOUBLE",
    "payment_type": "INTEGER",
    "ratecode_id": "INTEGER",
}

PAYLOAD_COLUMNS = ", ".join(_PAYLOAD_TYPES)

DERIVED_COLUMNS = f"""{trip_id("pickup_ts", "dropoff_ts")} AS trip_id,
    {parse_timestamp_sql("event_ts")} AS event_ts_parsed,
    {parse_timestamp_sql("pickup_ts")} AS pickup_ts_parsed,
    {parse_timestamp_sql("dropoff_ts")} AS dropoff_ts_parsed"""

MESSAGES = f"""
SELECT topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    msg_timestamp AS kafka_timestamp, msg_value, {normalize_json_object_sql("text")} AS object
FROM (SELECT *, try(decode(msg_value)) AS text FROM trip_messages)
"""

MESSAGE_JSON_ENTRIES = f"""
SELECT {KAFKA_POSITION_COLUMNS}, member.key, member.type, member.value ->> '$' AS text
FROM ({MESSAGES}), json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY {KAFKA_POSITION_COLUMNS}, member.key ORDER BY member.id DESC) = 1
"""

INGESTED_MESSAGES = f"""
WITH payloads AS (
    SELECT {KAFKA_POSITION_COLUMNS}, {", ".join(_extract_field_sql(*field) for field in _PAYLOAD_TYPES.items())}
    FROM ({MESSAGE_JSON_ENTRIES}) GROUP BY {KAFKA_POSITION_COLUMNS}
)
SELECT *, event_id IS NOT NULL AND event_ts IS NOT NULL AS parse_ok, {DERIVED_COLUMNS}
FROM ({MESSAGES}) LEFT JOIN payloads USING ({KAFKA_POSITION_COLUMNS})
"""

DECODED_PAYLOADS = f"SELECT {KAFKA_POSITION_COLUMNS}, parse_ok, {PAYLOAD_COLUMNS} FROM ({INGESTED_MESSAGES})"

INGESTED_EVENTS = f"SELECT *, true AS parse_ok, {DERIVED_COLUMNS} FROM trip_events"

EVENT_TRIP_IDS = f"SELECT event_id, trip_id FROM ({INGESTED_EVENTS})"

EVENT_TIMES = f"""
SELECT event_id, event_ts_parsed, pickup_ts_parsed, dropoff_ts_parsed FROM ({INGESTED_EVENTS})
"""

VALID_BRONZE = f"SELECT * FROM bronze_trips WHERE {IS_VALID}"

VALID_RECORDS = (
    f"SELECT {KAFKA_POSITION_COLUMNS}, ingest_ts, {TRIP_COLUMNS} FROM ({VALID_BRONZE})"
)

VALID_MESSAGES = f"SELECT * FROM ({INGESTED_MESSAGES}) WHERE {IS_VALID}"

EARLIEST_RECORDS = f"""
{VALID_BRONZE}
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_ts_parsed, {ARRIVAL_ORDER_COLUMNS}) = 1
"""


def hourly_demand_sql(trips: str) -> str:
    """Gold's rows for a table of trips."""
    return f"""
    SELECT date_trunc('hour', event_ts_parsed) AS hour_start, pu_location_id,
        {DEMAND_AGGREGATES}, {REVENUE_AGGREGATE} AS revenue
    FROM {trips} GROUP BY 1, 2"""


HOURLY_DEMAND = hourly_demand_sql("trip_history")

CLOSED_HOURLY_DEMAND = f"""
SELECT * FROM ({HOURLY_DEMAND})
WHERE hour_start + INTERVAL 2 HOUR <= (SELECT max(event_ts_parsed) FROM trip_history)
"""

HOURLY_DEMAND_OF_MESSAGES = f"""
WITH silver AS (
    {VALID_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_ts_parsed, {KAFKA_POSITION_COLUMNS}) = 1
)
{hourly_demand_sql("silver")}
"""

EVENT_FUNNEL = """
WITH landed AS (
    SELECT ts, user_id, coalesce(event_type, '') AS event_type,
        coalesce(json_type(object, '$.k') IN ('BIGINT', 'UBIGINT')
            AND try_cast(object ->> '$.k' AS INTEGER) IS NOT NULL, false) AS parsed,
        parsed AND ts IS NOT NULL AND coalesce(value >= 0, true) AS valid
    FROM (SELECT *, try_cast(props AS JSON) AS object FROM events)
)
SELECT date_trunc('hour', ts)::TIMESTAMPTZ AS hour_start, event_type, count(*) AS bronze_rows,
    count(*) FILTER (parsed) AS parsed_rows, count(*) FILTER (valid) AS valid_rows,
    count(DISTINCT (user_id, ts)) FILTER (valid) AS silver_rows
FROM landed GROUP BY 1, 2
"""
