"""Explicit schemas. Nothing is inferred, so input changes cannot alter a table's schema."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MESSAGE_LOG = struct_of(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

TRIP_EVENT = struct_of(
    event_id=STRING,
    event_ts=STRING,
    vendor_id=INT,
    pickup_ts=STRING,
    dropoff_ts=STRING,
    pu_location_id=INT,
    do_location_id=INT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    ratecode_id=INT,
)

BRONZE_TRIP = struct_of(
    kafka_topic=STRING,
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_timestamp=TIMESTAMP,
    kafka_key=STRING,
    raw_json=STRING,
    parse_ok=BOOLEAN,
    **{field.name: field.dataType for field in TRIP_EVENT},
    ingest_ts=TIMESTAMP,
    trip_id=STRING,
    event_ts_parsed=TIMESTAMP,
    pickup_ts_parsed=TIMESTAMP,
    dropoff_ts_parsed=TIMESTAMP,
)

# Columns of a cleaned trip, excluding the message envelope and raw timestamp strings.
TRIP_COLUMNS = (
    "trip_id",
    "event_id",
    "vendor_id",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "ratecode_id",
    "event_ts_parsed",
    "pickup_ts_parsed",
    "dropoff_ts_parsed",
)

STORED_TRIP = struct_of(
    **{name: BRONZE_TRIP[name].dataType for name in TRIP_COLUMNS},
    silver_ingest_ts=TIMESTAMP,
)

ZONE = struct_of(location_id=LONG, zone_name=STRING, district=STRING, zone_kind=STRING)

LOG_LINE = struct_of(run_id=LONG, line_no=LONG, log_text=STRING)

APP_EVENT = struct_of(
    event_id=LONG,
    ts=TIMESTAMP,
    user_id=LONG,
    event_type=STRING,
    value=DOUBLE,
    props=STRING,
)

DELETION_REQUEST = struct_of(
    request_id=LONG,
    requested_at=TIMESTAMP,
    action=STRING,
    trip_id=STRING,
    event_id=STRING,
)
