"""The taxi trip dataset."""

from pyspark.sql import Column

from tierlake.functions.times import micros_between
from tierlake.plans.dataset import Dataset
from tierlake.plans.schemas import TRIP_EVENT

TRIPS = Dataset(
    name="taxi_trips",
    payload=TRIP_EVENT,
    required=("event_id", "event_ts"),
    key="trip_id",
    identity=(
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "pu_location_id",
        "do_location_id",
        "total_amount",
    ),
    time_texts=("event_ts", "pickup_ts", "dropoff_ts"),
    event_time="event_ts_parsed",
    # A backlog is ingested long after it is sent, so use broker time, falling back to ingest time.
    clock="least(ingest_ts, kafka_timestamp)",
    # Null and NaN values in optional fields pass validation.
    rules={
        "parse_ok": "parse_ok",
        "event_ts": "event_ts_parsed is not null",
        "time_order": (
            "pickup_ts_parsed is null or dropoff_ts_parsed is null "
            "or pickup_ts_parsed <= dropoff_ts_parsed"
        ),
        "fare": "fare_amount is null or fare_amount >= 0",
        "tip": "tip_amount is null or tip_amount >= 0",
        "total": "total_amount is null or total_amount >= 0",
        "distance": "trip_distance is null or trip_distance >= 0",
        "passengers": "passenger_count is null or passenger_count > 0",
    },
    message_key="concat('pu:', pu_location_id)",
    dimensions={"pu_location_id": "pu_location_id"},
    measures={
        "trips": "count(*)",
        "passengers": "coalesce(sum(passenger_count), 0)",
        "revenue": (
            "coalesce(sum(total_amount) filter (where abs(total_amount) < double('inf')), 0)"
        ),
    },
)

# Allowed clock skew: how far a meter's event time may be ahead of the event's arrival time.
CLOCK_TOLERANCE = "10 minutes"

# Non-identity fields that a later record for the same trip may update.
REVISABLE_FIELDS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "payment_type",
    "ratecode_id",
)

ROUTE = ("pu_location_id", "do_location_id")


def duration_micros() -> Column:
    """Return the microseconds from pickup to dropoff, or null if either timestamp is null."""
    return micros_between("pickup_ts_parsed", "dropoff_ts_parsed")
