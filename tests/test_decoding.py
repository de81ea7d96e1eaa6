"""Tests for decoding message bytes into bronze columns and publishing events as messages.

All messages, including the malformed ones, are synthetic test data.
"""

import hashlib
import json
import struct
from collections import defaultdict
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.awkward import INF, NAN, create_source_df, make_message_row
from tests.comparing import to_records
from tierlake.functions.identity import format_shortest_double
from tierlake.functions.times import parse_timestamp
from tierlake.layers.bronze import decode, to_bronze, with_content_hash
from tierlake.layers.publishing import to_messages
from tierlake.plans.schemas import BRONZE_TRIP, STRING, TRIP_EVENT, struct_of
from tierlake.plans.trips import TRIPS
from tierlake.sources.broker import ENVELOPE, KafkaTopic, MessageLog

REQUIRED_FIELDS_JSON = '"event_id": "e", "event_ts": "t"'
DECODED_REQUIRED_FIELDS = {"event_id": "e", "event_ts": "t"}

# Pairs of (message value, expected non-null decoded fields).
DECODING_CASES = [
    (None, {}),
    ("", {}),
    ("not json", {}),
    (b"\xff\xfe{", {}),
    ("null", {}),
    (f"[{{{REQUIRED_FIELDS_JSON}}}]", {}),
    (f'{{{REQUIRED_FIELDS_JSON}, "pickup_ts": "2025-', {}),
    (f'{{{REQUIRED_FIELDS_JSON}, "vendor_id": "x", "fare_amount": 1', {}),
    ('{"EVENT_ID": "e", "event_ts": "t"}', {"event_ts": "t"}),
    ('{"vendor_id": 1, "trip": {"event_id": "e"}}', {"vendor_id": 1}),
    ('{"event_id": "", "event_ts": " "}', {"event_id": "", "event_ts": " "}),
    ("{'event_id': 'e', 'event_ts': 't'} and more", DECODED_REQUIRED_FIELDS),
    (
        '{"event_id": 12, "event_ts": {"a": [1, true]}}',
        {"event_id": "12", "event_ts": '{"a":[1,true]}'},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "vendor_id": 1.0, "payment_type": "1", "ratecode_id": 3000000000}}',
        DECODED_REQUIRED_FIELDS,
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "vendor_id": [1], "tip_amount": "2", "fare_amount": 3}}',
        DECODED_REQUIRED_FIELDS | {"fare_amount": 3},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "tip_amount": "-Infinity"}}',
        DECODED_REQUIRED_FIELDS | {"tip_amount": -INF},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "vendor_id": 1, "vendor_id": 2}}',
        DECODED_REQUIRED_FIELDS | {"vendor_id": 2},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "vendor_id": 1, "vendor_id": "two"}}',
        DECODED_REQUIRED_FIELDS,
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "vendor_id": 1, "vendor_id": 1.0, "tip_amount": 1.0}}',
        DECODED_REQUIRED_FIELDS | {"tip_amount": 1},
    ),
    (f'{{{REQUIRED_FIELDS_JSON}, "event_ts": null}}', {"event_id": "e"}),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "tip_amount": "+INF", "fare_amount": "-INF"}}',
        DECODED_REQUIRED_FIELDS,
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "tip_amount": "+Infinity", "fare_amount": Infinity, "total_amount": 2}}',
        DECODED_REQUIRED_FIELDS | {"fare_amount": INF, "total_amount": 2},
    ),
    (
        '{"event_id": {"a": 1, "a": 2}, "event_ts": "t", "vendor_id": "x", "tip_amount": 1}',
        {"event_id": '{"a":1,"a":2}', "event_ts": "t", "tip_amount": 1},
    ),
]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


TIMESTAMP_CASES = {
    "2024": utc(2024, 1, 1),
    "2024-7": utc(2024, 7, 1),
    " 2024-07-5\t": utc(2024, 7, 5),
    "2024-07-05T9": utc(2024, 7, 5, 9),
    "2024-07-05 9:5": utc(2024, 7, 5, 9, 5),
    "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
    "2024-07-05T09:05:01.1234569Z": utc(2024, 7, 5, 9, 5, 1, 123456),
    "2024-07-05T09:05:01+00:00": utc(2024, 7, 5, 9, 5, 1),
    "2024-07-05T09:05:01+05:30": utc(2024, 7, 5, 3, 35, 1),
    "2024-07-05 09:05:01 UTC": utc(2024, 7, 5, 9, 5, 1),
    "2024-07-05 09:05:01 Europe/Paris": utc(2024, 7, 5, 7, 5, 1),
    "1969-12-31 23:59:59.5": utc(1969, 12, 31, 23, 59, 59, 500000),
    "0001-01-01": utc(1, 1, 1),
    "9999-12-31 23:59:59.999999": utc(9999, 12, 31, 23, 59, 59, 999999),
    **dict.fromkeys(
        [None, "", "now", "epoch", "1741253561", "123456", "2024/07/05", "-2024"]
    ),
    **dict.fromkeys(
        ["2024-13-01", "2024-02-30", "2024-07-05 24:00:00", "10:30:00", "T10:30"]
    ),
    **dict.fromkeys(
        ["2024-07-05+00:00", "10:30:00+00:00", "2024-07-05 09:05:01 Nowhere"]
    ),
    **dict.fromkeys(["2024-07-05T09:05:01.+00:00", "2024-07-05T09:05:01.+01:00"]),
}


def create_envelope_df(spark, values):
    rows = [make_message_row(offset, value) for offset, value in enumerate(values)]
    return create_source_df(spark, "trip_messages", rows).toDF(*ENVELOPE)


def test_malformed_input_nulls_only_affected_fields(spark):
    decoded_df = decode(
        create_envelope_df(spark, [value for value, _ in DECODING_CASES]), TRIPS
    )
    for row in to_records(decoded_df):
        value, expected = DECODING_CASES[row["kafka_offset"]]
        fields = {name: row[name] for name in TRIP_EVENT.names if row[name] is not None}
        assert fields == expected, value
        assert row["parse_ok"] is (expected.keys() >= {"event_id", "event_ts"}), value


def test_bronze_matches_schema_and_preserves_raw_json(spark):
    bronze_df = to_bronze(
        create_envelope_df(spark, [b" caf\xc3\xa9 \xff", None]), TRIPS
    )
    assert bronze_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BRONZE_TRIP
    ]
    rows = to_records(bronze_df.orderBy("kafka_offset"))
    assert [row["raw_json"] for row in rows] == [" café �", None]
    assert {row["trip_id"] for row in rows} == {hashlib.sha256(b"|" * 10).hexdigest()}


def test_decode_rejects_payload_field_that_shadows_envelope_column(spark):
    with pytest.raises(ValueError, match="KAFKA_KEY"):
        decode(
            create_envelope_df(spark, ["{}"]),
            TRIPS.with_fields(struct_of(KAFKA_KEY=STRING)),
        )


def test_parse_timestamp_handles_valid_and_invalid_formats(spark):
    text_df = spark.createDataFrame(
        [(text,) for text in TIMESTAMP_CASES], "text string"
    )
    parsed = to_records(
        text_df.select("text", parse_timestamp(col("text")).alias("instant"))
    )
    assert {row["text"]: row["instant"] for row in parsed} == TIMESTAMP_CASES


def test_content_hash_depends_only_on_identity_fields(spark):
    trip = {
        "vendor_id": 2,
        "pickup_ts": "a",
        "do_location_id": -7,
        "total_amount": 100.0,
    }
    events = [
        trip,
        trip | {"event_id": "again", "tip_amount": 1.0},
        trip | {"pickup_ts": "a "},
    ]
    ids = [
        row["trip_id"]
        for row in to_records(
            with_content_hash(create_source_df(spark, "trip_events", events), TRIPS)
        )
    ]
    assert (
        ids[0] == ids[1] == hashlib.sha256(b"2||a||||||-7||100.0").hexdigest() != ids[2]
    )


def spelled(number: float) -> str:
    """Format a finite double in Java notation using Python's shortest round-trip digits."""
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    candidates = (f"{number:.{digits}e}" for digits in range(1, 17))
    mantissa, exponent = next(
        text for text in candidates if float(text) == number
    ).split("e")
    return f"{mantissa}E{int(exponent)}"


def test_doubles_are_formatted_with_shortest_round_trip_digits(spark):
    rng = Random(1)
    numbers = [
        0.0,
        -0.0,
        12.5,
        1e-3,
        1e-4,
        9999999.0,
        1e7,
        1.25e7,
        2e23,
        1e23,
        2.82879384806159e17,
    ]
    numbers += [round(rng.uniform(-500, 500), 2) for _ in range(2000)]
    numbers += [
        rng.randrange(1, 10**6) * 10.0 ** rng.randrange(-12, 12) for _ in range(2000)
    ]
    numbers += [
        float(f"{rng.randrange(1, 10**9)}e{rng.randrange(-300, 290)}")
        for _ in range(2000)
    ]
    doubles_df = spark.createDataFrame(
        [(number,) for number in [*numbers, NAN, -INF]], "x double"
    )
    formatted = [
        row[0] for row in doubles_df.select(format_shortest_double(col("x"))).collect()
    ]
    assert formatted == [*map(spelled, numbers), "NaN", "-Infinity"]


def test_successive_publishes_keep_offsets_contiguous_and_preserve_per_key_order(
    spark, tmp_path
):
    log = MessageLog(spark, str(tmp_path / "log"), "trips", partitions=3)
    events = [{"event_id": f"{i:03d}", "pu_location_id": i % 5} for i in range(100)]
    for batch in (events[:60], events[60:]):
        log.publish(to_messages(create_source_df(spark, "trip_events", batch), TRIPS))

    offsets_by_partition = defaultdict(list)
    ids_by_key = defaultdict(list)
    for row in to_records(decode(log.read(), TRIPS).orderBy("kafka_offset")):
        offsets_by_partition[row["kafka_partition"]].append(row["kafka_offset"])
        ids_by_key[row["kafka_key"]].append(row["event_id"])
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(ids == sorted(ids) and len(ids) == 20 for ids in ids_by_key.values())


def test_kafka_reader_options_include_topic_and_overrides(spark):
    topic = KafkaTopic(spark, "broker:9092", "trips", options={"minPartitions": "99"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "trips",
        "minPartitions": "99",
    }
