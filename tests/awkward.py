"""Small edge-case source tables with ties, boundary values, nulls, NaN and one hot key each.

All rows, including the corrupted messages and the log lines, are synthetic test data.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tierlake.plans.schemas import TRIP_EVENT
from tierlake.sources.inputs import INPUT_SCHEMAS

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
NAN, INF = math.nan, math.inf

_offsets = count()


def march_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, 1, hour, minute, tzinfo=UTC) + timedelta(days=day - 1)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using a source table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from rows using a source table's schema. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))
    )


def make_bronze_row(
    trip_id: str,
    event_time: datetime | None,
    ingest_time: datetime,
    **overrides: object,
) -> dict:
    """Build a bronze row with valid defaults, then apply ``overrides``."""
    position = {
        "kafka_topic": "t",
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
    }
    timestamps = {"event_ts_parsed": event_time, "ingest_ts": ingest_time}
    return {
        **position,
        **timestamps,
        "parse_ok": True,
        "trip_id": trip_id,
        "event_id": "e",
        **overrides,
    }


def make_message_row(
    offset: int, value: bytes | str | None, partition: int = 0
) -> dict:
    """Build a message log row."""
    position = {"topic": "taxi_trips", "msg_partition": partition, "msg_offset": offset}
    return {
        **position,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder``. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    history = _generate_trip_history(rng)
    return write_tables(
        folder,
        trip_history=history,
        bronze_trips=_generate_bronze_trips(rng, history),
        trip_messages=_generate_messages(rng),
        trip_events=_generate_trip_events(rng),
        run_logs=_generate_run_logs(rng),
        events=_generate_app_events(rng),
        taxi_zones=[
            {
                "location_id": 1,
                "zone_name": "Quay",
                "district": "North",
                "zone_kind": "business",
            },
            {
                "location_id": 2,
                "zone_name": "Quay",
                "district": "North",
                "zone_kind": None,
            },
            {
                "location_id": 3,
                "zone_name": None,
                "district": None,
                "zone_kind": "terminal",
            },
            {
                "location_id": 4,
                "zone_name": "Idle",
                "district": "north ",
                "zone_kind": "business",
            },
            {
                "location_id": 47,
                "zone_name": "Église",
                "district": None,
                "zone_kind": "nightlife",
            },
            {
                "location_id": 2**32 + 1,
                "zone_name": "Far",
                "district": "",
                "zone_kind": None,
            },
        ],
    )


def _random_timestamp(rng: Random, days: list[int]) -> datetime:
    aligned_time = march_timestamp(
        rng.choice(days),
        rng.choice([0, 11, 12, 23]),
        rng.choice([0, 0, 10, 20, 30, 50]),
    )
    return aligned_time + rng.choice([0, 0, 0, 1, -1, 999]) * TICK


def _random_trip(rng: Random, event_time: datetime, dirt: float) -> dict:
    def sample_value(valid_values: list, invalid_values: list) -> object:
        return rng.choice(invalid_values if rng.random() < dirt else valid_values)

    pickup = event_time - rng.choice([10, 11, 12, 30]) * MINUTE
    dropoff = pickup + sample_value([0, 1, 10, 10, 11, 180, 181, 10**6], [-1]) * MINUTE
    timestamps = {
        "event_ts": event_time,
        "pickup_ts": rng.choice([pickup] * 9 + [None]),
        "dropoff_ts": rng.choice([dropoff] * 9 + [None]),
    }
    return {
        "event_id": rng.choice([f"e{rng.randrange(300)}"] * 9 + [""]),
        "vendor_id": rng.choice([1, 1, 1, 2, 7, None]),
        "pu_location_id": rng.choice([47, 47, 47, 47, 1, 2, 3, 999, None]),
        "do_location_id": rng.choice([1, 1, 1, 1, 47, 2, 3, 0, None]),
        "passenger_count": sample_value([1, 1, 1, 2, None], [0, -1]),
        "trip_distance": sample_value(
            [2.0] * 8 + [1.0, 8.0, 0.0, -0.0, 40.0, NAN, INF, None], [-1.0]
        ),
        "fare_amount": sample_value([10.0] * 8 + [7.5, 0.0, -0.0, NAN, None], [-INF]),
        "tip_amount": sample_value([0.0] * 6 + [-0.0, 2.5, INF, None], [-0.5]),
        "total_amount": sample_value(
            [12.5] * 8 + [0.0, -0.0, 1e-4, 1.25e7, NAN, INF, None], [-3.0]
        ),
        "payment_type": rng.choice([1] * 6 + [2, None]),
        "ratecode_id": rng.choice([1] * 8 + [None]),
        **{name: ts and ts.isoformat() for name, ts in timestamps.items()},
        **{f"{name}_parsed": ts for name, ts in timestamps.items()},
    }


def _generate_trip_history(rng: Random) -> list[dict]:
    rows = []
    for i in range(500):
        ingest_time = _random_timestamp(rng, [3, 4, 9, 10, 11, 17, 17, 18])
        clock_reset_time = (
            datetime(1970, 1, 1, tzinfo=UTC) - rng.choice([0, 5, 90, 10**7]) * MINUTE
        )
        event_time = rng.choice(
            [ingest_time] * 30 + [ingest_time - timedelta(days=7), clock_reset_time]
        )
        trip = _random_trip(rng, event_time, dirt=0)
        rows.append({**trip, "trip_id": f"t{i}", "silver_ingest_ts": ingest_time})
    return rows


def _generate_bronze_trips(rng: Random, history: list[dict]) -> list[dict]:
    rows = {}
    for _ in range(600):
        ingest_time = _random_timestamp(rng, [23, 24, 25, 26, 27, 29, 30])
        existing_trip = rng.choice(history[:40])
        lag = (
            rng.choice([0, 0, 0, 10, 30, 60, 1440, 1500, 2940, 4320, -10, -11]) * MINUTE
        )
        trip_id, event_time = rng.choice(
            [
                ("hot", ingest_time - lag),
                (f"n{rng.randrange(150)}", ingest_time - lag),
                (
                    existing_trip["trip_id"],
                    existing_trip["event_ts_parsed"]
                    + rng.choice([-1, 0, 0, 1, 2]) * TICK,
                ),
            ]
        )
        row = _random_trip(rng, event_time, dirt=0.04)
        if rng.random() < 0.03:
            trip_id = "blank"
            row = {"event_id": row["event_id"], "pickup_ts": rng.choice(["", None])}
        position = (
            rng.choice(["a", "b"]),
            rng.randrange(2),
            rng.choice([0, 2**18 - 30]) + rng.randrange(90),
        )
        rows[ingest_time, position] = {
            **row,
            **dict(zip(("kafka_topic", "kafka_partition", "kafka_offset"), position)),
            "kafka_timestamp": [ingest_time, ingest_time - lag, None][position[2] % 3],
            "kafka_key": ["pu:47", "pu:47", "pu:1", "", None][position[2] % 5],
            "ingest_ts": ingest_time,
            "trip_id": trip_id,
            "parse_ok": ingest_time.day != 25 and rng.random() < 0.95,
            "event_ts_parsed": rng.choice([event_time] * 30 + [None]),
            "raw_json": rng.choice(
                [
                    None,
                    '{"congestion_fee": 1, "app_version": "é"}',
                    '{"congestion_fee": "waived", "app_version": 5}',
                    '{"Congestion_fee": 2.5, "device": {"app_version": "1"}}',
                    '{"congestion_fee": 2.5, "app_ver',
                ]
            ),
        }
    return list(rows.values())


def _random_payload(rng: Random, sent_at: datetime) -> dict:
    trip = _random_trip(rng, sent_at, dirt=0.04)
    return {name: trip[name] for name in TRIP_EVENT.names}


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for offset in range(300):
        partition = rng.choice([0, 0, 1, 2, 5])
        sent_at = _random_timestamp(
            rng, [30] if partition == 2 or offset < 100 else [30, 31, 32]
        )
        payload = json.dumps(_random_payload(rng, sent_at))
        malformed_payloads = [
            None,
            b"",
            b" \t\r\n",
            b"\x01\xff",
            b"{}",
            b"null",
            payload[:70].encode(),
            f"[{payload}]".encode(),
            f"{payload} relayed".encode(),
            payload.replace('"', "'").encode(),
            payload.replace("event_id", "EVENT_ID").encode(),
            f'{payload[:-1]}, "event_ts": null, "note": null, "note": {{"a": 1}}}}'.encode(),
            f'{payload[:-1]}, "vendor_id": "2", "passenger_count": 1.0, "tip_amount": [1]}}'.encode(),
        ]
        rows.append(
            {
                "topic": rng.choice(["taxi_trips"] * 5 + ["replayed"]),
                "msg_partition": partition,
                "msg_offset": offset * 3,
                "msg_timestamp": rng.choice([sent_at] * 9 + [None]),
                "msg_key": (
                    None
                    if partition == 5
                    else rng.choice([b"pu:47", b"pu:1", b"", None])
                ),
                "msg_value": (
                    rng.choice(malformed_payloads)
                    if rng.random() < 0.3
                    else payload.encode()
                ),
            }
        )
    return rows


def _generate_trip_events(rng: Random) -> list[dict]:
    events = [
        {**_random_payload(rng, _random_timestamp(rng, [5])), "event_id": f"x{i}"}
        for i in range(200)
    ]
    for event in events[::20]:
        event["event_ts"] = rng.choice(
            ["", "pending", "1741253561", "2025-03-05 11:00:00"]
        )
    return events + events[:10]


def _generate_run_logs(rng: Random) -> list[dict]:
    rows = []
    terminal_events = [
        "stream_failed",
        "stream_stopped_unexpectedly",
        "stream_terminated_cleanly",
    ]
    for run_id, length in enumerate([200, 1, 2, 5, 8, 20, 20, 30, 40]):
        for line_no in range(2**16 - length // 2, 2**16 + length):
            record = {
                "event": rng.choice(
                    ["stream_batch_completed"] * 30
                    + terminal_events
                    + ["stream_started"]
                ),
                "query": rng.choice(["bronze"] * 6 + ["silver", None]),
                "timestamp": rng.choice(
                    [_random_timestamp(rng, [24, 25]).isoformat()] * 9 + ["soon"]
                ),
                "batch_id": rng.choice(
                    [line_no] * 9 + [line_no + 5, 0, 1.5, "7", None]
                ),
                "num_input_rows": rng.choice([0, 10, 2**40, None]),
                "input_rps": rng.choice([1.5, 3, None, "fast"]),
                "duration_ms": rng.choice(
                    [
                        {"triggerExecution": ms}
                        for ms in (10_000, "long", *range(10_001, 10_009))
                    ]
                    + [None, 12]
                ),
                "error": rng.choice(
                    ["disk full\n\tat task", "lost", "", "\nlate", None]
                ),
            }
            text = json.dumps(record)
            line = rng.choice(
                [text] * 20 + ["", "WARN slow", text[:-1], f"{text} x", f"[{text}]"]
            )
            rows += [
                {"run_id": run_id, "line_no": line_no, "log_text": line}
            ] * rng.choice([1, 1, 2])
    return rows


def _generate_app_events(rng: Random) -> list[dict]:
    return [
        {
            "event_id": rng.randrange(150),
            "ts": rng.choice(
                [
                    march_timestamp(1),
                    march_timestamp(1) - TICK,
                    march_timestamp(1, 0, 30),
                    None,
                ]
            ),
            "user_id": rng.choice([1, 2, None]),
            "event_type": rng.choice(["click", "Click", "click ", "", None]),
            "value": rng.choice([1.0, -0.0, -1.0, NAN, None]),
            "props": rng.choice(
                ['{"k": 1}'] * 5 + ['{"k": 1.0}', '{"k": 3000000000}', "{", None]
            ),
        }
        for _ in range(300)
    ]
