"""Tests for the output tables, repairs and alerts of the data quality jobs.

All messages, including the malformed ones, are synthetic test data.
"""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.awkward import (
    INF,
    MINUTE,
    NAN,
    TICK,
    create_source_df,
    march_timestamp,
    make_message_row,
    make_bronze_row,
    write_tables,
)
from tests.comparing import assert_matches_sql, to_records, run_sql, read_source_rows
from tierlake.layers import sql as layers_sql
from tierlake.layers.bronze import to_bronze
from tierlake.plans.schemas import BRONZE_TRIP
from tierlake.plans.trips import TRIPS
from tierlake.quality import jobs, sql
from tierlake.quality.drift import decoding_differences
from tierlake.quality.units import KILOMETRES_PER_MILE
from tierlake.sources.broker import ENVELOPE

EVENT = {
    "event_id": 'say "VENDOR_ID": 1',
    "event_ts": "2025-03-01",
    "vendor_id": 2,
    "pickup_ts": None,
    "dropoff_ts": None,
    "pu_location_id": 47,
    "do_location_id": 1,
    "total_amount": 12.55,
    "payment_type": 11,
}
EVENT_JSON = json.dumps(EVENT)
UPPERCASE_KEYS_JSON = json.dumps({name.upper(): value for name, value in EVENT.items()})


def create_bronze_df(spark, *values):
    rows = [make_message_row(offset, value) for offset, value in enumerate(values)]
    return to_bronze(
        create_source_df(spark, "trip_messages", rows).toDF(*ENVELOPE), TRIPS
    )


def test_salvage_recovers_original_trips_and_skips_unrecoverable_messages(
    spark, tmp_path
):
    recoverable = {
        f"[{EVENT_JSON}, 5, {EVENT_JSON}]": [(0, "unwrapped"), (2, "unwrapped")],
        f"relay 7: {EVENT_JSON}": [(0, "trimmed")],
        UPPERCASE_KEYS_JSON: [(0, "recased")],
        EVENT_JSON[:-2]: [(0, "closed")],
        f"﻿{UPPERCASE_KEYS_JSON[:-2]}": [(0, "trimmed,recased,closed")],
    }
    truncated_total_json = EVENT_JSON[: EVENT_JSON.index("12.55") + 4]
    unrecoverable = [
        None,
        "",
        "keepalive",
        b"\xff",
        "[]",
        "{}",
        '{"event_ts": "2025"}',
        truncated_total_json,
    ]
    values = [*recoverable, *unrecoverable, EVENT_JSON]
    messages = [make_message_row(offset, value) for offset, value in enumerate(values)]
    recovered_rows = to_records(
        jobs.dead_letter_salvage(spark, write_tables(tmp_path, trip_messages=messages))
    )

    actual = sorted(
        (row["kafka_offset"], row["element_no"], row["repairs"])
        for row in recovered_rows
    )
    assert actual == [
        (offset, *repair)
        for offset, repairs in enumerate(recoverable.values())
        for repair in repairs
    ]
    expected_id = create_bronze_df(spark, EVENT_JSON).first()["trip_id"]
    for row in recovered_rows:
        assert (row["trip_id"], row["event_id"]) == (expected_id, EVENT["event_id"])
        assert row["payment_type"] == (None if "closed" in row["repairs"] else 11)


def test_dead_letters_preserve_original_bytes(spark, awkward_dir, lake):
    jobs.dead_letter_messages(spark, awkward_dir, lake)
    source_messages = {
        tuple(row.values()) for row in read_source_rows(awkward_dir, "trip_messages")
    }
    dead_letters = to_records(
        lake.table("dead_letter", TRIPS.name).read().select(*ENVELOPE)
    )
    assert (
        dead_letters
        and {tuple(row.values()) for row in dead_letters} <= source_messages
    )


def test_decoding_audit_finds_no_changes_in_sample_data(spark, large_sample_dir):
    audit_df = jobs.bronze_decoding_audit(spark, large_sample_dir)
    totals = (
        audit_df.groupBy("column_name").sum("checked_rows", "changed_rows").collect()
    )
    row_count = run_sql(large_sample_dir, "SELECT trip_id FROM bronze_trips").num_rows
    assert len(totals) == 19 and {tuple(row[1:]) for row in totals} == {(row_count, 0)}


def test_decoding_audit_counts_changed_and_lost_values(spark):
    modified_df = create_bronze_df(spark, EVENT_JSON, EVENT_JSON, None).withColumns(
        {"vendor_id": lit(3), "payment_type": lit(None).cast("int")}
    )
    audit_df = (
        decoding_differences(modified_df, TRIPS)
        .filter("changed_rows > 0")
        .drop("ingest_day")
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("payment_type", 3, 2, 0),
        ("vendor_id", 3, 3, 1),
    ]


def test_field_outage_alerts_ignore_isolated_and_consistently_missing_values(
    spark, tmp_path
):
    def get_passenger_count(hour: int, index: int) -> int | None:
        return {3: [None, 0][index % 2], 5: 1 if index else None}.get(hour, 1)

    rows = [
        make_bronze_row(
            "t",
            None,
            march_timestamp(1, hour),
            vendor_id=vendor,
            passenger_count=get_passenger_count(hour, index),
        )
        for vendor, hours in {1: range(24), 2: [0, 1], None: range(24)}.items()
        for hour in hours
        for index in range(20)
    ]
    source_dir = write_tables(tmp_path, bronze_trips=rows)
    alerts_df = jobs.field_outage_alerts(spark, source_dir)
    assert [tuple(row.values())[:5] for row in to_records(alerts_df)] == [
        (march_timestamp(1, 3), 1, 20, "passenger_count", 20)
    ]
    assert_matches_sql(alerts_df, source_dir, sql.FIELD_OUTAGES)


def test_routing_bronze_to_quarantine_and_silver_is_idempotent(
    spark, awkward_dir, lake
):
    for _ in range(2):
        jobs.quality_quarantine(spark, awkward_dir, lake)
    quarantine_df, silver_df = (
        lake.table(layer, TRIPS.name).read() for layer in ("quarantine", "silver")
    )
    valid_ids = run_sql(awkward_dir, layers_sql.VALID_BRONZE)["trip_id"].to_pylist()
    assert quarantine_df.columns == [*BRONZE_TRIP.names, "failed_rules"]
    assert quarantine_df.count() + len(valid_ids) == len(
        read_source_rows(awkward_dir, "bronze_trips")
    )
    assert sorted(row["trip_id"] for row in silver_df.collect()) == sorted(
        set(valid_ids)
    )


def test_quality_gate_holds_entire_failed_batch_without_blocking_later_records(
    spark, tmp_path, lake
):
    def make_batch(hour: int, valid_count: int) -> list[dict]:
        rows = [
            make_bronze_row(f"trip {i}", march_timestamp(1), march_timestamp(1, hour))
            for i in range(valid_count)
        ]
        return [*rows, make_bronze_row("bad", None, march_timestamp(1, hour))]

    source_dir = write_tables(
        tmp_path / "source", bronze_trips=make_batch(0, 3) + make_batch(1, 4)
    )
    jobs.quality_gate_publish(spark, source_dir, lake)
    for layer, hour in {"held": 0, "silver": 1}.items():
        rows = to_records(lake.table(layer, TRIPS.name).read())
        assert Counter(row["ingest_ts"] for row in rows) == {
            march_timestamp(1, hour): 4
        }


def test_near_duplicates_group_transitively_through_dense_cluster_within_tolerance(
    spark, tmp_path
):
    def make_trip(trip_id: str, pickup_offset, dropoff_offset) -> dict:
        timestamps = {
            "pickup_ts_parsed": march_timestamp(1) + pickup_offset,
            "dropoff_ts_parsed": march_timestamp(2) + dropoff_offset,
        }
        common_fields = {
            "vendor_id": 1,
            "pu_location_id": 1,
            "do_location_id": 1,
            "total_amount": 5.0,
        }
        return {
            **make_bronze_row(trip_id, march_timestamp(3), march_timestamp(3)),
            **timestamps,
            **common_fields,
        }

    trips = [make_trip(f"chain {i:02d}", i * MINUTE, -i * MINUTE) for i in range(40)]
    trips += [make_trip(f"crowd {i}", i * TICK, i * TICK) for i in range(2000)]
    trips += [make_trip("one tick too far", 40 * MINUTE, -40 * MINUTE - TICK)]
    groups_df = jobs.near_duplicate_trip_groups(
        spark, write_tables(tmp_path, trip_history=trips)
    )
    rows = groups_df.collect()
    assert {(row["group_id"], row["group_size"]) for row in rows} == {
        ("chain 00", 2040)
    }
    assert [row["trip_id"] for row in rows if row["survivor"]] == ["chain 00"]


def test_distances_are_converted_only_while_vendor_reports_kilometres(
    spark, tmp_path, lake
):
    km_minutes_by_vendor = {
        1: range(0),
        2: range(100, 300),
        3: range(50, 200),
        4: range(10, 20),
        None: range(0),
        5: [*range(0, 50), *range(240, 300)],
        6: [*range(40, 140), *range(175, 260)],
    }

    def make_trip(vendor: int | None, minute: int, unit_factor: float) -> dict:
        miles = 1.0 + minute % 7
        timestamp = march_timestamp(1) + minute * MINUTE
        fields = {
            "vendor_id": vendor,
            "trip_distance": miles * unit_factor,
            "fare_amount": 3 + 2.5 * miles,
        }
        return make_bronze_row(f"{vendor}/{minute}", timestamp, timestamp, **fields)

    bronze_rows = [
        make_trip(vendor, minute, KILOMETRES_PER_MILE if minute in km_minutes else 1)
        for vendor, km_minutes in km_minutes_by_vendor.items()
        for minute in range(300)
    ]
    for row, edge_case_fare in zip(bronze_rows[450:], [None, NAN, INF, 0.0, 1e6]):
        row["fare_amount"] = edge_case_fare
    history = [make_trip(1, minute, 1) for minute in range(70)]
    source_dir = write_tables(
        tmp_path / "source", bronze_trips=bronze_rows, trip_history=history
    )

    repaired = to_records(jobs.distance_unit_repair(spark, source_dir, lake))
    converted = {
        row["trip_id"]: row["trip_distance"] for row in repaired if row["converted"]
    }
    expected = {
        f"{vendor}/{minute}": 1 + minute % 7
        for vendor in (2, 3, 5, 6)
        for minute in km_minutes_by_vendor[vendor]
    }
    assert len(repaired) == len(bronze_rows) and converted == pytest.approx(expected)
    switches_df = (
        lake.table("alerts", "unit_switches").read().orderBy("vendor_id", "switched_at")
    )
    expected_revert_times = [
        minute and march_timestamp(1) + minute * MINUTE
        for minute in (None, 200, 50, None, 140, 260)
    ]
    assert [
        row["reverted_at"] for row in to_records(switches_df)
    ] == expected_revert_times
