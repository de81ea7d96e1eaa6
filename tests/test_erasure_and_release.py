"""Tests for jobs that modify multiple tables and must be safe to retry after a partial failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import create_source_df, march_timestamp, make_bronze_row
from tierlake.functions.identity import empty_content_hash
from tierlake.layers.rules import rejected_rows
from tierlake.layers.silver import overwrite_silver
from tierlake.plans.trips import TRIPS
from tierlake.quality import release
from tierlake.sources import folders
from tierlake.tables.upkeep import purge_history

BLANK_TRIP_ID = empty_content_hash(TRIPS.identity)


def create_trips_df(spark, table: str, *trips: tuple):
    rows = [
        make_bronze_row(trip_id, march_timestamp(1), march_timestamp(1), **fields)
        for trip_id, fields in trips
    ]
    return create_source_df(spark, table, rows)


def read_sorted_column(lake, layer: str, column: str) -> list:
    return sorted(row[column] for row in lake.table(layer, TRIPS.name).read().collect())


def fail_at_call(monkeypatch, module, func_name: str, call_number: int) -> None:
    calls = []
    original_func = getattr(module, func_name)

    def call_or_fail(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise RuntimeError("made-up power cut")
        return original_func(*args)

    monkeypatch.setattr(module, func_name, call_or_fail)


def test_purge_history_lists_files_from_previous_runs_without_deleting(
    spark, lake, monkeypatch
):
    table = lake.versioned("layer", "numbers")
    old_files = [f"{table.path}/{path}" for path in table.append(spark.range(1)).added]
    monkeypatch.setattr(folders, "_made_here", set())
    table.overwrite(spark.range(2))
    assert purge_history(table) == sorted(old_files) and all(
        Path(path).exists() for path in old_files
    )


def test_quarantine_release_can_be_retried_after_failure_between_commits(
    spark, lake, monkeypatch
):
    passenger_counts = [("stored", 0), ("new", 0), ("new", 0), ("negative", -1)]
    bronze_df = create_trips_df(
        spark,
        "bronze_trips",
        *((trip_id, {"passenger_count": n}) for trip_id, n in passenger_counts),
    )
    lake.table("quarantine", TRIPS.name).append(rejected_rows(bronze_df, TRIPS))
    overwrite_silver(
        lake,
        TRIPS,
        create_trips_df(spark, "trip_history", ("stored", {"passenger_count": 2})),
    )
    correction = {"passenger_count": "if(passenger_count = 0, 1, passenger_count)"}

    fail_at_call(monkeypatch, release, "delete_keys", 1)
    with pytest.raises(RuntimeError, match="power cut"):
        release.release_quarantined_rows(lake, TRIPS, correction)
    release.release_quarantined_rows(lake, TRIPS, correction)
    assert read_sorted_column(lake, "silver", "passenger_count") == [1, 2]
    assert read_sorted_column(lake, "quarantine", "trip_id") == ["negative"]
