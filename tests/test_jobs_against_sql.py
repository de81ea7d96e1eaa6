"""Tests that jobs with a SQL equivalent match the reference query on sample and edge-case data."""

import pytest

from tests.awkward import march_timestamp, write_tables
from tests.comparing import assert_matches_sql
from tierlake.marts import jobs as marts
from tierlake.marts import sql as marts_sql


def test_next_pickup_wait_excludes_same_trip_and_simultaneous_pickups(spark, tmp_path):
    def make_trip(pickup_hour: int, dropoff_hour: int) -> dict:
        common_fields = {"vendor_id": 1, "pu_location_id": 1, "do_location_id": 1}
        timestamps = {
            "pickup_ts_parsed": march_timestamp(1, pickup_hour),
            "dropoff_ts_parsed": march_timestamp(1, dropoff_hour),
        }
        return {
            "trip_id": f"{pickup_hour} to {dropoff_hour}",
            **common_fields,
            **timestamps,
        }

    trips = [make_trip(5, 0), make_trip(9, 5), make_trip(20, 10), make_trip(20, 23)]
    source_dir = write_tables(tmp_path, trip_history=trips)
    waits_df = marts.gold_next_pickup_wait(spark, source_dir)
    assert_matches_sql(waits_df, source_dir, marts_sql.NEXT_PICKUP_WAITS)
