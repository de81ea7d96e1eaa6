"""Tests for the silver stream's watermark and deduplication state."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import (
    MINUTE,
    TICK,
    create_source_df,
    march_timestamp,
    make_bronze_row,
    write_tables,
)
from tests.comparing import (
    to_records,
    run_sql,
    read_source_rows,
)
from tierlake.drills import silver as drills
from tierlake.layers import sql
from tierlake.layers.silver import SilverOptions, silver_job
from tierlake.monitoring.jobs import silver_state_audit
from tierlake.monitoring.state import audit_dedup_state
from tierlake.plans.schemas import BRONZE_TRIP
from tierlake.plans.trips import TRIPS
from tierlake.streaming.replay import replay_by_day

HOUR = 60 * MINUTE


@pytest.mark.parametrize("thin_first", [True, False])
def test_late_data_watermark_lags_one_batch_and_is_inclusive(spark, lake, thin_first):
    max_event_ts = march_timestamp(1, 20) + 999 * TICK
    watermark = march_timestamp(1, 19)
    rows = [
        make_bronze_row(
            "before 1970", datetime(1950, 1, 1, tzinfo=UTC), march_timestamp(1)
        ),
        make_bronze_row("newest", max_event_ts, march_timestamp(1)),
        make_bronze_row(
            "invalid", march_timestamp(9), march_timestamp(1), fare_amount=-1.0
        ),
        make_bronze_row("old but next", march_timestamp(1, 1), march_timestamp(2)),
        make_bronze_row("at the limit", watermark, march_timestamp(3)),
        make_bronze_row("just on time", watermark + TICK, march_timestamp(3)),
        make_bronze_row("late, then on time", watermark, march_timestamp(3)),
        make_bronze_row("late, then on time", max_event_ts, march_timestamp(4)),
        make_bronze_row("late and on time", watermark, march_timestamp(4)),
        make_bronze_row("late and on time", max_event_ts, march_timestamp(4)),
        make_bronze_row("old but next", march_timestamp(4), march_timestamp(4)),
    ]
    replay = replay_by_day(create_source_df(spark, "bronze_trips", rows).coalesce(1))
    job = silver_job(lake, TRIPS, replay.feed, SilverOptions(thin_first=thin_first))
    replay.play(job)
    written = [
        (row["trip_id"], row["event_ts_parsed"]) for row in to_records(job.table.read())
    ]
    assert sorted(written) == [
        ("before 1970", datetime(1950, 1, 1, tzinfo=UTC)),
        ("just on time", watermark + TICK),
        ("late and on time", max_event_ts),
        ("late, then on time", max_event_ts),
        ("newest", max_event_ts),
        ("old but next", march_timestamp(1, 1)),
    ]


def get_allowed_write_outcomes(source_dir: str) -> dict[str, set[tuple]]:
    """Return each trip's allowed (first day, last day, copies) outcomes after deduplication."""
    days = sorted(
        {
            row["ingest_ts"].date()
            for row in read_source_rows(source_dir, "bronze_trips")
        }
    )
    event_times = {day: defaultdict(set) for day in days}
    for row in run_sql(source_dir, sql.VALID_BRONZE).to_pylist():
        event_times[row["ingest_ts"].date()][row["trip_id"]].add(row["event_ts_parsed"])

    # watermarks[n] is computed from the batches before batch n.
    watermarks = [datetime.min.replace(tzinfo=UTC)]
    for day in days:
        candidates = [
            max(timestamps) - HOUR for timestamps in event_times[day].values()
        ]
        candidates = [
            ts - timedelta(microseconds=ts.microsecond % 1000) for ts in candidates
        ]
        watermarks.append(max([watermarks[-1], *candidates]))

    states_by_trip = defaultdict(lambda: {(None, ())})
    for batch_no, day in enumerate(days):
        for trip_id, timestamps in event_times[day].items():
            on_time = [ts for ts in timestamps if ts > watermarks[max(batch_no - 1, 0)]]
            next_states = set()
            for last_ts, write_days in states_by_trip[trip_id]:
                already_written = last_ts is not None and write_days[-1] < day
                if not on_time or (
                    already_written and last_ts + HOUR > watermarks[batch_no - 1]
                ):
                    next_states.add((last_ts, write_days))
                else:
                    next_states |= {(ts, (*write_days, day)) for ts in on_time}
            states_by_trip[trip_id] = next_states
    outcomes = {
        trip_id: {
            (write_days[0], write_days[-1], len(write_days))
            for _, write_days in states
            if write_days
        }
        for trip_id, states in states_by_trip.items()
    }
    return {trip_id: allowed for trip_id, allowed in outcomes.items() if allowed}


def test_dedup_within_watermark_produces_an_allowed_outcome(spark, source_dir):
    allowed = get_allowed_write_outcomes(source_dir)
    written = to_records(drills.silver_dedup_within_watermark(spark, source_dir))
    assert sorted(row["trip_id"] for row in written) == sorted(allowed)
    for row in written:
        assert (row["first_day"], row["last_day"], row["copies"]) in allowed[
            row["trip_id"]
        ]


def test_expired_ids_are_evicted_from_state_and_can_be_written_again(spark, lake):
    rows = [
        make_bronze_row("forgotten", march_timestamp(1, 10), march_timestamp(1)),
        make_bronze_row("returns", march_timestamp(1, 10), march_timestamp(1)),
        make_bronze_row(
            "remembered", march_timestamp(1, 10) + 1000 * TICK, march_timestamp(1)
        ),
        make_bronze_row("newest", march_timestamp(1, 12), march_timestamp(1)),
        make_bronze_row("newest", march_timestamp(1, 12), march_timestamp(2)),
        make_bronze_row("returns", march_timestamp(1, 12), march_timestamp(3)),
        make_bronze_row("remembered", march_timestamp(1, 12), march_timestamp(3)),
    ]
    replay = replay_by_day(create_source_df(spark, "bronze_trips", rows))
    job = silver_job(lake, TRIPS, replay.feed, SilverOptions(forget_keys=True))
    replay.play(job)
    copies = Counter(row["trip_id"] for row in to_records(job.table.read()))
    assert copies == {"forgotten": 1, "returns": 2, "remembered": 1, "newest": 1}
    missing_from_state = to_records(
        audit_dedup_state(job, TRIPS).filter("state_partition is null")
    )
    assert [row["ids"] for row in missing_from_state] == [1]


def test_state_audit_accounts_for_every_id(spark, tmp_path, lake):
    ages = {
        "old": 3 * HOUR,
        "border": 2 * HOUR,
        "recent": 2 * HOUR - TICK,
        "newest": 0 * HOUR,
    }
    rows = [
        make_bronze_row(trip_id, march_timestamp(2) - age, march_timestamp(2))
        for trip_id, age in ages.items()
    ]
    source_dir = write_tables(tmp_path / "source", bronze_trips=rows)
    totals = [F.sum(name) for name in ("ids", "unwritten_ids", "releasable_ids")]
    assert tuple(silver_state_audit(spark, source_dir, lake).agg(*totals).first()) == (
        4,
        0,
        2,
    )

    job = replace(silver_job(lake, TRIPS), source=None)
    job.table.overwrite(job.table.read().filter("trip_id != 'recent'"))
    assert tuple(audit_dedup_state(job, TRIPS).agg(*totals).first()) == (4, 1, 2)


def test_progress_has_one_record_per_day_with_input_row_count(spark, source_dir):
    batches = to_records(
        drills.stream_progress_records(spark, source_dir).orderBy("batch_no")
    )
    daily_counts = Counter(
        row["ingest_ts"].date() for row in read_source_rows(source_dir, "bronze_trips")
    )
    assert [batch["num_input_rows"] for batch in batches] == [
        daily_counts[day] for day in sorted(daily_counts)
    ]
    assert [batch["batch_no"] for batch in batches] == list(range(len(daily_counts)))
    assert sorted({batch["batch_id"] for batch in batches}) == [
        batch["batch_id"] for batch in batches
    ]
    labels = {(batch["app"], batch["query_name"], batch["source"]) for batch in batches}
    assert labels == {("tierlake_silver", "silver_taxi_trips", "bronze_taxi_trips")}
    assert all(
        batch["duration_ms"] >= 0 and batch["processed_rps"] >= 0 for batch in batches
    )


def test_stream_without_input_has_empty_metrics_table(spark, tmp_path):
    assert drills.stream_progress_records(spark, write_tables(tmp_path)).isEmpty()
