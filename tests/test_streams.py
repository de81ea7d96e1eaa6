"""Tests for starting, supervising and restarting streams.

All messages and failures in these tests are synthetic.
"""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tests.awkward import (
    create_source_df,
    march_timestamp,
    make_message_row,
    make_bronze_row,
    write_rows,
)
from tests.comparing import to_records, run_sql
from tierlake.drills import bronze as drills
from tierlake.drills import sql as drills_sql
from tierlake.layers import sql
from tierlake.layers.bronze import bronze_job
from tierlake.layers.rules import filter_valid_rows
from tierlake.layers.silver import silver_job
from tierlake.marts.live import daily_totals_job
from tierlake.monitoring.runs import parse_log_records, summarise_runs
from tierlake.monitoring.silences import silence_job
from tierlake.plans.schemas import BRONZE_TRIP, STORED_TRIP
from tierlake.plans.trips import TRIPS
from tierlake.sources.broker import POSITION, MessageLog
from tierlake.sources.feeds import FileFeed
from tierlake.streaming.job import (
    CheckpointMismatch,
    RunOptions,
    StreamJob,
    run_concurrently,
)
from tierlake.streaming.replay import REPLAY_OPTIONS, replay_by_day
from tierlake.streaming.supervisor import StreamCrashed, StreamInterrupted
from tierlake.tables.history import file_day
from tierlake.tables.lake import FormatUnavailable, Lake
from tierlake.tables.upkeep import delete_before


@pytest.fixture
def log_dir(tmp_path: Path) -> Path:
    directory = tmp_path / "log"
    append_message_file(directory, range(3))
    return directory


@pytest.fixture
def bronze(spark, lake, log_dir) -> StreamJob:
    return bronze_job(lake, TRIPS, MessageLog(spark, str(log_dir), "taxi_trips"))


def append_message_file(log_dir: Path, offsets: range) -> None:
    """Add a file of valid messages for distinct trips, using each offset as the event hour."""
    events = (
        {
            "event_id": "e",
            "event_ts": march_timestamp(1, offset).isoformat(),
            "total_amount": offset,
        }
        for offset in offsets
    )
    rows = [
        make_message_row(offset, json.dumps(event))
        for offset, event in zip(offsets, events)
    ]
    write_rows(log_dir / f"{offsets[0]}.parquet", "trip_messages", rows)


def read_sink_offsets(job: StreamJob) -> list[int]:
    return sorted(row["kafka_offset"] for row in job.table.read().collect())


def with_new_checkpoint(job: StreamJob) -> StreamJob:
    lake = job.lake
    return replace(
        job, lake=Lake(lake.spark, lake.data_dir, f"{lake.checkpoint_dir}_new")
    )


def crash_after_commit(job: StreamJob) -> None:
    """Run a job and fail its next batch between the table commit and the checkpoint commit."""

    def write_then_crash(batch_df, txn):
        (job.write_batch or job.table.append)(batch_df, txn)
        raise RuntimeError("power cut")

    with pytest.raises(StreamCrashed, match="power cut"):
        replace(job, write_batch=write_then_crash).run()


def test_batch_size_affects_only_ingest_time(bronze, log_dir):
    append_message_file(log_dir, range(3, 5))
    bronze.run(RunOptions(drain=True, max_batch_bytes=1))
    assert read_sink_offsets(bronze) == list(range(5))
    assert [commit.operation for commit in bronze.table.history] == [
        "create",
        "append",
        "append",
    ]


@pytest.mark.parametrize("start, landed", [(2, [2, 3]), (-1, [3]), (-2, [0, 1, 2, 3])])
def test_starting_offsets_apply_only_on_first_run(bronze, log_dir, start, landed):
    offsets = json.dumps({"taxi_trips": {"0": start}})
    replace(bronze, source=replace(bronze.source, starting_offsets=offsets)).run()
    append_message_file(log_dir, range(3, 4))
    replace(bronze, source=replace(bronze.source, starting_offsets="latest")).run()
    assert read_sink_offsets(bronze) == landed


def test_new_checkpoint_on_populated_table_requires_recovery_mode(bronze, log_dir):
    initial_rows = to_records(bronze.run().orderBy(*POSITION))
    append_message_file(log_dir, range(3, 5))
    restarted = with_new_checkpoint(bronze)
    with pytest.raises(CheckpointMismatch, match="recovery mode"):
        restarted.run()
    restarted.run(RunOptions(recover=True))
    append_message_file(log_dir, range(5, 6))
    assert to_records(restarted.run().orderBy(*POSITION))[:3] == initial_rows
    assert read_sink_offsets(restarted) == list(range(6))


def test_unavailable_format_fails_before_stream_starts(spark, lake, bronze):
    invalid_lake = Lake(spark, lake.data_dir, lake.checkpoint_dir, "no_such_format")
    with pytest.raises(FormatUnavailable, match="no_such_format"):
        replace(bronze, lake=invalid_lake).run()
    assert not Path(lake.checkpoint_dir).exists()


def test_rejects_unsupported_output_mode(bronze):
    with pytest.raises(ValueError, match="update"):
        bronze.run(RunOptions(drain=True, output_mode="update"))


def test_batch_replay_is_idempotent_and_still_updates_state(spark, lake):
    rows = [make_bronze_row("a", march_timestamp(1, 12), march_timestamp(1))]
    rows += [
        make_bronze_row("a", march_timestamp(2), march_timestamp(2)),
        make_bronze_row("late", march_timestamp(1), march_timestamp(2)),
    ]
    rows += [make_bronze_row("b", march_timestamp(2), march_timestamp(2))]
    replay = replay_by_day(create_source_df(spark, "bronze_trips", rows))
    job = silver_job(lake, TRIPS, replay.feed)
    replay.deliver()
    crash_after_commit(job)
    job.run()
    replay.deliver()
    assert sorted(row["trip_id"] for row in job.run().collect()) == ["a", "b"]


def test_live_totals_count_replayed_batch_once(spark, lake, tmp_path):
    trip = {
        "event_ts_parsed": march_timestamp(1),
        "vendor_id": None,
        "total_amount": 2.0,
    }
    write_rows(tmp_path / "trips/0.parquet", "trip_history", [trip, trip])
    job = daily_totals_job(lake, FileFeed(spark, str(tmp_path / "trips"), STORED_TRIP))
    crash_after_commit(job)
    write_rows(tmp_path / "trips/1.parquet", "trip_history", [trip])
    assert [tuple(row)[1:] for row in job.run().collect()] == [(None, 3, 6.0, 2)]


def test_live_totals_rewrite_only_affected_day_partitions(spark, lake, tmp_path):
    job = daily_totals_job(lake, FileFeed(spark, str(tmp_path / "trips"), STORED_TRIP))
    for batch_no, days in enumerate([(1, 2), (2, 3)]):
        trips = [{"event_ts_parsed": march_timestamp(day)} for day in days]
        write_rows(tmp_path / f"trips/{batch_no}.parquet", "trip_history", trips)
        job.run()
    assert list(map(file_day, job.table.current().removed)) == ["2025-03-02"]
    delete_before(job.table, march_timestamp(2, 12))
    totals = sorted(
        (row["event_day"].day, row["trips"]) for row in to_records(job.table.read())
    )
    assert totals == [(2, 2), (3, 1)]


def test_open_alert_closes_after_restart(spark, lake):
    vendor_events = [
        (1, march_timestamp(1)),
        (2, march_timestamp(1, 1)),
        (1, march_timestamp(2)),
    ]
    rows = [
        make_bronze_row("t", None, ingest_ts, vendor_id=vendor_id)
        for vendor_id, ingest_ts in vendor_events
    ]
    replay = replay_by_day(create_source_df(spark, "bronze_trips", rows))
    job = silence_job(lake, replay.feed)
    replay.deliver()
    crash_after_commit(job)
    assert [tuple(row.values()) for row in to_records(job.table.read())] == [
        (1, march_timestamp(1), None)
    ]
    replay.deliver()
    alerts = [tuple(row.values()) for row in to_records(job.run().orderBy("vendor_id"))]
    assert alerts == [
        (1, march_timestamp(1), march_timestamp(2)),
        (2, march_timestamp(1, 1), None),
    ]


def test_failed_task_commits_nothing_and_reports_root_cause(bronze, caplog):
    caplog.set_level(logging.INFO, "tierlake")
    offset_check = assert_true(col("kafka_offset") != 2, "meter on fire").isNull()
    with pytest.raises(StreamCrashed) as exc_info:
        replace(
            bronze, transform=lambda df: bronze.transform(df.filter(offset_check))
        ).run()
    assert "meter on fire" in str(exc_info.value).splitlines()[0]
    assert exc_info.value.__cause__ is not None
    assert json.loads(caplog.messages[-1])["event"] == "stream_failed"
    assert read_sink_offsets(bronze) == []
    bronze.run()
    assert read_sink_offsets(bronze) == [0, 1, 2]


def test_one_failure_stops_all_concurrent_streams(spark, bronze):
    def fail_write(batch_df, txn):
        raise RuntimeError("no room")

    with pytest.raises(StreamCrashed, match="no room"):
        run_concurrently(
            [bronze, replace(bronze, layer="copy", write_batch=fail_write)],
            REPLAY_OPTIONS,
        )
    assert not spark.streams.active


def test_external_stop_raises_only_when_monitored(bronze):
    unmonitored = bronze.start(REPLAY_OPTIONS)
    unmonitored.query.stop()
    unmonitored.wait()
    assert not bronze.metrics.in_use()

    monitored = bronze.start(replace(REPLAY_OPTIONS, progress_seconds=1))
    monitored.query.stop()
    with pytest.raises(StreamInterrupted):
        monitored.wait()


def test_run_logs_parse_into_run_summary(spark, bronze, caplog):
    caplog.set_level(logging.INFO, "tierlake")
    bronze.run(RunOptions(drain=True, progress_seconds=60))
    events = [json.loads(line)["event"] for line in caplog.messages]
    assert events == [
        "bronze_starting",
        "stream_started",
        "stream_batch_completed",
        "stream_terminated_cleanly",
    ]
    lines = [
        {"run_id": 1, "line_no": line_no, "log_text": line}
        for line_no, line in enumerate(caplog.messages)
    ]
    runs_df = summarise_runs(create_source_df(spark, "run_logs", lines))
    summary = runs_df.select("query_name", "batches", "input_rows", "outcome").first()
    assert tuple(summary) == ("bronze_taxi_trips", 1, 3, "clean")


def test_failure_drill_reports_each_outcome_and_commits_atomically(spark, awkward_dir):
    attempts = to_records(
        drills.stream_failure_recovery(spark, awkward_dir).orderBy("attempt")
    )
    counts_sql = f"SELECT count(*) FILTER (NOT after_pause), count(*) FROM ({drills_sql.MESSAGES_WITH_PAUSE_FLAG})"
    pre_pause_count, total_count = (
        run_sql(awkward_dir, counts_sql).to_pylist()[0].values()
    )
    assert [
        (row["outcome"], row["visible_rows"], row["visible_messages"])
        for row in attempts
    ] == [
        ("failed", pre_pause_count, pre_pause_count),
        ("clean", total_count, total_count),
        ("stopped_unexpectedly", total_count, total_count),
    ]
    assert "injected fault" in attempts[0]["cause"]
    assert attempts[1]["cause"] is attempts[2]["cause"] is None


def test_future_guard_uses_elapsed_time_across_dst_transition(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    rows = [
        make_bronze_row(
            str(minute), march_timestamp(30, 1, minute), march_timestamp(30, 0, 58)
        )
        for minute in (2, 8, 9)
    ]
    valid_df = filter_valid_rows(
        create_source_df(spark, "bronze_trips", rows),
        TRIPS.with_future_guard("10 minutes"),
    )
    assert sorted(row["trip_id"] for row in valid_df.collect()) == ["2", "8"]


def test_log_parser_skips_json_with_trailing_text(spark):
    messages = [
        '{"batch_id": 1}',
        '{"batch_id": 2} and more',
        '{"batch_id": 3}, "x": 1',
    ]
    lines = [
        {"run_id": 1, "line_no": line_no, "log_text": text}
        for line_no, text in enumerate(messages)
    ]
    records = parse_log_records(create_source_df(spark, "run_logs", lines)).collect()
    assert [row["batch_id"] for row in records] == [1]
