"""Tests for streaming reads from a versioned table."""

import time
from pathlib import Path

import pytest

from tierlake.session import preferring
from tierlake.streaming.job import RunOptions, StreamJob, UnsafeOptions
from tierlake.streaming.replay import REPLAY_OPTIONS
from tierlake.tables.lake import Lake
from tierlake.tables.merge import merge_newer
from tierlake.tables.upkeep import delete_keys


@pytest.fixture
def job(spark, tmp_path) -> StreamJob:
    lake = Lake(spark, str(tmp_path / "the data"), str(tmp_path / "the checkpoints"))
    source = lake.versioned("layer", "numbers")
    source.append(create_single_row_df(spark, 0))
    return StreamJob(
        lake, "copy", "numbers", source, transform=lambda df: df.select("id")
    )


def create_single_row_df(spark, row_id: int, timestamp: int = 0):
    return spark.range(row_id, row_id + 1, numPartitions=1).selectExpr(
        "id", f"{timestamp} as time"
    )


def read_sink_ids(job: StreamJob) -> list[int]:
    return sorted(row["id"] for row in job.table.read().collect())


def count_latest_manifest_files(job: StreamJob) -> int:
    manifests = Path(job.checkpoint.path, "inbox/_spark_metadata").glob("*.compact")
    return max(manifests, key=lambda path: int(path.stem)).read_text().count("\n")


def test_trigger_scans_only_recent_commits_without_data_loss(spark, job):
    with job.start(REPLAY_OPTIONS) as stream:
        for row_id in range(1, 13):
            job.source.append(create_single_row_df(spark, row_id))
            stream.catch_up()
            assert count_latest_manifest_files(job) <= 3
    for row_id in range(13, 16):
        job.source.append(create_single_row_df(spark, row_id))
        job.run()
    assert count_latest_manifest_files(job) <= 3 and read_sink_ids(job) == list(
        range(16)
    )


def test_stream_detects_appends_and_loses_no_data_after_immediate_stops(spark, job):
    for row_id in range(1, 4):
        job.source.append(create_single_row_df(spark, row_id))
        job.start(REPLAY_OPTIONS).stop()
    with job.start(REPLAY_OPTIONS):
        job.source.append(create_single_row_df(spark, 4))
        deadline = time.monotonic() + 60
        while len(read_sink_ids(job)) < 5 and time.monotonic() < deadline:
            time.sleep(0.2)
    assert read_sink_ids(job) == list(range(5))


def test_max_batch_bytes_splits_backlog_and_requires_drain_mode(spark, job):
    job.run()
    for row_id in range(1, 4):
        job.source.append(create_single_row_df(spark, row_id))
    with pytest.raises(UnsafeOptions, match="drain"):
        job.start(RunOptions(max_batch_bytes=1))
    job.run(RunOptions(drain=True, max_batch_bytes=1))
    assert read_sink_ids(job) == [0, 1, 2, 3] and len(job.table.history) == 5


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context, second_context = (preferring(spark, {key: "3"}) for _ in range(2))
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None
