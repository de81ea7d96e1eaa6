"""Silver stream drills that exercise the watermark and deduplication state over multiple days."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, when

from tierlake.drills.provenance import read_with_run_number
from tierlake.functions.times import utc_day
from tierlake.layers.silver import SilverOptions, silver_job
from tierlake.operators.scans import running_sum, scan
from tierlake.plans.trips import CLOCK_TOLERANCE, TRIPS
from tierlake.sources.inputs import read_input
from tierlake.streaming.job import RunOptions, StreamJob
from tierlake.streaming.replay import Replay, replay_by_day
from tierlake.tables.lake import Lake

PAUSE_AT = datetime(2025, 3, 27, tzinfo=UTC)

_INGEST_TIME_GUARD_OPTIONS = SilverOptions(
    future_guard=CLOCK_TOLERANCE, guard_clock="ingest_ts"
)


def silver_restart_resume(
    spark: SparkSession, source_dir: str, pause_at: datetime = PAUSE_AT
) -> DataFrame:
    """Stop the silver stream and restart it; return each trip with the run that wrote it.

    Run 2 restores the deduplication state and watermark from the checkpoint, so it drops
    duplicates of run 1's trips and rows that were already late when run 1 stopped.
    """
    bronze_df = read_input(spark, source_dir, "bronze_trips")
    part = when(col("ingest_ts") < pause_at, "first").otherwise("second")
    replay = Replay(bronze_df.withColumn("part", part), expected=("first", "second"))
    job = silver_job(Lake.scratch(spark), TRIPS, replay.feed)
    run_end_versions = []
    while replay.pending:
        replay.deliver()
        job.run()
        run_end_versions.append(job.table.current().version)
    silver_df = read_with_run_number(job.table, run_end_versions)
    return silver_df.select("trip_id", "run_no", "event_id", "event_ts_parsed")


def silver_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay one day of bronze per micro-batch; return the trips not dropped by the watermark."""
    return _read_accepted_trips(_run_daily_batches(spark, source_dir, SilverOptions()))


def silver_future_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like :func:`silver_late_rows`, but future-dated events cannot advance the watermark."""
    return _read_accepted_trips(
        _run_daily_batches(spark, source_dir, _INGEST_TIME_GUARD_OPTIONS)
    )


def silver_watermark_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill trips dropped by the watermark; return each silver trip with the run that wrote it.

    Run 1 is :func:`silver_late_rows`. Run 2 uses a new checkpoint and reprocesses all of bronze
    with the future guard enabled. It appends the missing trips, leaves existing rows unchanged,
    and rebuilds the state and watermark so the stream can resume.
    """
    initial_job = _run_daily_batches(spark, source_dir, SilverOptions())
    pre_recovery_version = initial_job.table.current().version
    lake = Lake(
        spark, initial_job.lake.data_dir, f"{initial_job.lake.checkpoint_dir}_new"
    )
    job = silver_job(lake, TRIPS, initial_job.source, _INGEST_TIME_GUARD_OPTIONS)
    job.run(RunOptions(recover=True))
    silver_df = read_with_run_number(
        job.table, [pre_recovery_version, job.table.current().version]
    )
    return silver_df.select("trip_id", "run_no")


def silver_dedup_within_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run silver in daily batches with bounded state; count how often each trip was written."""
    silver_df = _run_daily_batches(
        spark, source_dir, SilverOptions(forget_keys=True)
    ).table.read()
    return silver_df.groupBy("trip_id").agg(
        F.min(utc_day("ingest_ts")).alias("first_day"),
        F.max(utc_day("ingest_ts")).alias("last_day"),
        count("*").alias("copies"),
    )


def stream_progress_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run silver in daily batches; return the progress metrics of each non-empty batch."""
    job = _run_daily_batches(spark, source_dir, SilverOptions(), progress_seconds=10)
    batches_df = job.metrics.read().filter(col("num_input_rows") > 0)
    numbered_df = scan(
        batches_df,
        ["query"],
        ["batch_id"],
        shiftright("batch_id", 16),
        place=running_sum(lit(1)),
    )
    return numbered_df.select(
        (col("place") - 1).cast("int").alias("batch_no"),
        "batch_id",
        "app",
        col("query").alias("query_name"),
        "source",
        "num_input_rows",
        "input_rps",
        "processed_rps",
        col("duration_ms")["triggerExecution"].alias("duration_ms"),
    )


def _run_daily_batches(
    spark: SparkSession,
    source_dir: str,
    options: SilverOptions,
    progress_seconds: float | None = None,
) -> StreamJob:
    replay = replay_by_day(read_input(spark, source_dir, "bronze_trips"))
    job = silver_job(Lake.scratch(spark), TRIPS, replay.feed, options)
    replay.play(job, progress_seconds=progress_seconds)
    return job


def _read_accepted_trips(job: StreamJob) -> DataFrame:
    ingest_day = utc_day("ingest_ts").alias("ingest_day")
    return job.table.read().select("trip_id", ingest_day, "event_id", "event_ts_parsed")
