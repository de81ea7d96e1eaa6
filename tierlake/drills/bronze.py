"""Bronze stream drills that verify exactly-once ingestion across restarts and failures."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    raise_error,
    struct,
    when,
)

from tierlake.drills.provenance import read_with_commit_label, read_with_run_number
from tierlake.layers.bronze import bronze_job, to_bronze
from tierlake.operators.lookups import Lookup
from tierlake.plans.schemas import MESSAGE_LOG
from tierlake.plans.trips import TRIPS
from tierlake.sources.broker import POSITION, MessageLog
from tierlake.sources.inputs import TRIP_TOPIC, read_input, trip_message_log
from tierlake.streaming.job import (
    CheckpointMismatch,
    RunOptions,
    StreamJob,
    run_concurrently,
)
from tierlake.streaming.replay import REPLAY_OPTIONS, Replay
from tierlake.streaming.supervisor import StreamCrashed, StreamInterrupted
from tierlake.tables.lake import Lake
from tierlake.tables.versioned import IdempotencyToken

PAUSE_AT = datetime(2025, 3, 31, tzinfo=UTC)


def bronze_restart_resume(
    spark: SparkSession, source_dir: str, pause_at: datetime = PAUSE_AT
) -> DataFrame:
    """Stop the bronze stream and restart it twice; return each message with the run that wrote it.

    Run 1 reads the log up to ``pause_at``, run 2 reads the rest, and run 3 has no new input.
    """
    replay = _split_log_at_pause(spark, source_dir, pause_at)
    job = _create_bronze_job(replay)
    run_end_versions = []
    for _ in range(3):
        if replay.pending:
            replay.deliver()
        job.run()
        run_end_versions.append(job.table.current().version)
    bronze_df = read_with_run_number(job.table, run_end_versions)
    return bronze_df.select(*POSITION, "parse_ok", "trip_id", "run_no")


def bronze_start_offsets(
    spark: SparkSession, source_dir: str, pause_at: datetime = PAUSE_AT
) -> DataFrame:
    """Start a new bronze stream at the latest offsets and return the ingested messages.

    Messages before ``pause_at`` form the backlog. The rest arrive while the stream is stopped,
    but are still ingested because the starting offsets are persisted with the checkpoint.
    """
    replay = _split_log_at_pause(spark, source_dir, pause_at)
    job = _create_bronze_job(replay, starting_offsets="latest")
    replay.deliver()
    job.run()
    replay.deliver()
    return job.run().select(*POSITION, "kafka_timestamp", "parse_ok", "trip_id")


def bronze_checkpoint_loss_replay(
    spark: SparkSession, source_dir: str, pause_at: datetime = PAUSE_AT
) -> DataFrame:
    """Simulate checkpoint loss at ``pause_at``, replay the full log, and audit each partition."""
    replay = _split_log_at_pause(spark, source_dir, pause_at)
    job = _create_bronze_job(replay)
    replay.deliver()
    job.run()
    pre_loss_version = job.table.current().version
    replay.deliver()

    job = replace(
        job, lake=Lake(spark, job.lake.data_dir, f"{job.lake.checkpoint_dir}_new")
    )
    try:
        job.run()
    except CheckpointMismatch:
        job.run(RunOptions(recover=True))

    bronze_df = read_with_run_number(
        job.table, [pre_loss_version, job.table.current().version]
    )
    return bronze_df.groupBy("kafka_topic", "kafka_partition").agg(
        count_if(col("run_no") == 1).alias("kept_rows"),
        count_if(col("run_no") == 2).alias("added_rows"),
        count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def concurrent_layer_writers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append to one bronze table from two concurrent streams, and audit each partition.

    One stream ingests the even broker partitions and the other the odd ones. Each then retries
    its last commit to simulate a lost acknowledgement.
    """
    message_log = trip_message_log(spark, source_dir)
    base_job = bronze_job(Lake.scratch(spark), TRIPS, message_log)
    jobs = [
        replace(
            base_job,
            co_writer=name,
            transform=partial(_ingest_partitions_by_parity, parity=parity),
        )
        for parity, name in enumerate(("even", "odd"))
    ]
    run_concurrently(jobs)

    table = base_job.table
    for job in jobs:
        last_seq = table.last_sequence(job.writer_id)
        table.append(
            job.transform(message_log.read()),
            IdempotencyToken(job.writer_id, last_seq or 0),
        )

    writer_names = {job.writer_id: job.co_writer for job in jobs}
    bronze_df = read_with_commit_label(
        table, "writer", lambda commit: writer_names.get(commit.writer, "")
    )
    return bronze_df.groupBy("kafka_topic", "kafka_partition", "writer").agg(
        count("*").alias("row_count"),
        count_distinct("kafka_offset").alias("distinct_offsets"),
        count_if("parse_ok").alias("parsed_rows"),
    )


def _ingest_partitions_by_parity(messages: DataFrame, parity: int) -> DataFrame:
    return to_bronze(messages.filter(pmod("kafka_partition", lit(2)) == parity), TRIPS)


def stream_failure_recovery(
    spark: SparkSession, source_dir: str, pause_at: datetime = PAUSE_AT
) -> DataFrame:
    """Run the bronze stream through a crash, a restart and an external stop.

    Returns the outcome of each attempt and the row counts visible to readers afterwards.
    """
    replay = _split_log_at_pause(spark, source_dir, pause_at)
    job = _create_bronze_job(replay)
    attempts = (
        partial(_crash_in_second_batch, job, replay),
        job.run,
        partial(_interrupt_stream, job),
    )
    report_df = None
    for attempt_number, attempt in enumerate(attempts, start=1):
        outcome, cause = _run_and_get_outcome(attempt)
        attempt_df = job.table.read().select(
            lit(attempt_number).alias("attempt"),
            lit(outcome).alias("outcome"),
            lit(cause).cast("string").alias("cause"),
            count("*").alias("visible_rows"),
            count_distinct(*POSITION).alias("visible_messages"),
        )
        report_df = (
            attempt_df if report_df is None else report_df.unionByName(attempt_df)
        )
    return report_df


def _crash_in_second_batch(job: StreamJob, replay: Replay) -> None:
    """Inject a failing final task into the second micro-batch to leave a partial write."""

    def write_or_crash(batch_df: DataFrame, token: IdempotencyToken) -> None:
        if token.sequence > 0:
            error_col = raise_error("injected fault").cast("string").alias("raw_json")
            failing_df = batch_df.sparkSession.range(1, numPartitions=1).select(
                error_col
            )
            batch_df = batch_df.unionByName(failing_df, allowMissingColumns=True)
        job.table.append(batch_df, token)

    replay.play(replace(job, write_batch=write_or_crash))


def _interrupt_stream(job: StreamJob) -> None:
    with job.start(replace(REPLAY_OPTIONS, progress_seconds=1)) as stream:
        stream.catch_up()
        stream.query.stop()
        stream.wait()


def _run_and_get_outcome(attempt: Callable[[], object]) -> tuple[str, str | None]:
    try:
        attempt()
    except StreamCrashed as exc:
        return "failed", str(exc)
    except StreamInterrupted:
        return "stopped_unexpectedly", None
    return "clean", None


def _split_log_at_pause(
    spark: SparkSession, source_dir: str, pause_at: datetime
) -> Replay:
    """Split each log partition just before its first message sent at or after ``pause_at``."""
    messages = read_input(spark, source_dir, "trip_messages")
    topic_partition = struct("topic", "msg_partition")
    split_offsets_df = (
        messages.filter(col("msg_timestamp") >= pause_at)
        .groupBy(topic_partition.alias("partition"))
        .agg(F.min("msg_offset").alias("offset"))
    )
    part = when(col("msg_offset") >= col("cut.offset"), "second").otherwise("first")
    joined_df = Lookup(split_offsets_df, "partition").attach(
        messages, topic_partition, "cut"
    )
    return Replay(
        joined_df.select(*MESSAGE_LOG.names, part.alias("part")),
        expected=("first", "second"),
    )


def _create_bronze_job(replay: Replay, starting_offsets: str = "earliest") -> StreamJob:
    spark = replay.feed.spark
    message_log = MessageLog(spark, replay.feed.path, TRIP_TOPIC, starting_offsets)
    return bronze_job(Lake.scratch(spark), TRIPS, message_log)
