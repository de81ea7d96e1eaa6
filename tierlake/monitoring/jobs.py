"""Named monitoring jobs over the tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.layers.silver import silver_job
from tierlake.monitoring import delivery, lateness, runs
from tierlake.monitoring.batching import estimate_trigger_costs
from tierlake.monitoring.silences import silence_job
from tierlake.monitoring.state import audit_dedup_state
from tierlake.plans.trips import CLOCK_TOLERANCE, TRIPS
from tierlake.sources.broker import ENVELOPE
from tierlake.sources.inputs import get_input_source, read_input
from tierlake.streaming.replay import replay_by_day
from tierlake.tables.lake import Lake

CANDIDATE_DELAY_MINUTES = (10, 30, 60, 360, 1440, 4320)
CANDIDATE_WAIT_MINUTES = (0, 10, 60, 360, 1440)
CANDIDATE_TRIGGER_SECONDS = (1, 10, 60, 300, 1800)


def duplicate_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicates by cause: log re-reads, producer retries or trips resent as new events."""
    return delivery.count_duplicates_by_cause(
        read_input(spark, source_dir, "bronze_trips")
    )


def offset_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the offset ranges that are missing from bronze or were ingested more than once."""
    return delivery.find_offset_anomalies(read_input(spark, source_dir, "bronze_trips"))


def partition_key_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure message key skew across broker partitions."""
    return delivery.compute_partition_load(
        read_input(spark, source_dir, "trip_messages").toDF(*ENVELOPE)
    )


def key_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the broker log preserves event order for each message key."""
    return delivery.check_key_ordering(read_input(spark, source_dir, "bronze_trips"))


def bronze_ingest_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the bronze stream's hourly consumer lag for each broker partition."""
    return delivery.compute_ingest_backlog(
        read_input(spark, source_dir, "bronze_trips")
    )


def broker_replay_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the broker offset ranges to replay to rebuild each event hour."""
    return delivery.compute_replay_ranges(read_input(spark, source_dir, "bronze_trips"))


def trigger_interval_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate bronze batch sizes and wait times for each candidate trigger interval."""
    messages = read_input(spark, source_dir, "trip_messages").toDF(*ENVELOPE)
    return estimate_trigger_costs(messages, CANDIDATE_TRIGGER_SECONDS)


def ingest_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute bronze ingestion delay percentiles per hour and vendor."""
    bronze = read_input(spark, source_dir, "bronze_trips")
    return lateness.compute_delay_percentiles(bronze, TRIPS, by="vendor_id")


def watermark_delay_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows and whole trips dropped by each watermark delay, ignoring future-dated events."""
    bronze = read_input(spark, source_dir, "bronze_trips")
    guarded_dataset = TRIPS.with_future_guard(CLOCK_TOLERANCE, clock="ingest_ts")
    losses = lateness.estimate_watermark_losses(
        bronze, guarded_dataset, CANDIDATE_DELAY_MINUTES
    )
    return losses.withColumnsRenamed({"ids": "trips", "lost_ids": "lost_trips"})


def gold_restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate hourly gold restatements caused by late trips for each publication delay."""
    trips = read_input(spark, source_dir, "trip_history")
    return lateness.estimate_restatements(trips, CANDIDATE_WAIT_MINUTES)


def silver_state_audit(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream bronze into silver, then reconcile the deduplication state with the table."""
    bronze = get_input_source(spark, source_dir, "bronze_trips")
    job = silver_job(lake or Lake.scratch(spark), TRIPS, bronze)
    job.run()
    return audit_dedup_state(job, TRIPS)


def stream_vendor_silences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay bronze one day per micro-batch and return alerts for feeds idle over 30 minutes."""
    bronze = read_input(spark, source_dir, "bronze_trips")
    replay = replay_by_day(bronze.select("vendor_id", "ingest_ts"))
    job = silence_job(Lake.scratch(spark), replay.feed)
    replay.play_with_restart(job)
    return job.table.read()


def run_log_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse job logs into batch metrics and report gaps in the batch ids."""
    return runs.compute_batch_metrics(read_input(spark, source_dir, "run_logs"))


def run_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each stream run's input volume, outcome and subsequent downtime from its log."""
    return runs.summarise_runs(read_input(spark, source_dir, "run_logs"))


def run_slow_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find periods in which consecutive batches exceeded the ten-second trigger interval."""
    return runs.find_slow_periods(read_input(spark, source_dir, "run_logs"))


def run_capacity_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each stream's capacity headroom from its logged batches."""
    return runs.estimate_capacity(read_input(spark, source_dir, "run_logs"))
