"""Named data quality jobs that run on the tables in a source directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from tierlake.layers.rules import rejected_rows, filter_valid_rows
from tierlake.layers.silver import (
    get_earliest_records,
    overwrite_silver,
    silver_job,
    with_silver_ingest_ts,
)
from tierlake.operators.lookups import salted_join
from tierlake.plans.schemas import TRIP_COLUMNS
from tierlake.plans.trips import TRIPS
from tierlake.quality import drift
from tierlake.quality.accounting import reconcile_bronze_to_silver, rule_summary
from tierlake.quality.gate import audit_and_publish
from tierlake.quality.near_duplicates import near_duplicate_groups
from tierlake.quality.outages import detect_field_outages
from tierlake.quality.rejects import dead_letter_job, quarantine_job
from tierlake.quality.release import release_quarantined_rows
from tierlake.quality.salvage import salvage_records
from tierlake.quality.trips import find_failed_checks, find_id_collisions
from tierlake.quality.units import convert_to_miles, unit_switches
from tierlake.sources.broker import ENVELOPE, POSITION
from tierlake.sources.inputs import get_input_source, read_input, trip_message_log
from tierlake.streaming.job import run_concurrently
from tierlake.tables.lake import Lake

DISTANCE_BORDERS = (1, 2, 3, 5, 8)
ZERO_PASSENGERS_TO_NULL = {"passenger_count": "nullif(passenger_count, 0)"}


def quality_quarantine(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream bronze into silver and quarantine; return rejected rows with their failed rules."""
    lake = lake or Lake.scratch(spark)
    bronze_source = get_input_source(spark, source_dir, "bronze_trips")
    quarantine = quarantine_job(lake, TRIPS, bronze_source)
    run_concurrently([silver_job(lake, TRIPS, bronze_source), quarantine])
    rejected_df = quarantine.table.read()
    return rejected_df.select(
        *POSITION, "ingest_ts", "trip_id", "raw_json", "failed_rules"
    )


def quarantine_release(
    spark: SparkSession,
    source_dir: str,
    correction: Mapping[str, str] = ZERO_PASSENGERS_TO_NULL,
) -> DataFrame:
    """Correct quarantined rows and release the valid ones to silver; return each row's outcome."""
    lake = Lake.scratch(spark)
    bronze_df = read_input(spark, source_dir, "bronze_trips")
    silver_table = overwrite_silver(
        lake, TRIPS, with_silver_ingest_ts(get_earliest_records(bronze_df, TRIPS))
    )
    lake.table("quarantine", TRIPS.name).append(rejected_rows(bronze_df, TRIPS))
    outcomes_df = release_quarantined_rows(lake, TRIPS, correction)
    silver_counts_df = (
        silver_table.read().groupBy("trip_id").agg(count("*").alias("silver_rows"))
    )
    columns = [*POSITION, "ingest_ts", "trip_id", "outcome", "failed_rules"]
    joined_df = salted_join(
        outcomes_df.select(*columns), silver_counts_df, ["trip_id"], "left"
    )
    return joined_df.select(
        *columns, coalesce("silver_rows", lit(0)).alias("silver_rows")
    )


def dead_letter_messages(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream unparseable messages to a dead-letter table; return failure reasons and hashes."""
    job = dead_letter_job(
        lake or Lake.scratch(spark), TRIPS, trip_message_log(spark, source_dir)
    )
    return job.run().select(*POSITION, "reason", "value_bytes", "value_sha256")


def dead_letter_salvage(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Repair recoverable dead-letter messages and store them as bronze rows ready to merge."""
    lake = lake or Lake.scratch(spark)
    dead_letters_df = dead_letter_job(
        lake, TRIPS, trip_message_log(spark, source_dir)
    ).run()
    salvaged_table = lake.table("salvaged", TRIPS.name)
    salvaged_table.overwrite(salvage_records(dead_letters_df.select(*ENVELOPE), TRIPS))
    return salvaged_table.read().select(
        *POSITION, "element_no", "repairs", *TRIP_COLUMNS
    )


def quality_gate_publish(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish hourly vendor loads that pass the quality gate to silver, and hold back the rest."""
    bronze_df = read_input(spark, source_dir, "bronze_trips")
    return audit_and_publish(lake or Lake.scratch(spark), bronze_df)


def quality_rule_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows failing each rule, and rows failing only that rule, per day and vendor."""
    return rule_summary(
        read_input(spark, source_dir, "bronze_trips"), TRIPS, by="vendor_id"
    )


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile bronze row counts against silver, by day and broker partition."""
    bronze_df = read_input(spark, source_dir, "bronze_trips")
    return reconcile_bronze_to_silver(
        bronze_df, read_input(spark, source_dir, "trip_history")
    )


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payload fields missing from the schema, and values discarded during parsing."""
    return drift.field_usage(trip_message_log(spark, source_dir).read(), TRIPS)


def bronze_decoding_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the stored bronze values that would change if the raw payloads were reparsed."""
    return drift.decoding_differences(
        read_input(spark, source_dir, "bronze_trips"), TRIPS
    )


def field_outage_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the hours in which a vendor kept sending records but left a field blank."""
    return detect_field_outages(
        read_input(spark, source_dir, "bronze_trips"), TRIPS, by="vendor_id"
    )


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each numeric payload column per ingest day."""
    return drift.column_profile(read_input(spark, source_dir, "bronze_trips"), TRIPS)


def distance_distribution_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect days when a vendor's distances drift from its history, e.g. after a unit change."""
    recent_df = filter_valid_rows(read_input(spark, source_dir, "bronze_trips"), TRIPS)
    history_df = read_input(spark, source_dir, "trip_history")
    return drift.distribution_drift(
        recent_df, history_df, "trip_distance", "vendor_id", DISTANCE_BORDERS
    )


def distance_unit_repair(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Record when each vendor switched to kilometres, and return all valid rows in miles."""
    valid_df = filter_valid_rows(read_input(spark, source_dir, "bronze_trips"), TRIPS)
    switches_table = (lake or Lake.scratch(spark)).table("alerts", "unit_switches")
    switches_table.overwrite(
        unit_switches(valid_df, read_input(spark, source_dir, "trip_history"))
    )
    repaired_df = convert_to_miles(valid_df, switches_table.read())
    return repaired_df.select(
        *POSITION, "ingest_ts", "trip_id", "vendor_id", "trip_distance", "converted"
    )


def trip_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find trip IDs shared by conflicting records or unrelated events."""
    return find_id_collisions(read_input(spark, source_dir, "bronze_trips"))


def trip_plausibility_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag stored trips with unknown zones, unusual amounts, or impossible durations or speeds."""
    trips_df = read_input(spark, source_dir, "trip_history")
    return find_failed_checks(trips_df, read_input(spark, source_dir, "taxi_zones"))


def near_duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group stored trips that are near-duplicates, with timestamps up to a minute apart."""
    return near_duplicate_groups(read_input(spark, source_dir, "trip_history"))
