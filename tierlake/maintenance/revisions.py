"""Reconstruct the trip revision history (SCD Type 2) that deduplication discards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tierlake.functions.times import MICROS_PER_MINUTE, period_number
from tierlake.layers.rules import filter_valid_rows
from tierlake.operators.scans import lead_step, key_sum, lag_step, running_sum, scan
from tierlake.operators.skew import has_hot_key
from tierlake.operators.survivors import first_per_key
from tierlake.plans.trips import REVISABLE_FIELDS, TRIPS
from tierlake.sources.scratch import materialize


def build_revision_history(bronze_df: DataFrame) -> DataFrame:
    """Collapse each trip's consecutive valid reports with identical values into one revision.

    Reports are ordered by event time, keeping only the first to arrive when event times are equal.
    A revision is valid from its first report until the first report of the next revision.
    """
    reports_df = filter_valid_rows(bronze_df, TRIPS).select(
        "trip_id",
        col("event_ts_parsed").alias("valid_from"),
        struct(*REVISABLE_FIELDS).alias("reported"),
        *TRIPS.arrival,
    )
    reports_df = first_per_key(reports_df, ["trip_id", "valid_from"], TRIPS.arrival)
    scan_options = {
        "keys": ["trip_id"],
        "order": ["valid_from"],
        "block": period_number("valid_from", MICROS_PER_MINUTE),
        "only_if": has_hot_key(bronze_df, "trip_id"),
    }
    lagged_df = scan(
        reports_df.drop(*TRIPS.arrival),
        **scan_options,
        reported_before=lag_step("reported"),
        report_no=running_sum(lit(1)),
        all_reports=key_sum(lit(1)),
    )
    changes_df = lagged_df.filter(~col("reported").eqNullSafe(col("reported_before")))
    revisions_df = scan(
        materialize(changes_df.drop("reported_before")),
        **scan_options,
        revision_no=running_sum(lit(1)),
        successor=lead_step(struct("valid_from", "report_no")),
    )
    next_report_no = coalesce("successor.report_no", col("all_reports") + 1)
    return revisions_df.select(
        "trip_id",
        col("revision_no").cast("int"),
        "reported.*",
        "valid_from",
        col("successor.valid_from").alias("valid_to"),
        (next_report_no - col("report_no")).alias("reports"),
    )
