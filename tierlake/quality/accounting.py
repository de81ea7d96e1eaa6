"""Validation metrics and row count reconciliation for bronze data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    find_in_set,
    lit,
    row_number,
    struct,
    when,
)

from tierlake.functions.numbers import finite_or_null, sum_or_zero
from tierlake.functions.times import utc_day
from tierlake.layers.rules import failed_rules, is_valid
from tierlake.plans.dataset import Dataset
from tierlake.plans.trips import TRIPS


def rule_summary(bronze_df: DataFrame, dataset: Dataset, by: str) -> DataFrame:
    """Count rows failing each rule, and rows failing only that rule, per ingest day and ``by``."""
    pattern_counts_df = bronze_df.groupBy(
        utc_day("ingest_ts").alias("ingest_day"),
        by,
        failed_rules(dataset).alias("broken"),
    ).count()

    rule = col("rule_name")
    row_count = col("count")
    summary_df = (
        pattern_counts_df.withColumn("rule_name", explode(lit(list(dataset.rules))))
        .groupBy("ingest_day", by, "rule_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            sum_or_zero(when(find_in_set(rule, "broken") > 0, row_count)).alias(
                "failed_rows"
            ),
            sum_or_zero(when(rule == col("broken"), row_count)).alias("failed_alone"),
        )
    )
    return summary_df.withColumn(
        "failed_share", col("failed_rows") / col("checked_rows")
    )


def reconcile_bronze_to_silver(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count bronze rows by silver load outcome, per ingest day and broker partition.

    Each row is unparsed, rejected, already stored, a duplicate of an earlier valid row, or new.
    """
    group_cols = ["ingest_day", "kafka_topic", "kafka_partition"]
    # Pre-aggregate per trip and output group so that hot keys don't skew the join or the window.
    # Invalid rows need no lookup and share a null ID.
    first_row = struct(*TRIPS.arrival, finite_or_null("total_amount").alias("total"))
    trip_counts_df = (
        bronze_df.withColumn("ingest_day", utc_day("ingest_ts"))
        .groupBy(
            *group_cols,
            "parse_ok",
            when(is_valid(TRIPS), col("trip_id")).alias("trip_id")
        )
        .agg(count("*").alias("rows"), F.min(first_row).alias("first_row"))
    )
    ranked_df = trip_counts_df.join(
        silver_df.select("trip_id", lit(True).alias("stored")), "trip_id", "left"
    )
    arrival_window = Window.partitionBy("trip_id").orderBy("first_row")
    ranked_df = ranked_df.withColumn(
        "arrived_first", row_number().over(arrival_window) == 1
    )

    row_count = col("rows")
    is_valid_row = col("trip_id").isNotNull()
    is_unmatched = is_valid_row & col("stored").isNull()
    is_new = is_unmatched & col("arrived_first")
    return ranked_df.groupBy(*group_cols).agg(
        F.sum(row_count).alias("bronze_rows"),
        sum_or_zero(when(~col("parse_ok"), row_count)).alias("unparsed"),
        sum_or_zero(when(col("parse_ok") & ~is_valid_row, row_count)).alias("rejected"),
        sum_or_zero(when(col("stored"), row_count)).alias("already_stored"),
        (sum_or_zero(when(is_unmatched, row_count)) - count_if(is_new)).alias(
            "repeats"
        ),
        count_if(is_new).alias("new_trips"),
        sum_or_zero(when(is_new, col("first_row.total"))).alias("new_revenue"),
    )
