"""Data quality checks on trips that passed validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tierlake.functions.flags import concat_true_flag_names
from tierlake.functions.numbers import finite_or_null, is_finite
from tierlake.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from tierlake.layers.rules import filter_valid_rows
from tierlake.operators.lookups import Lookup
from tierlake.plans.trips import REVISABLE_FIELDS, TRIPS, duration_micros

MAX_TRIP_DURATION = 3 * MICROS_PER_HOUR
MIN_SECONDS_PER_MILE = 36
# Allowed range for the total minus fare and tip, with a half-cent tolerance.
EXTRAS_RANGE = (-0.005, 2.505)


def find_failed_checks(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip and failed plausibility check. Null values never fail a check."""
    zone_lookup = Lookup(zones.select("location_id"), "location_id")
    enriched_df = zone_lookup.attach(trips, col("pu_location_id"), "pickup_zone")
    enriched_df = zone_lookup.attach(enriched_df, col("do_location_id"), "dropoff_zone")

    duration = duration_micros()
    all_finite = lit(True)
    for name in ("trip_distance", "fare_amount", "tip_amount", "total_amount"):
        all_finite &= is_finite(name)
    extras = (
        finite_or_null("total_amount")
        - finite_or_null("fare_amount")
        - finite_or_null("tip_amount")
    )
    min_seconds = finite_or_null("trip_distance") * MIN_SECONDS_PER_MILE
    checks = {
        "unknown_pickup_zone": isnotnull("pu_location_id") & isnull("pickup_zone"),
        "unknown_dropoff_zone": isnotnull("do_location_id") & isnull("dropoff_zone"),
        "non_finite": ~all_finite,
        "total_mismatch": ~extras.between(*EXTRAS_RANGE),
        "too_long": duration > MAX_TRIP_DURATION,
        "too_fast": (duration > 0) & (min_seconds > duration / MICROS_PER_SECOND),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return enriched_df.select(
        "trip_id", explode(failed_checks).alias("check_name")
    ).dropna()


def find_id_collisions(bronze_df: DataFrame) -> DataFrame:
    """Find trip IDs for which deduplication would lose information.

    An ID is reported if its valid records have conflicting values, or if all identity fields
    are blank so that unrelated events share the ID.
    """
    valid_df = filter_valid_rows(bronze_df, TRIPS)
    lacks_identity = concat_ws("", *TRIPS.identity) == ""
    differing_fields = concat_true_flag_names(
        {name: _has_multiple_values(name) for name in REVISABLE_FIELDS}
    )
    variant_stats_df = (
        valid_df.groupBy("trip_id", *REVISABLE_FIELDS)
        .agg(count("*").alias("rows"), bool_and(lacks_identity).alias("blank"))
        .groupBy("trip_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("variants"),
            differing_fields.alias("differing_fields"),
            bool_and("blank").alias("blank_identity"),
        )
    )
    event_counts_df = valid_df.groupBy("trip_id").agg(
        count_distinct("event_id").alias("event_ids")
    )
    has_conflicts = col("variants") > 1
    blank_identity = col("blank_identity")
    return (
        variant_stats_df.join(event_counts_df, "trip_id")
        .filter(has_conflicts | (blank_identity & (col("event_ids") > 1)))
        .select(
            "trip_id",
            "row_count",
            "event_ids",
            "variants",
            "differing_fields",
            blank_identity,
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a column has multiple distinct values in the group, counting null as one."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
