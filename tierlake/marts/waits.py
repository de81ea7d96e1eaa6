"""Wait times from a dropoff to the same vendor's next pickup in that zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, struct, unix_micros, when

from tierlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    hour_of_day,
)
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.scans import max_before, lag_step, scan
from tierlake.sources.scratch import materialize

_JOIN_KEYS = ["vendor_id", "zone"]


def compute_next_pickup_waits(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 wait per dropoff zone and UTC hour of day.

    ``followed`` counts the ``dropoffs`` matched to a later pickup of a different trip.
    """
    waits = materialize(_join_next_pickup(trips))
    group_keys = ["do_location_id", "hour_of_day"]
    count_exprs = count("*").alias("dropoffs"), count("wait").alias("followed")
    percentiles = {"median_wait_us": 50, "p90_wait_us": 90}
    wait_percentiles = exact_percentiles(
        waits.dropna(),
        group_keys,
        "wait",
        percentiles,
        block_width=10 * MICROS_PER_SECOND,
    )
    return (
        waits.groupBy(*group_keys)
        .agg(*count_exprs)
        .join(wait_percentiles, group_keys, "left")
    )


def _join_next_pickup(trips: DataFrame) -> DataFrame:
    """As-of join dropoffs to the next pickup. Times are negated so later pickups sort first."""
    hour_bucket = floor_div(col("ago"), MICROS_PER_HOUR)
    neg_pickup_micros = -unix_micros("pickup_ts_parsed")
    neg_dropoff_micros = -unix_micros("dropoff_ts_parsed")
    pickup_counts = (
        trips.groupBy(
            "vendor_id",
            col("pu_location_id").alias("zone"),
            neg_pickup_micros.alias("ago"),
        )
        .count()
        .dropna()
    )
    pickups = scan(
        pickup_counts, _JOIN_KEYS, ["ago"], hour_bucket, then=lag_step("ago")
    ).select(*_JOIN_KEYS, "ago", struct("ago", "count", "then").alias("pickup"))
    dropoffs = trips.select(
        "vendor_id",
        col("do_location_id").alias("zone"),
        neg_dropoff_micros.alias("ago"),
        hour_of_day("dropoff_ts_parsed").alias("hour_of_day"),
        when(col("pu_location_id") == col("do_location_id"), neg_pickup_micros).alias(
            "own_pickup"
        ),
    ).dropna(subset=[*_JOIN_KEYS, "ago"])

    # Dropoffs sort first on equal timestamps, so they match only strictly later pickups.
    events = dropoffs.unionByName(materialize(pickups), allowMissingColumns=True)
    matched = scan(
        events, _JOIN_KEYS, ["ago", "pickup"], hour_bucket, next=max_before("pickup")
    )
    is_self_match_only = (col("next.ago") == col("own_pickup")) & (
        col("next.count") == 1
    )
    next_pickup = when(is_self_match_only, col("next.then")).otherwise(col("next.ago"))
    return matched.filter(isnull("pickup")).select(
        col("zone").alias("do_location_id"),
        "hour_of_day",
        (col("ago") - next_pickup).alias("wait"),
    )
