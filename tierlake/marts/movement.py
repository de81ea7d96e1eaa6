"""Trip movement metrics: origin-destination flows, route durations and concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, min_by, stack, struct

from tierlake.functions.numbers import finite_or_null, finite_sum
from tierlake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    hour_start,
    period_number,
    utc_day,
)
from tierlake.operators.lookups import Lookup
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.scans import running_sum, scan
from tierlake.plans.trips import ROUTE, duration_micros


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone name and district, null if unknown. ``trips`` may be a stream."""
    lookup = Lookup(zones.select("location_id", "zone_name", "district"), "location_id")
    for prefix in ("pu", "do"):
        zone_columns = {
            f"{prefix}_{field}": col("zone")[field]
            for field in ("zone_name", "district")
        }
        enriched = lookup.attach(trips, col(f"{prefix}_location_id"), "zone")
        trips = enriched.withColumns(zone_columns).drop("zone")
    return trips


def compute_district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the daily district origin-destination matrix. Unknown districts form one group."""
    flows = (
        with_zones(trips, zones)
        .groupBy(
            utc_day("event_ts_parsed").alias("event_day"),
            col("pu_district").alias("from_district"),
            col("do_district").alias("to_district"),
        )
        .agg(count("*").alias("trips"), finite_sum("total_amount").alias("revenue"))
    )
    departures = F.sum("trips").over(Window.partitionBy("event_day", "from_district"))
    return flows.withColumn("origin_share", col("trips") / departures)


def compute_route_stats(trips: DataFrame) -> DataFrame:
    """Compute trip counts, exact median and p90 duration, and mean distance and fare per route.

    A route is an ordered pair of pickup and dropoff zones.
    """
    route_trips = trips.dropna(subset=ROUTE).withColumn("duration", duration_micros())
    has_positive_duration = col("duration") > 0
    route_stats = route_trips.groupBy(*ROUTE).agg(
        count("*").alias("trips"),
        count_if(has_positive_duration).alias("timed_trips"),
        avg(finite_or_null("trip_distance")).alias("mean_distance"),
        avg(finite_or_null("fare_amount")).alias("mean_fare"),
    )
    duration_percentiles = exact_percentiles(
        route_trips.filter(has_positive_duration),
        ROUTE,
        "duration",
        {"median": 50, "p90": 90},
        block_width=4 * MICROS_PER_SECOND,
    )
    return route_stats.join(duration_percentiles, list(ROUTE), "left").select(
        *ROUTE,
        "trips",
        "timed_trips",
        (col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        (col("p90") / MICROS_PER_SECOND).alias("p90_seconds"),
        "mean_distance",
        "mean_fare",
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight UTC."""
    pickup_columns = [col("pu_location_id"), hour_start("pickup_ts_parsed"), lit(-1)]
    dropoff_columns = [col("do_location_id"), hour_start("dropoff_ts_parsed"), lit(1)]
    hourly_flows = (
        trips.select(
            stack(lit(2), *pickup_columns, *dropoff_columns).alias(
                "location_id", "hour_start", "cabs"
            )
        )
        .dropna()
        .groupBy("location_id", "hour_start")
        .agg(
            count_if(col("cabs") < 0).alias("pickups"),
            count_if(col("cabs") > 0).alias("dropoffs"),
            F.sum("cabs").alias("net_flow"),
        )
    )
    zone_day_window = Window.partitionBy("location_id", utc_day("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_flows.withColumn(
        "day_balance", F.sum("net_flow").over(zone_day_window)
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak trip concurrency and when it was first reached, per vendor and pickup hour.

    Each trip emits +1 at pickup and -1 at dropoff, so it produces two rows regardless of its
    duration, and the running sum is the number of concurrent trips.
    """
    stacked_deltas = stack(
        lit(2), "pickup_ts_parsed", lit(1), "dropoff_ts_parsed", lit(-1)
    )
    deltas = trips.filter(duration_micros() > 0).select(
        "vendor_id", stacked_deltas.alias("moment", "change")
    )
    net_deltas = deltas.groupBy("vendor_id", "moment").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("pickups")
    )
    concurrency = scan(
        net_deltas,
        keys=["vendor_id"],
        order=["moment"],
        block=period_number("moment", MICROS_PER_MINUTE),
        summarise=deltas,
        under_way=running_sum("change"),
    )
    return (
        concurrency.filter(col("pickups") > 0)
        .groupBy("vendor_id", hour_start("moment").alias("hour_start"))
        .agg(
            F.sum("pickups").alias("started"),
            F.max("under_way").alias("peak_trips"),
            min_by("moment", struct(-col("under_way"), "moment")).alias("peak_at"),
        )
    )
