"""Demand by pickup zone over time.

Every table pre-aggregates trips into counts, so downstream window functions process at most one
row per zone and hour, regardless of skew between zones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from tierlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hour_of_day,
    period_number,
    period_start,
    utc_day,
)

HOURS_PER_WEEK = 168
SURGE_MIN_TRIPS = 5
SURGE_FACTOR = 3


def count_trips_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``pu_location_id`` and ``hour``, the UTC hour index of the event time."""
    hour = period_number("event_ts_parsed", MICROS_PER_HOUR).alias("hour")
    return trips.groupBy("pu_location_id", hour).agg(count("*").alias("trips"))


def _hour_start() -> Column:
    return period_start(col("hour"), MICROS_PER_HOUR)


def build_dense_series(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a zero-filled series of hourly trip counts for every zone on each day with data.

    Each row includes the rolling 24-hour total and the count for the same hour a week earlier.
    """
    # The collected set is bounded by the date range, not by the number of trips.
    days = trips.agg(
        collect_set(period_number("event_ts_parsed", MICROS_PER_DAY))
    ).scalar()
    first_hour = col("day") * 24
    zone_hour_grid = (
        zones.select("location_id", days.alias("days"))
        .select("location_id", explode("days").alias("day"))
        .select(
            "location_id", explode(sequence(first_hour, first_hour + 23)).alias("hour")
        )
    )
    hourly_counts = count_trips_by_zone_hour(trips).withColumnRenamed(
        "pu_location_id", "location_id"
    )
    zone_window = Window.partitionBy("location_id").orderBy("hour")
    week_lag_window = zone_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    series = zone_hour_grid.join(hourly_counts, ["location_id", "hour"], "left").select(
        "location_id",
        _hour_start().alias("hour_start"),
        "trips",
        F.sum("trips").over(zone_window.rangeBetween(-23, 0)).alias("trips_24h"),
        F.sum("trips").over(week_lag_window).alias("trips_week_before"),
    )
    return series.fillna(0)


def build_weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute each zone's mean, min and max trip count for each hour of the week with trips.

    Every date with a trip in any zone counts as an observation; missing counts are treated as zero.
    """
    day = utc_day(_hour_start())
    hourly_counts = count_trips_by_zone_hour(trips).withColumns(
        {
            "day": day,
            "weekday": weekday(day) + 1,
            "hour_of_day": hour_of_day(_hour_start()),
        }
    )
    observed_days = hourly_counts.groupBy("weekday").agg(
        count_distinct("day").alias("observed_days")
    )
    group_keys = ["pu_location_id", "weekday", "hour_of_day"]
    hour_of_week_stats = hourly_counts.groupBy(*group_keys).agg(
        F.sum("trips").alias("trips"),
        count("*").alias("busy_days"),
        F.min("trips").alias("fewest"),
        F.max("trips").alias("max_trips"),
    )
    has_trips_every_day = col("busy_days") == col("observed_days")
    return hour_of_week_stats.join(observed_days, "weekday").select(
        *group_keys,
        "trips",
        "observed_days",
        (col("trips") / col("observed_days")).alias("mean_trips"),
        when(has_trips_every_day, col("fewest")).otherwise(0).alias("min_trips"),
        "max_trips",
    )


def detect_surges(trips: DataFrame) -> DataFrame:
    """Find hours when a zone's trip count far exceeds its same-hour mean for the prior seven days.

    The table's first week is used only as a baseline.
    """
    first_ingest_micros = trips.agg(F.min(unix_micros("silver_ingest_ts"))).scalar()
    same_hour_window = Window.partitionBy(
        "pu_location_id", pmod("hour", lit(24))
    ).orderBy("hour")
    prior_week_sum = F.sum("trips").over(
        same_hour_window.rangeBetween(-HOURS_PER_WEEK, -1)
    )
    trip_count = col("trips")
    prior_count = col("prior_trips")
    return (
        count_trips_by_zone_hour(trips.filter(col("pu_location_id").isNotNull()))
        .withColumn("prior_trips", coalesce(prior_week_sum, lit(0)))
        .filter((col("hour") - HOURS_PER_WEEK) * MICROS_PER_HOUR >= first_ingest_micros)
        .filter(
            (trip_count >= SURGE_MIN_TRIPS)
            & (7 * trip_count > SURGE_FACTOR * prior_count)
        )
        .select(
            "pu_location_id",
            _hour_start().alias("hour_start"),
            trip_count,
            prior_count,
            try_divide(7 * trip_count, prior_count).alias("surge_ratio"),
        )
    )


def rank_top_zones(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the ``top_n`` busiest known pickup zones per district and day, with their trip share."""
    daily_counts = trips.groupBy(
        utc_day("event_ts_parsed").alias("event_day"),
        col("pu_location_id").cast("bigint").alias("location_id"),
    ).agg(count("*").alias("trips"))
    district_day_window = Window.partitionBy("event_day", "district")
    ranked = daily_counts.join(zones, "location_id").select(
        "event_day",
        "district",
        row_number()
        .over(district_day_window.orderBy(desc("trips"), "location_id"))
        .alias("place"),
        "location_id",
        "zone_name",
        "trips",
        (col("trips") / F.sum("trips").over(district_day_window)).alias(
            "district_share"
        ),
    )
    return ranked.filter(col("place") <= top_n)
