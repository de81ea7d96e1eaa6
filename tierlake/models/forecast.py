"""Week-ahead hourly demand forecast for each zone.

Historical trips are weighted by recency with exponential decay. Each zone's volume is distributed
over a weekday and weekend hourly profile. Sparse data gives noisy profiles, so they are smoothed
hierarchically: zone towards zone kind, zone kind towards city, and city towards a uniform
distribution. The less data a level has, the stronger the smoothing.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tierlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hour_of_day,
    is_weekend,
    period_number,
    period_start,
)
from tierlake.marts.demand import HOURS_PER_WEEK, count_trips_by_zone_hour
from tierlake.sources.scratch import materialize

# Half-life of the exponential decay applied to trip weights.
HALF_LIFE_DAYS = 14
# Weight of the prior hourly profile, as a pseudocount of trips.
PRIOR_TRIP_COUNT = 300


def forecast_week(
    trips: DataFrame, zones: DataFrame, forecast_start: datetime
) -> DataFrame:
    """Return ``forecast_trips`` for each zone and each of the 168 hours from ``forecast_start``.

    ``forecast_start`` must be on an hour boundary. Only trips before it are used.
    """
    event_time = col("event_ts_parsed")
    daily_counts = materialize(
        trips.filter(event_time < forecast_start)
        .groupBy(
            col("pu_location_id").alias("location_id"),
            _hour_slot(event_time).alias("slot"),
            period_number(event_time, MICROS_PER_DAY).alias("day"),
        )
        .count()
    )
    weight = F.pow(
        0.5,
        (period_number(lit(forecast_start), MICROS_PER_DAY) - col("day"))
        / HALF_LIFE_DAYS,
    )
    weekday_weight, weekend_weight = _sum_observed_day_weights(daily_counts, weight)
    # Rescale counts as if the observed days formed complete weeks.
    effective_weeks = max(weekday_weight + weekend_weight, 1) / 7
    weekday_scale = 5 / max(weekday_weight, 0.5)
    weekend_scale = 2 / max(weekend_weight, 0.5)
    scale = when(col("slot") < 24, weekday_scale).otherwise(weekend_scale)
    weighted_counts = daily_counts.groupBy("location_id", "slot").agg(
        F.sum(col("count") * weight * scale * effective_weeks).alias("count")
    )
    zone_slots = zones.select(
        "location_id",
        struct("zone_kind").alias("kind"),
        explode(sequence(lit(0), lit(47))).alias("slot"),
    )
    zone_counts = materialize(
        zone_slots.join(weighted_counts, ["location_id", "slot"], "left").fillna(0)
    )

    weekly_hours = when(col("slot") < 24, 5).otherwise(2)
    uniform_share = weekly_hours / HOURS_PER_WEEK
    city_total = zone_counts.agg(F.sum("count")).scalar()
    city_profile = _sum_counts(zone_counts, "slot").select(
        "slot", _smooth_share(city_total, uniform_share).alias("city_share")
    )
    kind_profiles = _sum_counts(zone_counts, "kind", "slot").join(city_profile, "slot")
    kind_profiles = kind_profiles.select(
        "kind",
        "slot",
        _smooth_share(_total_over_slots("kind"), col("city_share")).alias("kind_share"),
    )

    zone_total = _total_over_slots("location_id")
    hourly_rate = (
        zone_total
        * _smooth_share(zone_total, col("kind_share"))
        / (weekly_hours * effective_weeks)
    )
    zone_rates = zone_counts.join(kind_profiles, ["kind", "slot"]).select(
        "location_id", "slot", F.round(hourly_rate, 9).alias("forecast_trips")
    )

    first_hour = period_number(lit(forecast_start), MICROS_PER_HOUR)
    hour_start = period_start(col("hour"), MICROS_PER_HOUR)
    return (
        zone_rates.withColumn(
            "hour", explode(sequence(first_hour, first_hour + HOURS_PER_WEEK - 1))
        )
        .filter(_hour_slot(hour_start) == col("slot"))
        .select("location_id", hour_start.alias("hour_start"), "forecast_trips")
    )


def with_actuals(forecast: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the actual trip count for each forecast zone and hour."""
    actuals = count_trips_by_zone_hour(trips).select(
        col("pu_location_id").alias("location_id"),
        period_start(col("hour"), MICROS_PER_HOUR).alias("hour_start"),
        "trips",
    )
    return forecast.join(actuals, ["location_id", "hour_start"], "left").select(
        "location_id",
        "hour_start",
        coalesce("trips", lit(0)).alias("trips"),
        "forecast_trips",
    )


def _sum_observed_day_weights(
    daily_counts: DataFrame, weight: Column
) -> tuple[float, float]:
    """Return the total weights of the observed weekdays and weekend days.

    Days with less than half the trip-weighted mean daily count, such as those containing only
    outlier or late events, are downweighted proportionally.
    """
    day_totals = _sum_counts(
        daily_counts.withColumn("is_weekday", col("slot") < 24), "day", "is_weekday"
    )
    trip_count = col("count").cast("double")
    weighted_mean = (
        day_totals.agg(F.sum(trip_count * trip_count) / F.sum(trip_count)).first()[0]
        or 1
    )
    adjusted_weight = weight * least(2 * trip_count / weighted_mean, lit(1.0))
    weight_totals = dict(
        day_totals.groupBy("is_weekday").agg(F.sum(adjusted_weight)).collect()
    )
    return weight_totals.get(True, 0.0), weight_totals.get(False, 0.0)


def _hour_slot(timestamp: Column) -> Column:
    """Map a timestamp to its hour slot: 0-23 on weekdays and 24-47 on weekends."""
    return hour_of_day(timestamp) + 24 * is_weekend(timestamp).cast("int")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def _total_over_slots(key: str) -> Column:
    """Sum ``count`` over each key's 48 slots."""
    return F.sum("count").over(Window.partitionBy(key))


def _smooth_share(total: Column, prior_share: Column) -> Column:
    return (col("count") + PRIOR_TRIP_COUNT * prior_share) / (total + PRIOR_TRIP_COUNT)
