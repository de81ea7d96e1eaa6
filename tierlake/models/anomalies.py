"""Peer-group anomaly scoring that flags suspected fraud and meter faults for review.

Each signal compares one metric against a relevant peer group: distance against trips on the same
route, pace against trips at the same time of week, and so on. The baselines use medians and
deciles, which are robust to the outliers being detected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    percentile,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from tierlake.functions.numbers import clip, is_finite
from tierlake.functions.times import MICROS_PER_SECOND
from tierlake.models.features import time_of_week_feature, categorical_feature
from tierlake.operators.lookups import Lookup
from tierlake.plans.trips import ROUTE, duration_micros

# Shrinkage strength: the global baseline has the same weight as this many peer trips.
PRIOR_PEER_COUNT = 15
# Deviations beyond this scale grow only logarithmically. NaN is treated as infinite.
DEVIATION_DAMPING_SCALE = 50.0
REVIEW_THRESHOLD = 6.0
# The interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_BIN_WIDTH, _BINNED_RANGE = 0.02, 50


class Signal(NamedTuple):
    """A metric, its peer group key, and a lower bound on the spread used to standardize it."""

    value: Column
    peers: Column
    least_spread: float


def _build_signals() -> dict[str, Signal]:
    distance = col("trip_distance")
    fare = col("fare_amount")
    tip = col("tip_amount")
    log_miles = log1p(distance)
    distance_bucket = floor(log2(clip(distance, 0.5, 8)))
    duration_seconds = duration_micros() / MICROS_PER_SECOND
    return {
        "distance_for_route": Signal(
            log_miles, categorical_feature("route", *ROUTE), 0.15
        ),
        "pace_for_time": Signal(
            log1p(duration_seconds) - log_miles,
            time_of_week_feature("pickup_ts_parsed"),
            0.15,
        ),
        "fare_for_distance": Signal(
            log1p(fare) - log_miles,
            categorical_feature("tariff", "ratecode_id", distance_bucket),
            0.1,
        ),
        "tip_for_fare": Signal(
            try_divide(tip, fare + 1),
            categorical_feature("payment", "payment_type"),
            0.1,
        ),
        "extras_in_total": Signal(
            col("total_amount") - fare - tip,
            categorical_feature("vendor", "vendor_id"),
            0.5,
        ),
    }


def compute_peer_baselines(trips: DataFrame) -> DataFrame:
    """Compute each signal's ``median`` and ``spread`` per ``peers`` group and across all trips.

    Values are first aggregated into a few thousand fixed-width bins to bound the work per group.
    """
    signal_structs = [
        struct(
            lit(name).alias("signal"),
            signal.peers.alias("peers"),
            signal.value.alias("value"),
        )
        for name, signal in _build_signals().items()
    ]
    bin_index = floor(
        clip(col("value"), -_BINNED_RANGE, _BINNED_RANGE) / _BIN_WIDTH + 0.5
    )
    histograms = (
        trips.select(inline(array(*signal_structs)))
        .filter(is_finite("value"))
        .groupBy("signal", "peers", bin_index.alias("bin"))
        .count()
    )
    deciles = percentile(col("bin") * _BIN_WIDTH, [0.1, 0.5, 0.9], col("count"))
    return (
        histograms.withColumn("peers", explode(array("peers", "signal")))
        .groupBy("signal", "peers")
        .agg(
            F.sum("count").alias("trips"),
            deciles[1].alias("median"),
            ((deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE).alias("spread"),
        )
    )


def compute_anomaly_scores(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each trip's signed deviation per signal, their L2 norm and the dominant signal.

    A signal with missing inputs scores 0. ``trips`` may be a stream.
    """
    signals = _build_signals()
    lookup = Lookup(baselines.select("peers", "trips", "median", "spread"), "peers")
    global_baselines = {
        row["peers"]: row
        for row in baselines.filter(col("peers").isin(*signals)).collect()
    }
    for name, signal in signals.items():
        with_baseline = lookup.attach(trips, signal.peers, "_norm")
        trips = with_baseline.withColumn(
            name, _compute_deviation(signal, global_baselines.get(name))
        ).drop("_norm")

    damped = {name: _damp_deviation(col(name)) for name in signals}
    deviations = trips.select(
        "trip_id",
        *(coalesce(value, lit(0.0)).alias(name) for name, value in damped.items()),
    )
    score = sqrt(sum(col(name) * col(name) for name in signals))
    max_abs_deviation = greatest(*map(F.abs, signals))
    main_signal = coalesce(
        *(when(F.abs(name) == max_abs_deviation, name) for name in signals)
    )
    return deviations.select(
        "trip_id",
        score.alias("anomaly_score"),
        (score >= REVIEW_THRESHOLD).alias("needs_review"),
        main_signal.alias("main_signal"),
        *signals,
    )


def _compute_deviation(signal: Signal, global_baseline: Row | None) -> Column:
    """Compute a robust z-score, shrinking the peer median and spread toward the global baseline."""
    peer_weight = col("_norm.trips") / (col("_norm.trips") + PRIOR_PEER_COUNT)

    def apply_shrinkage(statistic: str) -> Column:
        prior = lit(global_baseline[statistic] if global_baseline else 0.0)
        return coalesce(prior + peer_weight * (col("_norm")[statistic] - prior), prior)

    spread = greatest(apply_shrinkage("spread"), lit(signal.least_spread))
    return (signal.value - apply_shrinkage("median")) / spread


def _damp_deviation(deviation: Column) -> Column:
    """Damp a deviation to a finite value with asinh, which is monotonic and near-linear around 0."""
    scaled = clip(deviation, -1e100, 1e100) / DEVIATION_DAMPING_SCALE
    return DEVIATION_DAMPING_SCALE * signum(scaled) * asinh(F.abs(scaled))
