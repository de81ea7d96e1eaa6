"""Trip-level models for fare, duration and tip probability.

Fare and duration are modelled as the log of a per-mile rate, with one mile added for the fixed
cost of starting a trip. This makes effects multiplicative, dampens outliers, and extrapolates in
proportion to distance for trips longer than any in the training data.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, floor, lit, log, log2, when

from tierlake.functions.numbers import clip, finite_or_null, is_finite
from tierlake.functions.times import MICROS_PER_SECOND, is_weekend
from tierlake.models.features import (
    DISTANCE_KNOTS,
    daily_fourier_features,
    log_spline_features,
    time_of_week_feature,
    categorical_feature,
)
from tierlake.models.linear import fit_classifier, fit_robust_regression, with_features
from tierlake.plans.trips import duration_micros

PACE_KNOTS = (60, 150, 250, 900)
FARE_KNOTS = (2.5, 10, 20, 80)


def filter_fare_examples(trips: DataFrame) -> DataFrame:
    """Return trips with a finite, positive distance and fare."""
    return trips.filter(
        (finite_or_null("trip_distance") > 0) & (finite_or_null("fare_amount") > 0)
    )


def fit_fares(trips: DataFrame) -> PipelineModel:
    """Fit a fare model on distance, pace, rate code, vendor and time of week."""
    label = log("fare_amount") - log(_smoothed_miles())
    return fit_robust_regression(
        _with_fare_features(filter_fare_examples(trips)).withColumn("label", label)
    )


def predict_fares(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_fare``. The trip's amount columns are not used as features."""
    scored = model.transform(_with_fare_features(trips))
    return scored.select(*trips.columns, _log_rate_to_total().alias("predicted_fare"))


def _with_fare_features(trips: DataFrame) -> DataFrame:
    pace = duration_micros() / MICROS_PER_SECOND / _smoothed_miles()
    is_valid_pace = pace.between(PACE_KNOTS[0], PACE_KNOTS[-1])
    distance_bucket = floor(log2(clip(col("trip_distance"), 0.5, 8)))
    return with_features(
        trips,
        traits=[
            categorical_feature("tariff", "ratecode_id"),
            categorical_feature("tariff_distance", "ratecode_id", distance_bucket),
            categorical_feature("vendor", "vendor_id"),
            categorical_feature("pace_known", coalesce(is_valid_pace, lit(False))),
            time_of_week_feature("pickup_ts_parsed"),
        ],
        numbers=[
            *log_spline_features(col("trip_distance"), DISTANCE_KNOTS),
            *log_spline_features(when(is_valid_pace, pace), PACE_KNOTS),
        ],
    )


def filter_duration_examples(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and keep trips with a finite, positive distance and duration."""
    with_duration = trips.withColumn(
        "duration_seconds", duration_micros() / MICROS_PER_SECOND
    )
    return with_duration.filter(
        (finite_or_null("trip_distance") > 0) & (col("duration_seconds") > 0)
    )


def fit_durations(trips: DataFrame) -> PipelineModel:
    """Fit a duration model on distance, zones and pickup time."""
    label = log("duration_seconds") - log(_smoothed_miles())
    return fit_robust_regression(
        _with_duration_features(filter_duration_examples(trips)).withColumn(
            "label", label
        )
    )


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` using features known at pickup. Supports streaming DataFrames."""
    scored = model.transform(_with_duration_features(trips))
    return scored.select(
        *trips.columns, _log_rate_to_total().alias("predicted_seconds")
    )


def _with_duration_features(trips: DataFrame) -> DataFrame:
    return with_features(
        trips,
        traits=[
            categorical_feature("from", "pu_location_id"),
            categorical_feature("to", "do_location_id"),
            categorical_feature("weekend", is_weekend("pickup_ts_parsed")),
            time_of_week_feature("pickup_ts_parsed"),
        ],
        numbers=[
            *log_spline_features(col("trip_distance"), DISTANCE_KNOTS),
            *daily_fourier_features("pickup_ts_parsed"),
        ],
    )


def label_tip_examples(trips: DataFrame) -> DataFrame:
    """Keep trips with a finite tip amount and add the ``tipped`` label."""
    return trips.filter(is_finite("tip_amount")).withColumn(
        "tipped", col("tip_amount") > 0
    )


def fit_tips(trips: DataFrame) -> PipelineModel:
    """Fit a tip classifier on payment type, fare and time of day."""
    label = col("tipped").cast("double")
    return fit_classifier(
        _with_tip_features(label_tip_examples(trips)).withColumn("label", label)
    )


def predict_tips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability``. The tip and total amounts are not used as features."""
    scored = model.transform(_with_tip_features(trips))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def _with_tip_features(trips: DataFrame) -> DataFrame:
    return with_features(
        trips,
        traits=[categorical_feature("payment", "payment_type")],
        numbers=[
            *log_spline_features(finite_or_null("fare_amount"), FARE_KNOTS),
            *daily_fourier_features("pickup_ts_parsed", harmonics=1),
        ],
    )


def _smoothed_miles() -> Column:
    return coalesce(clip(finite_or_null("trip_distance"), 0, 1e6), lit(0)) + 1


def _log_rate_to_total() -> Column:
    return exp(clip(col("prediction"), -50, 50)) * _smoothed_miles()
