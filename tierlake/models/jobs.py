"""Named jobs that train on the earlier trips in a source directory and score the later ones."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.models import trip_models
from tierlake.models.anomalies import compute_anomaly_scores, compute_peer_baselines
from tierlake.models.forecast import with_actuals, forecast_week
from tierlake.models.linear import load_model, save_model
from tierlake.sources.inputs import get_input_source, read_input
from tierlake.streaming.job import StreamJob
from tierlake.tables.lake import Lake

TRAIN_BEFORE = datetime(2025, 3, 17, tzinfo=UTC)


def fare_model(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    split_at: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a fare model, then return actual and predicted fares for holdout trips."""
    lake = lake or Lake.scratch(spark)
    trips = read_input(spark, source_dir, "trip_history")
    save_model(lake, "fare", trip_models.fit_fares(trips.filter(_before(split_at))))
    holdout = trip_models.filter_fare_examples(trips.filter(~_before(split_at)))
    scored = trip_models.predict_fares(load_model(lake, "fare"), holdout)
    return scored.select("trip_id", "fare_amount", "predicted_fare")


def trip_duration_model(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    split_at: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a duration model, then stream holdout predictions into a gold table."""
    lake = lake or Lake.scratch(spark)
    trip_source = get_input_source(spark, source_dir, "trip_history")
    save_model(
        lake,
        "duration",
        trip_models.fit_durations(trip_source.read().filter(_before(split_at))),
    )

    def score_trips(trips: DataFrame) -> DataFrame:
        holdout = trip_models.filter_duration_examples(trips.filter(~_before(split_at)))
        scored = trip_models.predict_durations(load_model(lake, "duration"), holdout)
        return scored.select("trip_id", "duration_seconds", "predicted_seconds")

    return StreamJob(
        lake, "gold", "predicted_durations", trip_source, score_trips
    ).run()


def tip_classifier(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    split_at: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a tip classifier, then return labels and probabilities for holdout trips."""
    lake = lake or Lake.scratch(spark)
    trips = read_input(spark, source_dir, "trip_history")
    save_model(lake, "tip", trip_models.fit_tips(trips.filter(_before(split_at))))
    holdout = trip_models.label_tip_examples(trips.filter(~_before(split_at)))
    scored = trip_models.predict_tips(load_model(lake, "tip"), holdout)
    return scored.select("trip_id", "tipped", "tip_probability")


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    split_at: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Write a week-ahead hourly forecast for each zone to gold and return it with actuals."""
    trips = read_input(spark, source_dir, "trip_history")
    forecast_table = (lake or Lake.scratch(spark)).table("gold", "demand_forecast")
    forecast_table.overwrite(
        forecast_week(trips, read_input(spark, source_dir, "taxi_zones"), split_at)
    )
    return with_actuals(forecast_table.read(), trips.filter(~_before(split_at)))


def trip_anomaly_scores(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save peer group baselines and score each trip by its deviation from them."""
    trips = read_input(spark, source_dir, "trip_history")
    baseline_table = (lake or Lake.scratch(spark)).table("models", "peer_norms")
    baseline_table.overwrite(compute_peer_baselines(trips))
    return compute_anomaly_scores(trips, baseline_table.read())


def _before(cutoff: datetime) -> Column:
    return col("event_ts_parsed") < cutoff
