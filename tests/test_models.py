"""Tests for model accuracy against baselines on held-out trips and robustness to edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.awkward import INF, MINUTE, create_source_df, march_timestamp
from tests.comparing import run_sql
from tierlake.models import jobs, trip_models
from tierlake.models.anomalies import compute_anomaly_scores, compute_peer_baselines
from tierlake.models.forecast import forecast_week
from tierlake.models.linear import load_model
from tierlake.sources.inputs import read_input

HAS_VALID_DISTANCE = "isfinite(trip_distance) AND trip_distance > 0"
HAS_VALID_DISTANCE_AND_FARE = (
    f"{HAS_VALID_DISTANCE} AND isfinite(fare_amount) AND fare_amount > 0"
)
HAS_VALID_DISTANCE_AND_DURATION = (
    f"{HAS_VALID_DISTANCE} AND dropoff_ts_parsed > pickup_ts_parsed"
)
HAS_FINITE_TIP = "isfinite(tip_amount)"


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def realistic_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def split(
    source_dir: str, predicate: str, scores_df
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return training trips and scored holdout trips, asserting one score per holdout trip."""
    query = "SELECT *, epoch(dropoff_ts_parsed - pickup_ts_parsed) AS seconds FROM trip_history"
    trips = run_sql(source_dir, f"{query} WHERE {predicate}").to_pandas()
    is_train = trips.event_ts_parsed < jobs.TRAIN_BEFORE
    scores = scores_df.toArrow().to_pandas()
    assert sorted(scores.trip_id) == sorted(trips[~is_train].trip_id)
    return trips[is_train], trips[~is_train].merge(
        scores, on="trip_id", suffixes=("", "_copy")
    )


def test_fare_model_error_is_at_most_half_of_flat_rate_baseline(spark, realistic_dir):
    train, holdout = split(
        realistic_dir,
        HAS_VALID_DISTANCE_AND_FARE,
        jobs.fare_model(spark, realistic_dir),
    )
    baseline = (
        holdout.trip_distance * (train.fare_amount / train.trip_distance).median()
    )
    errors = (holdout.predicted_fare - holdout.fare_amount).abs()
    assert errors.median() <= 0.5 * (baseline - holdout.fare_amount).abs().median()


def test_duration_model_outperforms_constant_pace_baseline(spark, realistic_dir):
    train, holdout = split(
        realistic_dir,
        HAS_VALID_DISTANCE_AND_DURATION,
        jobs.trip_duration_model(spark, realistic_dir),
    )
    assert np.allclose(holdout.duration_seconds, holdout.seconds)
    baseline = holdout.trip_distance * (train.seconds / train.trip_distance).median()
    errors = (holdout.predicted_seconds - holdout.seconds).abs()
    assert errors.median() <= 0.8 * (baseline - holdout.seconds).abs().median()


def test_tip_brier_score_is_within_tolerance_of_payment_type_baseline(
    spark, realistic_dir
):
    train, holdout = split(
        realistic_dir, HAS_FINITE_TIP, jobs.tip_classifier(spark, realistic_dir)
    )
    tip_rates = (train.tip_amount > 0).groupby(train.payment_type.fillna(-1)).mean()
    baseline = (
        holdout.payment_type.fillna(-1)
        .map(tip_rates)
        .fillna((train.tip_amount > 0).mean())
    )
    assert (holdout.tipped == (holdout.tip_amount > 0)).all()
    errors = (holdout.tip_probability - holdout.tipped) ** 2
    assert errors.mean() <= 1.05 * ((baseline - holdout.tipped) ** 2).mean()


@pytest.mark.parametrize(
    "folder, allowed", [("sample_dir", 1.05), ("large_sample_dir", 0.9)]
)
def test_forecast_mse_meets_threshold_against_zone_mean_baseline(
    spark, request, folder, allowed
):
    source_dir = request.getfixturevalue(folder)
    forecast = jobs.demand_forecast(spark, source_dir).toArrow().to_pandas()
    trips = run_sql(source_dir, "FROM trip_history").to_pandas()
    zone_count = run_sql(source_dir, "FROM taxi_zones").num_rows
    assert len(forecast) == zone_count * 168
    assert not forecast.duplicated(["location_id", "hour_start"]).any()

    actual = trips.groupby(
        ["pu_location_id", trips.event_ts_parsed.dt.floor("h")]
    ).size()
    zone_hours = pd.MultiIndex.from_frame(forecast[["location_id", "hour_start"]])
    assert list(forecast.trips) == list(actual.reindex(zone_hours, fill_value=0))
    train = trips[
        trips.event_ts_parsed.between(
            march_timestamp(3), march_timestamp(17), inclusive="left"
        )
    ]
    baseline = forecast.location_id.map(
        train.pu_location_id.value_counts() / 336
    ).fillna(0)
    errors = (forecast.forecast_trips - forecast.trips) ** 2
    assert errors.mean() <= allowed * ((baseline - forecast.trips) ** 2).mean()


def test_tip_classifier_learns_probabilities_for_rare_payment_types(spark):
    payments = [1] * 455 + [2] * 455 + [3] * 45 + [4] * 45
    rows = [
        {"payment_type": payment, "tip_amount": payment % 2} for payment in payments
    ]
    trips_df = create_source_df(spark, "trip_history", rows)
    predictions = trip_models.predict_tips(
        trip_models.fit_tips(trips_df), trips_df
    ).collect()
    assert all(
        abs(row["tip_probability"] - row["tip_amount"]) < 0.03 for row in predictions
    )


@pytest.mark.parametrize("days", [range(-20, 1), range(10, 17), range(-60, 17)])
def test_forecast_recovers_constant_rate_for_any_history_window(spark, days):
    timestamps = [
        march_timestamp(day, hour) for day in days for hour in range(24)
    ] * 3 + [march_timestamp(-400)]
    rows = [{"pu_location_id": 1, "event_ts_parsed": ts} for ts in timestamps]
    zones_df = create_source_df(spark, "taxi_zones", [{"location_id": 1}])
    forecast = forecast_week(
        create_source_df(spark, "trip_history", rows), zones_df, march_timestamp(17)
    ).collect()
    assert [row["forecast_trips"] for row in forecast] == pytest.approx(
        [3] * 168, rel=0.01
    )


def test_forecast_has_no_future_data_leakage(spark, awkward_dir):
    trips_df, zones_df = (
        read_input(spark, awkward_dir, name) for name in ("trip_history", "taxi_zones")
    )
    train_df = trips_df.where(col("event_ts_parsed") < march_timestamp(17))
    forecast = sorted(forecast_week(trips_df, zones_df, march_timestamp(17)).collect())
    assert forecast == sorted(
        forecast_week(train_df, zones_df, march_timestamp(17)).collect()
    )
    assert all(0 <= row["forecast_trips"] < INF for row in forecast)


@pytest.mark.parametrize(
    "job, name, usable, predict, unseen",
    [
        (
            jobs.fare_model,
            "fare",
            HAS_VALID_DISTANCE_AND_FARE,
            trip_models.predict_fares,
            ["fare_amount", "tip_amount"],
        ),
        (
            jobs.trip_duration_model,
            "duration",
            HAS_VALID_DISTANCE_AND_DURATION,
            trip_models.predict_durations,
            ["fare_amount", "dropoff_ts_parsed", "event_ts_parsed"],
        ),
        (
            jobs.tip_classifier,
            "tip",
            HAS_FINITE_TIP,
            trip_models.predict_tips,
            ["tip_amount"],
        ),
    ],
    ids=["fare", "duration", "tip"],
)
def test_edge_case_predictions_are_finite_without_target_leakage(
    spark, awkward_dir, lake, job, name, usable, predict, unseen
):
    _, holdout = split(awkward_dir, usable, job(spark, awkward_dir, lake))
    predictions = holdout.set_index("trip_id").iloc[:, -1]
    assert np.isfinite(predictions).all() and (predictions > 0).all()

    trips_df = read_input(spark, awkward_dir, "trip_history")
    masked_columns = {
        column: when(lit(False), col(column)) for column in [*unseen, "total_amount"]
    }
    masked_predictions = (
        predict(load_model(lake, name), trips_df.withColumns(masked_columns))
        .toArrow()
        .to_pandas()
    )
    assert np.allclose(
        masked_predictions.set_index("trip_id").iloc[:, -1][predictions.index],
        predictions,
    )


def test_injected_anomalies_are_flagged_with_expected_signal(spark, sample_dir):
    normal_trip = {
        "vendor_id": 1,
        "pu_location_id": 47,
        "do_location_id": 47,
        "payment_type": 1,
        "ratecode_id": 1,
        "trip_distance": 2.0,
        "fare_amount": 9.0,
        "tip_amount": 1.0,
        "total_amount": 11.0,
        "pickup_ts_parsed": march_timestamp(5, 12),
        "dropoff_ts_parsed": march_timestamp(5, 12) + 10 * MINUTE,
    }
    # Synthetic anomalies, keyed by the signal expected to detect each one.
    anomalies = {
        "fare_for_distance": {"fare_amount": 400.0, "total_amount": 402.0},
        "pace_for_time": {"dropoff_ts_parsed": march_timestamp(6, 12)},
        "tip_for_fare": {"tip_amount": 90.0, "total_amount": 100.0},
        "extras_in_total": {"total_amount": INF},
    }
    trips = [
        normal_trip | overrides | {"trip_id": name}
        for name, overrides in anomalies.items()
    ]
    trips += [normal_trip | {"trip_id": "usual"}, {"trip_id": "empty"}]
    baselines_df = compute_peer_baselines(
        read_input(spark, sample_dir, "trip_history")
    ).cache()
    scores = compute_anomaly_scores(
        create_source_df(spark, "trip_history", trips), baselines_df
    ).collect()
    baselines_df.unpersist()
    flagged = {
        row["trip_id"]: row["main_signal"] for row in scores if row["needs_review"]
    }
    assert flagged == {name: name for name in anomalies}


def test_every_trip_gets_a_finite_anomaly_score(spark, source_dir):
    scores = jobs.trip_anomaly_scores(spark, source_dir).toArrow().to_pandas()
    expected_ids = run_sql(source_dir, "SELECT trip_id FROM trip_history")[
        "trip_id"
    ].to_pylist()
    assert sorted(scores.trip_id) == sorted(expected_ids)
    assert np.isfinite(scores.anomaly_score).all()
