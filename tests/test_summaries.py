"""Tests comparing approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import isfinite

import pytest
from pyspark.sql.functions import col

from tests.comparing import to_records, run_sql, read_source_rows
from tierlake.sources.inputs import read_input
from tierlake.summaries import jobs, sql
from tierlake.summaries.sampling import stratified_sample


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    exact = run_sql(source_dir, sql.DISTINCT_IDS).to_pylist()
    exact = {(row["grain"], row["period_start"]): row for row in exact}
    estimates = to_records(jobs.approx_distinct_trips(spark, source_dir))
    assert len(estimates) == len(exact)
    for estimate in estimates:
        expected = exact[estimate["grain"], estimate["period_start"]]
        assert estimate["row_count"] == expected["row_count"]
        for name in ("trips", "events"):
            assert estimate[f"approx_{name}"] == pytest.approx(
                expected[name], rel=0.05, abs=2
            )


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    fares_by_zone = defaultdict(list)
    for trip in read_source_rows(source_dir, "trip_history"):
        if trip["fare_amount"] is not None and isfinite(trip["fare_amount"]):
            fares_by_zone[trip["pu_location_id"]].append(trip["fare_amount"])
    zones = to_records(jobs.approx_fare_quantiles(spark, source_dir))
    assert len(zones) == len(fares_by_zone)
    for zone in zones:
        fares = sorted(fares_by_zone[zone["pu_location_id"]])
        assert (zone["trips"], zone["min_fare"], zone["max_fare"]) == (
            len(fares),
            fares[0],
            fares[-1],
        )
        tolerance = 0.01 * len(fares) + 1
        for name, quantile in jobs.FARE_QUANTILES.items():
            min_rank = bisect_left(fares, zone[name]) + 1
            max_rank = bisect_right(fares, zone[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(fares)
                <= max_rank + tolerance
            )


def test_replay_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, source_dir, lake
):
    stored_ids = {
        trip["trip_id"] for trip in read_source_rows(source_dir, "trip_history")
    }
    incoming_counts = Counter(
        row["trip_id"] for row in read_source_rows(source_dir, "bronze_trips")
    )
    results = to_records(jobs.approx_replay_filter(spark, source_dir, lake))
    assert {row["trip_id"]: row["row_count"] for row in results} == incoming_counts
    assert all(
        row["maybe_stored"] is True for row in results if row["trip_id"] in stored_ids
    )
    new_id_flags = [
        row["maybe_stored"] for row in results if row["trip_id"] not in stored_ids
    ]
    assert sum(new_id_flags) <= 0.02 * len(new_id_flags) + 5
    file_sizes = lake.versioned("summaries", "stored_trip_ids").current().added
    assert sum(file_sizes.values()) <= 4 * len(stored_ids) + 4096


def test_sample_is_uniform_and_weights_sum_to_stratum_size(spark, source_dir):
    strata = defaultdict(list)
    for trip in read_source_rows(source_dir, "trip_history"):
        strata[trip["pu_location_id"]].append(
            (trip["event_ts_parsed"], trip["trip_id"])
        )
    samples_by_zone = defaultdict(list)
    for row in to_records(
        jobs.sample_trips_by_zone(spark, source_dir).orderBy("draw_no")
    ):
        samples_by_zone[row["pu_location_id"]].append(row)

    in_first_half = []
    for zone, trips in strata.items():
        ids, sample = [trip_id for _, trip_id in sorted(trips)], samples_by_zone[zone]
        assert [row["draw_no"] for row in sample] == list(
            range(1, min(20, len(ids)) + 1)
        )
        assert len({row["trip_id"] for row in sample} & set(ids)) == len(sample)
        assert sum(row["weight"] for row in sample) == pytest.approx(len(ids))
        if len(ids) > 40:
            in_first_half += [
                ids.index(row["trip_id"]) < len(ids) / 2 for row in sample
            ]
    assert 0.35 <= sum(in_first_half) / len(in_first_half) <= 0.65


def test_stratum_sample_is_independent_of_row_order_and_other_strata(
    spark, awkward_dir
):
    trips_df = read_input(spark, awkward_dir, "trip_history")
    is_hot_zone = col("pu_location_id") == 47
    baseline_df = stratified_sample(trips_df, "pu_location_id", "trip_id", 5).filter(
        is_hot_zone
    )
    isolated_df = stratified_sample(
        trips_df.filter(is_hot_zone).repartition(7), "pu_location_id", "trip_id", 5
    )
    assert sorted(baseline_df.collect()) == sorted(isolated_df.collect())
