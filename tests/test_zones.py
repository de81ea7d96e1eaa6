"""Tests comparing the zone analytics jobs with local brute-force implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median_low

import numpy as np
import pytest

from tests.comparing import to_records, read_source_rows
from tierlake.zones import jobs


def count_routes_between(source_dir: str, zones: list[int]) -> Counter:
    known_zones = set(zones)
    trips = read_source_rows(source_dir, "trip_history")
    routes = ((trip["pu_location_id"], trip["do_location_id"]) for trip in trips)
    return Counter(route for route in routes if known_zones.issuperset(route))


def test_flow_rank_matches_exact_pagerank(spark, source_dir):
    zones = [zone["location_id"] for zone in read_source_rows(source_dir, "taxi_zones")]
    flows = np.zeros((len(zones), len(zones)))
    for (src, dst), trip_count in count_routes_between(source_dir, zones).items():
        flows[zones.index(src), zones.index(dst)] = trip_count
    transition_matrix = np.where(flows.any(axis=1, keepdims=True), flows, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(zones), 0.15 / len(zones))
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T, teleport_probs
    )

    actual = {
        row[0]: tuple(row[1:])
        for row in jobs.zone_flow_rank(spark, source_dir).collect()
    }
    expected = zip(flows.sum(axis=1), flows.sum(axis=0), scores)
    assert actual == {
        zone: pytest.approx(row, abs=1e-10) for zone, row in zip(zones, expected)
    }


def test_travel_times_match_shortest_paths_over_median_durations(spark, source_dir):
    durations = defaultdict(list)
    for trip in read_source_rows(source_dir, "trip_history"):
        src, dst = trip["pu_location_id"], trip["do_location_id"]
        start = trip["pickup_ts_parsed"]
        end = trip["dropoff_ts_parsed"]
        if None not in (src, dst, start, end) and src != dst:
            if (seconds := (end - start) // timedelta(seconds=1)) >= 1:
                durations[src, dst].append(seconds)
    edge_weights = {route: median_low(seconds) for route, seconds in durations.items()}

    # Encode the cost as 1,000 * seconds + hops, so ties go to the path with fewer hops.
    zones = sorted({zone for route in edge_weights for zone in route})
    costs = np.full((len(zones), len(zones)), np.inf)
    for (src, dst), seconds in edge_weights.items():
        costs[zones.index(src), zones.index(dst)] = 1000 * seconds + 1
    for via in range(len(zones)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    expected = [
        (
            zones[src],
            zones[dst],
            *divmod(int(cost), 1000),
            edge_weights.get((zones[src], zones[dst])),
        )
        for (src, dst), cost in np.ndenumerate(costs)
        if src != dst and np.isfinite(cost)
    ]
    assert (
        sorted(map(tuple, jobs.zone_travel_times(spark, source_dir).collect()))
        == expected
    )


def test_service_area_modularity_meets_district_baseline(spark, source_dir):
    zones = read_source_rows(source_dir, "taxi_zones")
    districts = {zone["location_id"]: zone["district"] for zone in zones}
    route_counts = count_routes_between(source_dir, list(districts))
    route_counts = Counter(
        {(src, dst): count for (src, dst), count in route_counts.items() if src != dst}
    )
    degrees = Counter(zone for route in route_counts.elements() for zone in route)

    def compute_modularity(communities: dict) -> float:
        internal_trips = sum(
            count
            for (src, dst), count in route_counts.items()
            if communities[src] == communities[dst]
        )
        volumes = Counter(communities[zone] for zone in degrees.elements())
        return internal_trips / route_counts.total() - sum(
            (volume / degrees.total()) ** 2 for volume in volumes.values()
        )

    rows = jobs.zone_service_areas(spark, source_dir).collect()
    areas = {row["location_id"]: row["area_id"] for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        (zone, degrees[zone]) for zone in districts
    )
    for zone, area in areas.items():
        members = [other for other in areas if areas[other] == area]
        assert area == min(members) and (degrees[zone] or members == [zone])
    assert compute_modularity(areas) >= max(0, compute_modularity(districts)) - 1e-12


def test_demand_clusters_converge_and_meet_peak_period_baseline(spark, source_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for trip in read_source_rows(source_dir, "trip_history"):
        if trip["pu_location_id"] is not None:
            hourly_counts[trip["pu_location_id"]][trip["event_ts_parsed"].hour] += 1
    rows = to_records(
        jobs.zone_demand_clusters(spark, source_dir).orderBy("pu_location_id")
    )
    zones = sorted(hourly_counts)
    counts = np.array([hourly_counts[zone] for zone in zones])
    trip_totals = counts.sum(axis=1)
    assert [(row["pu_location_id"], row["trips"]) for row in rows] == list(
        zip(zones, trip_totals)
    )

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each zone's distance to its assigned centroid and to the nearest centroid."""
        cluster_ids, assignments = np.unique(labels, return_inverse=True)
        sums = np.array(
            [counts[labels == cluster_id].sum(axis=0) for cluster_id in cluster_ids]
        )
        diffs = (counts / trip_totals[:, None])[:, None] - sums / sums.sum(
            axis=1, keepdims=True
        )
        distances = np.linalg.norm(diffs, axis=2)
        return distances[np.arange(len(zones)), assignments], distances.min(axis=1)

    cluster_labels = np.array([row["cluster_id"] for row in rows])
    cluster_ids, first_indices = np.unique(cluster_labels, return_index=True)
    assert len(cluster_ids) == 4 and list(cluster_ids) == [
        zones[i] for i in first_indices
    ]
    assigned_distances, nearest_distances = compute_centroid_distances(cluster_labels)
    assert (
        [row["centre_distance"] for row in rows]
        == pytest.approx(assigned_distances)
        == nearest_distances
    )
    baseline_distances, _ = compute_centroid_distances(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert (
        trip_totals @ assigned_distances**2
        <= trip_totals @ baseline_distances**2 + 1e-9
    )
