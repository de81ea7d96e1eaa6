"""Tests comparing skew-resistant operators with simple single-machine reference implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    shiftright,
    timestamp_seconds,
)

from tests.comparing import get_physical_plan
from tierlake.functions.times import MICROS_PER_HOUR
from tierlake.operators import scans
from tierlake.operators.communities import refine_communities
from tierlake.operators.components import connected_components
from tierlake.operators.kmeans import cluster_histograms
from tierlake.operators.lookups import Lookup, salted_join
from tierlake.operators.pagerank import page_rank
from tierlake.operators.paths import shortest_paths
from tierlake.operators.pruning import is_in_any_period
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.skew import has_hot_key
from tierlake.operators.survivors import first_per_key
from tierlake.sources.scratch import materialize, materialized, scratch_root
from tierlake.streaming.job import StreamJob


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key in about a third of rows. Keys and values may be null."""
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            ts,
            rng.choice([None, *range(-9, 9)]),
        )
        for ts in rng.sample(range(-500, 500), 600)
    ]
    return spark.createDataFrame(rows, "key string, at long, value long")


def as_counter(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("cut_only_hot_keys", [False, True])
def test_scan_matches_native_window_functions(skewed, cut_only_hot_keys):
    amount = coalesce("value", lit(0))
    actual_df = scans.scan(
        skewed,
        keys=["key"],
        order=["at"],
        block=shiftright("at", 4),
        only_if=has_hot_key(skewed, "key", hot_rows=100) if cut_only_hot_keys else None,
        before=scans.lag_step("value"),
        after=scans.lead_step("value"),
        running=scans.running_sum(amount),
        record=scans.max_before("value"),
        total=scans.key_sum("value"),
        least=scans.key_min("value"),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("at")
    expected_df = skewed.select(
        "*",
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
        F.sum(amount).over(ordered_window),
        F.max("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(key_window),
        F.min("value").over(key_window),
    )
    assert as_counter(actual_df) == as_counter(expected_df)


def test_only_frequent_keys_count_as_hot(skewed):
    hot_df = skewed.filter(has_hot_key(skewed, "key", hot_rows=100))
    assert {row["key"] for row in hot_df.collect()} == {"hot", None}


def test_exact_percentiles_use_nearest_rank_method(skewed):
    non_null_df = skewed.dropna(subset="value")
    values_by_key = defaultdict(list)
    for row in non_null_df.orderBy("value").collect():
        values_by_key[row["key"]].append(row["value"])
    actual_df = exact_percentiles(
        non_null_df, ["key"], "value", {"low": 1, "mid": 50, "top": 100}, 3
    )
    assert as_counter(actual_df) == Counter(
        (
            key,
            *(
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in (1, 50, 100)
            ),
        )
        for key, values in values_by_key.items()
    )


def test_first_per_key_keeps_whole_rows(skewed):
    first_rows = {}
    for row in skewed.orderBy("at").collect():
        first_rows.setdefault(row["key"], tuple(row))
    assert as_counter(first_per_key(skewed, ["key"], ["at"])) == Counter(
        first_rows.values()
    )


def test_salted_join_matches_unsalted_join(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, n int"
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "left")
    assert as_counter(joined_df) == as_counter(skewed.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    spark, lake, skewed, broadcast_bytes
):
    lookup_df = spark.createDataFrame(
        [("hot", "A"), ("k1", None)], "name string, label string"
    )
    lookup = Lookup(lookup_df, "name", broadcast_bytes)
    assert lookup.is_small is (broadcast_bytes > 0)

    def enrich(df):
        return lookup.attach(df, col("key"), "entry").select(*skewed.columns, "entry.*")

    source_table = lake.table("input", "rows")
    source_table.append(skewed)
    expected = as_counter(skewed.join(lookup_df, col("key") == col("name"), "left"))
    assert as_counter(enrich(skewed)) == expected
    assert (
        as_counter(StreamJob(lake, "output", "rows", source_table, enrich).run())
        == expected
    )
    assert ("BroadcastExchange" in get_physical_plan(enrich(skewed))) is lookup.is_small


@pytest.mark.parametrize("hours", [[], [3], [-1, 0, 1], list(range(-90, 90, 3))])
def test_period_filter_is_exact_and_pushed_down(spark, hours):
    timestamps_df = spark.range(-200, 200).select(
        "id", timestamp_seconds(col("id") * 1800).alias("at")
    )
    filtered_df = materialize(timestamps_df).filter(
        is_in_any_period("at", hours, MICROS_PER_HOUR)
    )
    assert sorted(row["id"] // 2 for row in filtered_df.collect()) == sorted(hours * 2)
    assert not hours or re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(at", get_physical_plan(filtered_df)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1)], "src long, dst long"
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-1, -2},
        set(range(1000, 1200)),
        set(range(301)),
    ]


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_cycles(spark):
    rng = Random(4)
    weights = {
        (rng.randrange(8), rng.randrange(10)): rng.choice([1, 2, 1000])
        for _ in range(20)
    }
    weights |= {(10, 11): 1, (11, 10): 1}
    node_count = 13
    transitions = np.zeros((node_count, node_count))
    for (src, dst), weight in weights.items():
        transitions[src, dst] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(node_count) - 0.85 * transitions.T,
        np.full(node_count, 0.15 / node_count),
    )

    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges = spark.createDataFrame(edges, "src long, dst long, weight long")
    scores = dict(page_rank(spark.range(node_count).toDF("node"), edges).collect())
    assert [scores[node] for node in range(node_count)] == pytest.approx(
        expected, abs=1e-10
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    rng = Random(5)
    lengths = {tuple(rng.sample(range(12), 2)): rng.randrange(1, 4) for _ in range(25)}
    shortest = {endpoints: (length, 1) for endpoints, length in lengths.items()}
    for via, src, dst in product(range(12), repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(shortest.get((src, dst), candidate), candidate)

    edges = [(*endpoints, length) for endpoints, length in lengths.items()]
    actual_df = shortest_paths(
        spark.createDataFrame(edges, "src int, dst int, length long")
    )
    assert as_counter(actual_df) == Counter(
        (*endpoints, *path) for endpoints, path in shortest.items()
    )


def test_community_detection_separates_loosely_connected_cliques(spark):
    cliques = [range(start, start + 5) for start in (0, 5, 10)]
    edges = [
        (a, b, 3) for clique in cliques for a, b in product(clique, clique) if a != b
    ]
    edges += [(4, 5, 1), (5, 4, 1), (9, 10, 1), (10, 9, 1)]
    singletons_df = spark.range(15).select(
        col("id").alias("node"), col("id").alias("community")
    )
    communities_df = refine_communities(
        spark.createDataFrame(edges, "src long, dst long, weight long"), singletons_df
    )
    members = defaultdict(set)
    for node, community in communities_df.collect():
        members[community].add(node)
    assert sorted(members.values(), key=min) == [set(clique) for clique in cliques]


def test_k_means_assigns_one_cluster_per_distinct_point_when_k_is_larger(spark):
    points = [([1, 0], 1), ([2, 0], 2), ([0, 3], 3), ([2, 2], 4)]
    histograms_df = spark.createDataFrame(points, "counts array<long>, weight long")
    assignments = (
        cluster_histograms(histograms_df, lit(0), k=4).orderBy("weight").collect()
    )
    clusters = [row["cluster"] for row in assignments]
    assert clusters[0] == clusters[1] and len(set(clusters)) == 3
    assert {row["distance"] for row in assignments} == {0.0}


def test_intermediate_results_are_materialized_in_session_checkpoint_dir(spark):
    assert scratch_root(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    [file_path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch_root(spark) in file_path
    with materialized(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        temp_df.collect()
