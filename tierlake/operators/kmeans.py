"""Weighted k-means over histograms, initialized from a given cluster assignment.

Each point is a row's ``counts`` normalized by their sum, ``weight``. Centroids are therefore
ratios of integers, so the result doesn't depend on Spark's summation order. MLlib's k-means
guarantees neither that nor a custom initialization. Only centroids are collected to the driver.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    desc,
    from_json,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

Centroid = tuple[float, ...]


def cluster_histograms(
    histograms: DataFrame, initial_cluster: Column, k: int
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` from that cluster's centroid.

    Runs Lloyd's algorithm to convergence from the at most ``k`` groups in ``initial_cluster``, so
    the cost never exceeds the initial cost. An empty cluster is reseeded at the highest-cost point,
    so there are fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    centroids = _compute_centroids(histograms, initial_cluster)
    seen = set()
    while centroids not in seen:
        seen.add(centroids)
        candidates = centroids + (
            _highest_cost_point(histograms, centroids) if len(centroids) < k else ()
        )
        centroids = _compute_centroids(
            _assign_clusters(histograms, candidates), col("cluster")
        )
    return _assign_clusters(histograms, centroids)


def _compute_centroids(histograms: DataFrame, cluster: Column) -> tuple[Centroid, ...]:
    bins = histograms.select(
        cluster.alias("cluster"), posexplode("counts").alias("bin", "count")
    )
    counts_by_cluster: dict[int, list[int]] = {}
    for label, _, count in sorted(
        bins.groupBy("cluster", "bin").sum("count").collect()
    ):
        counts_by_cluster.setdefault(label, []).append(count)
    return tuple(_normalize_counts(counts) for counts in counts_by_cluster.values())


def _assign_clusters(
    histograms: DataFrame, centroids: tuple[Centroid, ...]
) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with(
            "counts", centroid, lambda count, coord: count / col("weight") - coord
        )
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    min_squared = array_min("_squared")
    return (
        histograms.withColumn("_squared", transform(centroid_array, squared_distance))
        .withColumns(
            {
                "cluster": array_position("_squared", min_squared),
                "distance": sqrt(min_squared),
            }
        )
        .drop("_squared")
    )


def _highest_cost_point(
    histograms: DataFrame, centroids: tuple[Centroid, ...]
) -> tuple[Centroid, ...]:
    """Return the point contributing most to the cost, or an empty tuple if the cost is zero."""
    candidates = _assign_clusters(histograms, centroids).filter(col("distance") > 0)
    top_rows = candidates.orderBy(
        desc(col("weight") * col("distance") ** 2), "counts"
    ).take(1)
    return tuple(_normalize_counts(row["counts"]) for row in top_rows)


def _normalize_counts(counts: list[int]) -> Centroid:
    total = sum(counts)
    return tuple(count / total for count in counts)
