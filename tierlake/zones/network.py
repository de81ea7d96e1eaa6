"""Graph analyses of the flows between zones. Trips are first aggregated to one row per route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from tierlake.functions.times import MICROS_PER_SECOND, floor_div
from tierlake.operators.communities import refine_communities, modularity
from tierlake.operators.pagerank import page_rank
from tierlake.operators.paths import shortest_paths
from tierlake.operators.quantiles import exact_percentiles
from tierlake.plans.trips import ROUTE, duration_micros
from tierlake.sources.scratch import materialize


def build_flow_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build ``(src, dst, weight)`` edges between known zones, weighted by trip count."""
    zone_ids = zones.select("location_id")
    return (
        trips.groupBy(*(col(endpoint).cast("bigint") for endpoint in ROUTE))
        .count()
        .toDF("src", "dst", "weight")
        .join(zone_ids.toDF("src"), "src")
        .join(zone_ids.toDF("dst"), "dst")
        .select("src", "dst", "weight")
    )


def rank_zones_by_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank over passenger flows."""
    edges = materialize(build_flow_edges(trips, zones))
    return (
        page_rank(zones.select(col("location_id").alias("node")), edges)
        .withColumnRenamed("node", "location_id")
        .join(_sum_weight_by(edges, "src", "out_trips"), "location_id", "left")
        .join(_sum_weight_by(edges, "dst", "in_trips"), "location_id", "left")
        .select("location_id", "out_trips", "in_trips", "score")
        .fillna(0)
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time over observed routes for every pair of connected zones.

    Each route is weighted by the exact median of its trip durations in whole seconds.
    """
    durations = trips.select(
        *ROUTE, floor_div(duration_micros(), MICROS_PER_SECOND)
    ).toDF("src", "dst", "seconds")
    durations = durations.filter((col("src") != col("dst")) & (col("seconds") >= 1))
    edges = materialize(
        exact_percentiles(
            durations, ["src", "dst"], "seconds", {"length": 50}, block_width=60
        )
    )
    direct_times = edges.withColumnRenamed("length", "direct_seconds")
    paths = shortest_paths(edges).join(direct_times, ["src", "dst"], "left")
    return paths.toDF("from_zone", "to_zone", "best_seconds", "legs", "direct_seconds")


def find_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find service areas by community detection, labelling each with its lowest zone ID.

    Communities are initialized from districts, with a singleton for each zone that has none. The
    result's modularity is never lower than that of the districts or of a single area. A zone with
    no trips to or from other zones forms its own area.
    """
    inter_zone_edges = build_flow_edges(trips, zones).filter(col("src") != col("dst"))
    undirected_edges = materialize(
        inter_zone_edges.union(inter_zone_edges.select("dst", "src", "weight"))
    )
    weighted_degrees = _sum_weight_by(undirected_edges, "src", "trip_ends")
    connected_zones = materialize(
        zones.join(weighted_degrees, "location_id").select("location_id", "district")
    )

    def assign_communities(label: Column) -> DataFrame:
        return connected_zones.select(
            col("location_id").alias("node"), label.alias("community")
        )

    initial_assignment = assign_communities(
        xxhash64("district", when(isnull("district"), col("location_id")))
    )
    candidates = [
        refine_communities(undirected_edges, initial_assignment),
        assign_communities(xxhash64("district")),
        assign_communities(lit(0)),
    ]
    best_assignment = max(
        candidates, key=lambda assignment: modularity(undirected_edges, assignment)
    )

    area_ids = best_assignment.groupBy("community").agg(F.min("node").alias("area_id"))
    areas = best_assignment.join(area_ids, "community").select(
        col("node").alias("location_id"), "area_id"
    )
    return (
        zones.join(weighted_degrees, "location_id", "left")
        .join(areas, "location_id", "left")
        .select(
            "location_id",
            coalesce("trip_ends", lit(0)).alias("trip_ends"),
            coalesce("area_id", "location_id").alias("area_id"),
        )
    )


def _sum_weight_by(edges: DataFrame, endpoint: str, output_column: str) -> DataFrame:
    return edges.groupBy(col(endpoint).alias("location_id")).agg(
        F.sum("weight").alias(output_column)
    )
