"""Named jobs that analyse the zone network from the tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.inputs import read_input
from tierlake.zones.network import (
    rank_zones_by_flow,
    find_service_areas,
    compute_travel_times,
)
from tierlake.zones.rhythm import cluster_by_hourly_demand


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank zones by PageRank over passenger flows."""
    trips = read_input(spark, source_dir, "trip_history")
    return rank_zones_by_flow(trips, read_input(spark, source_dir, "taxi_zones"))


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the travel-time matrix between zones from shortest paths over observed routes."""
    return compute_travel_times(read_input(spark, source_dir, "trip_history"))


def zone_service_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    trips = read_input(spark, source_dir, "trip_history")
    return find_service_areas(trips, read_input(spark, source_dir, "taxi_zones"))


def zone_demand_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly demand profile."""
    return cluster_by_hourly_demand(read_input(spark, source_dir, "trip_history"))
