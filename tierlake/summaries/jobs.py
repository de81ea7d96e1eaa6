"""Named jobs that summarise the tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tierlake.operators.bloom import blocks_for, build_bloom_filter, probe_bloom_filter
from tierlake.operators.skew import frequent_keys
from tierlake.plans.trips import ROUTE
from tierlake.sources.inputs import read_input
from tierlake.summaries.sampling import stratified_sample
from tierlake.summaries.sketches import (
    estimate_distinct_ids,
    hourly_id_sketches,
    quantile_summary,
)
from tierlake.tables.lake import Lake
from tierlake.tables.versioned import TableChange

FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}
HEAVY_ROUTE_ONE_IN = 500
TRIPS_PER_ZONE = 20


def approx_distinct_trips(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store hourly HLL sketches and estimate distinct trips and events by hour, day and overall."""
    sketch_table = (lake or Lake.scratch(spark)).table("summaries", "hourly_ids")
    sketch_table.overwrite(
        hourly_id_sketches(read_input(spark, source_dir, "bronze_trips"))
    )
    return estimate_distinct_ids(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 fare for each pickup zone."""
    trips_df = read_input(spark, source_dir, "trip_history")
    summary_df = quantile_summary(
        trips_df, "pu_location_id", "fare_amount", FARE_QUANTILES
    )
    return summary_df.withColumnsRenamed(
        {"count": "trips", "min": "min_fare", "max": "max_fare"}
    )


def approx_heavy_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the routes that account for at least 1 in 500 trips with a non-null route.

    Routes are pairs of zones, so each task's partial counts are about as small as a sketch would
    be, and unlike sketches they merge in parallel. The counts are therefore exact.
    """
    trips_df = read_input(spark, source_dir, "trip_history").dropna(subset=ROUTE)
    routes_df = frequent_keys(trips_df, ROUTE, HEAVY_ROUTE_ONE_IN)
    return routes_df.withColumnsRenamed({"count": "approx_trips", "total": "all_trips"})


def approx_replay_filter(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store a Bloom filter of silver trip ids, and check bronze ids against the filter only.

    Only ids marked ``maybe_stored`` need an exact lookup. The filter's block count is stored in
    the commit note.
    """
    silver_df = read_input(spark, source_dir, "trip_history")
    num_blocks = blocks_for(silver_df.count())
    table = (lake or Lake.scratch(spark)).versioned("summaries", "stored_trip_ids")
    bloom_df = build_bloom_filter(silver_df, "trip_id", num_blocks)
    table.commit(TableChange("build", bloom_df, keeps={}, note=str(num_blocks)))

    bronze_df = read_input(spark, source_dir, "bronze_trips")
    incoming_df = bronze_df.groupBy("trip_id").agg(count("*").alias("row_count"))
    stored_blocks = int(table.current().note)
    return probe_bloom_filter(
        incoming_df, "trip_id", table.read(), stored_blocks, "maybe_stored"
    )


def sample_trips_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 trips per pickup zone, with sampling weights."""
    trips_df = read_input(spark, source_dir, "trip_history")
    return stratified_sample(trips_df, "pu_location_id", "trip_id", TRIPS_PER_ZONE)
