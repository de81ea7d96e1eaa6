"""Named jobs that build gold tables from the stored trips in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.functions.times import week_start
from tierlake.marts import demand, live, movement
from tierlake.marts.revenue import build_revenue_rollup
from tierlake.marts.waits import compute_next_pickup_waits
from tierlake.sources.inputs import get_input_source, read_input
from tierlake.streaming.replay import Replay
from tierlake.tables.lake import Lake


def gold_dense_demand_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a zero-filled hourly series per zone, with a rolling total and a one-week lag."""
    trips = read_input(spark, source_dir, "trip_history")
    return demand.build_dense_series(trips, read_input(spark, source_dir, "taxi_zones"))


def gold_weekly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each zone's mean, min and max demand by hour of the week."""
    return demand.build_weekly_profile(read_input(spark, source_dir, "trip_history"))


def gold_demand_surges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect hours in which a zone's demand far exceeds its baseline for that time of day."""
    return demand.detect_surges(read_input(spark, source_dir, "trip_history"))


def gold_top_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the three busiest pickup zones of each district on each day."""
    trips = read_input(spark, source_dir, "trip_history")
    return demand.rank_top_zones(trips, read_input(spark, source_dir, "taxi_zones"))


def gold_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by day, vendor and payment type, with subtotals and a grand total."""
    return build_revenue_rollup(read_input(spark, source_dir, "trip_history"))


def gold_district_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily origin-destination matrix between districts."""
    trips = read_input(spark, source_dir, "trip_history")
    return movement.compute_district_flows(
        trips, read_input(spark, source_dir, "taxi_zones")
    )


def gold_route_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each route's trip count, median and p90 duration, mean distance and mean fare."""
    return movement.compute_route_stats(read_input(spark, source_dir, "trip_history"))


def gold_zone_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each zone's hourly net flow of cabs (dropoffs minus pickups)."""
    return movement.compute_net_flow(read_input(spark, source_dir, "trip_history"))


def gold_peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and hour."""
    return movement.compute_peak_concurrency(
        read_input(spark, source_dir, "trip_history")
    )


def gold_next_pickup_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the wait from a dropoff to the vendor's next pickup, by zone and hour of day."""
    return compute_next_pickup_waits(read_input(spark, source_dir, "trip_history"))


def stream_sliding_demand(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream each zone's demand into a table, using one-hour windows sliding every 15 minutes."""
    trips = get_input_source(spark, source_dir, "trip_history")
    return live.sliding_demand_job(lake or Lake.scratch(spark), trips).run()


def stream_zone_busy_spells(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream each zone's demand per session window into a table as the sessions close."""
    trips = get_input_source(spark, source_dir, "trip_history")
    return live.busy_spell_job(lake or Lake.scratch(spark), trips).run()


def stream_zone_enrichment(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream zone-enriched trips into a table; return their pickup and dropoff zone details."""
    trips = get_input_source(spark, source_dir, "trip_history")
    zones = read_input(spark, source_dir, "taxi_zones")
    enriched = live.build_enrichment_job(
        lake or Lake.scratch(spark), trips, zones
    ).run()
    fields = ("location_id", "zone_name", "district")
    zone_columns = [f"{prefix}_{field}" for prefix in ("pu", "do") for field in fields]
    return enriched.select("trip_id", "event_ts_parsed", *zone_columns)


def stream_vendor_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay stored trips one week per micro-batch; return the daily totals per vendor."""
    trips = read_input(spark, source_dir, "trip_history")
    ingest_week = week_start("silver_ingest_ts").alias("part")
    replay = Replay(
        trips.select("event_ts_parsed", "vendor_id", "total_amount", ingest_week)
    )
    job = live.daily_totals_job(Lake.scratch(spark), replay.feed)
    replay.play_with_restart(job)
    return job.table.read()
