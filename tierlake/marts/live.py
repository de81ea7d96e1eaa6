"""Streaming jobs that incrementally update gold tables from cleaned trips."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierlake.functions.times import utc_day
from tierlake.layers.gold import measure_columns
from tierlake.marts.movement import with_zones
from tierlake.plans.schemas import DATE, DOUBLE, INT, LONG, struct_of
from tierlake.plans.trips import TRIPS
from tierlake.sources.feeds import Source
from tierlake.sources.scratch import materialized
from tierlake.streaming.job import StreamJob
from tierlake.streaming.windows import closed_sessions, closed_windows
from tierlake.tables.days import update_days
from tierlake.tables.lake import Lake
from tierlake.tables.versioned import IdempotencyToken

_DAILY_TOTAL_SCHEMA = struct_of(
    event_day=DATE, vendor_id=INT, trips=LONG, revenue=DOUBLE, updates=INT
)


def sliding_demand_job(
    lake: Lake, trips: Source, length: str = "1 hour", slide: str = "15 minutes"
) -> StreamJob:
    """Build a streaming job that aggregates zone demand over ``length`` windows every ``slide``."""

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return closed_windows(
            df, **_get_zone_demand_options(), length=length, slide=slide
        )

    return StreamJob(lake, "gold", "sliding_demand", trips, aggregate_windows)


def busy_spell_job(lake: Lake, trips: Source, gap: str = "10 minutes") -> StreamJob:
    """Build a streaming job that emits closed sessions of a zone's trips at most ``gap`` apart."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        sessions = closed_sessions(df, **_get_zone_demand_options(), gap=gap)
        return sessions.select(
            "pu_location_id",
            col("window_start").alias("spell_start"),
            col("window_end").alias("spell_end"),
            "trips",
            "passengers",
        )

    return StreamJob(lake, "gold", "busy_spells", trips, aggregate_sessions)


def _get_zone_demand_options() -> dict:
    return {
        "event_time": TRIPS.event_time,
        "lateness": TRIPS.lateness,
        "keys": ["pu_location_id"],
        "measures": measure_columns(TRIPS, "trips", "passengers"),
    }


def build_enrichment_job(lake: Lake, trips: Source, zones: DataFrame) -> StreamJob:
    """Build a streaming job that enriches trips with zone names and districts."""
    return StreamJob(
        lake, "gold", "enriched_trips", trips, partial(with_zones, zones=zones)
    )


def daily_totals_job(lake: Lake, trips: Source) -> StreamJob:
    """Build a streaming job that merges each micro-batch into totals per event day and vendor.

    The table is the only state, so arbitrarily late trips still update their event day, and a batch
    rewrites only the days that it has trips for. ``updates`` counts the batches that changed a row.
    """
    totals_table = lake.versioned("gold", "vendor_daily_totals", day_column="event_day")
    totals_table.create(_DAILY_TOTAL_SCHEMA)

    def merge_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        aggregated = batch_df.groupBy(
            utc_day(TRIPS.event_time).alias("event_day"), "vendor_id"
        ).agg(*measure_columns(TRIPS, "trips", "revenue"), lit(1).alias("updates"))
        with materialized(aggregated) as batch_totals:
            affected_days = (
                batch_totals.select(col("event_day").cast("string"))
                .distinct()
                .collect()
            )
            update_days(
                totals_table,
                {day for (day,) in affected_days},
                partial(_merge_daily_totals, batch_totals),
                token,
            )

    return StreamJob(
        lake, "gold", "vendor_daily_totals", trips, write_batch=merge_batch
    )


def _merge_daily_totals(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        arrived.unionByName(stored)
        .groupBy("event_day", "vendor_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.sum("updates").cast("int").alias("updates"),
        )
    )
