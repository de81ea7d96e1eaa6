"""Quality gate that audits each vendor's hourly load before publishing it to silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from tierlake.functions.times import hour_start
from tierlake.layers.rules import is_valid, filter_valid_rows
from tierlake.layers.silver import overwrite_silver, with_silver_ingest_ts
from tierlake.operators.lookups import Lookup
from tierlake.operators.survivors import first_per_key
from tierlake.plans.trips import TRIPS
from tierlake.tables.lake import Lake

MAX_INVALID_PERCENT = 20


def _load() -> Column:
    return struct(hour_start("ingest_ts").alias("ingest_hour"), "vendor_id").alias(
        "load"
    )


def audit_loads(
    bronze_df: DataFrame, max_invalid_percent: int = MAX_INVALID_PERCENT
) -> DataFrame:
    """Count total and invalid rows per load, and flag the loads that can be published."""
    loads_df = bronze_df.groupBy(_load()).agg(
        count("*").alias("row_count"), count_if(~is_valid(TRIPS)).alias("invalid_rows")
    )
    within_threshold = (
        col("invalid_rows") * 100 <= col("row_count") * max_invalid_percent
    )
    return loads_df.withColumn("published", within_threshold)


def audit_and_publish(
    lake: Lake, bronze_df: DataFrame, max_invalid_percent: int = MAX_INVALID_PERCENT
) -> DataFrame:
    """Write the audit, rebuild silver from passing loads, and hold back failing loads in full.

    Silver keeps the first valid row per trip in arrival order. Returns the audit results with the
    number of silver rows from each load.
    """
    audit_table, held_table = (
        lake.table(layer, TRIPS.name) for layer in ("audit", "held")
    )
    audit_table.overwrite(audit_loads(bronze_df, max_invalid_percent))
    audit_lookup = Lookup(audit_table.read().select("load", "published"), "load")
    audited_df = audit_lookup.attach(bronze_df, _load(), "verdict")

    held_table.overwrite(audited_df.filter(~col("verdict.published")).drop("verdict"))
    valid_df = filter_valid_rows(
        audited_df.filter("verdict.published").drop("verdict"), TRIPS
    )
    silver_table = overwrite_silver(
        lake,
        TRIPS,
        with_silver_ingest_ts(first_per_key(valid_df, ["trip_id"], TRIPS.arrival)),
    )

    silver_counts_df = silver_table.read().groupBy(_load()).count()
    return (
        audit_table.read()
        .join(silver_counts_df, "load", "left")
        .select(
            "load.*",
            "row_count",
            "invalid_rows",
            "published",
            coalesce("count", lit(0)).alias("silver_rows"),
        )
    )
