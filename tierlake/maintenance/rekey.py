"""Migrate to trip ids based on parsed timestamps, so timestamp formatting doesn't affect the id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tierlake.functions.identity import content_hash
from tierlake.operators.lookups import Lookup
from tierlake.plans.trips import TRIPS
from tierlake.sources.scratch import materialize

PARSED_IDENTITY_COLUMNS = tuple(
    f"{name}_parsed" if name in TRIPS.time_texts else name for name in TRIPS.identity
)


def build_id_mapping(trips_df: DataFrame) -> DataFrame:
    """Map old trip ids to new ones, count trips per new id and flag the earliest as survivor."""
    ids_df = trips_df.select(
        "trip_id", "event_ts_parsed", _compute_new_id(trips_df).alias("new_trip_id")
    )
    groups_df = ids_df.groupBy("new_trip_id").agg(
        count("*").alias("size"),
        F.min(struct("event_ts_parsed", "trip_id"))["trip_id"].alias("earliest"),
    )
    duplicate_lookup = Lookup(
        materialize(groups_df.filter(col("size") > 1)), "new_trip_id"
    )
    return duplicate_lookup.attach(ids_df, col("new_trip_id"), "group").select(
        "trip_id",
        "new_trip_id",
        coalesce(col("trip_id") == col("group.earliest"), lit(True)).alias("survivor"),
        coalesce("group.size", lit(1)).alias("merged_rows"),
    )


def rekey_surviving_trips(trips_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Drop duplicate trips and assign new ids to the survivors. Only the dropped ids are joined."""
    dropped_ids_df = materialize(mapping_df.filter(~col("survivor")).select("trip_id"))
    return trips_df.join(dropped_ids_df, "trip_id", "left_anti").withColumn(
        "trip_id", _compute_new_id(trips_df)
    )


def _compute_new_id(trips_df: DataFrame) -> Column:
    return content_hash(trips_df.schema, PARSED_IDENTITY_COLUMNS)
