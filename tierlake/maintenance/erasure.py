"""Erase trips and events from bronze, silver and gold, including duplicate and malformed copies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    when,
)

from tierlake.functions.identity import empty_content_hash
from tierlake.layers.gold import refresh_gold
from tierlake.operators.lookups import Lookup
from tierlake.plans.trips import TRIPS
from tierlake.sources.scratch import materialized
from tierlake.tables.lake import Lake
from tierlake.tables.merge import insert_missing
from tierlake.tables.upkeep import delete_keys, purge_history

LAYERS = ("bronze", "silver", "gold")


def erase(lake: Lake, requests_df: DataFrame) -> list[str]:
    """Erase each requested ``trip_id``, and each requested ``event_id`` along with its whole trip.

    A message with a null event id matches if its raw JSON contains a requested event id in quotes.
    Null and empty ids never match, nor does the trip id shared by events without identity fields.

    Trip ids are recorded in the ``erased`` table first, because deleting from one layer removes the
    rows needed to resolve them. This makes it safe to retry a run that fails between layers.

    Returns the files of historical versions written by earlier runs. They may still contain erased
    rows and must be removed by the storage owner; see :func:`tierlake.tables.upkeep.purge_history`.
    """
    bronze, silver, gold, erasure_log = (
        lake.versioned(layer, TRIPS.name) for layer in (*LAYERS, "erased")
    )
    event_lookup = Lookup(
        requests_df.select("event_id").filter("event_id != ''").distinct(), "event_id"
    )
    json_parts = split("raw_json", '"')
    quoted_parts = F.slice(json_parts, 2, greatest(size(json_parts) - 2, lit(0)))
    candidate_ids = when(isnull("event_id"), quoted_parts).otherwise(array("event_id"))
    bronze_df = bronze.read().select(
        *TRIPS.arrival, "trip_id", candidate_ids.alias("mentions")
    )
    exploded_df = bronze_df.withColumn("mention", explode("mentions")).drop("mentions")
    bronze_matches_df = _filter_by_lookup(exploded_df, col("mention"), event_lookup)
    silver_matches_df = _filter_by_lookup(
        silver.read().select("trip_id", "event_id"), col("event_id"), event_lookup
    )

    with materialized(
        bronze_matches_df.select(*TRIPS.arrival, "trip_id")
    ) as message_keys_df:
        requested_trips_df = requests_df.select("trip_id").union(
            message_keys_df.select("trip_id")
        )
        is_valid_trip_id = ~col("trip_id").isin("", empty_content_hash(TRIPS.identity))
        trip_ids_df = requested_trips_df.union(
            silver_matches_df.select("trip_id")
        ).filter(is_valid_trip_id)
        erasure_log.create(trip_ids_df.schema)
        insert_missing(erasure_log, trip_ids_df.distinct(), "trip_id")
        trip_messages_df = _filter_by_lookup(
            bronze_df.drop("mentions"),
            col("trip_id"),
            Lookup(erasure_log.read(), "trip_id"),
        )
        delete_keys(bronze, message_keys_df.union(trip_messages_df), *TRIPS.arrival)
    delete_keys(
        silver, erasure_log.read().union(silver_matches_df.select("trip_id")), "trip_id"
    )
    refresh_gold(lake, TRIPS)
    return [path for table in (bronze, silver, gold) for path in purge_history(table)]


def _filter_by_lookup(df: DataFrame, join_key: Column, lookup: Lookup) -> DataFrame:
    return (
        lookup.attach(df, join_key, "_wanted")
        .filter(isnotnull("_wanted"))
        .drop("_wanted")
    )
