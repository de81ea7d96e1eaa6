"""Input tables for the named jobs, each read from ``<name>.parquet`` in the source directory.

A lake's data directory can also be the source directory, in which case its bronze and silver
trip tables are used in place of the ``bronze_trips`` and ``trip_history`` files.
"""

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans import schemas
from tierlake.plans.trips import TRIPS
from tierlake.sources.broker import MessageLog
from tierlake.sources.feeds import FileFeed, Source
from tierlake.sources.folders import StorageFolder
from tierlake.tables.versioned import VersionedTable

TRIP_TOPIC = "taxi_trips"

INPUT_SCHEMAS = {
    "trip_messages": schemas.MESSAGE_LOG,
    "trip_events": schemas.TRIP_EVENT,
    "bronze_trips": schemas.BRONZE_TRIP,
    "trip_history": schemas.STORED_TRIP,
    "taxi_zones": schemas.ZONE,
    "run_logs": schemas.LOG_LINE,
    "deletion_requests": schemas.DELETION_REQUEST,
    "events": schemas.APP_EVENT,
}

_LAYER_OF_INPUT = {"bronze_trips": "bronze", "trip_history": "silver"}


def get_input_source(spark: SparkSession, source_dir: str, name: str) -> Source:
    """Return the source for an input table, for batch or streaming reads."""
    file_name = f"{name}.parquet"
    if name in _LAYER_OF_INPUT and not StorageFolder(spark, source_dir).exists(
        file_name
    ):
        return VersionedTable(
            spark, f"{source_dir}/{_LAYER_OF_INPUT[name]}/{TRIPS.name}"
        )
    return FileFeed(spark, f"{source_dir}/{file_name}", INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return get_input_source(spark, source_dir, name).read().to(INPUT_SCHEMAS[name])


def trip_message_log(spark: SparkSession, source_dir: str) -> MessageLog:
    """Return the file-backed log of trip messages."""
    return MessageLog(spark, f"{source_dir}/trip_messages.parquet", TRIP_TOPIC)
