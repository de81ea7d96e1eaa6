"""Serialise events as keyed JSON broker messages for the bronze layer to decode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tierlake.functions.payload import encode_payload
from tierlake.plans.dataset import Dataset


def to_messages(events_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert each event to a message ``key`` and ``value``. Every field round-trips exactly."""
    return events_df.select(
        expr(dataset.message_key).cast("string").alias("key"),
        encode_payload(dataset.payload).alias("value"),
    )
