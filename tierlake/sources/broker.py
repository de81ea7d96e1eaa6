"""Kafka and file-backed message sources with a common envelope schema.

The envelope is ``kafka_topic``, ``kafka_partition``, ``kafka_offset``, ``kafka_timestamp`` and
the raw bytes in ``kafka_key`` and ``raw_json``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)
from pyspark.sql.streaming import DataStreamReader

from tierlake.operators.scans import running_sum, scan
from tierlake.plans.schemas import MESSAGE_LOG
from tierlake.sources.feeds import FileFeed
from tierlake.sources.folders import StorageFolder
from tierlake.sources.scratch import materialized

POSITION = ("kafka_topic", "kafka_partition", "kafka_offset")
ENVELOPE = (*POSITION, "kafka_timestamp", "kafka_key", "raw_json")

# The Kafka connector's names for the envelope columns, and its earliest/latest offset sentinels.
_KAFKA_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")
_EARLIEST, _LATEST = -2, -1

Offsets = dict[str, dict[str, int]]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. security settings or
    ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    brokers: str
    topic: str
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the reader options. ``minPartitions`` splits hot Kafka partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self) -> DataFrame:
        records_df = self.spark.read.load(format="kafka", **self.reader_options())
        return records_df.select(*_KAFKA_COLUMNS).toDF(*ENVELOPE)

    def stream(self, reader: DataStreamReader, checkpoint: StorageFolder) -> DataFrame:
        records_df = reader.load(
            format="kafka",
            startingOffsets=self.starting_offsets,
            **self.reader_options()
        )
        return records_df.select(*_KAFKA_COLUMNS).toDF(*ENVELOPE)

    def publish(self, messages_df: DataFrame) -> None:
        """Write ``key`` and ``value`` rows to Kafka, which assigns partitions and offsets."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            **self.options,
        }
        messages_df.write.save(format="kafka", topic=self.topic, **options)


@dataclass(frozen=True)
class MessageLog:
    """A Parquet-backed message log, used as an archive or a substitute for Kafka.

    ``starting_offsets`` uses the Kafka format: ``earliest``, ``latest``, or JSON such as
    ``{"taxi_trips": {"0": 120, "1": 95}}``. Unlisted partitions are read from the beginning.
    ``topic`` and ``partitions`` set the topic and partition count for published messages.
    """

    spark: SparkSession
    path: str
    topic: str
    starting_offsets: str = "earliest"
    partitions: int = 6

    def _feed(self) -> FileFeed:
        return FileFeed(self.spark, self.path, MESSAGE_LOG)

    def read(self) -> DataFrame:
        return self._feed().read().toDF(*ENVELOPE)

    def stream(self, reader: DataStreamReader, checkpoint: StorageFolder) -> DataFrame:
        messages_df = self._feed().stream(reader, checkpoint).toDF(*ENVELOPE)
        start_offsets = checkpoint.pinned("starting_offsets", self._resolve_start)
        if not start_offsets:
            return messages_df
        min_offset = _offset_of_partition(start_offsets)
        return messages_df.filter(
            min_offset.isNull() | (col("kafka_offset") >= min_offset)
        )

    def _folder(self) -> StorageFolder:
        return StorageFolder(self.spark, self.path.removesuffix("*"))

    def end_offsets(self) -> Offsets:
        """Return the next unused offset of each non-empty partition."""
        offsets: Offsets = {}
        if self._folder().exists():
            max_offsets_df = (
                self._feed().read().groupBy("topic", "msg_partition").max("msg_offset")
            )
            for topic, partition, offset in max_offsets_df.collect():
                offsets.setdefault(topic, {})[str(partition)] = offset + 1
        return offsets

    def _resolve_start(self) -> Offsets:
        if self.starting_offsets == "earliest":
            return {}
        if self.starting_offsets == "latest":
            return self.end_offsets()
        try:
            requested_offsets: Offsets = json.loads(self.starting_offsets)
        except json.JSONDecodeError as error:
            raise ValueError(
                "Starting offsets are 'earliest', 'latest' or JSON"
            ) from error
        uses_latest = any(
            _LATEST in offsets.values() for offsets in requested_offsets.values()
        )
        end_offsets = self.end_offsets() if uses_latest else {}
        return {
            topic: {
                partition: (
                    end_offsets.get(topic, {}).get(partition, _EARLIEST)
                    if offset == _LATEST
                    else offset
                )
                for partition, offset in offsets.items()
            }
            for topic, offsets in requested_offsets.items()
        }

    def publish(self, messages_df: DataFrame) -> None:
        """Append ``key`` and ``value`` rows, assigning offsets from each partition's end offset.

        Messages with the same key go to the same partition, in order. Those with a null key are
        distributed evenly. Concurrent writers to the same log are not supported.
        """
        next_offset = coalesce(_offset_of_partition(self.end_offsets()), lit(0))
        routing_key = coalesce(col("key"), col("sent_no").cast("string"))
        with materialized(
            messages_df.withColumn("sent_no", monotonically_increasing_id())
        ) as sequenced_df:
            routed_df = sequenced_df.withColumns(
                {
                    "kafka_topic": lit(self.topic),
                    "kafka_partition": pmod(F.hash(routing_key), lit(self.partitions)),
                }
            )
            numbered_df = scan(
                routed_df,
                keys=["kafka_partition"],
                order=["sent_no"],
                block=shiftright("sent_no", 16),
                place=running_sum(lit(1)),
            )
            records_df = numbered_df.select(
                "kafka_topic",
                "kafka_partition",
                next_offset + col("place") - 1,
                current_timestamp(),
                col("key").cast("binary"),
                col("value").cast("binary"),
            )
            records_df.toDF(*MESSAGE_LOG.names).write.mode("append").parquet(self.path)


Broker = KafkaTopic | MessageLog


def _offset_of_partition(offsets: Offsets) -> Column:
    """Look up the offset for a row's topic and partition, returning null if there is none."""
    offset_map = from_json(lit(json.dumps(offsets)), "map<string,map<string,bigint>>")
    return offset_map[col("kafka_topic")][col("kafka_partition").cast("string")]
