"""Job settings, loaded from ``TIERLAKE_*`` environment variables or command-line options."""

import json
import os
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from tierlake.plans.dataset import Dataset
from tierlake.sources.broker import Broker, KafkaTopic, MessageLog
from tierlake.sources.feeds import FileFeed, Source
from tierlake.streaming.job import RunOptions
from tierlake.tables.delta import DELTA_CONF
from tierlake.tables.lake import Lake

ENVIRONMENT_PREFIX = "TIERLAKE_"


def _setting(description: str, default: Any = MISSING, parse: Any = str) -> Any:
    return field(default=default, metadata={"help": description, "parse": parse})


@dataclass(frozen=True)
class Settings:
    """Source, storage and streaming configuration for a job."""

    data_dir: str = _setting("shared folder of the tables")
    checkpoint_dir: str = _setting("shared folder of the stream checkpoints")
    table_format: str = _setting("parquet, orc or delta", "parquet")
    dataset: str = _setting("the dataset to work on", "taxi_trips")

    source_path: str | None = _setting("files to use in place of a Kafka topic", None)
    brokers: str = _setting("Kafka bootstrap servers", "localhost:9092")
    topic: str | None = _setting("the topic, by default the dataset's name", None)
    starting_offsets: str = _setting(
        "earliest, latest, or JSON by topic and partition", "earliest"
    )
    kafka_options: Mapping[str, str] | None = _setting(
        "JSON of connector options", None, json.loads
    )
    max_batch_bytes: int | None = _setting(
        "most bytes of files to a micro-batch", None, int
    )

    trigger: str = _setting("time between micro-batches; empty for none", "10 seconds")
    output_mode: str = _setting("output mode of the stream", "append")
    progress_seconds: float | None = _setting(
        "log and store batch metrics this often", None, float
    )
    log_level: str = _setting("level of the job's own log", "INFO")
    spark_log_level: str = _setting("level of Spark's log", "WARN")
    spark_conf: Mapping[str, str] | None = _setting(
        "JSON of Spark settings", None, json.loads
    )

    @classmethod
    def load(
        cls, environment: Mapping[str, str] = os.environ, **overrides: Any
    ) -> "Settings":
        """Load settings in order of precedence: ``overrides``, the environment, then defaults."""
        values = {}
        for setting in fields(cls):
            env_var = ENVIRONMENT_PREFIX + setting.name.upper()
            if overrides.get(setting.name) is not None:
                values[setting.name] = overrides[setting.name]
            elif env_var in environment:
                values[setting.name] = setting.metadata["parse"](environment[env_var])
            elif setting.default is MISSING:
                raise ValueError(f"Set {env_var} or --{setting.name.replace('_', '-')}")
        return cls(**values)

    def session_conf(self) -> dict[str, str]:
        """Return the Spark config required by the table format, merged with user overrides."""
        return {
            **(DELTA_CONF if self.table_format == "delta" else {}),
            **(self.spark_conf or {}),
        }

    def lake(self, spark: SparkSession) -> Lake:
        return Lake(spark, self.data_dir, self.checkpoint_dir, self.table_format)

    def broker(self, spark: SparkSession) -> Broker:
        """Return the message log at ``source_path`` if set, otherwise the Kafka topic."""
        topic = self.topic or self.dataset
        if self.source_path:
            return MessageLog(spark, self.source_path, topic, self.starting_offsets)
        return KafkaTopic(
            spark, self.brokers, topic, self.starting_offsets, self.kafka_options or {}
        )

    def source(self, spark: SparkSession, dataset: Dataset) -> Source:
        """Return the bronze source: files if the dataset has a record schema, else the broker."""
        if dataset.record_schema is None:
            return self.broker(spark)
        if not self.source_path:
            raise ValueError(
                f"Dataset {dataset.name} is read from files; set --source-path"
            )
        return FileFeed(spark, self.source_path, dataset.record_schema)

    def run_options(
        self, drain: bool = False, recover: bool = False, skip_changes: bool = False
    ) -> RunOptions:
        return RunOptions(
            trigger=self.trigger or None,
            drain=drain,
            output_mode=self.output_mode,
            progress_seconds=self.progress_seconds,
            max_batch_bytes=self.max_batch_bytes,
            skip_changes=skip_changes,
            recover=recover,
        )
