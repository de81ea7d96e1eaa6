"""Data sources that support both batch and streaming reads."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierlake.sources.folders import StorageFolder


class Source(Protocol):
    """Interface for job inputs, implemented by feeds, brokers and tables."""

    def read(self) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""

    def stream(self, reader: DataStreamReader, checkpoint: StorageFolder) -> DataFrame:
        """Return a streaming DataFrame using ``reader``, which carries the job's rate limit.

        The stream's starting position is persisted in ``checkpoint``.
        """


@dataclass(frozen=True)
class FileFeed:
    """A single file or a landing directory, read with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).format(self.file_format).load(self.path)
        )

    def stream(self, reader: DataStreamReader, checkpoint: StorageFolder) -> DataFrame:
        # Spark only streams from directories and globs, so use a glob to support single files.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.load(f"{parent}{slash}{{{name}}}", self.file_format, self.schema)
