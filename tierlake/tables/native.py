"""Tables whose format manages commits itself."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tierlake.session import preferring
from tierlake.sources.folders import StorageFolder
from tierlake.tables.versioned import DAY_FOLDER, IdempotencyToken, partition_day


class NativeTable:
    """A table read and written through Spark's native source and sink for ``table_format``.

    The layer jobs run on it unchanged. If ``day_column`` is set, it is partitioned by day on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_format: str,
        day_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.table_format = table_format
        self.day_column = day_column
        self._partitions = [DAY_FOLDER] if day_column else []

    def in_use(self, by_query: str | None = None) -> bool:
        """Check for any prior write. Always False with ``by_query``, as writers aren't tracked."""
        return by_query is None and bool(
            StorageFolder(self.spark, self.path).children()
        )

    def last_sequence(self, writer: str) -> None:
        """Return None, since the format tracks its own streaming writers."""

    def create(self, schema: StructType) -> None:
        """No-op: the first write creates the table."""

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.table_format).drop(DAY_FOLDER)

    def stream(self, reader: DataStreamReader, checkpoint: StorageFolder) -> DataFrame:
        with preferring(self.spark, {"spark.sql.streaming.schemaInference": "true"}):
            return reader.load(self.path, self.table_format).drop(DAY_FOLDER)

    def append(self, rows: DataFrame, ticket: IdempotencyToken | None = None) -> None:
        self._writer(rows, ticket).mode("append").save(self.path)

    def overwrite(
        self, rows: DataFrame, ticket: IdempotencyToken | None = None
    ) -> None:
        """Unsupported: the format would delete the existing files before writing the new ones."""
        raise ValueError(f"Format {self.table_format} can't replace a table atomically")

    def as_sink(
        self, rows: DataFrame, writer: str, output_mode: str
    ) -> DataStreamWriter:
        """Return a stream writer that uses this table as its sink."""
        stream_writer = self.laid_out(rows).writeStream.partitionBy(*self._partitions)
        return stream_writer.format(self.table_format).option("path", self.path)

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Add the table's partition column, which is hidden from readers."""
        return rows.withColumns(
            {name: partition_day(rows, self.day_column) for name in self._partitions}
        )

    def _writer(
        self, rows: DataFrame, ticket: IdempotencyToken | None
    ) -> DataFrameWriter:
        return (
            self.laid_out(rows)
            .write.format(self.table_format)
            .partitionBy(*self._partitions)
        )
