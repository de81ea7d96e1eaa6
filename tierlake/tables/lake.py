"""Lake directory layout: ``{data}/{layer}/{name}`` for tables, and likewise for checkpoints."""

from pyspark.sql import SparkSession

from tierlake.sources.folders import StorageFolder
from tierlake.sources.scratch import create_scratch_dir
from tierlake.tables.delta import DELTA_CONF, DeltaTable
from tierlake.tables.native import NativeTable
from tierlake.tables.versioned import VersionedTable

Table = VersionedTable | NativeTable

FILE_FORMATS = ("parquet", "orc")


class FormatUnavailable(RuntimeError):
    """The lake's table format can't be written in this session, or isn't supported by a job."""


class Lake:
    """A data directory and a checkpoint directory, both on storage accessible to all executors."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        checkpoint_dir: str,
        table_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.table_format = table_format
        self._writable = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        root = create_scratch_dir(spark, "lake")
        return cls(spark, f"{root}/data", f"{root}/checkpoints")

    def table(self, layer: str, name: str, day_column: str | None = None) -> Table:
        """Return a handle to a lake table, which may not exist yet."""
        if self.table_format in FILE_FORMATS:
            return self.versioned(layer, name, day_column)
        path = f"{self.data_dir}/{layer}/{name}"
        if self.table_format == "delta":
            return DeltaTable(self.spark, path, day_column)
        return NativeTable(self.spark, path, self.table_format, day_column)

    def versioned(
        self, layer: str, name: str, day_column: str | None = None
    ) -> VersionedTable:
        """Like :meth:`table`, for jobs that need access to a table's files and versions."""
        if self.table_format not in FILE_FORMATS:
            raise FormatUnavailable(
                f"This job needs Parquet or ORC, not {self.table_format}"
            )
        path = f"{self.data_dir}/{layer}/{name}"
        return VersionedTable(self.spark, path, self.table_format, day_column)

    def checkpoint(self, layer: str, name: str) -> StorageFolder:
        """Return the checkpoint directory of the stream that writes a table."""
        return StorageFolder(self.spark, f"{self.checkpoint_dir}/{layer}/{name}")

    def check_writable(self) -> None:
        """Write one test row to fail fast on a missing connector or write permission."""
        if self._writable:
            return
        try:
            data_root = StorageFolder(self.spark, self.data_dir)
            with data_root.temporary("_trial") as temp_dir:
                probe_df = self.spark.range(1, numPartitions=1)
                probe_df.write.format(self.table_format).save(
                    data_root / f"{temp_dir}/table"
                )
        except Exception as error:
            format_conf = DELTA_CONF if self.table_format == "delta" else {}
            raise FormatUnavailable(
                f"Can't write format '{self.table_format}' in {self.data_dir}. "
                "Check that its connector is on the class path and that the folder is writable."
                + "".join(
                    f" The session needs {key}={value}."
                    for key, value in format_conf.items()
                )
            ) from error
        self._writable = True
