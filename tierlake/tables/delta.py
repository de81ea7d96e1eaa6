"""Delta tables, which delegate versioning, merges and maintenance to Delta Lake commands."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tierlake.tables.native import NativeTable
from tierlake.tables.versioned import DAY_FOLDER, IdempotencyToken

# Session config required by Delta Lake commands.
DELTA_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


class DeltaTable(NativeTable):
    """A Delta table at ``path``. With a ``day_column`` it is partitioned by that column's day."""

    def __init__(
        self, spark: SparkSession, path: str, day_column: str | None = None
    ) -> None:
        super().__init__(spark, path, "delta", day_column)
        self._name = f"delta.`{path.replace('`', '``')}`"

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so readers can start before the first write."""
        self._writer(self.spark.createDataFrame([], schema), None).mode("ignore").save(
            self.path
        )

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the latest version, or time travel by version number or commit timestamp."""
        read_options = {} if version is None else {"versionAsOf": version}
        if as_of is not None:
            read_options = {"timestampAsOf": as_of.astimezone(UTC).isoformat()}
        return self.spark.read.load(self.path, "delta", **read_options).drop(DAY_FOLDER)

    def overwrite(self, df: DataFrame, token: IdempotencyToken | None = None) -> None:
        """Overwrite the table's data and schema in a new version."""
        self._writer(df, token).mode("overwrite").option("overwriteSchema", True).save(
            self.path
        )

    def merge_newer(self, candidates: DataFrame, key: str, time_column: str) -> None:
        """Upsert idempotently: insert new keys and update only strictly older rows."""
        self._merge(
            self.laid_out(candidates),
            key,
            f"WHEN MATCHED AND offered.`{time_column}` > stored.`{time_column}` THEN UPDATE SET * "
            "WHEN NOT MATCHED THEN INSERT *",
        )

    def delete_keys(self, keys_df: DataFrame, key: str) -> None:
        self._merge(keys_df.select(key).distinct(), key, "WHEN MATCHED THEN DELETE")

    def delete_before(self, cutoff: datetime) -> None:
        if self.day_column is None:
            raise ValueError(f"{self.path} isn't laid out by day")
        cutoff_utc = cutoff.astimezone(UTC)
        self.spark.sql(
            f"DELETE FROM {self._name} WHERE {DAY_FOLDER} <= DATE '{cutoff_utc.date()}' "
            f"AND `{self.day_column}` < TIMESTAMP '{cutoff_utc.isoformat()}'"
        )

    def compact(self) -> None:
        self.spark.sql(f"OPTIMIZE {self._name}")

    def restore(self, version: int) -> None:
        self.spark.sql(f"RESTORE TABLE {self._name} TO VERSION AS OF {version:d}")

    def describe_history(self) -> DataFrame:
        return self.spark.sql(f"DESCRIBE HISTORY {self._name}")

    def obsolete_files(self) -> DataFrame:
        """List the files past Delta's retention period without deleting them."""
        return self.spark.sql(f"VACUUM {self._name} DRY RUN")

    def _merge(self, source_df: DataFrame, key: str, merge_clauses: str) -> None:
        escaped_name = self._name.replace("{", "{{").replace("}", "}}")
        # A micro-batch has its own session, and only that session can resolve its DataFrame.
        source_df.sparkSession.sql(
            f"MERGE INTO {escaped_name} stored USING {{rows}} offered "
            f"ON stored.`{key}` = offered.`{key}` {merge_clauses}",
            rows=source_df,
        )

    def _writer(self, df: DataFrame, token: IdempotencyToken | None) -> DataFrameWriter:
        txn_options = (
            {"txnAppId": token.writer, "txnVersion": token.sequence} if token else {}
        )
        return super()._writer(df, token).options(**txn_options)
