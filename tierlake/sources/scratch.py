"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierlake.session import WRITE_CONF, preferring
from tierlake.sources.folders import StorageFolder


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch path. Only local mode may omit the checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tierlake-{sc.applicationId}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    root = StorageFolder(spark, scratch_root(spark))
    return root / root.until_exit(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and lets the planner choose
    join strategies from the actual data size instead of an estimate. The files are kept until
    the application exits.
    """
    return _write_and_reload(
        rows, f"{create_scratch_dir(rows.sparkSession, 'step')}/rows"
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit, as streaming jobs require."""
    root = StorageFolder(rows.sparkSession, scratch_root(rows.sparkSession))
    with root.temporary("step") as temp_dir:
        yield _write_and_reload(rows, root / f"{temp_dir}/rows")


@contextmanager
def materialized_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but partition by ``column`` to enable partition pruning."""
    spark = rows.sparkSession
    root = StorageFolder(spark, scratch_root(spark))
    with root.temporary("step") as temp_dir:
        path = root / f"{temp_dir}/rows"
        with preferring(spark, WRITE_CONF):
            rows.write.parquet(path, partitionBy=column)
        yield spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with preferring(rows.sparkSession, WRITE_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
