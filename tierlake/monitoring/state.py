"""Inspect a stream's state store, which grows without bound if silver never evicts dedup keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tierlake.functions.times import interval_micros, micros_between
from tierlake.plans.dataset import Dataset
from tierlake.streaming.job import StreamJob


def read_state_keys(job: StreamJob, key_col: str) -> DataFrame:
    """Read the deduplication keys and their ``state_partition`` from the latest checkpoint."""
    state_df = job.lake.spark.read.format("statestore").load(job.checkpoint.path)
    return state_df.select(
        col("partition_id").alias("state_partition"), col("key")[key_col].alias(key_col)
    )


def audit_dedup_state(job: StreamJob, dataset: Dataset) -> DataFrame:
    """Reconcile the silver stream's deduplication state with its table, per state partition.

    ``ids`` shows how evenly the state is distributed. Of those, ``unwritten_ids`` are missing from
    the table, so their records would be silently dropped, and ``releasable_ids`` are far enough
    behind the latest event time that state eviction would remove them. The row with a null
    partition counts ids in the table but not in the state, whose duplicates would go undetected.
    """
    event_time = col(dataset.event_time)
    lateness = expr(interval_micros(dataset.lateness))
    table_df = job.table.read().select(dataset.key, event_time)
    latest_ts = table_df.agg(F.max(event_time)).scalar()
    in_state = col("state_partition").isNotNull()
    return (
        read_state_keys(job, dataset.key)
        .join(table_df, dataset.key, "full")
        .withColumn(
            "releasable",
            in_state & (micros_between(event_time, latest_ts) >= 2 * lateness),
        )
        .groupBy("state_partition")
        .agg(
            count("*").alias("ids"),
            count_if(event_time.isNull()).alias("unwritten_ids"),
            count_if("releasable").alias("releasable_ids"),
        )
    )
