"""Partition-level updates for tables partitioned by day."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tierlake.tables.history import Commit
from tierlake.tables.versioned import (
    TableChange,
    IdempotencyToken,
    VersionedTable,
    partition_day,
)


def gathered_by_day(rows: DataFrame, day_column: str | None) -> DataFrame:
    """Rebalance rows by day to avoid small files; Spark splits oversized partitions."""
    if day_column is None:
        return rows
    return (
        rows.withColumn("_day", partition_day(rows, day_column))
        .hint("rebalance", "_day")
        .drop("_day")
    )


def update_days(
    table: VersionedTable,
    days: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
    token: IdempotencyToken | None = None,
) -> Commit | None:
    """Rewrite the partitions for ``days`` (ISO dates) with ``transform`` in a single commit."""
    base = table.current()
    files = table.files_of_days(days, base)
    df = gathered_by_day(transform(table.read_files(files, base)), base.day_column)
    return table.commit(
        TableChange("update", df, removes=files, based_on=base.version, ticket=token)
    )
