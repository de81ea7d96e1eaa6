"""Compaction and deletion. Each is a single commit and can run concurrently with appends."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, pmod, struct
from pyspark.sql.types import TimestampType

from tierlake.operators.lookups import Lookup
from tierlake.sources.folders import StorageFolder
from tierlake.tables.history import Commit, Files, file_day, file_version, exclude_files
from tierlake.tables.versioned import (
    TableChange,
    VersionedTable,
    partition_day,
    source_file,
)

TARGET_FILE_BYTES = 256 * 1024 * 1024


def files_by_day(files: Files) -> dict[str | None, Files]:
    """Group data files by partition day."""
    partitions: dict[str | None, Files] = defaultdict(dict)
    for path, size in files.items():
        partitions[file_day(path)][path] = size
    return dict(partitions)


def compact(
    table: VersionedTable,
    sort_columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> Commit | None:
    """Compact each day's small files into as few files of about ``target_bytes`` as possible.

    Each output file gets its own task, regardless of partition size. ``sort_columns`` should
    uniquely identify rows and start with the columns readers filter on: rows are sorted by them,
    and in an unpartitioned table each file covers a range of them. Partitions whose file count
    wouldn't drop are skipped, and nothing is committed if all are skipped.
    """
    base = table.current()
    live_files = table.history.live_files(base)
    small_files = files_by_day(
        {path: size for path, size in live_files.items() if size < target_bytes}
    )
    target_counts = {
        day: math.ceil(sum(files.values()) / target_bytes)
        for day, files in small_files.items()
    }
    target_counts = {
        day: count
        for day, count in target_counts.items()
        if count < len(small_files[day])
    }
    if not target_counts:
        return None

    files_to_rewrite = [path for day in target_counts for path in small_files[day]]
    df = table.read_files(files_to_rewrite, base)
    if base.day_column is None:
        df = df.repartitionByRange(target_counts[None], *sort_columns)
    else:
        task_id = _assign_write_task(
            partition_day(df, base.day_column), target_counts, F.hash(*sort_columns)
        )
        df = df.repartitionById(sum(target_counts.values()), task_id)
    return table.commit(
        TableChange(
            "compact", df.sortWithinPartitions(*sort_columns), removes=files_to_rewrite
        )
    )


def _assign_write_task(
    day: Column, tasks_per_day: Mapping[str, int], row_hash: Column
) -> Column:
    """Allocate each day a contiguous range of task IDs, and hash each row into its day's range."""
    offsets = accumulate(tasks_per_day.values(), initial=0)
    task_ranges = {
        iso_day: [offset, count]
        for (iso_day, count), offset in zip(tasks_per_day.items(), offsets)
    }
    task_range = from_json(lit(json.dumps(task_ranges)), "map<string,array<int>>")[
        day.cast("string")
    ]
    return task_range[0] + pmod(row_hash, task_range[1])


def delete_keys(table: VersionedTable, keys: DataFrame, *columns: str) -> Commit | None:
    """Delete the rows that match ``keys`` on the given columns. Return None if no rows match.

    The search reads only those columns, and only files with a matching row are rewritten.
    """
    base, key = table.current(), struct(*columns)
    delete_lookup = Lookup(
        keys.dropna(subset=columns).select(key.alias("key")).distinct(), "key"
    )
    stored_keys_df = table.read(base.version).select(
        *columns, col("_metadata.file_path").alias("file")
    )
    matched_df = delete_lookup.attach(stored_keys_df, key, "_doomed").filter(
        col("_doomed").isNotNull()
    )
    files_to_rewrite = [
        path for (path,) in matched_df.select(source_file("file")).distinct().collect()
    ]
    if not files_to_rewrite:
        return None
    flagged_df = delete_lookup.attach(
        table.read_files(files_to_rewrite, base), key, "_doomed"
    )
    retained_df = flagged_df.filter(col("_doomed").isNull()).drop("_doomed")
    return table.commit(TableChange("delete", retained_df, removes=files_to_rewrite))


def delete_before(table: VersionedTable, cutoff: datetime) -> Commit | None:
    """Delete the rows whose day column is before ``cutoff``. Return None if no rows match.

    Earlier partitions are dropped without a scan and later ones are untouched, so at most the
    cutoff day's files are rewritten. If the column is a date, rows on the cutoff day are kept.
    """
    base = table.current()
    if base.day_column is None:
        raise ValueError(f"{table.path} isn't laid out by day")
    cutoff_day = cutoff.astimezone(UTC).date().isoformat()
    day_by_file = {
        path: file_day(path) or cutoff_day for path in table.history.live_files(base)
    }
    expired_files = [path for path, day in day_by_file.items() if day < cutoff_day]

    cutoff_day_df = table.read_files(
        [path for path, day in day_by_file.items() if day == cutoff_day], base
    )
    is_timestamp = isinstance(
        cutoff_day_df.schema[base.day_column].dataType, TimestampType
    )
    is_expired = lit(is_timestamp) & coalesce(col(base.day_column) < cutoff, lit(False))
    files_to_rewrite = [
        row[0]
        for row in cutoff_day_df.filter(is_expired)
        .select(source_file())
        .distinct()
        .collect()
    ]
    if not expired_files and not files_to_rewrite:
        return None
    retained_df = (
        table.read_files(files_to_rewrite, base).filter(~is_expired)
        if files_to_rewrite
        else None
    )
    return table.commit(
        TableChange("expire", retained_df, removes=expired_files + files_to_rewrite)
    )


def obsolete_files(table: VersionedTable, oldest_version: int) -> list[str]:
    """List the data files not referenced by ``oldest_version`` or any later version.

    Deleting them is left to the storage owner. Streams that read from the table must have passed
    that version before the files are deleted.
    """
    history = table.history
    stored_files = StorageFolder(table.spark, table.path).file_sizes()
    files = {
        path: size
        for path, size in stored_files.items()
        if file_version(path) <= oldest_version
    }
    files = exclude_files(files, history.live_files(history[oldest_version]))
    for version in range(oldest_version + 1, len(history)):
        files = exclude_files(files, history[version].carried or ())
    return [f"{table.path}/{path}" for path in sorted(files)]


def purge_history(table: VersionedTable) -> list[str]:
    """Vacuum all past versions, so that deleted rows are permanently removed.

    Only files written by the current run are deleted. Paths from earlier runs are returned for
    the storage owner to delete.
    """
    folder = StorageFolder(table.spark, table.path)
    obsolete = obsolete_files(table, table.current().version)
    return [
        path
        for path in obsolete
        if not folder.remove_own(path.removeprefix(f"{table.path}/"))
    ]


def describe_history(table: VersionedTable) -> DataFrame:
    """Return one row per commit with its operation, time, writer, note, and file and byte counts."""
    rows = [
        (
            commit.version,
            commit.operation,
            datetime.fromtimestamp(commit.committed_at, UTC),
            commit.writer,
            commit.note,
            len(commit.added),
            sum(commit.added.values()),
            len(commit.removed),
        )
        for commit in map(table.history.__getitem__, range(table.current().version + 1))
    ]
    return table.spark.createDataFrame(
        rows,
        "version int, operation string, committed_at timestamp, writer string, note string, "
        "files_added bigint, bytes_added bigint, files_removed bigint",
    )
