"""Tables of plain Parquet or ORC files with atomic commits and time travel.

Spark reads and writes all data. This module only records which files belong to which version,
which enables merges, compaction and concurrent writers when no table format is installed.
Commits never modify or physically delete a file.
"""

import time
from collections.abc import Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from tierlake.functions.times import utc_day
from tierlake.session import WRITE_CONF, preferring
from tierlake.sources.folders import StorageFolder
from tierlake.tables.history import (
    FULL_LIST_INTERVAL,
    Commit,
    Files,
    CommitLog,
    commit_folder,
    file_day,
    exclude_files,
)

DAY_FOLDER = "file_day"
# The subfolder of a stream's checkpoint through which it receives the table's files.
INBOX = "inbox"

_EMPTY_COMMIT = Commit(
    version=-1, operation="create", committed_at=0.0, schema={}, carried={}
)


class CommitConflict(RuntimeError):
    """A concurrent writer changed the state a commit was based on. Nothing was committed."""


class IdempotencyToken(NamedTuple):
    """Makes a commit safe to retry: sequence numbers up to the writer's latest are ignored."""

    writer: str
    sequence: int


@dataclass(frozen=True)
class TableChange:
    """A change to apply in a single commit.

    Attributes:
        operation: the operation name recorded in the history.
        rows: the rows to write, if any.
        removes: files to remove from the table. They must still be live.
        keeps: if given, the only existing files to retain; the table's schema is then replaced.
        schema: the resulting schema, if it can't be derived from the table and rows.
        based_on: if given, the version that must still be the latest.
        ticket: the idempotency token that identifies this commit for its writer.
        note: free text recorded in the history.
        split_by: an additional expression to partition the output files by.
    """

    operation: str
    rows: DataFrame | None = None
    removes: Collection[str] = ()
    keeps: Files | None = None
    schema: StructType | None = None
    based_on: int | None = None
    ticket: IdempotencyToken | None = None
    note: str | None = None
    split_by: Column | None = None


def source_file(full_path: str = "_metadata.file_path") -> Column:
    """Return the path of a row's source file, relative to the table root."""
    return regexp_extract(full_path, r"/(v\d{10}/rows/.*)", 1)


def partition_day(rows: DataFrame, day_column: str) -> Column:
    """Return a row's partition day: its date, or the UTC date of its timestamp."""
    is_date = isinstance(rows.schema[day_column].dataType, DateType)
    return col(day_column) if is_date else utc_day(day_column)


class VersionedTable:
    """A versioned table at ``path``, partitioned by day if ``day_column`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        day_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._day_column = day_column
        self._folder = StorageFolder(spark, path)
        self.history = CommitLog(self._folder)

    def current(self) -> Commit:
        """Return the latest commit."""
        latest = self.history.latest()
        if latest is None:
            raise FileNotFoundError(f"There is no table at {self.path} yet")
        return latest

    def in_use(self, by_query: str | None = None) -> bool:
        """Check for any prior write, optionally only by streaming queries named ``by_query``."""
        latest = self._latest()
        if by_query is None:
            return latest.operation != "create"
        return any(writer.startswith(f"{by_query}/") for writer in latest.marks)

    def last_sequence(self, writer: str) -> int | None:
        """Return the last sequence number committed by ``writer``."""
        return self._latest().marks.get(writer)

    def has_applied(self, ticket: IdempotencyToken | None) -> bool:
        """Check whether the commit with this idempotency token has already been applied."""
        return _is_already_applied(ticket, self._latest())

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the latest version, or time travel by version number or commit time."""
        if as_of is not None:
            version = self.history.version_at(as_of)
        commit = self.current() if version is None else self.history[version]
        return self.read_files(self.history.live_files(commit), commit)

    def read_files(self, paths: Iterable[str], commit: Commit) -> DataFrame:
        """Read the given data files using the table's schema as of ``commit``."""
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.load([self._folder / path for path in paths], self.file_format)

    def files_of_days(self, days: Collection[str], commit: Commit) -> list[str]:
        """List the live files that may contain rows for the given partition days (ISO dates)."""
        matching_days = {*days, None}
        return [
            path
            for path in self.history.live_files(commit)
            if file_day(path) in matching_days
        ]

    def stream(self, reader: DataStreamReader, checkpoint: StorageFolder) -> DataFrame:
        """Stream the files that a table follower publishes to the checkpoint's inbox folder."""
        schema = StructType.fromJson(self.current().schema)
        return reader.load(
            checkpoint / INBOX, self.file_format, schema, recursiveFileLookup=True
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that readers can start before data arrives."""
        with suppress(CommitConflict):
            self.commit(
                TableChange("create", schema=schema, based_on=_EMPTY_COMMIT.version)
            )

    def append(
        self, rows: DataFrame, ticket: IdempotencyToken | None = None
    ) -> Commit | None:
        """Append rows. Appends never conflict, regardless of the number of concurrent writers."""
        return self.commit(TableChange("append", rows, ticket=ticket))

    def overwrite(
        self,
        rows: DataFrame,
        ticket: IdempotencyToken | None = None,
        operation: str = "overwrite",
    ) -> Commit | None:
        """Replace all rows and the schema."""
        return self.commit(TableChange(operation, rows, keeps={}, ticket=ticket))

    def restore(self, version: int) -> Commit | None:
        """Restore an earlier version as a new commit, without copying data."""
        target_commit = self.history[version]
        files = self.history.live_files(target_commit)
        schema = StructType.fromJson(target_commit.schema)
        return self.commit(TableChange("restore", keeps=files, schema=schema))

    def as_sink(
        self, rows: DataFrame, writer: str, output_mode: str
    ) -> DataStreamWriter:
        """Return a stream writer that commits each micro-batch exactly once, even if replayed."""
        write = {"append": self.append, "complete": self.overwrite}.get(output_mode)
        if write is None:
            raise ValueError(
                f"A table takes output mode append or complete, not {output_mode}"
            )

        def write_batch(rows: DataFrame, batch_id: int) -> None:
            if write(rows, IdempotencyToken(writer, batch_id)) is None:
                # Already committed, but the batch must still run to update state and watermark.
                rows.write.format("noop").mode("append").save()

        return rows.writeStream.foreachBatch(write_batch)

    def commit(self, change: TableChange) -> Commit | None:
        """Commit a change as one new version. Return None if its token was already applied."""
        with self._folder.temporary("_draft") as staging_dir:
            staged_files = None
            while not _is_already_applied(change.ticket, latest := self._latest()):
                self._check(change, latest)
                if staged_files is None:
                    staged_files = self._write(
                        change, staging_dir, self._day_column or latest.day_column
                    )
                commit = self._describe(change, staged_files, latest)
                if self.history.publish(staging_dir, commit):
                    return commit
        return None

    def _latest(self) -> Commit:
        return self.history.latest() or _EMPTY_COMMIT

    def _check(self, change: TableChange, latest: Commit) -> None:
        if change.based_on not in (None, latest.version):
            raise CommitConflict(
                f"{self.path} has moved on from version {change.based_on}"
            )
        if change.removes and not self.history.live_files(latest).keys() >= set(
            change.removes
        ):
            raise CommitConflict(
                f"Another writer has rewritten the same files of {self.path}"
            )
        if change.rows is not None:
            expected_fields = _schema_after(change, latest).fields
            mismatched_columns = [
                field.name
                for field in _strip_metadata(change.rows.schema)
                if field not in expected_fields
            ]
            if mismatched_columns:
                raise ValueError(
                    f"Columns don't fit the schema of {self.path}: {mismatched_columns}"
                )

    def _write(
        self, change: TableChange, staging_dir: str, day_column: str | None
    ) -> Files:
        if change.rows is None:
            return {}
        partition_columns = (
            {DAY_FOLDER: partition_day(change.rows, day_column)} if day_column else {}
        )
        if change.split_by is not None:
            partition_columns["file_split"] = change.split_by
        with preferring(change.rows.sparkSession, WRITE_CONF):
            writer = change.rows.withColumns(partition_columns).write.partitionBy(
                *partition_columns
            )
            writer.format(self.file_format).save(self._folder / f"{staging_dir}/rows")
        sizes = self._folder.file_sizes(f"{staging_dir}/rows")
        return {f"rows/{path}": size for path, size in sizes.items()}

    def _describe(
        self, change: TableChange, staged_files: Files, latest: Commit
    ) -> Commit:
        version = latest.version + 1
        retained_files = change.keeps
        if retained_files is None and version % FULL_LIST_INTERVAL == 0:
            retained_files = exclude_files(
                self.history.live_files(latest), change.removes
            )
        return Commit(
            version=version,
            operation=change.operation,
            # Commit times must strictly increase despite clock skew between writers.
            committed_at=round(max(time.time(), latest.committed_at + 0.001), 6),
            schema=_schema_after(change, latest).jsonValue(),
            day_column=self._day_column or latest.day_column,
            writer=change.ticket.writer if change.ticket else None,
            note=change.note,
            marks=latest.marks | dict([change.ticket] if change.ticket else []),
            changes_files=bool(staged_files or change.removes)
            or change.keeps is not None,
            added={
                f"{commit_folder(version)}/{path}": size
                for path, size in staged_files.items()
            },
            removed=sorted(change.removes),
            carried=retained_files,
        )


def _is_already_applied(ticket: IdempotencyToken | None, latest: Commit) -> bool:
    return ticket is not None and latest.marks.get(ticket.writer, -1) >= ticket.sequence


def _schema_after(change: TableChange, latest: Commit) -> StructType:
    if change.schema is not None:
        return _strip_metadata(change.schema)
    if change.keeps is not None or latest is _EMPTY_COMMIT:
        return _strip_metadata(change.rows.schema)
    return StructType.fromJson(latest.schema)


def _strip_metadata(schema: StructType) -> StructType:
    """Keep only names and types, so that metadata such as watermarks doesn't leak to readers."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema.toNullable()]
    )
