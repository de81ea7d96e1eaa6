"""Streaming jobs that write a source to a lake table, with derived query and checkpoint names."""

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierlake.logs import log_event
from tierlake.session import WRITE_CONF, preferring
from tierlake.sources.feeds import Source
from tierlake.sources.folders import StorageFolder
from tierlake.streaming.supervisor import ProgressMonitor, RunningStream
from tierlake.tables.following import TableFollower, last_planned_batch
from tierlake.tables.lake import Lake, Table
from tierlake.tables.versioned import IdempotencyToken, VersionedTable

_STATE_CONF = {
    # Keep state on executor disks instead of the JVM heap, and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_query_start_lock = threading.Lock()


class UnsafeOptions(ValueError):
    """The run options would cause data loss for this stream."""


class CheckpointMismatch(RuntimeError):
    """The checkpoint is out of sync with the table; starting would duplicate or skip rows."""


@dataclass(frozen=True)
class RunOptions:
    """Options for running a streaming job.

    Attributes:
        trigger: the processing-time trigger interval; None runs micro-batches back to back.
        drain: process the input available at startup, then stop. Overrides ``trigger``.
        output_mode: Spark's output mode.
        progress_seconds: the interval for logging and storing batch metrics; None or 0 disables it.
        max_batch_bytes: splits a file backlog into micro-batches of about this size. Files aren't
            ordered by event time, so streams with a watermark reject it, as they would drop later
            batches as late data. Streams that read a versioned table accept it only with ``drain``.
        skip_changes: skip merge, delete and overwrite commits in the source table. Otherwise
            they fail the stream, which can't propagate them.
        idle_batches: run a no-data micro-batch to apply the watermark after it advances.
        recover: after checkpoint loss, replay the source into the existing table, excluding rows
            already stored, then stop. Recovery is a single commit, so it is atomic. Later runs
            resume from the new checkpoint.
    """

    trigger: str | None = "10 seconds"
    drain: bool = False
    output_mode: str = "append"
    progress_seconds: float | None = None
    max_batch_bytes: int | None = None
    skip_changes: bool = False
    idle_batches: bool = True
    recover: bool = False


FOREVER = RunOptions()
DRAIN = RunOptions(drain=True)


@dataclass(frozen=True)
class StreamJob:
    """Streams ``transform(source)`` into the lake table ``layer/name``, exactly once.

    Attributes:
        labels: extra fields for the job's logs and metrics.
        day_column: the timestamp column whose UTC day partitions the table.
        recovery: replaces ``transform`` in recovery mode, and also receives the existing rows.
        write_batch: commits a micro-batch with the given idempotency token, instead of appending.
        co_writer: identifies this job when several jobs append to the same table.
    """

    lake: Lake
    layer: str
    name: str
    source: Source
    transform: Callable[[DataFrame], DataFrame] | None = None
    labels: Mapping[str, str] = field(default_factory=dict)
    day_column: str | None = None
    recovery: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    write_batch: Callable[[DataFrame, IdempotencyToken], object] | None = None
    co_writer: str | None = None

    @property
    def table(self) -> Table:
        return self.lake.table(self.layer, self.name, self.day_column)

    @property
    def checkpoint(self) -> StorageFolder:
        return self.lake.checkpoint(self.layer, self._stream_name)

    @property
    def query_name(self) -> str:
        return f"{self.layer}_{self._stream_name}"

    @property
    def writer_id(self) -> str:
        """Identifies the job's commits. A new checkpoint resets batch ids, so it gets a new id."""
        return self.checkpoint.pinned(
            "writer", lambda: f"{self.query_name}/{uuid.uuid4().hex}"
        )

    @property
    def metrics(self) -> Table:
        """The metrics table, with one row per micro-batch of the job's monitored runs."""
        return self.lake.table("metrics", self.query_name)

    @property
    def _stream_name(self) -> str:
        return f"{self.name}_{self.co_writer}" if self.co_writer else self.name

    def run(self, options: RunOptions = DRAIN) -> DataFrame:
        """Run the stream until it terminates and return the target table's contents."""
        with self.start(options) as stream:
            stream.wait()
        return self.table.read()

    def start(self, options: RunOptions = FOREVER) -> RunningStream:
        """Validate write access, checkpoint and options, then start the stream without blocking."""
        self.lake.check_writable()
        table = self.table
        checkpoint = self.checkpoint
        writer_id = self.writer_id
        self._check_checkpoint(table, checkpoint, writer_id, options.recover)
        follower = self._follower(checkpoint, options)
        df = self._rows(table, checkpoint, options)
        if options.max_batch_bytes and _has_watermark(df):
            raise UnsafeOptions(
                f"{self.query_name} has a watermark; cut batches would drop rows"
            )
        app = f"tierlake_{self.layer}"
        log_event(f"{self.layer}_starting", app=app, **self._start_record(options))

        writer = self._sink(df, table, writer_id, options).outputMode(
            options.output_mode
        )
        writer = writer.queryName(self.query_name).option(
            "checkpointLocation", checkpoint.path
        )
        if options.recover:
            writer = writer.trigger(once=True)
        elif options.drain:
            writer = writer.trigger(availableNow=True)
        elif options.trigger:
            writer = writer.trigger(processingTime=options.trigger)

        labels = {"app": app, "query": self.query_name, **self.labels}
        with ExitStack() as on_failure:
            monitor = None
            if options.progress_seconds:
                monitor = ProgressMonitor(
                    self.metrics, labels, options.progress_seconds
                )
                on_failure.callback(monitor.close)
            query = _start_query(self.lake.spark, writer, options)
            on_failure.pop_all()
        is_bounded = options.drain or options.recover
        poll_source = follower.advance if follower and not is_bounded else None
        return RunningStream(query, labels, monitor, is_bounded, poll_source)

    def _follower(
        self, checkpoint: StorageFolder, options: RunOptions
    ) -> TableFollower | None:
        if not isinstance(self.source, VersionedTable):
            return None
        is_throttled = bool(options.max_batch_bytes)
        if is_throttled and not options.drain:
            raise UnsafeOptions(
                f"{self.query_name} follows a table; cut its batches only to drain"
            )
        return TableFollower(
            self.source, checkpoint, is_throttled, options.skip_changes
        )

    def _start_record(self, options: RunOptions) -> dict[str, object]:
        if brokers := getattr(self.source, "brokers", None):
            source_fields = {"brokers": brokers}
        else:
            source_fields = {"source_path": getattr(self.source, "path", None)}
        return {
            **source_fields,
            "table_path": self.table.path,
            "checkpoint_path": self.checkpoint.path,
            "trigger": None if options.drain or options.recover else options.trigger,
            "progress_seconds": options.progress_seconds,
            **self.labels,
        }

    def _check_checkpoint(
        self, table: Table, checkpoint: StorageFolder, writer_id: str, recover: bool
    ) -> None:
        committed_batch_id = table.last_sequence(writer_id)
        if committed_batch_id is not None and committed_batch_id > last_planned_batch(
            checkpoint
        ):
            raise CheckpointMismatch(
                f"{checkpoint.path} is behind {table.path}. Recover with a new checkpoint folder."
            )
        is_new = committed_batch_id is None and not checkpoint.children("commits")
        if (
            is_new
            and not recover
            and table.in_use(self.query_name if self.co_writer else None)
        ):
            raise CheckpointMismatch(
                f"{table.path} is in use but {checkpoint.path} is new. "
                "If the checkpoint was lost, run the job once in recovery mode."
            )

    def _rows(
        self, table: Table, checkpoint: StorageFolder, options: RunOptions
    ) -> DataFrame:
        reader = self.lake.spark.readStream
        if options.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", options.max_batch_bytes)
        if options.skip_changes:
            # This option is Delta-specific; other sources ignore it.
            reader = reader.option("skipChangeCommits", True)
        df = self.source.stream(reader, checkpoint)
        if options.progress_seconds:
            # Block predicate pushdown, which would exclude filtered rows from the input count.
            df = df.observe("input", count("*"))
        if not options.recover:
            return self.transform(df) if self.transform else df
        if self.recovery is None:
            raise ValueError(f"{self.query_name} has no recovery mode")
        return self.recovery(df, table.read())

    def _sink(
        self, df: DataFrame, table: Table, writer_id: str, options: RunOptions
    ) -> DataStreamWriter:
        if self.write_batch is None:
            table.create(df.schema)
            return table.as_sink(df, writer_id, options.output_mode)
        return df.writeStream.foreachBatch(
            lambda batch, batch_id: self.write_batch(
                batch, IdempotencyToken(writer_id, batch_id)
            )
        )


def exclude_stored_keys(
    df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``stored_df`` on ``join_keys``."""
    return df.join(stored_df, list(join_keys), "left_anti").select(*df.columns)


def run_concurrently(jobs: Sequence[StreamJob], options: RunOptions = DRAIN) -> None:
    """Run streams concurrently until all terminate. If one fails, the rest are stopped."""
    with ThreadPoolExecutor(len(jobs)) as pool, ExitStack() as stack:
        streams = [stack.enter_context(job.start(options)) for job in jobs]
        for future in as_completed([pool.submit(stream.wait) for stream in streams]):
            future.result()


def _has_watermark(df: DataFrame) -> bool:
    return "EventTimeWatermark" in df._jdf.queryExecution().analyzed().toString()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, options: RunOptions
) -> StreamingQuery:
    """Start a query with streaming tuning. The query snapshots the session config at startup."""
    # Every state partition commits in every batch, and the checkpoint fixes the partition count.
    # Use one partition per core in local mode, and leave headroom to scale out on a cluster.
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    num_partitions = cores if sc.master.startswith("local") else max(200, 2 * cores)
    # Tracking state row counts adds a read before every write, so only monitored runs enable it.
    track_state_rows = bool(options.progress_seconds)
    query_conf = {
        **_STATE_CONF,
        **WRITE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Each trigger lists its input files, which by default launches one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(
            track_state_rows
        ),
    }
    with _query_start_lock, preferring(spark, query_conf):
        # This setting is only read at query startup, so the lock isolates it from other queries.
        previous_value = spark.conf.get(_IDLE_BATCHES)
        spark.conf.set(_IDLE_BATCHES, options.idle_batches)
        try:
            return writer.start()
        finally:
            spark.conf.set(_IDLE_BATCHES, previous_value)
