"""Replay stored rows into a stream one partition at a time to simulate incremental arrival."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tierlake.functions.times import utc_day
from tierlake.session import WRITE_CONF, preferring
from tierlake.sources.feeds import FileFeed
from tierlake.sources.folders import StorageFolder
from tierlake.sources.scratch import create_scratch_dir
from tierlake.streaming.job import RunOptions, StreamJob

REPLAY_OPTIONS = RunOptions(trigger=None, idle_batches=False)


class Replay:
    """Stages rows partitioned by their date or string ``part`` column for :attr:`feed` to read.

    All partitions are written in one parallel pass. Each is delivered by renaming its directory,
    so it forms exactly one micro-batch regardless of its file count. Partitions are delivered in
    name order; those in ``expected`` are delivered even if empty.
    """

    def __init__(self, parts: DataFrame, expected: Sequence[str] = ()) -> None:
        spark, df = parts.sparkSession, parts.drop("part")
        self._folder = StorageFolder(spark, create_scratch_dir(spark, "replay"))
        with preferring(spark, WRITE_CONF):
            parts.write.partitionBy("part").parquet(self._folder / "held")
        staged_partitions = {
            name.removeprefix("part=") for name in self._folder.children("held")
        }
        for name in set(expected) - staged_partitions:
            df.limit(0).write.parquet(self._folder / f"held/part={name}")
        self.pending = sorted(staged_partitions.union(expected))
        self._folder.make("arrived/start")
        self.feed = FileFeed(spark, self._folder / "arrived/*", df.schema)

    def deliver(self) -> None:
        """Move the next staged partition into the source directory."""
        name = self.pending.pop(0)
        self._folder.claim(f"held/part={name}", f"arrived/{name}")

    def play(
        self,
        job: StreamJob,
        parts: int | None = None,
        progress_seconds: float | None = None,
    ) -> None:
        """Run a job on the next ``parts`` partitions of :attr:`feed` (default: all), then stop."""
        with job.start(
            replace(REPLAY_OPTIONS, progress_seconds=progress_seconds)
        ) as stream:
            for _ in self.pending[:parts]:
                self.deliver()
                stream.catch_up()

    def play_with_restart(self, job: StreamJob) -> None:
        """Like :meth:`play`, but stop halfway and resume from the checkpoint."""
        self.play(job, parts=len(self.pending) // 2)
        self.play(job)


def replay_by_day(bronze_df: DataFrame) -> Replay:
    """Build a replay of bronze rows with one partition per UTC ingestion day."""
    return Replay(bronze_df.withColumn("part", utc_day("ingest_ts")))
