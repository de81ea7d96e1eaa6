"""Streaming query supervision: logging, metrics and termination handling."""

import logging
import re
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tierlake.logs import log_event
from tierlake.streaming.progress import PROGRESS_SCHEMA, BatchProgress, ProgressListener
from tierlake.tables.lake import Table

FEED_INTERVAL_SECONDS = 0.5


class StreamCrashed(RuntimeError):
    """A stream failed. The original error is available as ``__cause__``."""


class StreamInterrupted(RuntimeError):
    """A monitored stream that should run indefinitely was stopped externally."""


class ProgressMonitor:
    """Logs the progress of each micro-batch of a query and appends it to a metrics table."""

    def __init__(
        self, metrics: Table, labels: Mapping[str, str], interval_seconds: float
    ) -> None:
        self.interval_seconds = interval_seconds
        self._metrics = metrics
        self._labels = labels
        self._listener = ProgressListener(labels["query"])
        metrics.create(self._records([]).schema)
        metrics.spark.streams.addListener(self._listener)

    def flush(self, final: bool = False) -> None:
        """Log and store metrics for the batches completed since the last call."""
        batches = self._listener.take(final)
        for batch in batches:
            log_event("stream_batch_completed", **self._labels, **batch._asdict())
        if batches:
            self._metrics.append(self._records(batches))

    def close(self) -> None:
        """Unregister the query listener."""
        self._metrics.spark.streams.removeListener(self._listener)

    def _records(self, batches: Sequence[BatchProgress]) -> DataFrame:
        # Build the DataFrame from Arrow so that reading it doesn't start Python workers.
        arrow_table = pa.Table.from_pylist(
            [batch._asdict() for batch in batches], PROGRESS_SCHEMA
        )
        labels = {name: lit(value) for name, value in self._labels.items()}
        return (
            self._metrics.spark.createDataFrame(arrow_table)
            .coalesce(1)
            .withColumns(labels)
        )


class RunningStream:
    """A handle to a started stream. As a context manager, it stops the stream on exit.

    ``poll_source``, if given, is called periodically to make new input available to the stream.
    If it raises, the stream fails.
    """

    def __init__(
        self,
        query: StreamingQuery,
        labels: Mapping[str, str],
        monitor: ProgressMonitor | None,
        is_bounded: bool,
        poll_source: Callable[[], None] | None = None,
    ) -> None:
        self.query = query
        self._labels = labels
        self._monitor = monitor
        self._end_expected = is_bounded or monitor is None
        self._reported = False
        self._feed = poll_source
        self._feed_error: Exception | None = None
        self._feeder = threading.Thread(target=self._keep_feeding, daemon=True)
        log_event("stream_started", **labels)
        if poll_source:
            self._feeder.start()

    def __enter__(self) -> "RunningStream":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def wait(self) -> None:
        """Block until the stream terminates.

        Raises:
            StreamCrashed: the stream failed.
            StreamInterrupted: a monitored, unbounded stream terminated without a call to
                :meth:`stop`.
        """
        with suppress(StreamingQueryException):
            while self._monitor and not self.query.awaitTermination(
                self._monitor.interval_seconds
            ):
                self._monitor.flush()
            self.query.awaitTermination()
        self._report_end()

    def catch_up(self) -> None:
        """Block until all available input is committed. Raises the same errors as :meth:`wait`."""
        if self._feed:
            self._feed_once()
        with suppress(StreamingQueryException):
            self.query.processAllAvailable()
        if self.query.exception() or not self.query.isActive:
            self.wait()

    def stop(self) -> None:
        """Stop the stream if it is active, treating that termination as expected."""
        if self.query.isActive:
            self._end_expected = True
            self.query.stop()
        self._report_end()

    def _keep_feeding(self) -> None:
        with suppress(StreamingQueryException):
            while not self.query.awaitTermination(FEED_INTERVAL_SECONDS):
                self._feed_once()

    def _feed_once(self) -> None:
        try:
            self._feed()
        except Exception as error:
            self._feed_error = error
            self.query.stop()

    def _report_end(self) -> None:
        if self._reported:
            return
        self._reported = True
        if self._feed:
            self._feeder.join()
        if self._monitor:
            self._monitor.flush(final=True)
            self._monitor.close()
        error = self._feed_error or self.query.exception()
        if error is not None:
            log_event(
                "stream_failed",
                logging.CRITICAL,
                **self._labels,
                error=_describe(error),
            )
            raise StreamCrashed(_describe(error)) from error
        if not self._end_expected:
            log_event("stream_stopped_unexpectedly", logging.CRITICAL, **self._labels)
            raise StreamInterrupted(
                f"{self._labels['query']} was stopped without an error"
            )
        log_event("stream_terminated_cleanly", **self._labels)


def _describe(error: Exception) -> str:
    """Format an error with its root cause on the first line, omitting Spark's query plan dump."""
    message = str(error).partition("=== Streaming Query ===")[0].strip()
    root_error = error
    while getattr(root_error, "_cause", None) is not None:
        root_error = root_error._cause
    traceback_match = re.search(
        r"Traceback \(most recent call last\):\n(?: .*\n)+(.+)", message
    )
    cause = (
        traceback_match[1]
        if traceback_match
        else str(root_error).strip().partition("\n")[0]
    )
    return message if message.startswith(cause) else f"{cause}\n{message}"
