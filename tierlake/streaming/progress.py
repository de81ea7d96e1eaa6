"""Micro-batch metrics collected from streaming query progress events."""

import math
from datetime import datetime
from queue import SimpleQueue
from threading import Event
from typing import NamedTuple
from uuid import UUID

import pyarrow as pa
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_LAST_EVENT_TIMEOUT_SECONDS = 30


class BatchProgress(NamedTuple):
    """Metrics for one micro-batch. ``duration_ms`` holds the duration of each phase."""

    batch_id: int
    started_at: datetime
    num_input_rows: int
    input_rps: float | None
    processed_rps: float | None
    duration_ms: dict[str, int]
    state_rows: int
    late_rows: int


PROGRESS_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "started_at": pa.timestamp("us", "UTC"),
        "num_input_rows": pa.int64(),
        "input_rps": pa.float64(),
        "processed_rps": pa.float64(),
        "duration_ms": pa.map_(pa.string(), pa.int64()),
        "state_rows": pa.int64(),
        "late_rows": pa.int64(),
    }
)


class ProgressListener(StreamingQueryListener):
    """Collects progress for one named query. Unlike polling, it never misses short batches."""

    def __init__(self, query_name: str) -> None:
        self._query_name = query_name
        self._batches: SimpleQueue[BatchProgress] = SimpleQueue()
        self._run_id: UUID | None = None
        self._ended = Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name and self._run_id is None:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Idle triggers also report progress, but write no batch to the sink.
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        self._batches.put(
            BatchProgress(
                batch_id=progress.batchId,
                started_at=datetime.fromisoformat(progress.timestamp),
                num_input_rows=progress.numInputRows,
                input_rps=_finite_or_none(progress.inputRowsPerSecond),
                processed_rps=_finite_or_none(progress.processedRowsPerSecond),
                duration_ms=dict(progress.durationMs),
                state_rows=sum(state.numRowsTotal for state in progress.stateOperators),
                late_rows=sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
            )
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._ended.set()

    def take(self, final: bool = False) -> list[BatchProgress]:
        """Drain the queued metrics. Events are async, so ``final`` awaits the termination event."""
        if final:
            self._ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        return [self._batches.get() for _ in range(self._batches.qsize())]


def _finite_or_none(rate: float | None) -> float | None:
    return rate if rate is not None and math.isfinite(rate) else None
