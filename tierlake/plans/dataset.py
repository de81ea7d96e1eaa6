"""Per-dataset configuration for the bronze, silver and gold jobs."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from tierlake.functions.times import interval_micros
from tierlake.sources.broker import POSITION


@dataclass(frozen=True)
class Dataset:
    """A dataset definition, expressed as column names and Spark SQL expressions.

    Attributes:
        name: Name of the dataset's directory in each layer.
        payload: Schema used to parse each record's JSON payload.
        required: Payload fields that must be non-null for a record to count as parsed.
        key: Name of the content-derived ID column.
        identity: Ordered columns from which the ID is derived.
        rules: Validation predicates by name. A valid row satisfies all of them.
        event_time: Timestamp used for watermarks, deduplication and hourly gold windows.
        dimensions: Gold grouping expressions within each hour, by output column name.
        measures: Gold aggregate expressions, by output column name.
        time_texts: String columns that are also parsed into a ``<name>_parsed`` timestamp.
        lateness: Watermark delay. Streams drop rows that lag the latest event by more than this.
        record_schema: Source schema, for sources whose records are not broker messages.
        payload_column: Source column containing the JSON payload.
        position: Source columns that uniquely identify a delivered record.
        message_key: Expression for the broker key used when publishing an event.
        clock: Upper bound on a row's send time, used to reject future-dated events.
    """

    name: str
    payload: StructType
    required: tuple[str, ...]
    key: str
    identity: tuple[str, ...]
    rules: Mapping[str, str]
    event_time: str
    dimensions: Mapping[str, str] = field(default_factory=dict)
    measures: Mapping[str, str] = field(
        default_factory=lambda: {"row_count": "count(*)"}
    )
    time_texts: tuple[str, ...] = ()
    lateness: str = "1 hour"
    record_schema: StructType | None = None
    payload_column: str = "raw_json"
    position: tuple[str, ...] = POSITION
    message_key: str = "null"
    clock: str = "ingest_ts"

    def __post_init__(self) -> None:
        unknown_fields = [
            name for name in self.required if name not in self.payload.names
        ]
        if unknown_fields:
            raise ValueError(
                f"Required fields aren't in the payload: {', '.join(unknown_fields)}"
            )

    @property
    def arrival(self) -> tuple[str, ...]:
        """The bronze columns that identify an ingested row and define arrival order."""
        return ("ingest_ts", *self.position)

    def bears_on_gold(self, column: str) -> bool:
        """Return whether gold's event time, dimensions or measures mention the column."""
        gold_sql = " ".join(
            [self.event_time, *self.dimensions.values(), *self.measures.values()]
        )
        return bool(
            re.search(rf"(?<!\w){re.escape(column)}(?!\w)", gold_sql, re.IGNORECASE)
        )

    def with_future_guard(self, tolerance: str, clock: str | None = None) -> "Dataset":
        """Return a copy that also rejects events more than ``tolerance`` ahead of the clock.

        Without this rule, one far-future event would advance the watermark and cause all
        subsequent rows to be dropped as late. ``tolerance`` is an interval such as '10 minutes'.
        ``clock`` overrides the dataset's clock expression.
        """
        skew_expr = (
            f"unix_micros({self.event_time}) - unix_micros({clock or self.clock})"
        )
        rule = f"{skew_expr} <= {interval_micros(tolerance)}"
        return replace(self, rules={**self.rules, "not_future": rule})

    def with_fields(self, fields: StructType) -> "Dataset":
        """Return a copy with additional optional fields in the payload schema."""
        return replace(self, payload=StructType([*self.payload.fields, *fields.fields]))
