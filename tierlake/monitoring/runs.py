"""Parsing and analysis of job logs with ``run_id``, ``line_no`` and ``log_text`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    json_object_keys,
    lit,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    shiftright,
    size,
    struct,
    substring_index,
    try_divide,
    when,
)

from tierlake.functions.numbers import sum_or_zero
from tierlake.functions.payload import expand_struct_once
from tierlake.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    parse_timestamp,
    period_number,
)
from tierlake.operators.scans import ScanStep, lead_step, max_before, lag_step, scan
from tierlake.sources.scratch import materialize

TRIGGER_MS = 10_000
MIN_CONSECUTIVE_SLOW_BATCHES = 3

BATCH_EVENT = "stream_batch_completed"
# Maps each terminal event to its run outcome.
OUTCOMES = {
    "stream_failed": "failed",
    "stream_stopped_unexpectedly": "stopped_unexpectedly",
    "stream_terminated_cleanly": "clean",
}

_LOG_RECORD_SCHEMA = (
    "struct<event string, query string, timestamp string, error string, batch_id bigint, "
    "num_input_rows bigint, input_rps double, processed_rps double, "
    "duration_ms struct<triggerExecution bigint>>"
)


def parse_log_records(log_lines: DataFrame) -> DataFrame:
    """Parse lines containing exactly one complete JSON object into columns and deduplicate them."""
    # Spark ignores trailing text after a JSON object. Wrapping the line exposes such text: it
    # either makes the JSON invalid or adds extra keys to the wrapper.
    wrapped = concat(lit('{"record":'), "log_text", lit(',"complete":true}'))
    parsed = from_json(
        wrapped,
        f"record {_LOG_RECORD_SCHEMA}, complete boolean",
        {"allowSingleQuotes": "false"},
    )
    return (
        log_lines.filter(size(json_object_keys(wrapped)) == 2)
        .select("run_id", "line_no", expand_struct_once(parsed))
        .filter(col("complete") & col("record").isNotNull())
        .select(
            "run_id",
            "line_no",
            "record.event",
            col("record.query").alias("query_name"),
            parse_timestamp(col("record.timestamp")).alias("logged_at"),
            "record.batch_id",
            "record.num_input_rows",
            "record.input_rps",
            "record.processed_rps",
            col("record.duration_ms.triggerExecution").alias("batch_ms"),
            substring_index("record.error", "\n", 1).alias("cause"),
        )
        .distinct()
    )


def compute_batch_metrics(log_lines: DataFrame) -> DataFrame:
    """Return one row per logged batch, with the number of batch ids skipped just before it."""
    batches = _scan_by_run(
        _parse_batch_records(log_lines), id_before=lag_step("batch_id")
    )
    id_delta = col("batch_id") - col("id_before")
    skipped_count = when(id_delta > 0, id_delta - 1).when(id_delta <= 0, 0)
    return batches.withColumn("skipped_before", skipped_count).drop("id_before")


def find_slow_periods(log_lines: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Find periods in each run where consecutive batches exceeded the trigger interval."""
    is_slow = coalesce(col("batch_ms") > trigger_ms, lit(False))
    # Materialize so the log lines are parsed only once for both passes of the scan.
    timings = materialize(
        _parse_batch_records(log_lines).select(
            "run_id", "line_no", "num_input_rows", "batch_ms"
        )
    )
    # Group consecutive slow batches by the line number of the last on-time batch before them.
    batches = _scan_by_run(timings, spell=max_before(when(~is_slow, col("line_no"))))
    slow_periods = (
        batches.filter(is_slow)
        .groupBy("run_id", "spell")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            count("*").alias("batches"),
            sum_or_zero("num_input_rows").alias("input_rows"),
            F.max("batch_ms").alias("max_batch_ms"),
            F.sum(col("batch_ms") - trigger_ms).alias("behind_ms"),
        )
    )
    return slow_periods.filter(col("batches") >= MIN_CONSECUTIVE_SLOW_BATCHES).drop(
        "spell"
    )


def summarise_runs(log_lines: DataFrame) -> DataFrame:
    """Summarise each run's input volume, outcome, failure cause and downtime until the next run."""
    records = parse_log_records(log_lines).dropna(subset=["query_name", "logged_at"])
    event = col("event")
    outcome = coalesce(
        *(when(event == name, outcome) for name, outcome in OUTCOMES.items())
    )
    terminal_event = F.max(
        when(outcome.isNotNull(), struct("line_no", outcome.alias("outcome"), "cause"))
    )
    runs = records.groupBy("run_id").agg(
        min_by("query_name", "line_no").alias("query_name"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        count_if(event == BATCH_EVENT).alias("batches"),
        sum_or_zero(when(event == BATCH_EVENT, col("num_input_rows"))).alias(
            "input_rows"
        ),
        coalesce(terminal_event["outcome"], lit("unknown")).alias("outcome"),
        when(terminal_event["outcome"] == "failed", terminal_event["cause"]).alias(
            "cause"
        ),
    )
    restarts = scan(
        runs,
        keys=["query_name"],
        order=["first_at", "run_id"],
        block=period_number("first_at", MICROS_PER_HOUR),
        restarted_at=lead_step("first_at"),
    )
    downtime = micros_between("last_at", "restarted_at")
    return restarts.withColumn("downtime_us", downtime).drop("restarted_at")


def estimate_capacity(log_lines: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Estimate how many rows each stream can process within one trigger interval.

    A least-squares fit of batch duration on row count gives ``fixed_ms`` (intercept),
    ``ms_per_row`` (slope) and ``explained`` (R-squared). ``headroom`` is ``rows_per_trigger``
    divided by the mean batch size; below 1, the stream can't keep up. Both are null unless the
    slope is positive and the intercept is below the trigger interval.
    """
    batches = _parse_batch_records(log_lines).dropna(
        subset=["query_name", "num_input_rows", "batch_ms"]
    )
    regression_stats = batches.groupBy("query_name").agg(
        count("*").alias("batches"),
        avg("num_input_rows").alias("mean_rows"),
        regr_intercept("batch_ms", "num_input_rows").alias("fixed_ms"),
        regr_slope("batch_ms", "num_input_rows").alias("ms_per_row"),
        regr_r2("batch_ms", "num_input_rows").alias("explained"),
    )
    available_ms = trigger_ms - col("fixed_ms")
    ms_per_row = col("ms_per_row")
    rows_per_trigger = when(
        (ms_per_row > 0) & (available_ms > 0), available_ms / ms_per_row
    )
    return regression_stats.withColumns(
        {
            "rows_per_trigger": rows_per_trigger,
            "headroom": try_divide(rows_per_trigger, "mean_rows"),
        }
    )


def _parse_batch_records(log_lines: DataFrame) -> DataFrame:
    is_batch = (col("event") == BATCH_EVENT) & col("batch_id").isNotNull()
    return parse_log_records(log_lines).filter(is_batch).drop("event", "cause")


def _scan_by_run(records: DataFrame, **steps: ScanStep) -> DataFrame:
    return scan(records, ["run_id"], ["line_no"], shiftright("line_no", 16), **steps)
