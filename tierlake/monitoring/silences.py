"""Alerts for vendors whose feed has gone silent.

The stream maintains a table of activity spans per vendor and reports the gaps between them as
alerts. Merging events into spans is order-independent, so micro-batches may overlap in time, and
the table is the only state needed to restart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead

from tierlake.functions.times import MICROS_PER_MINUTE, micros_between, period_number
from tierlake.plans.schemas import INT, TIMESTAMP, struct_of
from tierlake.sources.feeds import Source
from tierlake.streaming.job import StreamJob
from tierlake.tables.lake import Lake
from tierlake.tables.versioned import IdempotencyToken

SILENCE_THRESHOLD = 30 * MICROS_PER_MINUTE


def build_activity_spans(bronze: DataFrame, pause: int) -> DataFrame:
    """Aggregate rows into one span per vendor and time bucket of length ``pause``.

    A bucket is too short to contain a silence. Pre-aggregating leaves only a few spans per vendor
    and day to sort, regardless of input volume.
    """
    return (
        bronze.groupBy("vendor_id", period_number("ingest_ts", pause).alias("period"))
        .agg(
            F.min("ingest_ts").alias("first_sign"),
            F.max("ingest_ts").alias("last_sign"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, pause: int) -> DataFrame:
    """Merge each vendor's spans that overlap or are at most ``pause`` apart."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("first_sign", "last_sign")
    max_prev_end = F.max("last_sign").over(
        vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence", micros_between(max_prev_end, "first_sign") > pause
        )
        .withColumn("span_no", count_if("after_silence").over(vendor_window))
        .groupBy("vendor_id", "span_no")
        .agg(
            F.min("first_sign").alias("first_sign"),
            F.max("last_sign").alias("last_sign"),
        )
        .drop("span_no")
    )


def find_silences(spans: DataFrame, pause: int) -> DataFrame:
    """Return the gaps after merged spans. ``resumed_at`` is null for an ongoing silence.

    Rows with a null vendor raise no alert, but still advance the latest observed ingest time.
    """
    latest_ts = spans.agg(F.max("last_sign")).scalar()
    resumed_at = lead("first_sign").over(
        Window.partitionBy("vendor_id").orderBy("first_sign")
    )
    return (
        spans.filter(col("vendor_id").isNotNull())
        .select(
            "vendor_id",
            col("last_sign").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(
            micros_between("silent_from", coalesce("resumed_at", latest_ts)) > pause
        )
    )


def silence_job(
    lake: Lake, bronze: Source, pause: int = SILENCE_THRESHOLD
) -> StreamJob:
    """Build the streaming job that updates vendor silences after each bronze micro-batch."""
    spans_table = lake.versioned("alerts", "vendor_activity")
    alerts_table = lake.versioned("alerts", "vendor_silences")
    spans_table.create(
        struct_of(vendor_id=INT, first_sign=TIMESTAMP, last_sign=TIMESTAMP)
    )
    alerts_table.create(
        struct_of(vendor_id=INT, silent_from=TIMESTAMP, resumed_at=TIMESTAMP)
    )

    def update_silences(batch_df: DataFrame, token: IdempotencyToken) -> None:
        all_spans = build_activity_spans(batch_df, pause).unionByName(
            spans_table.read()
        )
        spans_table.overwrite(merge_spans(all_spans, pause), token)
        alerts_table.overwrite(find_silences(spans_table.read(), pause), token)

    return StreamJob(
        lake, "alerts", "vendor_silences", bronze, write_batch=update_silences
    )
