"""Message delivery metrics derived from broker lineage columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    shiftright,
    stack,
    struct,
    when,
)

from tierlake.functions.numbers import sum_or_zero
from tierlake.functions.times import hour_start, micros_between, utc_day
from tierlake.operators.scans import lag_step, running_sum, scan
from tierlake.plans.trips import TRIPS
from tierlake.sources.broker import POSITION

_PARTITION_KEYS = ["kafka_topic", "kafka_partition"]
_OFFSET_BLOCK_BITS = 16


def count_duplicates_by_cause(bronze: DataFrame) -> DataFrame:
    """Count parsed rows by ingest day, vendor and cause of duplication.

    A 'reread' duplicates a broker position, a 'retry' an event id and a 'resend' a trip id. The
    first matching cause applies, and other rows are labelled 'first'. First occurrences are found
    by aggregation and matched back on the arrival columns, which avoids a join on skewed ids.
    """
    row_key = struct(*TRIPS.arrival, "vendor_id").alias("row")
    parsed = bronze.filter("parse_ok").select(row_key, *POSITION, "event_id", "trip_id")
    has_event_id = coalesce(col("event_id") != "", lit(False))

    def flag_first_occurrences(df: DataFrame, flag_col: str, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.min("row").alias("row"))
            .select("row", lit(1).alias(flag_col))
        )

    flag_dfs = [
        parsed.select("row", when(~has_event_id, 1).alias("new_event")),
        flag_first_occurrences(parsed, "new_position", *POSITION),
        flag_first_occurrences(parsed.filter(has_event_id), "new_event", "event_id"),
        flag_first_occurrences(parsed, "new_trip", "trip_id"),
    ]
    cause = (
        when(F.count("new_position") == 0, "reread")
        .when(F.count("new_event") == 0, "retry")
        .when(F.count("new_trip") == 0, "resend")
        .otherwise("first")
    )
    counts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            flag_dfs,
        )
        .groupBy("row")
        .agg(cause.alias("kind"))
        .groupBy(utc_day("row.ingest_ts").alias("ingest_day"), "row.vendor_id", "kind")
        .agg(F.count("*").alias("row_count"))
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("ingest_day", "vendor_id"))
    return counts.withColumn("share", col("row_count") / total_rows)


def find_offset_anomalies(bronze: DataFrame) -> DataFrame:
    """Find maximal contiguous ranges of 'missing' or 'repeated' offsets per broker partition."""
    offset = col("kafka_offset")
    scan_kwargs = {
        "keys": _PARTITION_KEYS,
        "order": ["kafka_offset"],
        "block": shiftright(offset, _OFFSET_BLOCK_BITS),
    }
    offset_counts = bronze.groupBy(*POSITION).count()

    missing = (
        scan(
            offset_counts,
            **scan_kwargs,
            summarise=bronze,
            offset_before=lag_step(offset)
        )
        .filter(offset - 1 > col("offset_before"))
        .select(
            *_PARTITION_KEYS,
            *_offset_range_columns(
                col("offset_before") + 1, offset - 1, "missing", lit(0)
            )
        )
    )
    # Gaps and islands: offset minus rank is constant across consecutive offsets.
    repeated = (
        scan(
            offset_counts.filter(col("count") > 1),
            **scan_kwargs,
            rank=running_sum(lit(1))
        )
        .groupBy(*_PARTITION_KEYS, (offset - col("rank")).alias("run"))
        .agg(
            *_offset_range_columns(
                F.min(offset), F.max(offset), "repeated", F.sum(col("count") - 1)
            )
        )
        .drop("run")
    )
    return missing.unionByName(repeated)


def _offset_range_columns(
    first_offset: Column, last_offset: Column, anomaly_type: str, extra_rows: Column
) -> list[Column]:
    return [
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        lit(anomaly_type).alias("problem"),
        (last_offset - first_offset + 1).alias("offsets"),
        extra_rows.cast("bigint").alias("extra_rows"),
    ]


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each broker partition's volume, hottest key and load relative to the topic mean."""
    key_stats = messages.groupBy(*_PARTITION_KEYS, "kafka_key").agg(
        F.count("*").alias("count"), F.sum(octet_length("raw_json")).alias("bytes")
    )
    key, count = col("kafka_key"), col("count")
    top_key = F.min(when(key.isNotNull(), struct((-count).alias("negated_count"), key)))
    partition_stats = key_stats.groupBy(
        col("kafka_topic").alias("topic"), col("kafka_partition").alias("msg_partition")
    ).agg(
        F.sum(count).alias("messages"),
        sum_or_zero("bytes").alias("value_bytes"),
        sum_or_zero(when(key.isNull(), count)).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        make_valid_utf8(top_key["kafka_key"].cast("string")).alias("top_key"),
        coalesce(-top_key["negated_count"], lit(0)).alias("top_key_messages"),
    )
    mean_messages = avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", col("messages") / mean_messages)


def compute_ingest_backlog(bronze: DataFrame) -> DataFrame:
    """Count sent, ingested and backlogged messages per broker partition and hour.

    Each message is counted once, at its first ingestion, and its send time is capped at that
    ingest time. Messages without a broker timestamp are excluded. ``longest_wait_us`` covers the
    messages ingested in that hour.
    """
    messages = (
        bronze.groupBy(*POSITION)
        .agg(
            F.min("kafka_timestamp").alias("sent_at"),
            F.min("ingest_ts").alias("landed_at"),
        )
        .filter(col("sent_at").isNotNull())
        .withColumn("sent_at", least("sent_at", "landed_at"))
    )
    send_cols = [hour_start("sent_at"), lit(None)]
    ingest_cols = [hour_start("landed_at"), micros_between("sent_at", "landed_at")]
    hourly_stats = (
        messages.select(
            *_PARTITION_KEYS,
            stack(lit(2), *send_cols, *ingest_cols).alias("hour_start", "wait")
        )
        .groupBy(*_PARTITION_KEYS, "hour_start")
        .agg(
            count_if(col("wait").isNull()).alias("sent"),
            F.count("wait").alias("landed"),
            F.max("wait").alias("longest_wait_us"),
        )
    )
    cumulative_window = Window.partitionBy(*_PARTITION_KEYS).orderBy("hour_start")
    return hourly_stats.withColumn(
        "backlog", F.sum(col("sent") - col("landed")).over(cumulative_window)
    )


def compute_replay_ranges(bronze: DataFrame) -> DataFrame:
    """Compute the offset range to replay in each broker partition to rebuild each event hour.

    A few late messages can extend a range far beyond its hour. This lowers ``useful_share``, the
    ratio of the hour's messages to the offsets in the range. Duplicate offsets are counted once.
    """
    ranges = (
        bronze.filter(col(TRIPS.event_time).isNotNull())
        .groupBy(hour_start(TRIPS.event_time).alias("hour_start"), *_PARTITION_KEYS)
        .agg(
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            count_distinct("kafka_offset").alias("messages"),
        )
    )
    range_size = col("last_offset").cast("decimal(20,0)") - col("first_offset") + 1
    return ranges.withColumn(
        "useful_share", col("messages") / range_size.cast("double")
    )


def check_key_ordering(bronze: DataFrame) -> DataFrame:
    """Check that offset order matches event-time order for each key, as keying should ensure.

    A message is out of order (``steps_back``) if its event time precedes that of the key's previous
    message in the same partition. Order is undefined across partitions. Messages without a key or
    an event time are excluded, and duplicate offsets are counted once.
    """
    messages = (
        bronze.dropna(subset=["kafka_key", TRIPS.event_time])
        .groupBy(*POSITION, "kafka_key")
        .agg(F.min(TRIPS.event_time).alias("happened_at"))
    )
    ordered = scan(
        messages,
        keys=[*_PARTITION_KEYS, "kafka_key"],
        order=["kafka_offset"],
        block=shiftright("kafka_offset", _OFFSET_BLOCK_BITS),
        before=lag_step("happened_at"),
    )
    out_of_order_us = micros_between("happened_at", "before")
    return ordered.groupBy("kafka_topic", "kafka_key").agg(
        F.count("*").alias("messages"),
        count_if(col("before").isNull()).alias("partitions"),
        count_if(out_of_order_us > 0).alias("steps_back"),
        greatest(F.max(out_of_order_us), lit(0)).alias("longest_step_back_us"),
    )
