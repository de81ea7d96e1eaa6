"""Trigger interval trade-offs: long intervals add latency, short ones produce small files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    unix_micros,
)

from tierlake.functions.numbers import sum_or_zero
from tierlake.functions.times import MICROS_PER_SECOND, period_number


def estimate_trigger_costs(
    messages: DataFrame, trigger_seconds: Sequence[int]
) -> DataFrame:
    """Estimate batch count, batch sizes and mean wait time for each candidate trigger interval.

    Triggers fire at multiples of their interval, and each message waits for the first trigger
    after it was sent. Every non-empty batch is a commit with at least one file. Messages without
    a broker timestamp are excluded.
    """
    sent_at = col("kafka_timestamp")
    per_second_stats = (
        messages.filter(sent_at.isNotNull())
        .groupBy(period_number(sent_at, MICROS_PER_SECOND).alias("second"))
        .agg(
            count("*").alias("rows"),
            sum_or_zero(octet_length("raw_json")).alias("bytes"),
            (
                F.sum(pmod(unix_micros(sent_at), lit(MICROS_PER_SECOND)))
                / MICROS_PER_SECOND
            ).alias("fractions"),
        )
    )
    interval = col("trigger_seconds")
    seconds_to_trigger = interval - pmod("second", interval)
    batches = (
        per_second_stats.withColumn(
            "trigger_seconds", explode(lit(list(trigger_seconds)))
        )
        .groupBy(interval, (col("second") + seconds_to_trigger).alias("fires_at"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.sum(col("rows") * seconds_to_trigger - col("fractions")).alias("waited"),
        )
    )
    return batches.groupBy(interval).agg(
        count("*").alias("batches"),
        avg("rows").alias("mean_rows"),
        F.max("rows").alias("max_rows"),
        avg("bytes").alias("mean_bytes"),
        F.max("bytes").alias("max_bytes"),
        (F.sum("waited") / F.sum("rows")).alias("mean_wait_seconds"),
    )
