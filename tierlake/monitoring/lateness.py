"""Late-arriving event metrics and watermark impact estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tierlake.functions.numbers import finite_or_null, sum_or_zero
from tierlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    hour_start,
    micros_between,
    period_number,
    utc_day,
)
from tierlake.layers.rules import filter_valid_rows
from tierlake.operators.lookups import Lookup
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.scans import max_before, scan
from tierlake.plans.dataset import Dataset
from tierlake.sources.scratch import materialize


def compute_delay_percentiles(
    bronze: DataFrame, dataset: Dataset, by: str
) -> DataFrame:
    """Compute exact ingestion delay percentiles, in microseconds, per ingest hour and ``by``."""
    delays = bronze.filter(col(dataset.event_time).isNotNull()).select(
        struct(hour_start("ingest_ts").alias("ingest_hour"), by).alias("group"),
        micros_between(dataset.event_time, "ingest_ts").alias("delay"),
    )
    totals = delays.groupBy("group").agg(
        count("*").alias("row_count"),
        count_if(col("delay") < 0).alias("future_rows"),
        count_if(col("delay") > MICROS_PER_HOUR).alias("over_hour_rows"),
        F.max("delay").alias("max_us"),
    )
    percents = {f"p{percent}_us": percent for percent in (50, 95, 99)}
    percentiles = exact_percentiles(
        delays, ["group"], "delay", percents, block_width=MICROS_PER_SECOND
    )
    return totals.join(percentiles, "group").select(
        "group.*", "row_count", "future_rows", "over_hour_rows", *percents, "max_us"
    )


def estimate_watermark_losses(
    bronze: DataFrame, dataset: Dataset, delay_minutes: Sequence[int]
) -> DataFrame:
    """Count the valid rows dropped and ids lost entirely for each candidate watermark delay.

    A row is late if its event time trails the high-water mark by at least the delay. The
    high-water mark is the maximum event time among rows ingested before it.
    """
    valid_rows = filter_valid_rows(bronze, dataset).select(
        dataset.key, dataset.event_time, *dataset.arrival
    )
    batches = valid_rows.groupBy("ingest_ts").agg(
        F.max(dataset.event_time).alias("newest")
    )
    high_water_marks = scan(
        batches,
        [],
        ["ingest_ts"],
        period_number("ingest_ts", MICROS_PER_HOUR),
        time=max_before("newest"),
    )
    lookup = Lookup(
        materialize(high_water_marks.select("ingest_ts", "time")), "ingest_ts"
    )
    lateness_us = micros_between(dataset.event_time, "front.time")
    late_counts = [
        count_if(lateness_us >= minutes * MICROS_PER_MINUTE)
        for minutes in delay_minutes
    ]
    counts_by_id = (
        lookup.attach(valid_rows, col("ingest_ts"), "front")
        .groupBy(dataset.key)
        .agg(count("*").alias("rows"), array(*late_counts).alias("late"))
    )
    loss_metrics = [
        struct(
            lit(minutes).alias("delay_minutes"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(col("late")[index]).alias("late_rows"),
            count("*").alias("ids"),
            count_if(col("late")[index] == col("rows")).alias("lost_ids"),
        )
        for index, minutes in enumerate(delay_minutes)
    ]
    return counts_by_id.agg(array(*loss_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def estimate_restatements(trips: DataFrame, wait_minutes: Sequence[int]) -> DataFrame:
    """Estimate gold restatements per event day for each candidate publication delay.

    A trip is late if it reached silver at or after the cutoff: the end of its event hour plus the
    delay. A zone-hour aggregate (counted in ``figures``) is restated if it has any late trips.
    """
    event_hour = hour_start("event_ts_parsed")
    lateness_us = micros_between(event_hour, "silver_ingest_ts") - MICROS_PER_HOUR
    cutoffs_missed = sum(
        (lateness_us >= minutes * MICROS_PER_MINUTE).cast("int")
        for minutes in wait_minutes
    )
    arrivals = trips.groupBy(
        event_hour.alias("hour"), "pu_location_id", cutoffs_missed.alias("missed")
    ).agg(
        count("*").alias("trips"),
        F.sum(finite_or_null("total_amount")).alias("revenue"),
    )
    candidate_waits = posexplode(lit(sorted(wait_minutes))).alias(
        "wait_no", "wait_minutes"
    )
    is_late = col("missed") > col("wait_no")
    zone_hour_totals = (
        arrivals.select("*", candidate_waits)
        .groupBy("hour", "pu_location_id", "wait_minutes")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(when(is_late, col("trips"))).alias("late_trips"),
            F.sum(when(is_late, col("revenue"))).alias("late_revenue"),
        )
    )
    return zone_hour_totals.groupBy(
        utc_day("hour").alias("event_day"), "wait_minutes"
    ).agg(
        count("*").alias("figures"),
        count("late_trips").alias("restated_figures"),
        F.sum("trips").alias("trips"),
        sum_or_zero("late_trips").alias("late_trips"),
        sum_or_zero("late_revenue").alias("late_revenue"),
    )
