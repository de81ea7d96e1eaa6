"""Approximate distinct counts and quantiles in bounded memory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    xxhash64,
)

from tierlake.functions.numbers import is_finite, sum_or_zero
from tierlake.functions.times import (
    MICROS_PER_DAY,
    hour_start,
    period_number,
    period_start,
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
HLL_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def hourly_id_sketches(bronze_df: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of trip and event ids per ingestion hour."""
    # HLL sketches ignore empty strings. That is intended for event ids; trip ids are hashed first.
    return bronze_df.groupBy(hour_start("ingest_ts").alias("hour_start")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("trip_id"), HLL_PRECISION).alias("trips"),
        hll_sketch_agg(nullif("event_id", lit("")), HLL_PRECISION).alias("events"),
    )


def estimate_distinct_ids(sketches_df: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct counts from :func:`hourly_id_sketches` output."""

    def estimate_distinct(column: str) -> Column:
        estimate = hll_sketch_estimate(hll_union_agg(column))
        return coalesce(estimate, lit(0)).alias(f"approx_{column}")

    aggs = [
        sum_or_zero("row_count").alias("row_count"),
        estimate_distinct("trips"),
        estimate_distinct("events"),
    ]
    day_start = period_start(
        period_number("hour_start", MICROS_PER_DAY), MICROS_PER_DAY
    )
    by_hour = sketches_df.groupBy(
        lit("hour").alias("grain"), col("hour_start").alias("period_start")
    )
    by_day = sketches_df.groupBy(lit("day"), day_start)
    overall_df = sketches_df.select(lit("all"), lit(None).cast("timestamp"), *aggs)
    return by_hour.agg(*aggs).union(by_day.agg(*aggs)).union(overall_df)


def quantile_summary(
    df: DataFrame, group_key: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact ``count``, ``min`` and ``max`` and the named approximate quantiles of a
    column's finite values per group. Quantiles are observed values, not interpolated.
    """
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        df.filter(is_finite(column))
        .groupBy(group_key)
        .agg(
            count("*").alias("count"),
            F.min(column).alias("min"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(column).alias("max"),
        )
    )
