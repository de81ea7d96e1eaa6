"""Revenue by day, vendor and payment type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id, lit, when

from tierlake.functions.numbers import finite_sum, is_finite
from tierlake.functions.times import utc_day

_ROLLUP_KEYS = ("event_day", "vendor_id", "payment_type")
# Rollup level names, indexed by the number of keys aggregated away.
_GRAINS = ("payment", "vendor", "day", "all")


def build_revenue_rollup(trips: DataFrame) -> DataFrame:
    """Aggregate trips, fares, tips, revenue and tip rate, with subtotals and a grand total.

    ``grain`` distinguishes a subtotal from a group whose vendor or payment type is null. Trips are
    pre-aggregated once at the finest grain, and only those aggregates are rolled up.
    """
    is_valid_for_tip_rate = (
        is_finite("fare_amount") & is_finite("tip_amount") & (col("fare_amount") > 0)
    )
    pre_aggregated = (
        trips.withColumn("event_day", utc_day("event_ts_parsed"))
        .groupBy(*_ROLLUP_KEYS)
        .agg(
            count("*").alias("trips"),
            finite_sum("fare_amount").alias("fares"),
            finite_sum("tip_amount").alias("tips"),
            finite_sum("total_amount").alias("revenue"),
            F.sum(when(is_valid_for_tip_rate, col("tip_amount"))).alias("rated_tips"),
            F.sum(when(is_valid_for_tip_rate, col("fare_amount"))).alias("rated_fares"),
        )
    )
    measure_names = ("trips", "fares", "tips", "revenue")
    rollup = pre_aggregated.rollup(*_ROLLUP_KEYS).agg(
        lit(list(_GRAINS))[bit_count(grouping_id())].alias("grain"),
        *(F.sum(name).alias(name) for name in measure_names),
        (F.sum("rated_tips") / F.sum("rated_fares")).alias("tip_rate"),
    )
    return rollup.select("grain", *_ROLLUP_KEYS, *measure_names, "tip_rate")
