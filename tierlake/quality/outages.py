"""Detect field outages, where a feed keeps sending records but stops populating a field."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sqrt
from pyspark.sql.types import NumericType, StructField

from tierlake.functions.times import hour_start
from tierlake.plans.dataset import Dataset

# An outage requires enough blanks and a large, statistically significant rise in the blank rate.
MIN_BLANK_COUNT = 5
MIN_BLANK_RATE_INCREASE = 0.25
MIN_Z_SCORE = 6.0


def detect_field_outages(bronze_df: DataFrame, dataset: Dataset, by: str) -> DataFrame:
    """Find ingest hours where a feed's blank rate for an optional field is far above baseline.

    A feed is the set of parsed rows sharing a non-null ``by`` value. Blank means null, zero or
    empty. The baseline is the blank rate over the feed's other hours, with Laplace smoothing so
    that a short history doesn't produce an overconfident estimate.
    """
    fields = [
        field for field in dataset.payload if field.name not in (by, *dataset.required)
    ]
    hourly_df = (
        bronze_df.filter(col("parse_ok") & col(by).isNotNull())
        .groupBy(hour_start("ingest_ts").alias("ingest_hour"), by)
        .agg(
            F.count("*").alias("row_count"),
            *(count_if(_is_blank(field)).alias(field.name) for field in fields),
        )
        .unpivot(["ingest_hour", by, "row_count"], None, "field_name", "blank_rows")
    )
    row_count = col("row_count")
    blank_count = col("blank_rows")
    baseline_rate = col("usual_share")
    field_window = Window.partitionBy(by, "field_name")
    baseline_rows, baseline_blanks = (
        F.sum(count).over(field_window) - count for count in (row_count, blank_count)
    )
    rate_increase = blank_count / row_count - baseline_rate
    return (
        hourly_df.withColumn("usual_share", (baseline_blanks + 1) / (baseline_rows + 2))
        .withColumn(
            "deviations",
            rate_increase / sqrt(baseline_rate * (1 - baseline_rate) / row_count),
        )
        .filter(
            (blank_count >= MIN_BLANK_COUNT)
            & (rate_increase >= MIN_BLANK_RATE_INCREASE)
        )
        .filter(col("deviations") >= MIN_Z_SCORE)
    )


def _is_blank(field: StructField) -> Column:
    value = col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    return value.isNull() | (value == 0 if is_numeric else value.cast("string") == "")
