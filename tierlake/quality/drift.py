"""Detect schema drift and distribution drift in producer payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    find_in_set,
    lit,
    log,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tierlake.functions.flags import concat_true_flag_names
from tierlake.functions.numbers import finite_or_null, is_finite, sum_or_zero
from tierlake.functions.payload import parse_json_entries, with_payload
from tierlake.functions.times import utc_day
from tierlake.layers.bronze import to_bronze
from tierlake.plans.dataset import Dataset

DRIFT_THRESHOLD = 0.2


def field_usage(messages_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Summarize each top-level field in the parseable messages, including undeclared fields.

    Each row counts the messages that contain the field, those where it is null and those where
    parsing discards its value, and includes first-seen and last-seen timestamps.
    """
    json_df = messages_df.select(
        "kafka_timestamp", col(dataset.payload_column).cast("string").alias("_text")
    )
    entries = col("_members")
    unparsed_fields = concat_true_flag_names(
        {name: col(name).isNull() for name in dataset.payload.names}
    )
    # There are few distinct payload shapes, so aggregate by shape before exploding field names.
    shape_counts_df = (
        with_payload(json_df, "_text", dataset.payload)
        .withColumn("_members", parse_json_entries("_text"))
        .groupBy(
            entries["key"].alias("names"),
            _null_field_names(entries).alias("null_names"),
            unparsed_fields.alias("undecoded"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )

    field_name = col("field_name")
    message_count = col("messages")
    is_declared = field_name.isin(dataset.payload.names)
    is_null = array_contains("null_names", field_name)
    is_wrong_type = is_declared & ~is_null & (find_in_set(field_name, "undecoded") > 0)
    return (
        shape_counts_df.withColumn("field_name", explode(array_distinct("names")))
        .groupBy(field_name, is_declared.alias("declared"))
        .agg(
            F.sum(message_count).alias("messages"),
            sum_or_zero(when(is_null, message_count)).alias("null_values"),
            sum_or_zero(when(is_wrong_type, message_count)).alias("wrong_type"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _null_field_names(entries: Column) -> Column:
    """Return the JSON keys whose last occurrence has a null value."""

    def is_final_null(entry: Column, index: Column) -> Column:
        later_keys = F.slice(entries["key"], index + 2, size(entries))
        return entry["value"].isNull() & ~array_contains(later_keys, entry["key"])

    return F.filter(entries, is_final_null)["key"]


def decoding_differences(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Reparse the raw bronze payloads and count changed values per ingest day and column.

    Run this before rebuilding with a new schema, Spark version or JVM: ``changed_rows`` in the ID
    column would be loaded as new trips. ``lost_rows`` counts changed values that become null.
    """
    timestamp_cols = [f"{name}_parsed" for name in dataset.time_texts]
    derived_cols = ["parse_ok", *dataset.payload.names, dataset.key, *timestamp_cols]
    records_df = bronze_df.withColumns(
        {"ingest_day": utc_day("ingest_ts"), "_stored": struct(*derived_cols)}
    )
    change_flags = {
        name: ~col(name).eqNullSafe(col("_stored")[name]) for name in derived_cols
    }
    pattern_counts_df = (
        to_bronze(records_df.drop(*derived_cols), dataset)
        .groupBy(
            "ingest_day",
            concat_true_flag_names(change_flags).alias("changed"),
            concat_true_flag_names(
                {name: col(name).isNull() for name in derived_cols}
            ).alias("nulls"),
        )
        .count()
    )

    row_count = col("count")
    is_changed = find_in_set("column_name", "changed") > 0
    became_null = is_changed & (find_in_set("column_name", "nulls") > 0)
    return (
        pattern_counts_df.withColumn("column_name", explode(lit(derived_cols)))
        .groupBy("ingest_day", "column_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            sum_or_zero(when(is_changed, row_count)).alias("changed_rows"),
            sum_or_zero(when(became_null, row_count)).alias("lost_rows"),
        )
    )


def column_profile(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute missing-value counts and exact stats per ingest day and numeric payload field."""
    numeric_cols = [
        field.name
        for field in dataset.payload
        if isinstance(field.dataType, NumericType)
    ]
    double_cols = [col(name).cast("double") for name in numeric_cols]
    value_counts_df = (
        bronze_df.select(utc_day("ingest_ts").alias("ingest_day"), *double_cols)
        .unpivot("ingest_day", numeric_cols, "column_name", "value")
        .groupBy("ingest_day", "column_name", "value")
        .count()
    )
    row_count = col("count")
    value = finite_or_null("value")
    return value_counts_df.groupBy("ingest_day", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(col("value").isNull(), row_count)).alias("null_values"),
        sum_or_zero(when(~is_finite("value"), row_count)).alias("non_finite"),
        count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * row_count) / F.sum(when(is_finite("value"), row_count))).alias(
            "mean_value"
        ),
    )


def distribution_drift(
    recent_df: DataFrame,
    baseline_df: DataFrame,
    column: str,
    by: str,
    bin_edges: Sequence[float],
) -> DataFrame:
    """Compute a column's population stability index (PSI) per ingest day and non-null ``by``.

    Finite values are binned by ``bin_edges``, and each day's distribution is compared with that of
    the same group in ``baseline_df``. Additive smoothing of 0.5 per bin keeps the PSI finite when
    a bin is empty. The PSI is null for groups with no baseline.
    """
    bins = range(len(bin_edges) + 1)
    bin_index = sum((col(column) >= edge).cast("int") for edge in bin_edges)

    def compute_distribution(
        df: DataFrame, label: str, *group_cols: Column | str
    ) -> DataFrame:
        proportions = [
            (count_if(bin_index == i) + 0.5) / (count("*") + len(bins) / 2)
            for i in bins
        ]
        return (
            df.filter(col(by).isNotNull() & is_finite(column))
            .groupBy(*group_cols)
            .agg(count("*").alias(f"{label}_rows"), array(*proportions).alias(label))
        )

    daily_df = compute_distribution(
        recent_df, "day", utc_day("ingest_ts").alias("ingest_day"), by
    )
    actual, expected = col("day"), col("baseline")
    psi = sum((actual[i] - expected[i]) * log(actual[i] / expected[i]) for i in bins)
    return daily_df.join(
        compute_distribution(baseline_df, "baseline", by), by, "left"
    ).select(
        "ingest_day",
        by,
        "day_rows",
        coalesce("baseline_rows", lit(0)).alias("baseline_rows"),
        psi.alias("psi"),
        (psi > DRIFT_THRESHOLD).alias("drifted"),
    )
