"""Streaming jobs that dead-letter unparseable messages and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, sha2, struct, when
from pyspark.sql.types import StructType

from tierlake.functions.payload import (
    expand_struct_once,
    parse_json_entries,
    with_payload,
)
from tierlake.layers.rules import rejected_rows
from tierlake.plans.dataset import Dataset
from tierlake.sources.feeds import Source
from tierlake.streaming.job import StreamJob, exclude_stored_keys
from tierlake.tables.lake import Lake


def dead_letters(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Return messages whose required fields can't be parsed, byte for byte, with a ``reason``."""
    payload = col(dataset.payload_column)
    json_text = payload.cast("string")
    required_schema = StructType([dataset.payload[name] for name in dataset.required])
    missing_reason = coalesce(
        *(when(col(name).isNull(), f"no_{name}") for name in dataset.required)
    )
    reason = (
        when(payload.isNull(), "no_value")
        .when(json_text.rlike(r"^[ \t\r\n]*\z"), "blank")
        .when(parse_json_entries(json_text).isNull(), "not_object")
        .otherwise(col("missing"))
    )
    return (
        with_payload(messages.withColumn("_text", json_text), "_text", required_schema)
        .select(
            *messages.columns,
            expand_struct_once(struct(missing_reason.alias("missing"))),
        )
        .filter(col("missing").isNotNull())
        .select(
            *messages.columns,
            reason.alias("reason"),
            octet_length(payload).cast("bigint").alias("value_bytes"),
            sha2(payload, 256).alias("value_sha256"),
        )
    )


def dead_letter_job(lake: Lake, dataset: Dataset, messages: Source) -> StreamJob:
    """Build the job that streams unparseable messages to the dataset's dead-letter table."""
    filter_dead_letters = partial(dead_letters, dataset=dataset)
    return StreamJob(
        lake,
        layer="dead_letter",
        name=dataset.name,
        source=messages,
        transform=filter_dead_letters,
        recovery=lambda df, stored: exclude_stored_keys(
            filter_dead_letters(df), stored, dataset.position
        ),
    )


def quarantine_job(
    lake: Lake, dataset: Dataset, bronze_source: Source | None = None
) -> StreamJob:
    """Build the job that quarantines invalid rows, reading the lake's bronze table by default."""
    filter_rejected = partial(rejected_rows, dataset=dataset)
    return StreamJob(
        lake,
        layer="quarantine",
        name=dataset.name,
        source=bronze_source or lake.table("bronze", dataset.name),
        transform=filter_rejected,
        labels={"source": f"bronze_{dataset.name}"},
        recovery=lambda df, stored: exclude_stored_keys(
            filter_rejected(df), stored, dataset.arrival
        ),
    )
