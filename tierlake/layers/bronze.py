"""Bronze layer: unfiltered raw records stored alongside their parsed payload fields."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, make_valid_utf8
from pyspark.sql.types import BinaryType, StructType

from tierlake.functions.identity import content_hash
from tierlake.functions.payload import with_payload
from tierlake.functions.times import parse_timestamp
from tierlake.plans.dataset import Dataset
from tierlake.sources.feeds import Source
from tierlake.streaming.job import StreamJob, exclude_stored_keys
from tierlake.tables.history import Commit
from tierlake.tables.lake import Lake
from tierlake.tables.versioned import TableChange, VersionedTable


def decode(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the payload fields and ``parse_ok``, which is true if all required fields are non-null.

    Binary columns are decoded as UTF-8, with invalid bytes replaced by U+FFFD.
    """
    binary_cols = [
        field.name for field in records.schema if isinstance(field.dataType, BinaryType)
    ]
    utf8_df = records.withColumns(
        {name: make_valid_utf8(col(name).cast("string")) for name in binary_cols}
    )
    parse_ok = lit(True)
    for name in dataset.required:
        parse_ok &= col(name).isNotNull()
    return with_payload(utf8_df, dataset.payload_column, dataset.payload).select(
        *records.columns, parse_ok.alias("parse_ok"), *dataset.payload.names
    )


def with_content_hash(events_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the dataset's key column, a content hash of its identity fields."""
    return events_df.withColumn(
        dataset.key, content_hash(events_df.schema, dataset.identity)
    )


def with_parsed_timestamps(events_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add a ``<name>_parsed`` column for each timestamp string, null where parsing fails."""
    parsed_cols = {
        f"{name}_parsed": parse_timestamp(col(name)) for name in dataset.time_texts
    }
    return events_df.withColumns(parsed_cols)


def to_bronze(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Transform each source record into one bronze row, without a shuffle."""
    decoded_df = decode(records, dataset).withColumn("ingest_ts", current_timestamp())
    return with_parsed_timestamps(with_content_hash(decoded_df, dataset), dataset)


def bronze_job(lake: Lake, dataset: Dataset, source: Source) -> StreamJob:
    """Build the streaming job that ingests a source into bronze, partitioned by ingest date."""

    def ingest_missing_records(records: DataFrame, existing_df: DataFrame) -> DataFrame:
        return to_bronze(
            exclude_stored_keys(records, existing_df, dataset.position), dataset
        )

    return StreamJob(
        lake,
        layer="bronze",
        name=dataset.name,
        source=source,
        transform=partial(to_bronze, dataset=dataset),
        labels={"topic": getattr(source, "topic", dataset.name)},
        day_column="ingest_ts",
        recovery=ingest_missing_records,
    )


def filter_ingested_as_of(bronze_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return bronze as of a past timestamp. The table is append-only, so a scan filter suffices."""
    return bronze_df.filter(col("ingest_ts") <= as_of)


def add_payload_fields(
    table: VersionedTable, dataset: Dataset, fields: StructType
) -> Commit | None:
    """Add payload fields to a bronze table, backfilling all rows from their raw JSON.

    Existing columns are unchanged, so readers using the old schema keep working. A field whose
    name conflicts with an existing column is rejected. Use ``dataset.with_fields(fields)`` for
    subsequent ingestion.
    """
    snapshot = table.current()
    evolved_df = with_payload(
        table.read(snapshot.version), dataset.payload_column, fields
    )
    return table.commit(
        TableChange("widen", evolved_df, keeps={}, based_on=snapshot.version)
    )
