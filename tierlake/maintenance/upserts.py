"""Upserts and backfills of trip reports into a silver table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros

from tierlake.layers.bronze import with_content_hash, with_parsed_timestamps
from tierlake.layers.rules import filter_valid_rows
from tierlake.layers.silver import silver_table, with_silver_ingest_ts
from tierlake.operators.survivors import first_per_key
from tierlake.plans.schemas import STORED_TRIP, TRIP_COLUMNS
from tierlake.plans.trips import TRIPS
from tierlake.sources.feeds import Source
from tierlake.streaming.job import StreamJob
from tierlake.tables.delta import DeltaTable
from tierlake.tables.history import Commit
from tierlake.tables.lake import Lake
from tierlake.tables.merge import insert_missing, merge_newer
from tierlake.tables.versioned import IdempotencyToken, VersionedTable


def get_latest_reports(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each trip's latest valid row by event time, breaking ties by earliest arrival."""
    valid_reports = filter_valid_rows(bronze, TRIPS).select(
        *dict.fromkeys([*columns, *TRIPS.arrival])
    )
    sort_keys = [-unix_micros("event_ts_parsed"), *TRIPS.arrival]
    return first_per_key(valid_reports, ["trip_id"], sort_keys).select(*columns)


def upsert_trips(
    silver: VersionedTable | DeltaTable,
    bronze: DataFrame,
    ticket: IdempotencyToken | None = None,
    note: str | None = None,
    by_pickup_day: bool = False,
    regather: bool = False,
) -> Commit | None:
    """Upsert bronze rows into silver's existing columns, keeping each trip's latest report.

    ``by_pickup_day`` matches a stored trip only within its pickup day, so the merge scans a few
    days of the table instead of every trip ID. This is correct as long as every stored pickup
    time is the one used to derive the trip's ID, which holds for rows ingested by the bronze job.
    ``regather`` is passed through to :func:`merge_newer`.
    """
    is_delta = isinstance(silver, DeltaTable)
    target_columns = silver.read().columns if is_delta else silver.current().columns
    shared_columns = [name for name in target_columns if name in bronze.columns]
    updates = with_silver_ingest_ts(get_latest_reports(bronze, shared_columns))
    if is_delta:
        return silver.merge_newer(updates, TRIPS.key, TRIPS.event_time)
    pruning_column = "pickup_ts_parsed" if by_pickup_day else None
    return merge_newer(
        silver,
        updates,
        TRIPS.key,
        TRIPS.event_time,
        ticket,
        note,
        pruning_column,
        regather,
    )


def build_upsert_job(
    lake: Lake, bronze: Source | None = None, by_pickup_day: bool = False
) -> StreamJob:
    """Build a streaming job that upserts each micro-batch of ``bronze`` into silver.

    ``bronze`` defaults to the lake's bronze table. The silver table is the job's only state, so
    no report is dropped as late data.
    """
    silver = silver_table(lake, TRIPS)
    silver.create(STORED_TRIP)
    return StreamJob(
        lake,
        layer="silver",
        name=TRIPS.name,
        source=bronze or lake.table("bronze", TRIPS.name),
        labels={"source": f"bronze_{TRIPS.name}"},
        write_batch=partial(upsert_trips, silver, by_pickup_day=by_pickup_day),
        co_writer="upsert",
    )


def backfill_trips(silver: VersionedTable, events: DataFrame) -> DataFrame:
    """Insert trips from a producer's export that are missing from silver, and return them.

    Uses the earliest valid event for each trip. Existing trips are never updated.
    """
    parsed_events = with_parsed_timestamps(
        with_content_hash(events, TRIPS), TRIPS
    ).withColumn("parse_ok", lit(True))
    valid_reports = filter_valid_rows(parsed_events, TRIPS).select(*TRIP_COLUMNS)
    earliest_reports = first_per_key(
        valid_reports, ["trip_id"], ["event_ts_parsed", "event_id"]
    )
    return insert_missing(silver, with_silver_ingest_ts(earliest_reports), "trip_id")
