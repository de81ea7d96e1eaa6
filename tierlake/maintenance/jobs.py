"""Named jobs that load a source table into a lake, run maintenance on it and report the result."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    octet_length,
    struct,
)

from tierlake.functions.numbers import finite_sum, sum_or_zero
from tierlake.functions.times import (
    MICROS_PER_DAY,
    hour_of_day,
    hour_start,
    is_in_periods,
    period_number,
    utc_day,
)
from tierlake.layers.bronze import add_payload_fields, filter_ingested_as_of
from tierlake.layers.gold import refresh_gold
from tierlake.layers.silver import overwrite_silver
from tierlake.maintenance.erasure import LAYERS, erase
from tierlake.maintenance.rekey import build_id_mapping, rekey_surviving_trips
from tierlake.maintenance.retraction import retract
from tierlake.maintenance.revisions import build_revision_history
from tierlake.maintenance.upserts import backfill_trips, build_upsert_job, upsert_trips
from tierlake.plans.schemas import DOUBLE, STRING, TRIP_COLUMNS, struct_of
from tierlake.plans.trips import TRIPS
from tierlake.quality.trips import find_failed_checks
from tierlake.sources.broker import POSITION
from tierlake.sources.inputs import read_input
from tierlake.sources.scratch import materialize
from tierlake.streaming.replay import replay_by_day
from tierlake.tables.days import gathered_by_day
from tierlake.tables.lake import Lake
from tierlake.tables.merge import row_changes, get_merge_count
from tierlake.tables.upkeep import (
    TARGET_FILE_BYTES,
    compact,
    delete_before,
    files_by_day,
)
from tierlake.tables.versioned import TableChange, VersionedTable, source_file

SNAPSHOT_AT = datetime(2025, 3, 27, 12, tzinfo=UTC)
RETAIN_FROM = datetime(2025, 3, 26, 12, tzinfo=UTC)
REQUESTS_BEFORE = datetime(2025, 4, 1, tzinfo=UTC)
NEW_PAYLOAD_FIELDS = struct_of(congestion_fee=DOUBLE, app_version=STRING)
RETRACTED_CHECKS = ("non_finite", "too_long", "too_fast")

_VERSION_FILE_SCHEMA = pa.schema(
    {
        "version_no": pa.int32(),
        "operation": pa.string(),
        "note": pa.string(),
        "file": pa.string(),
        "file_bytes": pa.int64(),
    }
)


def silver_upsert_latest(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert bronze into silver and return each trip marked 'inserted', 'updated' or 'kept'."""
    silver = _seed_silver_table(lake or Lake.scratch(spark), source_dir)
    upsert_trips(silver, read_input(spark, source_dir, "bronze_trips"))
    action = coalesce("merge_action", lit("kept")).alias("action")
    return silver.read().select(*TRIP_COLUMNS, action)


def silver_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert bronze into silver in daily micro-batches, restarting the stream halfway.

    Returns each trip with the number of batches that wrote it.
    """
    lake = Lake.scratch(spark)
    silver = _seed_silver_table(lake, source_dir)
    bronze_df = read_input(spark, source_dir, "bronze_trips")
    replay = replay_by_day(bronze_df.select(*TRIPS.arrival, "parse_ok", *TRIP_COLUMNS))
    replay.play_with_restart(build_upsert_job(lake, replay.feed))
    trips_df = silver.read()
    return trips_df.select(*TRIP_COLUMNS, get_merge_count(trips_df).alias("writes"))


def backfill_trip_events(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill exported trips that are missing from silver and return the inserted rows."""
    silver = _seed_silver_table(lake or Lake.scratch(spark), source_dir)
    return backfill_trips(silver, read_input(spark, source_dir, "trip_events")).select(
        *TRIP_COLUMNS
    )


def silver_change_feed(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert bronze into silver and write the change data feed to a table for consumers."""
    lake = lake or Lake.scratch(spark)
    silver = _seed_silver_table(lake, source_dir)
    merge_version = upsert_trips(
        silver, read_input(spark, source_dir, "bronze_trips")
    ).version
    change_feed = lake.table("changes", TRIPS.name)
    change_feed.overwrite(
        row_changes(silver, "trip_id", TRIP_COLUMNS, merge_version - 1, merge_version)
    )
    return change_feed.read()


def silver_time_travel(
    spark: SparkSession, source_dir: str, restore_version: int = 2
) -> DataFrame:
    """Upsert bronze day by day, restore an earlier version, and summarise every version."""
    silver = _seed_silver_table(Lake.scratch(spark), source_dir)
    bronze_df = read_input(spark, source_dir, "bronze_trips")
    days_df = bronze_df.select(
        period_number("ingest_ts", MICROS_PER_DAY), utc_day("ingest_ts").cast("string")
    )
    for epoch_day, day in sorted(days_df.distinct().collect()):
        upsert_trips(
            silver,
            bronze_df.filter(
                is_in_periods("ingest_ts", epoch_day, epoch_day, MICROS_PER_DAY)
            ),
            note=day,
        )
    silver.restore(min(restore_version, silver.current().version))
    file_stats_df = _get_version_file_stats(
        silver,
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        finite_sum("tip_amount").alias("tips"),
        F.max("event_ts_parsed").alias("latest_event_ts"),
    )
    ingest_day = col("note").cast("date").alias("ingest_day")
    return file_stats_df.groupBy("version_no", "operation", ingest_day).agg(
        *(sum_or_zero(name).alias(name) for name in ("trips", "passengers", "tips")),
        F.max("latest_event_ts").alias("latest_event_ts"),
    )


def _get_version_file_stats(table: VersionedTable, *measures: Column) -> DataFrame:
    """Return one row per version and data file, with ``measures`` aggregated per file.

    A file shared by several versions is read only once. A version with no files gets one row with
    null file stats.
    """
    file_entries = [
        dict(
            zip(
                _VERSION_FILE_SCHEMA.names,
                (commit.version, commit.operation, commit.note, *file_info),
            )
        )
        for commit in table.history
        for file_info in table.history.live_files(commit).items() or [()]
    ]
    df = table.read_files(
        {entry["file"] for entry in file_entries if "file" in entry}, table.current()
    )
    file_stats_df = df.groupBy(col("_metadata.file_path").alias("file")).agg(*measures)
    versions_df = table.spark.createDataFrame(
        pa.Table.from_pylist(file_entries, _VERSION_FILE_SCHEMA)
    )
    return versions_df.join(
        file_stats_df.withColumn("file", source_file("file")), "file", "left"
    )


def gold_incremental_refresh(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert bronze into silver and refresh gold; return gold with the affected groups flagged."""
    lake = lake or Lake.scratch(spark)
    silver = _seed_silver_table(lake, source_dir)
    refresh_gold(lake, TRIPS)
    upsert_trips(silver, read_input(spark, source_dir, "bronze_trips"))
    groups_df = refresh_gold(lake, TRIPS)

    gold_df = lake.table("gold", TRIPS.name).read()
    affected_df = groups_df.select(struct("*").alias("affected"))
    joined_df = gold_df.join(
        affected_df, struct(*groups_df.columns) == col("affected"), "left"
    )
    return joined_df.select(
        *gold_df.columns, col("affected").isNotNull().alias("refreshed")
    )


def silver_compaction(
    spark: SparkSession, source_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Upsert bronze into silver and compact each day; report file and trip totals per version."""
    silver = _seed_silver_table(Lake.scratch(spark), source_dir)
    upsert_trips(silver, read_input(spark, source_dir, "bronze_trips"), regather=True)
    compact(silver, [TRIPS.event_time, TRIPS.key], target_bytes)
    file_stats_df = _get_version_file_stats(silver, count("*").alias("trips"))
    return file_stats_df.groupBy("version_no", "operation").agg(
        count("file").alias("files"),
        *(sum_or_zero(name).alias(name) for name in ("file_bytes", "trips")),
    )


def silver_retraction(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Retract trips with implausible values from silver, then refresh and return gold."""
    lake = lake or Lake.scratch(spark)
    silver = _seed_silver_table(lake, source_dir)
    refresh_gold(lake, TRIPS)
    failures_df = find_failed_checks(
        silver.read(), read_input(spark, source_dir, "taxi_zones")
    )
    retract(lake, TRIPS, failures_df.filter(col("check_name").isin(*RETRACTED_CHECKS)))
    refresh_gold(lake, TRIPS)
    return lake.table("gold", TRIPS.name).read()


def medallion_erasure(
    spark: SparkSession, source_dir: str, requested_before: datetime = REQUESTS_BEFORE
) -> DataFrame:
    """Erase requested trips and events from all layers; report hourly erased and kept counts."""
    lake = Lake.scratch(spark)
    bronze = lake.table("bronze", TRIPS.name, day_column="ingest_ts")
    bronze.append(read_input(spark, source_dir, "bronze_trips"))
    _seed_silver_table(lake, source_dir)
    refresh_gold(lake, TRIPS)
    before_df = materialize(
        _compute_hourly_volume(lake).selectExpr("layer", "hour_start", "kept as stored")
    )

    is_due = (col("action") == "erase") & (col("requested_at") < requested_before)
    erase(lake, read_input(spark, source_dir, "deletion_requests").filter(is_due))
    joined_df = before_df.join(
        _compute_hourly_volume(lake), ["layer", "hour_start"], "left"
    ).fillna(0)
    erased_count = (col("stored") - col("kept")).alias("erased")
    return joined_df.select("layer", "hour_start", "kept", erased_count, "passengers")


def _compute_hourly_volume(lake: Lake) -> DataFrame:
    """Count rows (trips, for gold) and sum passengers per layer and hour."""
    bronze_df, silver_df, gold_df = (
        lake.table(layer, TRIPS.name).read().withColumn("layer", lit(layer))
        for layer in LAYERS
    )
    all_layers_df = (
        gold_df.select("layer", "hour_start", "trips", "passengers")
        .union(
            bronze_df.select(
                "layer", hour_start("ingest_ts"), lit(1), "passenger_count"
            )
        )
        .union(
            silver_df.select(
                "layer", hour_start(TRIPS.event_time), lit(1), "passenger_count"
            )
        )
    )
    return all_layers_df.groupBy("layer", "hour_start").agg(
        F.sum("trips").alias("kept"), sum_or_zero("passengers").alias("passengers")
    )


def trip_id_rekey(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Migrate silver to ids based on parsed timestamps; return the stored old-to-new id mapping."""
    lake = lake or Lake.scratch(spark)
    trips_df = read_input(spark, source_dir, "trip_history")
    mapping_table = lake.table("id_mapping", TRIPS.name)
    mapping_table.overwrite(build_id_mapping(trips_df))
    overwrite_silver(lake, TRIPS, rekey_surviving_trips(trips_df, mapping_table.read()))
    return mapping_table.read()


def trip_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each trip's revisions with their validity intervals."""
    return build_revision_history(read_input(spark, source_dir, "bronze_trips"))


def bronze_asof_snapshot(
    spark: SparkSession, source_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Read a point-in-time snapshot of bronze to reproduce the input to downstream layers."""
    return filter_ingested_as_of(read_input(spark, source_dir, "bronze_trips"), as_of)


def bronze_compaction(
    spark: SparkSession, source_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write bronze as hourly files and compact them; report row and file counts per day."""
    bronze = Lake.scratch(spark).versioned("bronze", TRIPS.name, day_column="ingest_ts")
    source_df = read_input(spark, source_dir, "bronze_trips")
    bronze.commit(TableChange("append", source_df, split_by=hour_of_day("ingest_ts")))
    files_before = _count_files_per_day(bronze)
    compact(bronze, TRIPS.arrival, target_bytes)
    daily_stats_df = (
        bronze.read()
        .groupBy(utc_day("ingest_ts").alias("ingest_day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("trip_id").alias("trip_ids"),
            sum_or_zero(octet_length("raw_json")).alias("raw_bytes"),
        )
    )
    return daily_stats_df.withColumns(
        {"files_before": files_before, "files_after": _count_files_per_day(bronze)}
    )


def _count_files_per_day(table: VersionedTable) -> Column:
    """Return a column with the table's current data file count for each row's ``ingest_day``."""
    daily_files = files_by_day(table.history.live_files(table.current()))
    file_counts = create_map(
        *(lit(item) for day, files in daily_files.items() for item in (day, len(files)))
    )
    return file_counts.cast("map<date,bigint>")[col("ingest_day")]


def bronze_retention(
    spark: SparkSession, source_dir: str, cutoff: datetime = RETAIN_FROM
) -> DataFrame:
    """Delete bronze rows ingested before the cutoff; report deleted and kept counts per day."""
    bronze = Lake.scratch(spark).versioned("bronze", TRIPS.name, day_column="ingest_ts")
    bronze.append(read_input(spark, source_dir, "bronze_trips"))
    before_df = bronze.read().select("ingest_ts")
    delete_before(bronze, cutoff)
    after_df = bronze.read().select(col("ingest_ts").alias("kept_ts"))
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(utc_day(coalesce("ingest_ts", "kept_ts")).alias("ingest_day"))
        .agg(
            (count("ingest_ts") - count("kept_ts")).alias("deleted_rows"),
            count("kept_ts").alias("kept_rows"),
            F.min("kept_ts").alias("oldest_kept"),
        )
    )


def bronze_schema_evolution(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Add ``congestion_fee`` and ``app_version`` to bronze, backfilled from the raw payload."""
    bronze = (lake or Lake.scratch(spark)).versioned(
        "bronze", TRIPS.name, day_column="ingest_ts"
    )
    bronze.overwrite(read_input(spark, source_dir, "bronze_trips"), operation="load")
    add_payload_fields(bronze, TRIPS, NEW_PAYLOAD_FIELDS)
    return bronze.read().select(
        *POSITION, "ingest_ts", "trip_id", *NEW_PAYLOAD_FIELDS.names
    )


def _seed_silver_table(lake: Lake, source_dir: str) -> VersionedTable:
    silver = lake.versioned("silver", TRIPS.name, day_column=TRIPS.event_time)
    trips_df = read_input(lake.spark, source_dir, "trip_history")
    silver.overwrite(gathered_by_day(trips_df, TRIPS.event_time), operation="load")
    return silver
