"""Tests for stored tables: atomic commits, time travel, merges and maintenance."""

import re
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, xxhash64

from tests.awkward import (
    NAN,
    TICK,
    create_source_df,
    march_timestamp,
    make_bronze_row,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    to_records,
    run_sql,
    read_source_rows,
)
from tierlake.layers.bronze import add_payload_fields
from tierlake.maintenance import jobs
from tierlake.maintenance import sql as maintenance_sql
from tierlake.maintenance.retraction import retract
from tierlake.maintenance.upserts import backfill_trips, build_upsert_job, upsert_trips
from tierlake.plans.schemas import BRONZE_TRIP, DOUBLE, STORED_TRIP, struct_of
from tierlake.plans.trips import TRIPS
from tierlake.session import preferring
from tierlake.streaming.job import StreamJob
from tierlake.streaming.replay import replay_by_day
from tierlake.tables import merge as merging
from tierlake.tables import versioned
from tierlake.tables.history import file_day
from tierlake.tables.lake import Lake
from tierlake.tables.merge import merge_newer, row_changes
from tierlake.tables.upkeep import (
    compact,
    delete_before,
    delete_keys,
    describe_history,
    obsolete_files,
)
from tierlake.tables.versioned import (
    TableChange,
    CommitConflict,
    IdempotencyToken,
    VersionedTable,
)


@pytest.fixture
def table(lake) -> VersionedTable:
    return lake.versioned("layer", "numbers")


@pytest.fixture
def daily(spark, lake) -> VersionedTable:
    """Create a table with three days of hourly rows, ids from 0 and two files per day."""
    table = lake.versioned("layer", "daily", day_column="at")
    df = spark.range(72, numPartitions=1).withColumn(
        "at", timestamp_seconds(int(march_timestamp(1).timestamp()) + 3600 * col("id"))
    )
    for parity in (0, 1):
        table.append(df.filter(col("id") % 2 == parity))
    return table


@pytest.fixture
def large_batch_dir(tmp_path) -> str:
    """Write existing trips, a daily batch with 5 MB of synthetic ids, and a single-row batch."""
    trip_ids = [f"{i:01000d}" for i in range(5003)]
    existing_rows = [
        make_bronze_row(trip_id, march_timestamp(1 + i), march_timestamp(1))
        for i, trip_id in enumerate(trip_ids[:6])
    ]
    incoming_rows = [
        make_bronze_row(
            trip_id, march_timestamp(5), march_timestamp(7), passenger_count=1
        )
        for trip_id in trip_ids[3:]
    ]
    incoming_rows.append(
        make_bronze_row(
            trip_ids[-1], march_timestamp(8), march_timestamp(8), passenger_count=2
        )
    )
    return write_tables(
        tmp_path, trip_history=existing_rows, bronze_trips=incoming_rows
    )


@pytest.fixture
def matched_by_broadcast(monkeypatch) -> list[bool]:
    """Record whether each merge uses a broadcast to match its batch against the target table."""
    broadcast_flags = []
    original_match = merging._winners

    def match_spy(*args):
        upserts_df = original_match(*args)
        broadcast_flags.append("BroadcastExchange" in get_physical_plan(upserts_df))
        return upserts_df

    monkeypatch.setattr(merging, "_winners", match_spy)
    return broadcast_flags


@pytest.fixture
def gathered_rows(monkeypatch) -> list[int]:
    """Record how many rows each merge shuffles when repartitioning by day."""
    row_counts = []
    original_repartition = merging.gathered_by_day

    def repartition_spy(df, day_column):
        row_counts.append(df.count())
        return original_repartition(df, day_column)

    monkeypatch.setattr(merging, "gathered_by_day", repartition_spy)
    return row_counts


@pytest.fixture
def scans_by_commit(monkeypatch) -> list[tuple[TableChange, Counter[str]]]:
    """Record each change that writes rows, along with its plan's scan count per table file."""
    recorded_scans = []
    original_commit = VersionedTable.commit

    def commit_spy(table, change):
        if change.rows is not None:
            recorded_scans.append((change, count_file_scans(change.rows)))
        return original_commit(table, change)

    monkeypatch.setattr(VersionedTable, "commit", commit_spy)
    return recorded_scans


@pytest.fixture
def collected_plans(spark, monkeypatch) -> list[str]:
    """Record the physical plan of every collected DataFrame."""
    dataframe_cls = type(spark.range(0))
    plans = []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    return plans


@pytest.fixture
def small_results(spark) -> Iterator[None]:
    """Make Spark fail every stage that collects or broadcasts more than 256 kB."""
    conf = spark.sparkContext._conf
    original_limit = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "256k")
    yield
    conf.set("spark.driver.maxResultSize", original_limit)


def create_range_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1)


def ids(df) -> list[int]:
    return sorted(row["id"] for row in df.select("id").collect())


def get_live_files(table: VersionedTable) -> set[str]:
    return set(table.history.live_files(table.current()))


def count_file_scans(df) -> Counter[str]:
    """Count the scans of each table file in the optimized plan, keyed by table-relative path."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    paths = [
        path
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
        for path in leaf.relation().inputFiles()
    ]
    return Counter(re.findall(r"v\d{10}/rows/.*", "\n".join(paths)))


def create_keyed_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, time int, value double").coalesce(1)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_time_travel_by_version_and_timestamp(spark, lake, table_format):
    table = Lake(spark, lake.data_dir, lake.checkpoint_dir, table_format).versioned(
        "layer", "t"
    )
    table.append(create_range_df(spark, 2))
    before_overwrite = datetime.now(UTC)
    table.overwrite(create_range_df(spark, 5, 6))
    table.restore(0)
    assert [ids(table.read(version)) for version in range(3)] == [[0, 1], [5], [0, 1]]
    assert ids(table.read(as_of=before_overwrite)) == [0, 1]
    operations = [row["operation"] for row in describe_history(table).collect()]
    assert operations == ["append", "overwrite", "restore"]
    for invalid_kwargs in ({"version": 3}, {"as_of": march_timestamp(1)}):
        with pytest.raises(IndexError):
            table.read(**invalid_kwargs)


def test_long_history_is_read_from_latest_full_file_list(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "FULL_LIST_INTERVAL", 3)
    for i in range(5):
        table.append(create_range_df(spark, i, i + 1))
    table.commit(TableChange("delete", removes=table.history[1].added))
    table.commit(TableChange("delete", removes=table.history[3].added))
    assert [
        commit.version for commit in table.history if commit.carried is not None
    ] == [0, 3, 6]
    assert (ids(table.read(5)), ids(table.read())) == ([0, 2, 3, 4], [0, 2, 4])


def test_concurrent_appends_are_lossless_and_idempotent(spark, lake, table):
    def append_batches(writer_id: int) -> None:
        writer_table = lake.versioned("layer", "numbers")
        for sequence in (0, 1, 1, 0):
            start_id = 100 * (writer_id % 4) + 10 * sequence
            writer_table.append(
                create_range_df(spark, start_id, start_id + 10),
                IdempotencyToken(f"w{writer_id % 4}", sequence),
            )
            assert writer_table.read().count() % 10 == 0

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_batches, range(6)))
    assert ids(table.read()) == [
        100 * writer_id + offset for writer_id in range(4) for offset in range(20)
    ]
    assert len(table.history) == len(list(Path(table.path).iterdir())) == 8


def test_failed_commits_leave_table_unchanged(spark, table):
    first_commit = table.append(create_range_df(spark, 2))
    table.commit(TableChange("delete", removes=first_commit.added))
    with pytest.raises(CommitConflict):
        table.commit(TableChange("append", create_range_df(spark, 1), based_on=0))
    with pytest.raises(CommitConflict):
        table.commit(
            TableChange(
                "compact", create_range_df(spark, 2), removes=first_commit.added
            )
        )
    with pytest.raises(ValueError, match="don't fit"):
        table.append(create_range_df(spark, 1).select(col("id").cast("string")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(
            spark.range(8).select((1 / (col("id") - 7)).cast("long").alias("id"))
        )
    assert len(table.history) == 2 and ids(table.read()) == []


def test_stream_reads_each_row_exactly_once_across_compactions(spark, lake, daily):
    def build_copy_job(name: str) -> StreamJob:
        return StreamJob(lake, "copy", name, daily)

    build_copy_job("early").run()
    compact(daily, ["id"])
    build_copy_job("late").run()
    daily.append(daily.read().filter("id = 0").withColumn("id", lit(72).cast("long")))
    compact(daily, ["id"])
    assert (
        ids(build_copy_job("early").run())
        == ids(build_copy_job("late").run())
        == list(range(73))
    )


def test_compaction_writes_one_file_per_day_and_is_idempotent(daily):
    files_before = get_live_files(daily)
    compact(daily, ["id"])
    assert sorted(map(file_day, get_live_files(daily))) == [
        "2025-03-01",
        "2025-03-02",
        "2025-03-03",
    ]
    assert ids(daily.read()) == ids(daily.read(1)) == list(range(72))
    assert compact(daily, ["id"]) is None
    assert obsolete_files(daily, 1) == []
    assert obsolete_files(daily, 2) == [
        f"{daily.path}/{path}" for path in sorted(files_before)
    ]


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    table.append(
        spark.range(40_000, numPartitions=16).withColumn("noise", xxhash64("id"))
    )
    total_bytes = sum(table.current().added.values())
    compact(table, ["id"], target_bytes=total_bytes // 4 + 1)
    ids_per_file = sorted(
        ids(table.read_files([path], table.current())) for path in get_live_files(table)
    )
    assert len(ids_per_file) == 4 and [
        row_id for row_ids in ids_per_file for row_id in row_ids
    ] == list(range(40_000))


def test_silver_compaction_preserves_trips_in_one_file_per_day(spark, awkward_dir):
    event_times = run_sql(awkward_dir, maintenance_sql.MERGED_TRIPS)[
        "event_ts_parsed"
    ].to_pylist()
    latest_summary = to_records(
        jobs.silver_compaction(spark, awkward_dir).orderBy("version_no")
    )[-1]
    assert (latest_summary["trips"], latest_summary["files"]) == (
        len(event_times),
        len({ts.date() for ts in event_times}),
    )


def test_delete_keys_rewrites_only_files_with_matching_rows(spark, daily):
    keys_df = spark.createDataFrame(
        [(0,), (0,), (2,), (71,), (99,), (None,)], "id long"
    )
    assert len(delete_keys(daily, keys_df, "id").removed) == 2
    assert ids(daily.read()) == [1, *range(3, 71)]
    assert delete_keys(daily, keys_df, "id") is None


def test_retraction_archives_trip_once_without_restoring_earlier_record(spark, lake):
    silver = lake.versioned("silver", TRIPS.name)
    silver.append(
        create_source_df(
            spark,
            "trip_history",
            [
                make_bronze_row(trip_id, march_timestamp(1), march_timestamp(1))
                for trip_id in "ab"
            ],
        )
    )
    upsert_trips(
        silver,
        create_source_df(
            spark,
            "bronze_trips",
            [make_bronze_row("a", march_timestamp(2), march_timestamp(2))],
        ),
    )
    for _ in range(2):
        retract(lake, TRIPS, spark.createDataFrame([("a",)], "trip_id string"))
    assert [row["trip_id"] for row in to_records(silver.read())] == ["b"]
    [retracted_row] = to_records(lake.table("retracted", TRIPS.name).read())
    assert retracted_row["event_ts_parsed"] == march_timestamp(2)


def test_compaction_job_keeps_all_rows_in_fewer_files(spark, source_dir):
    daily_stats_df = jobs.bronze_compaction(spark, source_dir).cache()
    volume_df = daily_stats_df.drop("files_before", "files_after")
    assert_matches_sql(volume_df, source_dir, maintenance_sql.DAILY_BRONZE_VOLUME)
    ingest_times = [
        row["ingest_ts"] for row in read_source_rows(source_dir, "bronze_trips")
    ]
    hours_per_day = Counter(
        day for day, _ in {(ts.date(), ts.hour) for ts in ingest_times}
    )
    for day in daily_stats_df.collect():
        assert (
            day["files_after"] == 1
            and day["files_before"] >= hours_per_day[day["ingest_day"]]
        )
    daily_stats_df.unpersist()


def test_retention_rewrites_only_cutoff_partition(daily):
    last_day_files = {
        path for path in get_live_files(daily) if file_day(path) == "2025-03-03"
    }
    commit = delete_before(daily, march_timestamp(2, 6))
    assert ids(daily.read()) == list(range(30, 72))
    assert last_day_files < get_live_files(daily) and set(
        map(file_day, commit.added)
    ) == {"2025-03-02"}
    assert delete_before(daily, march_timestamp(2, 6)) is None


def test_schema_evolution_supports_old_readers_and_rejects_name_conflicts(spark, lake):
    bronze = lake.versioned("bronze", TRIPS.name, day_column="ingest_ts")
    row = make_bronze_row(
        "t", march_timestamp(1), march_timestamp(1), raw_json='{"toll": 1.5}'
    )
    bronze.append(create_source_df(spark, "bronze_trips", [row]))
    with pytest.raises(ValueError, match="Trip_id"):
        add_payload_fields(bronze, TRIPS, struct_of(Trip_id=DOUBLE))
    add_payload_fields(bronze, TRIPS, struct_of(toll=DOUBLE))
    assert bronze.read().first()["toll"] == 1.5
    files = [f"{bronze.path}/{path}" for path in get_live_files(bronze)]
    assert to_records(spark.read.schema(BRONZE_TRIP).parquet(*files)) == to_records(
        bronze.read(0)
    )


def test_merge_replaces_only_strictly_older_rows(spark, table):
    untouched_files = table.append(
        create_keyed_df(spark, ("a", 1, 1.0), ("b", 1, 1.0))
    ).added
    table.append(create_keyed_df(spark, ("c", 1, 1.0), ("d", 1, 1.0)))
    updates_df = create_keyed_df(
        spark, ("a", 1, 2.0), ("b", 0, 2.0), ("c", 2, None), ("e", 0, 2.0)
    )
    merge_newer(table, updates_df, "key", "time")
    merged = sorted(table.read().select("key", "value", "merge_action").collect())
    assert [tuple(row) for row in merged] == [
        ("a", 1.0, None),
        ("b", 1.0, None),
        ("c", None, "updated"),
        ("d", 1.0, None),
        ("e", 2.0, "inserted"),
    ]
    assert set(untouched_files) < get_live_files(table)
    rows_before = sorted(table.read().collect())
    assert merge_newer(table, updates_df, "key", "time").removed == []
    assert sorted(table.read().collect()) == rows_before


def test_upsert_stream_broadcasts_ids_only_for_small_batches(
    spark, large_batch_dir, matched_by_broadcast
):
    trips_df = jobs.silver_upsert_stream(spark, large_batch_dir)
    assert_matches_sql(
        trips_df, large_batch_dir, maintenance_sql.MERGED_TRIPS_WITH_WRITES
    )
    assert matched_by_broadcast == [False, True]


def test_upsert_stream_measures_batches_without_rescanning(
    spark, tmp_path, collected_plans
):
    incoming_rows = [
        make_bronze_row("a", march_timestamp(2), march_timestamp(2)),
        make_bronze_row("a", march_timestamp(3), march_timestamp(3), fare_amount=-1.0),
        *[make_bronze_row("b", march_timestamp(4), march_timestamp(4))] * 2,
    ]
    existing_rows = [make_bronze_row("a", march_timestamp(1), march_timestamp(1))]
    source_dir = write_tables(
        tmp_path, trip_history=existing_rows, bronze_trips=incoming_rows
    )
    trips_df = jobs.silver_upsert_stream(spark, source_dir)
    # Each of the three batches collects only once, to find the files it must rewrite.
    assert len(collected_plans) == 3
    assert_matches_sql(trips_df, source_dir, maintenance_sql.MERGED_TRIPS_WITH_WRITES)


@pytest.mark.parametrize("offered", [0, 1], ids=["no rows", "null key"])
def test_merge_commits_empty_or_null_key_batch(spark, table, offered):
    table.append(create_keyed_df(spark, ("a", 1, 1.0), (None, 1, 1.0)))
    commit = merge_newer(
        table, create_keyed_df(spark, (None, 2, 2.0)).limit(offered), "key", "time"
    )
    assert (commit.version, commit.removed, table.read().count()) == (
        1,
        [],
        2 + offered,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1])
def test_rewrite_broadcasts_replaced_keys_only_within_size_limit(
    spark, table, monkeypatch, broadcast_bytes
):
    table.append(
        create_keyed_df(spark, ("a", 1, 1.0), ("b", 1, 1.0), (None, 1, 1.0)).coalesce(1)
    )
    plans, original_commit = [], table.commit
    monkeypatch.setattr(
        table,
        "commit",
        lambda change: plans.append(get_physical_plan(change.rows))
        or original_commit(change),
    )
    monkeypatch.setattr(merging, "SMALL_BATCH_KEY_BYTES", 0)
    monkeypatch.setattr(merging, "BROADCAST_BYTES", broadcast_bytes)
    merge_newer(
        table,
        create_keyed_df(spark, ("b", 2, 2.0), ("c", 2, 2.0), (None, 2, 2.0)),
        "key",
        "time",
    )
    merged = Counter(map(tuple, table.read().select("key", "time").collect()))
    assert merged == Counter([("a", 1), ("b", 2), ("c", 2), (None, 1), (None, 2)])
    assert ["BroadcastExchange" in plan for plan in plans] == [broadcast_bytes == 1]


def test_all_versions_are_summarised_from_one_scan(spark, awkward_dir):
    assert (
        get_physical_plan(jobs.silver_time_travel(spark, awkward_dir)).count(
            ") Scan parquet"
        )
        == 1
    )


def test_time_travel_job_does_not_broadcast_ids_of_large_batch(
    spark, large_batch_dir, matched_by_broadcast
):
    versions_df = jobs.silver_time_travel(spark, large_batch_dir)
    assert_matches_sql(versions_df, large_batch_dir, maintenance_sql.VERSION_SUMMARIES)
    assert matched_by_broadcast == [False, True]


@pytest.mark.parametrize("stored_trips", [1, 600], ids=["new", "revised"])
def test_time_travel_job_does_not_collect_ids_of_small_batches(
    spark, tmp_path, small_results, stored_trips
):
    # 600 kB of incompressible synthetic ids.
    trip_ids = [Random(seed).randbytes(500).hex() for seed in range(600)]
    existing_rows = [
        make_bronze_row(trip_id, march_timestamp(1), march_timestamp(1))
        for trip_id in trip_ids[:stored_trips]
    ]
    incoming_rows = [
        make_bronze_row(
            trip_id, march_timestamp(2), march_timestamp(2), passenger_count=1
        )
        for trip_id in trip_ids
    ]
    source_dir = write_tables(
        tmp_path, trip_history=existing_rows, bronze_trips=incoming_rows
    )
    versions_df = jobs.silver_time_travel(spark, source_dir)
    assert_matches_sql(versions_df, source_dir, maintenance_sql.VERSION_SUMMARIES)


@pytest.mark.parametrize("blocks", [1, 100], ids=["full filter", "sparse filter"])
def test_merge_is_exact_despite_bloom_filter_false_positives(
    spark, table, monkeypatch, blocks
):
    monkeypatch.setattr(merging, "blocks_for", lambda _: blocks)
    table.append(create_range_df(spark, 1000).selectExpr("id as block", "1 as time"))
    updates_df = create_range_df(spark, 0, 1200, 2).selectExpr(
        "int(id) as block", "2 as time"
    )
    merge_newer(table, updates_df, "block", "time")
    expected = dict.fromkeys(range(1000), 1) | dict.fromkeys(range(0, 1200, 2), 2)
    assert sorted(table.read().select("block", "time").collect()) == sorted(
        expected.items()
    )


def test_time_travel_job_scans_each_rewritten_file_once(
    spark, tmp_path, scans_by_commit, gathered_rows
):
    existing_rows = [
        make_bronze_row(
            f"{day}/{hour}", march_timestamp(day, hour), march_timestamp(day)
        )
        for day in (1, 2)
        for hour in range(5)
    ]
    incoming_rows = [
        make_bronze_row(trip_id, march_timestamp(2, 12), march_timestamp(3))
        for trip_id in ("1/3", "2/1", "new")
    ]
    source_dir = write_tables(
        tmp_path, trip_history=existing_rows, bronze_trips=incoming_rows
    )
    versions_df = jobs.silver_time_travel(spark, source_dir)
    assert_matches_sql(versions_df, source_dir, maintenance_sql.VERSION_SUMMARIES)
    merge_change, scan_counts = scans_by_commit[-1]
    assert len(merge_change.removes) == 2 and scan_counts == Counter(
        merge_change.removes
    )
    # The three incoming rows and that day's four other trips are shuffled; the previous day is not.
    assert gathered_rows == [7]


def test_merge_with_regather_compacts_rewritten_files_per_day(daily, gathered_rows):
    updates_df = daily.read().filter("id < 2").withColumn("at", lit(march_timestamp(4)))
    commit = merge_newer(daily, updates_df, "id", "at", regather=True)
    assert sorted(map(file_day, commit.added)) == ["2025-03-01", "2025-03-04"]
    assert gathered_rows == [24] and ids(daily.read()) == list(range(72))


@pytest.mark.parametrize("case", ["usual", "orc", "too many places", "equal file ids"])
def test_merge_removes_same_rows_by_position_and_by_key(spark, lake, monkeypatch, case):
    if case == "too many places":
        monkeypatch.setattr(merging, "MOST_PLACES", 1)
    if case == "equal file ids":
        get_row_position = merging._place
        monkeypatch.setattr(
            merging, "_place", lambda x: (expr("0 as _file_id"), get_row_position(x)[1])
        )
    table = VersionedTable(
        spark, f"{lake.data_dir}/t", "orc" if case == "orc" else "parquet"
    )
    table.append(create_keyed_df(spark, ("a", 1, 1.0), ("b", 1, 1.0), (None, 1, 1.0)))
    table.append(create_keyed_df(spark, ("c", 1, 1.0), ("d", 1, 1.0), ("e", None, 1.0)))
    merge_newer(
        table,
        create_keyed_df(spark, *((key, 2, 2.0) for key in (*"ade", None))),
        "key",
        "time",
    )
    assert Counter(map(tuple, table.read().select("key", "time").collect())) == Counter(
        [("a", 2), ("b", 1), ("c", 1), ("d", 2), ("e", None), (None, 1), (None, 2)]
    )


def test_merge_removes_all_rows_of_duplicate_key_from_rewritten_files(spark, table):
    table.append(
        create_keyed_df(
            spark, ("a", 1, 1.0), ("a", 9, 1.0), ("b", 1, 1.0), ("b", 1, 1.0)
        )
    )
    table.append(create_keyed_df(spark, ("a", 8, 1.0), ("c", 1, 1.0), ("c", 1, 1.0)))
    merge_newer(
        table, create_keyed_df(spark, ("a", 2, 2.0), ("b", 2, 2.0)), "key", "time"
    )
    merged = sorted(map(tuple, table.read().select("key", "time").collect()))
    assert merged == [("a", 2), ("a", 8), ("b", 2), ("b", 2), ("c", 1), ("c", 1)]


def test_row_positions_stay_valid_when_merge_skips_row_groups(spark, table):
    def create_timestamped_df(*bounds: int, time: int):
        timestamp_expr = "timestamp_seconds(id * 60) as at"
        return create_range_df(spark, *bounds).selectExpr(
            "id", timestamp_expr, f"{time} as time"
        )

    with preferring(spark, {"parquet.block.size": "1024"}):
        [path] = table.append(create_timestamped_df(6000, time=1)).added
    assert pq.read_metadata(Path(table.path, path)).num_row_groups > 4
    merge_newer(
        table,
        create_timestamped_df(5000, 6000, 7, time=2),
        "id",
        "time",
        fixed_time="at",
    )
    assert ids(table.read()) == list(range(6000))
    assert ids(table.read().filter("time = 2")) == list(range(5000, 6000, 7))


@pytest.mark.parametrize("upkeep", ["compact", "expire"])
def test_maintenance_does_not_restore_replaced_rows(spark, lake, upkeep):
    def create_single_row_df(time: int, partition_ts: datetime):
        return create_keyed_df(spark, ("a", time, 0.0)).withColumn(
            "at", lit(partition_ts)
        )

    table = lake.versioned("layer", "moving", day_column="at")
    table.append(create_single_row_df(1, march_timestamp(3)))
    for time in (2, 3):
        merge_newer(
            table, create_single_row_df(time, march_timestamp(1)), "key", "time"
        )
    if upkeep == "compact":
        compact(table, ["key"])
    else:
        delete_before(table, march_timestamp(2))
    times = [row["time"] for row in table.read().collect()]
    assert times == ([3] if upkeep == "compact" else [])


def test_matching_by_pickup_day_does_not_change_upsert_result(spark, lake):
    pickup_times = {
        "dated": march_timestamp(1) - TICK,
        "undated": None,
        "other": march_timestamp(20),
    }
    rows = [
        make_bronze_row(
            trip_id,
            march_timestamp(day),
            march_timestamp(day),
            pickup_ts_parsed=pickup_times[trip_id],
        )
        for day, trip_ids in enumerate(
            [pickup_times, ["dated", "undated"], ["dated"]], start=1
        )
        for trip_id in trip_ids
    ]
    replay = replay_by_day(create_source_df(spark, "bronze_trips", rows))
    job = build_upsert_job(lake, replay.feed, by_pickup_day=True)
    replay.play(job)
    merge_counts = sorted(
        map(tuple, job.table.read().select("trip_id", "merge_count").collect())
    )
    assert merge_counts == [("dated", 3), ("other", 1), ("undated", 2)]


def test_merge_retries_after_concurrent_commit(spark, lake, table, monkeypatch):
    table.append(create_keyed_df(spark, ("a", 1, 1.0)))
    concurrent_batches = [create_keyed_df(spark, ("b", 9, 9.0))]

    def commit_after_concurrent_append(change: TableChange):
        if concurrent_batches:
            lake.versioned("layer", "numbers").append(concurrent_batches.pop())
        return VersionedTable.commit(table, change)

    monkeypatch.setattr(table, "commit", commit_after_concurrent_append)
    merge_newer(
        table, create_keyed_df(spark, ("a", 2, 2.0), ("b", 2, 2.0)), "key", "time"
    )
    assert sorted(map(tuple, table.read().select("key", "time").collect())) == [
        ("a", 2),
        ("b", 9),
    ]


def test_row_changes_span_merges_restores_and_copies_of_merged_tables(
    spark, lake, table
):
    def collect_changes(
        table: VersionedTable, from_version: int, to_version: int
    ) -> list[tuple]:
        change_rows = row_changes(
            table, "key", ["key", "value"], from_version, to_version
        ).collect()
        return sorted((row["key"], row["change_type"]) for row in change_rows)

    table.append(create_keyed_df(spark, ("a", 1, NAN), ("b", 1, None), ("c", 1, 1.0)))
    merge_newer(
        table,
        create_keyed_df(spark, ("a", 2, NAN), ("b", 2, 2.0), ("d", 2, 2.0)),
        "key",
        "time",
    )
    merge_newer(table, create_keyed_df(spark, ("d", 3, 3.0)), "key", "time")
    table.restore(0)
    b_changes = [("b", "update_after"), ("b", "update_before")]
    assert (
        collect_changes(table, 0, 1)
        == collect_changes(table, 0, 2)
        == [*b_changes, ("d", "insert")]
    )
    assert collect_changes(table, 1, 2) == [
        ("d", "update_after"),
        ("d", "update_before"),
    ]
    assert collect_changes(table, 2, 3) == [*b_changes, ("d", "delete")]
    assert collect_changes(table, 0, 3) == collect_changes(table, 2, 2) == []

    table_copy = lake.versioned("layer", "copy")
    table_copy.overwrite(table.read(1).coalesce(1))
    merge_newer(table_copy, create_keyed_df(spark, ("b", 5, 5.0)), "key", "time")
    assert collect_changes(table_copy, 0, 1) == b_changes


def test_mixed_operations_match_dict_reference_model(spark, table):
    rng = Random(6)
    snapshots = [dict.fromkeys("abcdef", 0)]
    table.append(
        create_keyed_df(spark, *((key, 0, 0.0) for key in snapshots[0])).repartition(3)
    )
    for (
        operation
    ) in "merge merge restore merge delete merge compact merge restore merge".split():
        expected = dict(snapshots[-1])
        if operation == "merge":
            updates = {
                key: rng.randrange(2 * len(snapshots))
                for key in rng.sample("abcdefgh", 5)
            }
            merge_newer(
                table,
                create_keyed_df(spark, *((*update, 0.0) for update in updates.items())),
                "key",
                "time",
            )
            expected |= {
                key: time
                for key, time in updates.items()
                if time > expected.get(key, -1)
            }
        elif operation == "restore":
            expected = snapshots[table.restore(len(snapshots) // 2).version // 2]
        elif operation == "delete":
            delete_keys(
                table, create_keyed_df(spark, ("a", expected.pop("a"), 0.0)), "key"
            )
        else:
            compact(table, ["key"])
        # A no-op compaction does not commit a new version.
        snapshots += [expected] * (len(table.history) - len(snapshots))

    for version, expected in enumerate(snapshots):
        assert sorted(table.read(version).select("key", "time").collect()) == sorted(
            expected.items()
        )
    for from_version, to_version in (
        rng.sample(range(len(snapshots)), 2) for _ in range(8)
    ):
        changes_df = row_changes(
            table, "key", ["key", "time"], from_version, to_version
        ).select("key", "time")
        assert sorted(changes_df.collect()) == sorted(
            snapshots[from_version].items() ^ snapshots[to_version].items()
        )


def test_backfill_is_idempotent(spark, lake):
    silver = lake.versioned("silver", TRIPS.name)
    silver.create(STORED_TRIP)
    events = [
        {"event_id": event_id, "event_ts": "2025", "vendor_id": 1}
        for event_id in ("b", "a", "a")
    ]
    export_df = create_source_df(spark, "trip_events", events)
    assert [row["event_id"] for row in backfill_trips(silver, export_df).collect()] == [
        "a"
    ]
    assert backfill_trips(silver, export_df).isEmpty() and silver.read().count() == 1


def test_incremental_refresh_looks_up_only_updated_rows(
    spark, tmp_path, collected_plans
):
    existing_rows = [
        make_bronze_row(trip_id, march_timestamp(day), march_timestamp(day))
        for day, trip_id in enumerate("abc", start=1)
    ]
    incoming_rows = [
        make_bronze_row(trip_id, march_timestamp(3, 5), march_timestamp(4))
        for trip_id in "ade"
    ]
    source_dir = write_tables(
        tmp_path, trip_history=existing_rows, bronze_trips=incoming_rows
    )
    gold_df = jobs.gold_incremental_refresh(spark, source_dir)
    [lookup_plan] = collected_plans
    assert re.search(r"PartitionFilters: .*merge_action#\d+ = updated", lookup_plan)
    assert_matches_sql(gold_df, source_dir, maintenance_sql.REFRESHED_DEMAND)


def test_incremental_refresh_counts_all_rows_with_duplicate_or_null_ids(
    spark, tmp_path
):
    trip_hours = [
        ("a", 0),
        ("copied", 1),
        ("copied", 1),
        ("torn", 2),
        ("torn", 3),
        (None, 4),
        ("b", 5),
    ]
    existing_rows = [
        make_bronze_row(trip_id, march_timestamp(1, hour), march_timestamp(1))
        for trip_id, hour in trip_hours
    ]
    incoming_rows = [
        make_bronze_row("a", march_timestamp(2, 6), march_timestamp(2))
    ] * 2
    source_dir = write_tables(
        tmp_path, trip_history=existing_rows, bronze_trips=incoming_rows
    )
    gold_rows = to_records(
        jobs.gold_incremental_refresh(spark, source_dir).orderBy("hour_start")
    )
    assert [row["trips"] for row in gold_rows] == [2, 1, 1, 1, 1, 1]
    assert [row["hour_start"].hour for row in gold_rows if row["refreshed"]] == [
        2,
        3,
        4,
        6,
    ]


def test_stream_writes_directly_to_format_with_native_commits(spark, lake, table):
    table.append(create_range_df(spark, 3))
    json_lake = Lake(spark, lake.data_dir, lake.checkpoint_dir, "json")
    first_job = StreamJob(json_lake, "first", "numbers", table)
    first_job.run()
    table.append(create_range_df(spark, 3, 5))
    first_job.run()
    assert ids(
        StreamJob(json_lake, "second", "numbers", first_job.table).run()
    ) == list(range(5))
    assert Path(first_job.table.path, "_spark_metadata").is_dir()
    with pytest.raises(ValueError, match="atomically"):
        first_job.table.overwrite(create_range_df(spark, 1))


def test_pre_gregorian_dates_are_merged_in_chronological_order(spark, tmp_path):
    pre_gregorian_ts = datetime(1000, 1, 1, tzinfo=UTC)
    rows = [
        make_bronze_row("new", march_timestamp(1), march_timestamp(1)),
        make_bronze_row("old", pre_gregorian_ts, pre_gregorian_ts),
    ]
    source_dir = write_tables(tmp_path, bronze_trips=rows)
    versions_df = jobs.silver_time_travel(spark, source_dir)
    assert_matches_sql(versions_df, source_dir, maintenance_sql.VERSION_SUMMARIES)
