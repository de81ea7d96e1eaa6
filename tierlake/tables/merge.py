"""Row-level upserts into a keyed table, and change data capture between its versions.

A merge is copy-on-write: it rewrites only the files that contain an updated row. In a table
partitioned by day, updates to recent rows therefore leave earlier partitions untouched.

A merge never broadcasts keys, as those broadcasts would accumulate over many merges. At most it
broadcasts Bloom filters of the keys, so that only stored rows that may match are shuffled, and
the positions of the updated rows, so that their files are rewritten in one pass.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    stack,
    struct,
    when,
)

from tierlake.operators.bloom import blocks_for, build_bloom_filter, probe_bloom_filter
from tierlake.operators.lookups import BROADCAST_BYTES
from tierlake.operators.pruning import filter_to_matching_days
from tierlake.sources.scratch import materialized, materialized_by
from tierlake.tables.days import gathered_by_day
from tierlake.tables.history import Commit, exclude_files
from tierlake.tables.versioned import (
    TableChange,
    CommitConflict,
    IdempotencyToken,
    VersionedTable,
    partition_day,
    source_file,
)

MERGE_COLUMNS = ("merge_action", "merge_count")
MAX_COMMIT_ATTEMPTS = 3
# Batches whose keys exceed this size use a plain shuffle join, without a Bloom filter.
SMALL_BATCH_KEY_BYTES = 4 * 1024 * 1024
# Maximum row positions to broadcast (about 16 MB). Above this, rows are deleted by key instead.
MOST_PLACES = 250_000

_ROW_POSITION_COLUMNS = ("_file_id", "_row_no")


def get_merge_count(stored: DataFrame) -> Column:
    """Return the number of times merges have written each stored row's key."""
    return (
        coalesce("merge_count", lit(0)) if "merge_count" in stored.columns else lit(0)
    )


def merge_newer(
    table: VersionedTable,
    candidates: DataFrame,
    key: str,
    time_column: str,
    ticket: IdempotencyToken | None = None,
    note: str | None = None,
    fixed_time: str | None = None,
    regather: bool = False,
) -> Commit | None:
    """Upsert candidates: insert new keys and update stored rows that are strictly older.

    Candidates must be unique by key. The merge is one commit, even if it changes no rows. Upserted
    rows record ``merge_action`` ('inserted' or 'updated') and ``merge_count``, the number of times
    their key has been written; in other rows these columns are null.

    ``fixed_time`` names a timestamp column that never changes for a given key. If set, the search
    for matches is pruned to the days present in the candidates instead of scanning the full table.

    ``regather`` repartitions the rows of all rewritten files, even for days that get no new rows.
    This compacts each day's small files, at the cost of a second scan and a shuffle of their rows.
    """
    if table.has_applied(ticket):
        return None

    def try_merge(
        base: Commit, candidates: DataFrame, batch: Mapping[str, int]
    ) -> Commit | None:
        stored = table.read(base.version)
        pruned_df = (
            filter_to_matching_days(stored, candidates, fixed_time)
            if fixed_time
            else stored
        )
        changed_df = _winners(pruned_df, candidates, key, time_column, batch)
        observation = Observation()
        observed_df = changed_df.observe(
            observation, _collect_partition_days(changed_df, base.day_column)
        )
        # Partitioning by action lets the updates be read without scanning the inserts.
        staged = (
            materialized(observed_df)
            if regather
            else materialized_by(observed_df, "merge_action")
        )
        with staged as upserts:
            files, rows = _plan_rewrite(
                table, base, upserts, key, observation.get["days"], regather
            )
            change = TableChange("merge", rows, removes=files, schema=rows.schema)
            return table.commit(
                replace(change, based_on=base.version, ticket=ticket, note=note)
            )

    # Every attempt reads the candidates, so materialize them once and collect stats in that pass.
    key_stats = Observation()
    with materialized(
        candidates.observe(key_stats, *_key_size_stats(key))
    ) as source_df:
        return _retry_on_conflict(
            table, partial(try_merge, candidates=source_df, batch=key_stats.get)
        )


def _winners(
    stored: DataFrame,
    candidates: DataFrame,
    key: str,
    time_column: str,
    batch: Mapping[str, int],
) -> DataFrame:
    """Return the candidates to upsert, with the ``_file`` and position of the row each replaces.

    A key with duplicates in the table has no unique position, so its ``_row_no`` is null. ``batch``
    holds the :func:`_key_size_stats` of the candidates.
    """
    target_df = stored.select(
        key,
        col(time_column).alias("_rival_time"),
        get_merge_count(stored).alias("_rival_merges"),
        col("_metadata.file_path").alias("_rival_path"),
        *_place(stored),
    )
    if batch["bytes"] <= SMALL_BATCH_KEY_BYTES:
        target_df, _ = _split_by_possible_match(
            target_df, candidates, key, batch["keys"]
        )
    is_new = col("_rival_path").isNull()
    return (
        candidates.join(target_df.hint("merge"), key, "left")
        .withColumn("_copies", count("*").over(Window.partitionBy(key)))
        .filter(is_new | (col(time_column) > col("_rival_time")))
        .select(
            *candidates.columns,
            when(is_new, "inserted").otherwise("updated").alias("merge_action"),
            (coalesce("_rival_merges", lit(0)) + 1).alias("merge_count"),
            source_file("_rival_path").alias("_file"),
            "_file_id",
            when(col("_copies") == 1, col("_row_no")).alias("_row_no"),
        )
    )


def _place(stored: DataFrame) -> tuple[Column, Column]:
    """Return a row's position: its file path hash and row index (null for ORC, which has none)."""
    has_row_index = "row_index" in stored.select("_metadata.*").columns
    row_index = col("_metadata.row_index") if has_row_index else lit(None)
    return F.hash("_metadata.file_path").alias("_file_id"), row_index.try_cast(
        "int"
    ).alias("_row_no")


def _collect_partition_days(rows: DataFrame, day_column: str | None) -> Column:
    """Build an aggregate that collects the rows' distinct partition days as ISO strings."""
    day = partition_day(rows, day_column) if day_column in rows.columns else lit(None)
    return collect_set(day.cast("string")).alias("days")


def _plan_rewrite(
    table: VersionedTable,
    base: Commit,
    upserts: DataFrame,
    key: str,
    upsert_days: Sequence[str],
    regather: bool,
) -> tuple[list[str], DataFrame]:
    """Return the files to rewrite and the rows to write: their unchanged rows plus the upserts."""
    updates = upserts.filter(col("merge_action") == "updated")
    position_count = count("_row_no").alias("places")
    file_stats = (
        updates.groupBy("_file", "_file_id")
        .agg(*_key_size_stats(key), position_count)
        .collect()
    )
    files = [stats["_file"] for stats in file_stats]

    def union_with_upserts(unchanged_df: DataFrame) -> DataFrame:
        rows = unchanged_df.unionByName(
            upserts.drop("_file", *_ROW_POSITION_COLUMNS), True
        )
        return gathered_by_day(rows, base.day_column)

    if regather or not _can_delete_by_position(file_stats):
        unchanged_df = _delete_by_key(
            table.read_files(files, base), updates, key, file_stats
        )
        return files, union_with_upserts(unchanged_df)
    # Files are already partitioned by day, so only shuffle those whose day also receives upserts.
    files_to_shuffle = set(files).intersection(table.files_of_days(upsert_days, base))
    to_shuffle_df, passthrough_df = (
        _delete_by_position(table.read_files(sorted(paths), base), updates)
        for paths in (files_to_shuffle, set(files) - files_to_shuffle)
    )
    return files, union_with_upserts(to_shuffle_df).unionByName(passthrough_df, True)


def _can_delete_by_position(file_stats: Sequence[Row]) -> bool:
    """Check that the replaced rows have unique positions and fit within the broadcast limits."""
    key_count, key_bytes, position_count = (
        sum(stats[name] for stats in file_stats) for name in ("keys", "bytes", "places")
    )
    has_unique_ids = len({stats["_file_id"] for stats in file_stats}) == len(file_stats)
    return (
        has_unique_ids
        and 0 < position_count == key_count <= MOST_PLACES
        and key_bytes <= BROADCAST_BYTES
    )


def _delete_by_position(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop the stored rows at the updates' positions, in one scan and without a shuffle."""
    delete_positions = broadcast(updates.select(*_ROW_POSITION_COLUMNS))
    indexed_df = stored.select("*", *_place(stored))
    return indexed_df.join(
        delete_positions, list(_ROW_POSITION_COLUMNS), "left_anti"
    ).drop(*_ROW_POSITION_COLUMNS)


def _delete_by_key(
    stored: DataFrame, updates: DataFrame, key: str, file_stats: Sequence[Row]
) -> DataFrame:
    """Drop the stored rows whose key appears in ``updates``. Scales to any number of keys."""

    def drop_matched(rows: DataFrame) -> DataFrame:
        # Spark would push an anti join below the Bloom filter probe and shuffle every row.
        joined_df = rows.join(updates.select(key, "_file").hint("merge"), key, "left")
        return joined_df.filter(col("_file").isNull()).select(*rows.columns)

    if not file_stats:
        return stored
    if sum(stats["bytes"] for stats in file_stats) > BROADCAST_BYTES:
        return drop_matched(stored)
    maybe_matched_df, unmatched_df = _split_by_possible_match(
        stored, updates, key, sum(stats["keys"] for stats in file_stats)
    )
    return unmatched_df.union(drop_matched(maybe_matched_df))


def _split_by_possible_match(
    rows: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite misses using a Bloom filter of ``keys_df``."""
    # Equal keys of different types, such as int and bigint, would hash differently.
    common_type = rows.select(key).union(keys_df.select(key)).schema[0].dataType
    cast_key = col(key).cast(common_type).alias("_value")
    block_count = blocks_for(key_count)
    bloom_filter = broadcast(
        build_bloom_filter(keys_df.select(cast_key), "_value", block_count)
    )
    # Prefix the data columns to avoid name collisions with the filter's columns.
    prefixed_df = rows.select(
        *(col(name).alias(f"row_{name}") for name in rows.columns), cast_key
    )
    probed_df = probe_bloom_filter(
        prefixed_df, "_value", bloom_filter, block_count, "_hit"
    )
    flagged_df = probed_df.drop("_value").toDF(*rows.columns, "_hit")
    return flagged_df.filter(col("_hit")).drop("_hit"), flagged_df.filter(
        ~col("_hit")
    ).drop("_hit")


def _key_size_stats(key: str) -> tuple[Column, Column]:
    """Aggregate the key count and actual byte size. Spark's estimate assumes short strings."""
    key_bytes = coalesce(F.sum(octet_length(col(key).cast("string"))), lit(0))
    return count(key).alias("keys"), key_bytes.alias("bytes")


def insert_missing(table: VersionedTable, candidates: DataFrame, key: str) -> DataFrame:
    """Append the candidates with new keys in one commit, and return those rows as stored."""

    def try_insert(base: Commit) -> Commit | None:
        missing_df = candidates.join(table.read(base.version), key, "left_anti")
        rows = gathered_by_day(missing_df, base.day_column)
        return table.commit(TableChange("append", rows, based_on=base.version))

    commit = _retry_on_conflict(table, try_insert)
    return table.read_files(commit.added, commit)


def _retry_on_conflict(
    table: VersionedTable, try_commit: Callable[[Commit], Commit | None]
) -> Commit | None:
    """Run ``try_commit`` against the latest version, retrying if a concurrent write conflicts."""
    for _ in range(MAX_COMMIT_ATTEMPTS - 1):
        try:
            return try_commit(table.current())
        except CommitConflict:
            continue
    return try_commit(table.current())


def row_changes(
    table: VersionedTable,
    key: str,
    columns: Sequence[str],
    old_version: int,
    new_version: int,
) -> DataFrame:
    """Return row-level changes to ``columns``, which include the key, between two table versions.

    ``change_type`` is 'insert', 'delete', or the pair 'update_before' and 'update_after'. Null
    equals null and NaN equals NaN. Only files that differ between the versions are read.
    """
    old_commit = table.history[old_version]
    new_commit = table.history[new_version]
    before_df = _read_unshared_files(table, old_commit, new_commit)
    after_df = _read_unshared_files(table, new_commit, old_commit)
    joined_df = before_df.select(key, struct(*columns).alias("old")).join(
        after_df.select(key, struct(*columns).alias("new")), key, "full"
    )

    old, new = col("old"), col("new")
    old_type = when(new.isNull(), "delete").otherwise("update_before")
    new_type = when(old.isNull(), "insert").otherwise("update_after")
    change_records = stack(lit(2), old, old_type, new, new_type).alias(
        "row", "change_type"
    )
    return (
        joined_df.filter(~old.eqNullSafe(new))
        .select(change_records)
        .filter(col("row").isNotNull())
        .select("row.*", "change_type")
    )


def _read_unshared_files(
    table: VersionedTable, commit: Commit, other: Commit
) -> DataFrame:
    """Read the files that are live at ``commit`` but not at ``other``."""
    files = exclude_files(
        table.history.live_files(commit), table.history.live_files(other)
    )
    return table.read_files(files, commit)
