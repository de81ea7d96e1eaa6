"""Detect near-duplicates: trips stored multiple times with slightly different timestamps.

Two trips match if they have the same vendor, zones and total, and both their pickup and dropoff
times are within a tolerance. To avoid pairwise comparison, trips are bucketed by pickup and
dropoff time into a grid whose cell width is the tolerance. All trips in a cell match, and any
other matches must be in adjacent cells, which are checked with one ordered scan of their trips.
The duplicate groups are the connected components of the linked cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tierlake.functions.numbers import is_finite
from tierlake.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    period_number,
)
from tierlake.operators.components import connected_components
from tierlake.operators.lookups import Lookup, salted_join, salt
from tierlake.operators.scans import key_min, key_sum, max_before, scan
from tierlake.plans.trips import ROUTE
from tierlake.sources.scratch import materialize

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def near_duplicate_groups(
    trips_df: DataFrame, tolerance_micros: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Group transitively matching trips and mark the earliest in each group as the survivor."""
    points_df = materialize(
        _drop_isolated_points(_grid_points(trips_df, tolerance_micros))
    )
    components_df = connected_components(_linked_cells(points_df)).withColumnRenamed(
        "node", "cell"
    )
    members_df = salted_join(points_df, components_df, ["cell"], "left").select(
        "trip_id", "event_ts_parsed", coalesce("component", "cell").alias("component")
    )
    groups_df = scan(
        members_df,
        keys=["component"],
        order=["trip_id"],
        block=salt("trip_id"),
        group_id=key_min("trip_id"),
        group_size=key_sum(lit(1)),
        earliest=key_min(struct("event_ts_parsed", "trip_id")),
    )
    is_survivor = (col("trip_id") == col("earliest.trip_id")).alias("survivor")
    return groups_df.filter(col("group_size") > 1).select(
        "trip_id", "group_id", "group_size", is_survivor
    )


def _grid_points(trips_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Assign each eligible trip a grid ``cell`` and ``x``, ``y`` offsets within that cell."""
    timestamp_cols = ["pickup_ts_parsed", "dropoff_ts_parsed"]
    eligible_df = trips_df.dropna(subset=["vendor_id", *ROUTE, *timestamp_cols]).filter(
        is_finite("total_amount")
    )
    # Adding zero normalizes -0.0 to 0.0.
    match_key = struct("vendor_id", *ROUTE, (col("total_amount") + 0.0).alias("total"))
    grid_col, grid_row = (
        period_number(name, tolerance_micros) for name in timestamp_cols
    )
    x, y = (pmod(unix_micros(name), lit(tolerance_micros)) for name in timestamp_cols)
    cell = struct(
        match_key.alias("ride"), grid_col.alias("column"), grid_row.alias("row")
    )
    return eligible_df.select(
        "trip_id", "event_ts_parsed", cell.alias("cell"), x.alias("x"), y.alias("y")
    )


def _drop_isolated_points(points_df: DataFrame) -> DataFrame:
    """Keep points that share a match key with another in the same or an adjacent grid column.

    Most trips have no such neighbour, and counting compact hashed keys prunes them cheaply.
    """
    key_hash = xxhash64("cell.ride")
    grid_col = col("cell.column")
    strip = col("strip")
    candidate_keys_df = (
        points_df.select(
            key_hash.alias("ride"),
            explode(array(grid_col, grid_col + 1)).alias("strip"),
        )
        .groupBy("ride", "strip")
        .count()
        .filter(col("count") > 1)
        .select("ride", explode(array(strip - 1, strip)).alias("column"))
        .select(xxhash64("ride", "column").alias("place"))
        .distinct()
    )
    joined_df = Lookup(materialize(candidate_keys_df), "place").attach(
        points_df, xxhash64(key_hash, grid_col), "crowd"
    )
    return joined_df.filter(col("crowd").isNotNull()).drop("crowd")


def _linked_cells(points_df: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` edges between adjacent cells that contain matching trips.

    A ``dst`` point matches a ``src`` point if and only if its offset within its cell, measured in
    the step direction, is no greater on either axis. The sweep therefore runs in descending order
    of directed x and compares each ``dst`` point with the running maximum directed y of ``src``.
    """
    pair_points_df = salted_join(points_df, _adjacent_cell_pairs(points_df), ["cell"])
    directed_y = col("y") * col("step")[1]
    bounds_df = pair_points_df.groupBy(
        "src", "dst", (-col("x") * col("step")[0]).alias("sweep")
    ).agg(
        F.max(when(col("cell") == col("src"), directed_y)).alias("src_depth"),
        F.min(when(col("cell") == col("dst"), directed_y)).alias("dst_depth"),
    )
    running_max_df = scan(
        bounds_df,
        keys=["src", "dst"],
        order=["sweep"],
        block=floor_div(col("sweep"), MICROS_PER_SECOND),
        reached=max_before("src_depth"),
    )
    edges_df = running_max_df.filter(
        col("dst_depth") <= greatest("reached", "src_depth")
    )
    return edges_df.select("src", "dst").distinct()


def _adjacent_cell_pairs(points_df: DataFrame) -> DataFrame:
    """Return two rows per pair of adjacent non-empty cells, one with each side as ``cell``."""
    cells_df = points_df.select("cell").distinct()
    src, step = col("src"), col("step")
    dst = src.withField("column", src["column"] + step[0]).withField(
        "row", src["row"] + step[1]
    )
    return (
        cells_df.toDF("src")
        .withColumn(
            "step", explode(lit([list(offset) for offset in _NEIGHBOUR_OFFSETS]))
        )
        .withColumn("dst", dst)
        .join(cells_df.toDF("dst"), "dst", "left_semi")
        .withColumn("cell", explode(array("src", "dst")))
    )
