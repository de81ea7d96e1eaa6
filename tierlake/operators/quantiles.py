"""Exact percentiles without sorting or shuffling all of a group's values.

The first pass counts each key's values in fixed-width blocks to locate the block containing each
percentile. The second pass counts individual values within those blocks only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, lit, struct, when

from tierlake.functions.times import floor_div
from tierlake.operators.lookups import Lookup
from tierlake.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    block_width: int,
) -> DataFrame:
    """Return one row per key with the named percentiles of a non-null integer column.

    Uses the nearest-rank method. Null keys form their own group. No task sorts more than
    ``block_width`` values of a single key.
    """
    block = struct(
        struct(*keys).alias("key"),
        floor_div(col(value_col), block_width).alias("number"),
    )
    binned = df.select(block.alias("block"), value_col)
    block_lookup = Lookup(
        materialize(_find_percentile_blocks(binned, percentiles)), "block"
    )
    # Pre-aggregate before a shuffle join, since identical values would all get the same salt.
    partial_counts = binned.withColumn("count", lit(1))
    if not block_lookup.is_small:
        partial_counts = binned.groupBy("block", value_col).count()
    value_counts = (
        block_lookup.attach(partial_counts, col("block"), "found")
        .filter(col("found").isNotNull())
        .groupBy("found", value_col)
        .agg(F.sum("count").alias("count"))
    )
    block_window = Window.partitionBy("found").orderBy(value_col)
    ranked = value_counts.withColumn("rank", F.sum("count").over(block_window))
    percentile_exprs = [
        F.min(when(col("rank") >= col("found.ranks")[index], col(value_col))).alias(
            name
        )
        for index, name in enumerate(percentiles)
    ]
    return (
        ranked.groupBy("found.block.key")
        .agg(*percentile_exprs)
        .select("key.*", *percentiles)
    )


def _find_percentile_blocks(
    binned: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the blocks containing a percentile, with ``ranks`` relative to the block's start."""
    key_window = Window.partitionBy("block.key")
    count = col("count")
    total_count = F.sum(count).over(key_window)
    preceding_count = F.sum(count).over(key_window.orderBy("block.number")) - count
    ranks = [
        floor_div(total_count * percent + 99, 100) - preceding_count
        for percent in percentiles.values()
    ]
    blocks = binned.groupBy("block").count().withColumn("ranks", array(*ranks))
    return blocks.filter(exists("ranks", lambda rank: rank.between(1, count))).drop(
        "count"
    )
