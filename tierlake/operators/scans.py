"""Window functions for keys that are too large for one task.

A standard window sends all rows of a key to one task. :func:`scan` splits each key's ordered rows
into blocks, evaluates the window within each block in parallel, and propagates one summary row per
block across block boundaries. The results match those of the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class ScanStep:
    """A window function decomposed into three phases.

    Attributes:
        summary: aggregates a block, given the sort key of its rows.
        carry: computes a block's carry from the summaries, given a window over the key's blocks.
        finish: computes a row's result from the carry, if any, and a window over the block's rows.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    only_if: Column | None = None,
    summarise: DataFrame | None = None,
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per named step, computed over each key's rows in ``order``.

    ``order`` must be unique within a key. ``block`` must be non-null and non-decreasing along
    ``order``, such as the first sort column rounded down. Only :func:`key_sum` and :func:`key_min`
    accept arbitrary blocks, such as a salt. Null keys form their own group.

    If most keys have few rows, there would be about as many summaries as rows. Pass ``only_if``, a
    predicate on the key, to split only the keys that need it.

    If ``rows`` is an aggregate whose input yields the same summaries, pass that input as
    ``summarise`` to compute the block summaries without the aggregate's shuffle.
    """
    should_split = lit(True) if only_if is None else only_if
    # Struct equality is null-safe, which lets the join and the window share one shuffle. The
    # leading hash gives their sorts a cheap numeric prefix to compare first.
    key = struct(*keys) if keys else lit(0)
    block_id = struct(key.alias("key"), when(should_split, block).alias("number"))
    block_cols = {"_hash": xxhash64(block_id), "_block": block_id}
    row_window = Window.partitionBy(*block_cols).orderBy(*order)
    key_window = Window.partitionBy(xxhash64("_block.key"), "_block.key")
    summary_window = key_window.orderBy("_block.number")

    carries = (
        (rows if summarise is None else summarise)
        .withColumns(block_cols)
        .filter(should_split)
        .groupBy(*block_cols)
        .agg(
            *(step.summary(struct(*order)).alias(name) for name, step in steps.items())
        )
        .withColumns(
            {
                name: step.carry(col(name), summary_window)
                for name, step in steps.items()
            }
        )
    )
    return (
        rows.withColumns(block_cols)
        .join(carries, list(block_cols), "left")
        .withColumns(
            {name: step.finish(col(name), row_window) for name, step in steps.items()}
        )
        .drop(*block_cols)
    )


def lag_step(column: Column | str) -> ScanStep:
    """Build a step for the previous row's value, which is null for a key's first row."""
    return _offset_step(column, max_by, lag)


def lead_step(column: Column | str) -> ScanStep:
    """Build a step for the next row's value, which is null for a key's last row."""
    return _offset_step(column, min_by, lead)


def _offset_step(
    column: Column | str,
    boundary_fn: Callable[..., Column],
    offset_fn: Callable[..., Column],
) -> ScanStep:
    return ScanStep(
        summary=lambda order: boundary_fn(column, order),
        carry=lambda summary, blocks: offset_fn(summary).over(blocks),
        finish=lambda carry, rows: when(
            offset_fn(lit(True)).over(rows), offset_fn(column).over(rows)
        ).otherwise(carry),
    )


def running_sum(column: Column | str) -> ScanStep:
    """Build a step for the cumulative sum of a non-null column, including the current row."""
    return ScanStep(
        summary=lambda order: F.sum(column),
        carry=lambda summary, blocks: F.sum(summary).over(
            blocks.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda carry, rows: (
            F.sum(column).over(rows.rowsBetween(*_CUMULATIVE_FRAME))
            + coalesce(carry, lit(0))
        ),
    )


def max_before(column: Column | str) -> ScanStep:
    """Build a step for the maximum over the key's preceding rows, null if none has a value."""
    return ScanStep(
        summary=lambda order: F.max(column),
        carry=lambda summary, blocks: F.max(summary).over(
            blocks.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda carry, rows: greatest(
            F.max(column).over(rows.rowsBetween(*_PRECEDING_FRAME)), carry
        ),
    )


def key_sum(column: Column | str) -> ScanStep:
    """Build a step for the sum over all rows of the key."""
    return _key_aggregate_step(column, F.sum)


def key_min(column: Column | str) -> ScanStep:
    """Build a step for the minimum over all rows of the key."""
    return _key_aggregate_step(column, F.min)


def _key_aggregate_step(
    column: Column | str, agg_fn: Callable[..., Column]
) -> ScanStep:
    return ScanStep(
        summary=lambda order: agg_fn(column),
        carry=lambda summary, blocks: agg_fn(summary).over(
            blocks.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        finish=lambda carry, rows: coalesce(
            carry, agg_fn(column).over(rows.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )
