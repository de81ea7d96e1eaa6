"""Time predicates that push down to the scan and skip row groups using their statistics."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tierlake.functions.times import MICROS_PER_DAY, is_in_periods, period_number

MAX_RANGES = 16


def is_in_any_period(
    timestamp_col: str, periods: Iterable[int], period_micros: int
) -> Column:
    """Build a predicate that checks whether a timestamp falls in any of the numbered periods.

    A few covering ranges, split at the widest gaps, enable data skipping; an ``isin`` on the
    period numbers then filters exactly.
    """
    periods = sorted(periods)
    widest_gaps = sorted(pairwise(periods), key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    splits = sorted(
        (prev_end, next_start)
        for prev_end, next_start in widest_gaps
        if next_start - prev_end > 1
    )
    bounds = [
        *periods[:1],
        *(bound for split in splits for bound in split),
        *periods[-1:],
    ]
    range_filters = (
        is_in_periods(timestamp_col, *span, period_micros)
        for span in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_filters, lit(False)) & period_number(
        timestamp_col, period_micros
    ).isin(periods)


def filter_to_matching_days(
    df: DataFrame, reference_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Filter ``df`` to the UTC days present in ``reference_df``. Nulls match each other."""
    days = {
        day
        for (day,) in reference_df.select(period_number(timestamp_col, MICROS_PER_DAY))
        .distinct()
        .collect()
    }
    matches_null = col(timestamp_col).isNull() & lit(None in days)
    return df.filter(
        matches_null | is_in_any_period(timestamp_col, days - {None}, MICROS_PER_DAY)
    )
