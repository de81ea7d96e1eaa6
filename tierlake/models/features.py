"""Feature engineering for trip models.

Models take categorical features (``traits``), strings such as 'vendor=2', and numeric features
(``numbers``), which are non-null and bounded so that no outlier can dominate a fit.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    lit,
    log,
    sin,
    unix_seconds,
    when,
)

from tierlake.functions.numbers import clip
from tierlake.functions.times import hour_of_day, is_weekend

DISTANCE_KNOTS = (0.125, 0.5, 1, 2, 4, 8, 16)


def categorical_feature(name: str, *values: Column | str) -> Column:
    """Encode a categorical feature as a string. Null is treated as its own category."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    string_columns = [coalesce(column.cast("string"), lit("?")) for column in columns]
    return concat(lit(f"{name}="), concat_ws("|", *string_columns))


def log_spline_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Build a piecewise linear spline basis in log(value) with the given knots."""
    return [
        coalesce(log(clip(value, low, high) / low), lit(0.0))
        for low, high in pairwise(knots)
    ]


def daily_fourier_features(timestamp_column: str, harmonics: int = 3) -> list[Column]:
    """Build Fourier terms for daily seasonality, separately for weekdays and weekends."""
    angle = unix_seconds(timestamp_column) % 86_400 * (2 * math.pi / 86_400)
    terms = [
        trig_fn(angle * k) for k in range(1, harmonics + 1) for trig_fn in (sin, cos)
    ]
    weekend = is_weekend(timestamp_column)
    return [
        when(day_mask, term).otherwise(0.0)
        for day_mask in (weekend, ~weekend)
        for term in terms
    ]


def time_of_week_feature(timestamp_column: str) -> Column:
    """Build a categorical feature that crosses the weekend flag with the hour of day."""
    return categorical_feature(
        "weekend_hour", is_weekend(timestamp_column), hour_of_day(timestamp_column)
    )
