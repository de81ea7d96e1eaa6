"""Numeric helpers that exclude NaN and infinite values, which pass validation, from aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when

_INFINITY = float("inf")


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinite values, null for null. Spark sorts NaN above infinity."""
    return F.abs(F.col(col_name)) < _INFINITY


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), F.col(col_name))


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(col), lit(0))


def finite_sum(col_name: str) -> Column:
    """Sum a column's finite values, returning 0 if there are none."""
    return sum_or_zero(finite_or_null(col_name))


def clip(col: Column, lower: float, upper: float) -> Column:
    """Clip values to ``[lower, upper]``. Nulls are preserved and NaN becomes ``upper``."""
    return when(col.isNotNull(), greatest(least(col, lit(upper)), lit(lower)))
