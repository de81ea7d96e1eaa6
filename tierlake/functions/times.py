"""UTC date arithmetic and lenient timestamp parsing.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted timestamp formats, with and without a time zone. Spark's cast alone would also accept
# a time without a date (as today), signed years and five- or six-digit numbers.
_ZONED_TIMESTAMP_PATTERN = (
    r"^\s*\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?(?:\.\d+)? ?[A-Z+-]\S*\s*\z"
)
_NAIVE_TIMESTAMP_PATTERN = r"^\s*\d{4}(?:-\d\d?(?:-\d\d?(?:[T ]\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?)?)?)?)?)?\s*\z"


def parse_timestamp(col: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no time zone; return null if invalid."""
    since_epoch = col.try_cast("timestamp_ntz") - lit("1970").cast("timestamp_ntz")
    zoned_ts = col.try_cast("timestamp")
    utc_ts = timestamp_seconds(since_epoch.cast("decimal(18,6)"))
    return when(col.rlike(_ZONED_TIMESTAMP_PATTERN), zoned_ts).when(
        col.rlike(_NAIVE_TIMESTAMP_PATTERN), utc_ts
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` from the epoch to a timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(period: Column, period_micros: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_number`."""
    return timestamp_micros(period.cast("bigint") * period_micros)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(period_number(timestamp, MICROS_PER_HOUR), MICROS_PER_HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def is_in_periods(
    timestamp_col: str, first: int, last: int, period_micros: int
) -> Column:
    """Build a range predicate for periods ``first`` through ``last`` that allows data skipping."""
    start, end = (
        period_start(lit(period), period_micros) for period in (first, last + 1)
    )
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, MICROS_PER_HOUR), lit(24)).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return weekday(utc_day(timestamp)) >= 5


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def interval_micros(interval: str) -> str:
    """Build a SQL expression that converts an interval such as '10 minutes' to microseconds."""
    seconds_sql = (
        f"cast(cast(interval {interval} as interval second) as decimal(18, 6))"
    )
    return f"bigint({seconds_sql} * {MICROS_PER_SECOND})"
