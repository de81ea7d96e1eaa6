"""Content hashes of identity fields that are deterministic across runs and JVM versions."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    length,
    lit,
    printf,
    regexp_replace,
    sha2,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

SEPARATOR = "||"


def content_hash(schema: StructType, field_names: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the given fields, concatenated in order as strings.

    Nulls are encoded as empty strings, timestamps as epoch microseconds, and doubles as their
    shortest round-trip representation.
    """
    parts = [
        coalesce(_to_canonical_string(schema[name]), lit("")) for name in field_names
    ]
    return sha2(concat_ws(SEPARATOR, *parts), 256)


def empty_content_hash(field_names: Sequence[str]) -> str:
    """Return the content hash shared by rows in which all the given fields are null or empty."""
    return hashlib.sha256(SEPARATOR.join("" for _ in field_names).encode()).hexdigest()


def _to_canonical_string(field: StructField) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(col).cast("string")
    if isinstance(field.dataType, DoubleType):
        return format_shortest_double(col)
    return col.cast("string")


def format_shortest_double(col: Column) -> Column:
    """Format a double as the shortest string that round-trips to the same value.

    Java before version 19 prints extra digits for some very large and very small values (2e23
    as 1.9999999999999998E23), which would change content hashes on a JVM upgrade. For those
    magnitudes, lower precisions are tried first.
    """

    def round_trips(fmt: str) -> Column:
        return format_string(fmt, col).try_cast("double") == col

    fmt = (
        when(round_trips("%.14e"), "%.14e")
        .when(round_trips("%.15e"), "%.15e")
        .otherwise("%.16e")
    )
    shortest_str = regexp_replace(
        printf(fmt, col), r"(\.\d+?)0*e\+?(-?)0*(\d+)", "$1E$2$3"
    )
    default_str = col.cast("string")
    needs_reformat = ~F.abs(col).between(1e-3, 1e15) & (length(default_str) > 16)
    return when(needs_reformat, shortest_str).otherwise(default_str)
