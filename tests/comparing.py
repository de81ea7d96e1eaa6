"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tierlake.sources.inputs import INPUT_SCHEMAS


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the source tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def to_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def read_source_rows(source_dir: str, table_name: str) -> list[dict]:
    """Read a source table's rows without using Spark."""
    return run_sql(source_dir, f"FROM {table_name}").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan from ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_comparable_tuples(
    table: pa.Table, columns: list[str] | None = None
) -> list[tuple]:
    """Convert rows to tuples, replacing NaN with a sentinel so that NaNs compare equal."""
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return [
        tuple("NaN" if _is_nan(value) else value for value in row)
        for row in zip(*column_values)
    ]


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding error."""
    actual = df.toArrow()
    expected = run_sql(source_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    for actual_row, expected_row in zip(
        to_comparable_tuples(actual.sort_by(sort_keys)),
        to_comparable_tuples(expected.sort_by(sort_keys)),
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def assert_one_candidate_per_trip(
    df: DataFrame, source_dir: str, candidates: str
) -> None:
    """Assert that ``df`` has exactly one row from the ``candidates`` query for each trip ID."""
    actual = df.toArrow()
    candidate_table = run_sql(source_dir, candidates)
    assert Counter(actual["trip_id"].to_pylist()) == Counter(
        set(candidate_table["trip_id"].to_pylist())
    )
    assert set(to_comparable_tuples(actual)) <= set(
        to_comparable_tuples(candidate_table, actual.column_names)
    )


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
