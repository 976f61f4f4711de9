"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystream.sources.inputs import INPUT_TABLES

# Ratios are compared with a tolerance. All other numbers, including money, must match exactly.
_RATIO_COLUMNS = {"share", "duplicate_rate", "figure", "own_risk", "risk"}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query).arrow())


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts in deterministic order, with naive UTC times and NaN as a string."""
    rows = _as_arrow(result).to_pylist()
    rows = [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [
            repr(v) for name, v in row.items() if name not in _RATIO_COLUMNS
        ],
    )


def to_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as row tuples in deterministic order."""
    return [tuple(row.values()) for row in to_records(df.select(*columns or "*"))]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns in order and the same rows in any order."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_records(actual), to_records(expected)):
        assert all(
            _values_equal(name, row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def _values_equal(column: str, actual, expected) -> bool:
    if column in _RATIO_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected and type(actual) is type(expected)
