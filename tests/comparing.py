"""Helpers for comparing Spark results with expected rows, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "device_messages",
    "device_readings",
    "stored_windows",
    "consumer_batches",
    "event_contract",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over ``data_dir`` and return its rows, with timestamps as naive UTC datetimes."""
    with connect_duckdb(data_dir) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        return [
            tuple(map(_normalize_value, row)) for row in connection.sql(sql).fetchall()
        ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as tuples, with timestamps as naive UTC datetimes regardless of the session time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. NaN equals NaN."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as a DuckDB query over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def nearest_rank_percentile(values: Iterable[float], percent: int) -> float:
    """Return the value at ascending rank ceil(percent * n / 100) among n values, with the rank clamped to [1, n]."""
    ranked = sorted(values)
    return ranked[min(max(math.ceil(percent * len(ranked) / 100), 1), len(ranked)) - 1]


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    normalized = (
        collect_rows(rows)
        if isinstance(rows, DataFrame)
        else [tuple(map(_normalize_value, row)) for row in rows]
    )
    return sorted(normalized, key=lambda row: [_sort_key(value) for value in row])


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (2, value)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
