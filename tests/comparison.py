"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.queries.snapshot import now
from flowsift.queries.sql import bind_as_of

SNAPSHOT_TABLES = (
    "netflow_v9 event_logs snmp_traps collector_payloads netflow_packets syslog_frames "
    "conversation_labels"
).split()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each snapshot table registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(bind_as_of(statement, now().isoformat())))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that columns, types and rows match, ignoring row order, and return the row count.

    Doubles are compared with a small tolerance.
    """
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        is_timestamp = pa.types.is_timestamp(data_type)
        return "timestamp" if is_timestamp else str(data_type).replace(" not null", "")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(zip(*map(to_python_values, table.columns)), key=non_float_sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
