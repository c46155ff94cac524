"""Helpers for comparing a job's result with its reference SQL query."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def arrow_row_counts(table: pa.Table) -> Counter:
    def to_hashable(value: object) -> object:
        return tuple(value.items()) if isinstance(value, dict) else value

    return Counter(
        tuple(map(to_hashable, row)) for row in zip(*table.to_pydict().values())
    )


def assert_equals_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert arrow_row_counts(actual) == arrow_row_counts(expected)
