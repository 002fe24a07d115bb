"""Helpers for collecting and comparing Spark and DuckDB results."""

import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_definition_sql
from tallyhouse.storage.warehouse import Table, Warehouse


@cache
def _connection(data_dir: str):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def query_reference(
    name: str, data_dir: str, query: str = "SELECT * FROM t", **tables
) -> pa.Table:
    """Run a DuckDB query over the named SQL definition (as `t`) and any extra Arrow tables."""
    connection = _connection(data_dir)
    for table_name, table in tables.items():
        connection.register(table_name, table)
    return pa.table(
        connection.sql(f"WITH t AS MATERIALIZED ({build_definition_sql(name)}) {query}")
    )


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples sorted by their non-float columns. Timestamps keep their time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    key_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in key_indices])


def in_order(result: DataFrame) -> list[tuple]:
    """Return rows as tuples, preserving the job's output order."""
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def _normalised_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring engine-specific integer widths and decimal precision."""
    dtypes = (
        re.sub(r"^(int|decimal).*|\[.*", "", str(dtype)) for dtype in table.schema.types
    )
    return list(zip(table.schema.names, dtypes))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _normalised_schema(actual) == _normalised_schema(expected), (
        actual.schema,
        expected.schema,
    )
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row), (actual_row, expected_row)


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = ""
) -> set[Path]:
    """Return the Parquet files of a table or partition. Each write produces new file names."""
    files = Path(warehouse.path(table).removeprefix("file:")).rglob("*.parquet")
    return {file for file in files if file.parent.name.endswith(partition)}
