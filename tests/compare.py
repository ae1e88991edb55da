"""Helpers for comparing Spark results with reference SQL and with each other."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staytrace.definitions import definition

TABLES = ("frontend_logs", "reservation_blobs", "report_logs")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def query_definition(data_dir: str, name: str, sql: str) -> list[tuple]:
    """Run ``sql`` with the definition ``name`` available as a CTE and return the sorted rows."""
    return sorted_rows(run_sql(data_dir, f"WITH {name} AS ({definition(name)}) {sql}"))


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted by their non-float values, so rounding errors cannot affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    for actual_row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual_table.num_rows == expected_table.num_rows


def assert_matches_reference_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    assert_dataframes_equal(actual, run_sql(data_dir, definition(name)))
