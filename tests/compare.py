"""Helpers for comparing query results row by row, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, or all columns by default, as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, rounding floats in the sort key so that summation order does not affect it."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, data types and rows."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the output of running ``sql`` in DuckDB over the same data directory."""
    assert_same_table(
        result.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def _sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype).removeprefix("large_")
    )
