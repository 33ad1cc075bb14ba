"""Helpers to compare DataFrames with SQL query results and with each other, ignoring row order."""

from __future__ import annotations

from functools import cache
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dealtrail.sources.raw import RAW_SCHEMAS


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``folder`` and return an Arrow table."""
    return _connect_duckdb(folder).sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_cols = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sorted_table = table.sort_by([(column.name, "ascending") for column in sort_cols])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual_df: DataFrame, expected_data: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, comparing floats within a small tolerance."""
    actual = actual_df.toArrow()
    expected = (
        expected_data.toArrow()
        if isinstance(expected_data, DataFrame)
        else expected_data
    )
    schemas = [
        [(column.name, str(column.type)) for column in t.schema]
        for t in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
