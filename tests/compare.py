"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from matchflow.definitions import build_sql_definition
from matchflow.sources.datasets import DATASET_SCHEMAS


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir, query_name: str) -> list[dict]:
    return run_sql(data_dir, build_sql_definition(query_name)).to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Floats are compared with a tolerance."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_close, left, right))
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql_definition(actual: DataFrame, data_dir, query_name: str) -> None:
    """Assert that column names, types and rows match the result of the query's SQL definition."""
    expected = run_sql(data_dir, build_sql_definition(query_name))
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual.schema.simpleString() == expected_schema
    ), f"{actual.schema.simpleString()} is not {expected_schema}"
    assert_rows_equal(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
