"""Compare Spark results with DuckDB results over the same Parquet tables."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillbook.registry import with_shared_definitions


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference shared definitions such as ``sale``."""
    with connect(data_dir) as connection:
        return connection.execute(with_shared_definitions(sql)).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, sorted by their non-float values."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, value types and rows match DuckDB, allowing for float rounding error."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        expected = _sort_rows(result.fetchall())
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and _type_or_scale(got) == _type_or_scale(wanted)


def _type_or_scale(value) -> type | int:
    return value.as_tuple().exponent if isinstance(value, Decimal) else type(value)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=sort_key)
