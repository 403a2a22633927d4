"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from settlebook.sources.schemas import SCHEMAS


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match `sql`, ignoring row order, with a tolerance for doubles."""
    cursor = connect(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    sort_key_indices = [
        i for i, (_, dtype) in enumerate(result_df.dtypes) if dtype != "double"
    ]

    def sort_rows(rows: list) -> list:
        return sorted(
            rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices]
        )

    actual = sort_rows(result_df.collect())
    expected = sort_rows(cursor.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {tuple(actual_row)}, wanted {expected_row}"
    assert len(actual) == len(expected)
