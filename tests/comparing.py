"""Helpers for comparing Spark results with expected rows or a reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from wagebasket.crosscheck import build_job_sql
from wagebasket.sources.schemas import SOURCE_COLUMNS


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples, casting decimals to floats."""
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as normalized tuples, preserving row order."""
    return normalize_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that rows match in any order, including duplicates, with floats within ``tolerance``."""
    actual, expected = normalize_rows(actual), normalize_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_indices = {
        i
        for row in actual + expected
        for i, v in enumerate(row)
        if isinstance(v, float)
    }

    def sort_key(row: tuple) -> list:
        values = (
            row[i] for i in sorted(range(len(row)), key=float_indices.__contains__)
        )
        return [(0,) if v is None else (1,) if pd.isna(v) else (2, v) for v in values]

    actual.sort(key=sort_key)
    expected.sort(key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_as_pandas(query_name: str, data_dir: str) -> pd.DataFrame:
    """Return the named SQL query's result as a pandas DataFrame for brute-force calculations."""
    columns, rows = run_sql(build_job_sql(query_name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the named SQL query's result."""
    columns, expected = run_sql(build_job_sql(query_name), data_dir)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(result_df.collect(), expected)
