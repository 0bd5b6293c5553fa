"""Helpers for comparing query results with reference SQL run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskframe.sources.schemas import DOUBLE, EXTRACT_SCHEMAS

SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with one view per extract, reading NaN as null."""
    connection = duckdb.connect()
    for name, schema in EXTRACT_SCHEMAS.items():
        columns = ", ".join(
            (
                f"if(isnan({f.name}), NULL, {f.name}) AS {f.name}"
                if f.dataType == DOUBLE
                else f.name
            )
            for f in schema
        )
        connection.sql(
            f"CREATE VIEW {name} AS SELECT {columns} FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL statement against the extracts and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, order, types and rows match the SQL result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert [SQL_TYPES[dtype] for _, dtype in result_df.dtypes] == list(
            map(str, expected.types)
        )
        assert_rows_equal(result_df.collect(), expected.fetchall())


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def compute_roc_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float | None:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores_and_labels = list(scores_and_labels)
    positives = [score for score, label in scores_and_labels if label == 1]
    negatives = [score for score, label in scores_and_labels if label == 0]
    concordance = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    return sum(concordance) / len(concordance) if concordance else None
