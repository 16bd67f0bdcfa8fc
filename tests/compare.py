"""Helpers for comparing results with expected rows and querying a data directory with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clicktable.sources.tables import SCHEMAS, table_path


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table().to_pylist()


def is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        keys_match = list(actual) == list(expected)
        return keys_match and is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Rows are aligned on their non-float scalar columns."""
    actual, expected = (
        rows_of(actual) if isinstance(actual, DataFrame) else list(actual)
    ), list(expected)
    assert len(actual) == len(expected)
    approx_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, (float, list, dict))
    }

    def sort_key(row: dict) -> list[str]:
        key_values = (
            value for name, value in row.items() if name not in approx_columns
        )
        return [
            str(value.timestamp() if hasattr(value, "timestamp") else value)
            for value in key_values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound    {actual_row}\nexpected {expected_row}"


def brute_force_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as 0.5."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        np.mean(
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
        )
        / 2
    )
