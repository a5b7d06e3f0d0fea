"""Shared test helpers for Spark configuration, DuckDB views, and result comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import Forest, Settings
from spendrisk.scaling import limits

# For tests that only need a trained model. Model quality tests use the full-size forest.
SMALL_FOREST_SETTINGS = Settings(
    forest=Forest(trees=8, max_depth=5, min_leaf_rows=3, partitions=2)
)

# Limits low enough that even small tables are sliced and salted, and never broadcast or aggregated as one array.
TIGHT_LIMITS = {
    limits.MIN_SLICE_ROWS.setting: 1,
    limits.MAX_SLICE_ROWS.setting: 20,
    limits.MAX_ARRAY_ROWS.setting: 10,
    limits.MAX_BROADCAST_BYTES.setting: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    verbose_conf = {"spark.sql.maxMetadataStringLength": 1_000}
    with override_spark_conf(df.sparkSession, verbose_conf), redirect_stdout(
        StringIO()
    ) as buffer:
        df.explain()
    return buffer.getvalue()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` matches the DuckDB query's column names, types and rows, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(duckdb_type)])
            for name, duckdb_type in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"columns {result.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding error."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {mismatches[0][0]}, expected {mismatches[0][1]}"


def reference_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC from the rank sum of the positive (impulse) class."""
    is_impulse = np.array(list(labels)) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    num_positive = is_impulse.sum()
    num_negative = (~is_impulse).sum()
    return (ranks[is_impulse].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
