"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(18,2)": "decimal(18,2)",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        pattern = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def list_data_files(folder: str | Path) -> set[Path]:
    """Return the Parquet files of a stored table. Each write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(
    found: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal as multisets, or as lists if ``ordered``, with a tolerance for floats."""
    found = list(map(tuple, found))
    expected = list(map(tuple, expected))
    if not ordered:
        found = sorted(found, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (row, expected_row) in enumerate(zip(found, expected)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"row {i}: {row} is not {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches(
    result: DataFrame, query: str, data_dir: str | Path, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB ``query``."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} is not {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall(), ordered)
