"""Helpers for comparing Spark results with expected rows or with reference SQL run on the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.plans.catalogue import with_shared_views
from flatlake.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained statement in DuckDB, with the input tables as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a statement against the shared views and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_views(statement)).to_pandas(
        date_as_object=False
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-double columns first so that floating-point error does not determine the order."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: table.schema.types[index] == pa.float64(),
    )

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if row[i] is None else (1,) if row[i] != row[i] else (2, row[i])
            for i in column_order
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order but counting duplicates."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by a tuple of its values in ``columns`` (default: all)."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def count_column_values(df: DataFrame, column: str) -> Counter:
    """Count occurrences of each value in a column."""
    return Counter(value for (value,) in df.select(column).collect())


def read_batch_documents(batch_dir: Path) -> list[dict]:
    """Read the split-oriented JSON documents from a raw batch directory, in order."""
    return [
        json.loads(line)
        for file in sorted(batch_dir.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
