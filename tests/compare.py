"""Helpers for comparing DataFrames with expected rows or DuckDB query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfline.schemas import LANDED_TABLE_SCHEMAS
from shelfline.sources.tables import table_path


def _row_sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.5e}" if isinstance(value, float) else value for value in row]
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both sides contain the same rows, including duplicates, comparing floats with a small tolerance."""
    actual = (
        rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def query_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the landing tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = query_duckdb(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }
