"""Order-insensitive comparison of Spark results with DuckDB results or handwritten rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfcast.plans.shop import TABLES


def run_sql(sql: str, data_dir) -> list[dict]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of plain dictionaries."""
    return df.toArrow().to_pylist()


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row, in the given order."""
    return [{column: row[column] for column in columns} for row in rows]


def is_close(actual, expected) -> bool:
    """Compare nested values for equality, with a small tolerance for floats."""
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            [*actual.values()], [*expected.values()]
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows, column names and column order match, ignoring row order."""
    rows = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def _sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, (float, list))]
    )
