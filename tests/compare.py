"""Compare a DataFrame with a DuckDB query result or with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from logwake.plans.catalog import with_shared_tables
from logwake.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view on each input table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        conn.read_parquet(files).create_view(name)
    return conn


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement against the shared SQL tables and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(with_shared_tables(statement)).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the result of a self-contained SQL statement."""
    with connect(data_dir) as conn:
        expected = conn.sql(statement)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, expected_types)), (
            actual.dtypes,
            expected_types,
        )
        assert_rows(actual, expected.fetchall())


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
