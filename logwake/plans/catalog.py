"""Look up the built-in queries and their SQL statements by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from logwake.plans import (
    behaviour,
    errors,
    learning,
    parsing,
    sketches,
    stored,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("logwake.plans") / "sql"
_SHARED_TABLES = "shared_tables"


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in (
            parsing,
            traffic,
            errors,
            behaviour,
            sketches,
            learning,
            stored,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_sql() -> dict[str, str]:
    """Return a complete DuckDB statement over the input tables for each query that has one."""
    names = {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()} - {
        _SHARED_TABLES
    }
    return {name: with_shared_tables(_read_sql(name)) for name in sorted(names)}


def with_shared_tables(statement: str) -> str:
    """Wrap a statement with the shared CTEs, such as ``requests`` and ``page_views``."""
    return f"{_read_sql(_SHARED_TABLES)}SELECT * FROM (\n{statement}\n)"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
