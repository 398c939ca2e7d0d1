"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.plans.sql import Statement, build_statement


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet file or directory in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in data_dir.glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_query(data_dir: Path, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference the shared SQL definitions."""
    with connect(data_dir) as connection:
        return connection.sql(build_statement(query).text).fetchall()


def assert_matches_sql(df: DataFrame, statement: Statement, data_dir: Path) -> None:
    """Assert that ``df`` has the same columns, in order, and the same multiset of rows as the statement's result."""
    actual = df.toArrow()
    if statement.left_out:
        assert actual[statement.left_out].null_count == 0
        actual = actual.drop_columns(statement.left_out)
    fields = (
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in actual.schema
    )
    with connect(data_dir) as connection:
        connection.register("found", actual.cast(pa.schema(fields)))
        connection.sql(f"CREATE TABLE stated AS {statement.text}")
        assert actual.column_names == connection.table("stated").columns
        unexpected = connection.sql("FROM found EXCEPT ALL FROM stated").fetchall()
        missing = connection.sql("FROM stated EXCEPT ALL FROM found").fetchall()
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
