"""Catalog registration that exposes sinks to SQL users. A database may be given as ``catalog.database``."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from rowtide.storage import Location

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "cdc_output"
_REGISTERED_TABLE_COMMENT = "The live rows of a compacted rowtide state"


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def qualified_name(database: str, *names: str) -> str:
    """Return the quoted, qualified name of a database or one of its tables."""
    return ".".join(map(quoted, [*database.split("."), *names]))


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified_name(database)}")


def create_table(
    location: Location,
    database: str,
    name: str,
    columns_ddl: str,
    table_format: str,
    partition_by: Sequence[str] = (),
    comment: str = "",
) -> None:
    """Create the external table ``<database>.<name>``. Dropping it later does not delete its files."""
    create_database(location.spark, database)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    definition = f"({columns_ddl}) USING {quoted(table_format)} {partition_clause} LOCATION {string_literal(location.path)}"
    location.spark.sql(
        f"CREATE TABLE {qualified_name(database, name)} {definition} COMMENT {string_literal(comment)}"
    )


def register_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Register a query as the view ``<database>.<name>``."""
    with _warn_on_registration_failure(database, name):
        create_database(spark, database)
        _drop_if_registered(spark, qualified_name(database, name), also_from_view=False)
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_name(database, name)} AS {query}")


def register_table(
    location: Location, database: str, name: str, columns_ddl: str
) -> None:
    """Register ``<database>.<name>`` as an external table over plain Parquet files, which any SQL engine can read."""
    with _warn_on_registration_failure(database, name):
        _drop_if_registered(
            location.spark, qualified_name(database, name), also_from_view=True
        )
        create_table(
            location,
            database,
            name,
            columns_ddl,
            "parquet",
            comment=_REGISTERED_TABLE_COMMENT,
        )


def _drop_if_registered(spark: SparkSession, name: str, also_from_view: bool) -> None:
    """Drop a table only if :func:`register_table` created it. Drop a view only if ``also_from_view`` is set."""
    if spark.catalog.tableExists(name):
        entry = spark.catalog.getTable(name)
        if (
            entry.tableType == "EXTERNAL"
            and entry.description == _REGISTERED_TABLE_COMMENT
        ):
            spark.sql(f"DROP TABLE {name}")
        elif entry.tableType == "VIEW" and also_from_view:
            spark.sql(f"DROP VIEW {name}")


@contextmanager
def _warn_on_registration_failure(database: str, name: str) -> Iterator[None]:
    """Log registration errors as warnings so they do not fail an otherwise successful write."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        logger.warning(
            "%s.%s is written but could not be registered: %s", database, name, error
        )
