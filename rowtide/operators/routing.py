"""Route messages to tables by exact topic match."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rowtide.functions.columns import first_match
from rowtide.tables import Table

# Prefixes of heartbeat and connector topics.
CONTROL_PREFIXES = ("__", "debezium")

CONTROL = "control"
TABLE = "table"
UNSUBSCRIBED = "unsubscribed"


def get_table_topics(tables: Sequence[Table]) -> list[str]:
    return [table.topic for table in tables]


def filter_subscribed_messages(
    messages: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the messages whose topic belongs to one of ``tables``."""
    return messages.where(col("topic").isin(get_table_topics(tables)))


def dispatch_by_topic(
    tables: Sequence[Table], value_fn: Callable[[Table], Column | str]
) -> Column:
    """Return ``value_fn(table)`` for the table matching each row's ``topic``, or null if none matches."""
    topic = col("topic")
    return first_match((topic == table.topic, value_fn(table)) for table in tables)


def table_name_from_topic(tables: Sequence[Table]) -> Column:
    """Return the name of the table matching each row's ``topic``, or null if none matches."""
    return dispatch_by_topic(tables, lambda table: table.name)


def with_route(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add each topic's ``route`` (control, table or unsubscribed) and, for table topics, the ``table_name``."""
    is_control = reduce(operator.or_, map(col("topic").startswith, CONTROL_PREFIXES))
    table_name = table_name_from_topic(tables)
    route = (
        when(is_control, CONTROL)
        .when(table_name.isNull(), UNSUBSCRIBED)
        .otherwise(TABLE)
    )
    return df.withColumns({"route": route, "table_name": when(~is_control, table_name)})
