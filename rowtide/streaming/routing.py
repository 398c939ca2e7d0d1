"""Route a multi-topic stream into one partition directory per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from rowtide.operators.routing import TABLE, with_route
from rowtide.operators.skew import repartition_by_size
from rowtide.operators.stacking import union_tables
from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import BatchId
from rowtide.sources.messages import MESSAGE_COLUMNS
from rowtide.storage import Location
from rowtide.streaming.runner import fan_out
from rowtide.tables import Table


class TopicRouter:
    """Routes messages to their tables, excluding tombstones, and counts every message, routed or not."""

    def __init__(self, location: Location, tables: Sequence[Table]) -> None:
        columns = {**MESSAGE_COLUMNS, "table_name": "string"}
        self.routed = AppendLog(
            location / "tables", columns, partition_by=["table_name"]
        )
        self._counts = AppendLog(
            location / "counts", {"topic": "string", "n_messages": "bigint"}
        )
        self._tables = tables

    def write(self, messages: DataFrame, batch: BatchId) -> None:
        """Route and count one batch of raw messages, which must come from the source unshuffled."""
        fan_out({"tables": self._route, "counts": self._count})(
            repartition_by_size(messages), batch
        )

    def report(self) -> DataFrame:
        """Return each topic's route, the number of messages received, and the number now in its table's partition."""
        totals = (
            union_tables(
                [self._counts.read(), self.routed.read().select("topic", "offset")]
            )
            .groupBy("topic")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                count("offset").alias("n_routed"),
            )
        )
        return with_route(totals, self._tables).select(
            "topic", "route", "table_name", "n_messages", "n_routed"
        )

    def _route(self, messages: DataFrame, batch: BatchId) -> None:
        is_routed = (col("route") == TABLE) & isnotnull("value")
        self.routed.append(with_route(messages, self._tables).where(is_routed), batch)

    def _count(self, messages: DataFrame, batch: BatchId) -> None:
        self._counts.append(
            messages.groupBy("topic").agg(count("*").alias("n_messages")), batch
        )
