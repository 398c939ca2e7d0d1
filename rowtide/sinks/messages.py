"""Sinks that write messages to a folder partitioned by topic, ready for ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.sinks.log_stores import FileStore
from rowtide.sources.messages import MESSAGE_COLUMNS, FolderSource
from rowtide.storage import Location, materialize


def write_topics(messages: DataFrame, folder: Location) -> DataFrame:
    """Write messages with already assigned positions to a new folder and read them back."""
    if folder.names():
        raise FileExistsError(f"{folder.path} holds messages already")
    messages.sortWithinPartitions(*POSITION_COLUMNS).write.parquet(
        folder.path, mode="append", partitionBy="topic"
    )
    return FolderSource(folder.path, spread=False).read(folder.spark)


class TopicLog:
    """A file-based log of snapshots and changes, with each message published exactly once at a unique position.

    Incoming offsets are relative to a named ``series``. Each message is stored with its series, its original offset
    as ``number``, and a new offset after those already in the log. Concurrent publishers are not supported.
    """

    def __init__(self, location: Location) -> None:
        self.source = FolderSource(location.path)
        columns = {**MESSAGE_COLUMNS, "series": "string", "number": "bigint"}
        self._files = FileStore(location, columns, "parquet", ["topic"])

    def read(self, series: str) -> DataFrame:
        return self._files.read().where(col("series") == series)

    def publish(
        self, messages: DataFrame, series: str, identity: Sequence[str] = ("number",)
    ) -> None:
        """Append only the messages missing from the series, so retries and extended inputs create no duplicates.

        If a rerun may number the messages differently, as with a snapshot, pass stable key columns as ``identity``.
        """
        new_messages = messages.withColumns(
            {"series": lit(series), "number": col("offset")}
        )
        offset_shift = 0
        if self._files.exists():
            new_messages = materialize(
                new_messages.join(self.read(series), list(identity), "left_anti")
            )
            min_number = new_messages.select(F.min("number")).first()[0]
            if min_number is None:
                return
            last_message = (
                self._files.read()
                .select(F.max(struct("offset", "series", "number")))
                .first()[0]
            )
            if last_message:
                can_reuse_shift = (
                    last_message.series == series
                    and "number" in identity
                    and self._is_alone_from(last_message, min_number)
                )
                offset_shift = (
                    last_message.offset - last_message.number
                    if can_reuse_shift
                    else last_message.offset + 1 - min_number
                )
        self._files.add(
            new_messages.withColumn(
                "offset", col("number") + offset_shift
            ).sortWithinPartitions(*POSITION_COLUMNS),
            series,
        )

    def _is_alone_from(self, last_message: Row, min_number: int) -> bool:
        """Return whether the latest series and offset shift extend back to ``min_number``, so a retry can fill its gaps in order."""
        offset_shift = last_message.offset - last_message.number
        matches_series_and_shift = (col("series") == last_message.series) & (
            col("offset") - col("number") == offset_shift
        )
        return (
            self._files.read()
            .where(
                (col("offset") >= min_number + offset_shift) & ~matches_series_and_shift
            )
            .isEmpty()
        )
