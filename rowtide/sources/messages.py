"""Kafka and folder sources for CDC messages. Both produce the same schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.operators.skew import rebalance_scan
from rowtide.sources.folders import DEFAULT_MAX_BYTES_PER_TRIGGER, stream_folder
from rowtide.sources.offsets import StartOffsets
from rowtide.storage import Location

MESSAGE_COLUMNS = {
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp",
    "key": "binary",
    "value": "binary",
}

# The topic column comes last, where Spark puts it when a folder is partitioned by topic.
_FILE_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary, topic string"

# Sort key that preserves message order within each partition.
MESSAGE_ORDER = ("offset", "partition", "topic")

_MIN_MESSAGES_PER_TASK = 1_000


class MessageSource(Protocol):
    """A source of CDC messages. ``topics`` is a list of exact names, or None for all topics."""

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        """Read the currently available messages as a batch."""

    def stream(
        self,
        checkpoint: Location,
        topics: list[str] | None,
        start: StartOffsets,
        max_offsets: int | None,
    ) -> DataFrame:
        """Read the messages as a stream. ``start`` only applies to a new checkpoint.

        ``max_offsets`` is a best-effort limit per trigger, which sources that read whole files cannot enforce.
        """


@dataclass(frozen=True)
class FolderSource:
    """Broker records stored as Parquet, in a single file or in a folder that receives new files.

    A stream reads up to ``intake_bytes`` of new files per trigger. A batch read with low parallelism
    is repartitioned across all cores for parsing; disable ``spread`` if the messages are not parsed.
    """

    path: str
    spread: bool = True
    intake_bytes: int = DEFAULT_MAX_BYTES_PER_TRIGGER

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        scan_df = self._files(spark)
        messages = _filter_topics(scan_df, topics)
        return rebalance_scan(messages, scan_df) if self.spread else messages

    def stream(
        self,
        checkpoint: Location,
        topics: list[str] | None,
        start: StartOffsets,
        max_offsets: int | None,
    ) -> DataFrame:
        resolved_offsets = start.pin(
            _filter_topics(self._files(checkpoint.spark), topics), checkpoint
        )
        stream_df = stream_folder(
            checkpoint.spark, self.path, _FILE_SCHEMA, self.intake_bytes
        )
        return _filter_topics(stream_df.where(resolved_offsets.reached(topics)), topics)

    def _files(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_FILE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka cluster, read through Spark's Kafka connector.

    ``options`` are passed through to the connector, for authentication and tuning. Offsets that the
    broker no longer retains are skipped unless ``fail_on_data_loss`` is set. Start offsets that list
    one partition of a topic must list all of its partitions.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    fail_on_data_loss: bool = False

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        options = self.reader_options(spark, topics, StartOffsets(), None)
        return (
            spark.read.format("kafka")
            .options(**options)
            .load()
            .select(*MESSAGE_COLUMNS)
        )

    def stream(
        self,
        checkpoint: Location,
        topics: list[str] | None,
        start: StartOffsets,
        max_offsets: int | None,
    ) -> DataFrame:
        options = self.reader_options(
            checkpoint.spark,
            topics,
            StartOffsets.pinned_in(checkpoint) or start,
            max_offsets,
        )
        return (
            checkpoint.spark.readStream.format("kafka")
            .options(**options)
            .load()
            .select(*MESSAGE_COLUMNS)
        )

    def reader_options(
        self,
        spark: SparkSession,
        topics: list[str] | None,
        start: StartOffsets,
        max_offsets: int | None,
    ) -> dict[str, str]:
        """Build the connector options. Topics have few partitions, so split them into offset ranges for parallelism."""
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = (
            num_cores
            if max_offsets is None
            else min(num_cores, ceil(max_offsets / _MIN_MESSAGES_PER_TASK))
        )
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "minPartitions": str(num_tasks),
        }
        if topics is None:
            options |= {"subscribePattern": ".*", "startingOffsets": str(start)}
        else:
            options |= {
                "subscribe": ",".join(topics),
                "startingOffsets": str(start.of_topics(topics)),
            }
        if max_offsets is not None:
            options["maxOffsetsPerTrigger"] = str(max_offsets)
        return {**options, **self.options}


def _filter_topics(messages: DataFrame, topics: list[str] | None) -> DataFrame:
    if topics is not None:
        messages = messages.where(col("topic").isin(topics))
    return messages.select(*MESSAGE_COLUMNS)
