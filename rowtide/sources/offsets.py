"""Starting offsets for a new reader, by topic and partition."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, get, lit, pmod, size

from rowtide.storage import Location

# Kafka's sentinel offsets.
EARLIEST, LATEST = -2, -1

# Sanity limit: far more partitions than one reader can consume, so exceeding it indicates bad input.
_MAX_PARTITIONS = 100_000
_START_OFFSETS_FILE = "start_offsets.json"


@dataclass(frozen=True)
class StartOffsets:
    """The first offset to read for each listed topic and partition. All others start at ``default``."""

    by_partition: Mapping[tuple[str, int], int] = field(default_factory=dict)
    default: int = EARLIEST

    @classmethod
    def parse(cls, text: str) -> StartOffsets:
        """Parse ``earliest``, ``latest`` or JSON such as ``{"topic": {"0": 23, "1": -1}}``."""
        if text in ("earliest", "latest"):
            return cls(default=EARLIEST if text == "earliest" else LATEST)
        topics = json.loads(text)
        return cls(
            {
                (topic, int(part)): int(offset)
                for topic in topics
                for part, offset in topics[topic].items()
            }
        )

    @classmethod
    def from_table(cls, offsets_df: DataFrame) -> StartOffsets:
        """Load offsets from a DataFrame with ``topic``, ``partition`` and ``start_offset`` columns."""
        rows = (
            offsets_df.select("topic", "partition", "start_offset")
            .limit(_MAX_PARTITIONS + 1)
            .collect()
        )
        if len(rows) > _MAX_PARTITIONS:
            raise ValueError(
                f"start offsets for more than {_MAX_PARTITIONS} partitions"
            )
        return cls({(topic, partition): offset for topic, partition, offset in rows})

    @classmethod
    def after(cls, messages: DataFrame) -> StartOffsets:
        """Return the offset following the last message in each partition."""
        return cls.from_table(
            messages.groupBy("topic", "partition").agg(
                (F.max("offset") + 1).alias("start_offset")
            )
        )

    @classmethod
    def pinned_in(cls, checkpoint: Location) -> StartOffsets | None:
        """Load the offsets that :meth:`pin` saved in a checkpoint, if any."""
        offsets_file = checkpoint / _START_OFFSETS_FILE
        return cls.parse(offsets_file.read_text()) if offsets_file.exists() else None

    def __str__(self) -> str:
        if not self.by_partition:
            return "earliest" if self.default == EARLIEST else "latest"
        return json.dumps(self._by_topic())

    def of_topics(self, topics: list[str]) -> StartOffsets:
        """Return a copy restricted to the given topics."""
        return StartOffsets(
            {tp: offset for tp, offset in self.by_partition.items() if tp[0] in topics},
            self.default,
        )

    def pin(self, messages: DataFrame, checkpoint: Location) -> StartOffsets:
        """Return the checkpoint's starting offsets, resolving and saving them on the first run.

        "Latest" resolves to the end offsets of the currently available ``messages``. Restarts reuse
        the saved offsets, so they never skip ahead.
        """
        resolved_offsets = self.pinned_in(checkpoint)
        if resolved_offsets is None:
            resolved_offsets = self._resolve_latest(messages)
            (checkpoint / _START_OFFSETS_FILE).create_text(str(resolved_offsets))
        return resolved_offsets

    def reached(self, topics: Iterable[str] | None = None) -> Column:
        """Build a predicate for rows at or after their partition's start offset. "Latest" matches no rows.

        Passing ``topics`` limits it to those topics and adds pushdown bounds, so scans can skip the backlog.
        """
        if not self.by_partition:
            return lit(self.default == EARLIEST)
        start_offset = self._start()
        exact_filter = (start_offset == EARLIEST) | (
            (start_offset != LATEST) & (col("offset") >= start_offset)
        )
        return (
            exact_filter
            if topics is None
            else _by_topic(topics, self._lower_bound) & exact_filter
        )

    def not_reached(self, topics: Iterable[str]) -> Column:
        """Negate :meth:`reached`, adding pushdown bounds so scans can skip data after the backlog."""
        return _by_topic(topics, self._upper_bound) & ~self.reached()

    def _start(self) -> Column:
        """Look up each row's start offset. Spark map lookups are linear, so partitions are hashed into small maps."""
        buckets = {
            topic: [{} for _ in offsets] for topic, offsets in self._by_topic().items()
        }
        for (topic, partition), offset in self.by_partition.items():
            buckets[topic][partition % len(buckets[topic])][partition] = offset
        lookup = from_json(
            lit(json.dumps(buckets)), "map<string, array<map<string, bigint>>>"
        )[col("topic")]
        partition = col("partition")
        return coalesce(
            get(lookup, pmod(partition, size(lookup)))[partition.cast("string")],
            lit(self.default),
        )

    def _lower_bound(self, topic: str) -> Column:
        """Bound only the first contiguous range of listed partitions, since unlisted ones may start at any offset."""
        offsets = self._by_topic().get(topic, {})
        partitions = list(
            takewhile(offsets.__contains__, count(min(offsets, default=0)))
        )
        if not partitions or any(
            offsets[partition] == EARLIEST for partition in partitions
        ):
            return lit(True)
        min_offset = min(offsets[partition] for partition in partitions)
        return (
            (col("offset") >= min_offset)
            | (col("partition") < partitions[0])
            | (col("partition") > partitions[-1])
        )

    def _upper_bound(self, topic: str) -> Column:
        offsets = [self.default, *self._by_topic().get(topic, {}).values()]
        return lit(True) if LATEST in offsets else col("offset") < max(offsets)

    def _by_topic(self) -> dict[str, dict[int, int]]:
        offsets_by_topic: dict[str, dict[int, int]] = {}
        for (topic, partition), offset in sorted(self.by_partition.items()):
            offsets_by_topic.setdefault(topic, {})[partition] = offset
        return offsets_by_topic

    def _resolve_latest(self, messages: DataFrame) -> StartOffsets:
        if LATEST not in (self.default, *self.by_partition.values()):
            return self
        end_offsets = self.after(messages)
        offsets = {
            **dict.fromkeys(end_offsets.by_partition, self.default),
            **self.by_partition,
        }
        return StartOffsets(
            {
                tp: (
                    end_offsets.by_partition.get(tp, EARLIEST)
                    if offset == LATEST
                    else offset
                )
                for tp, offset in offsets.items()
            }
        )


def _by_topic(topics: Iterable[str], get_bound: Callable[[str], Column]) -> Column:
    return reduce(
        operator.or_,
        ((col("topic") == topic) & get_bound(topic) for topic in topics),
        lit(False),
    )
