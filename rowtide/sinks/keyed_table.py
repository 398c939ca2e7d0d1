"""A Parquet table with one row per key, whose write cost scales with batch size rather than table size."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.operators.merging import widen_schema
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.storage import (
    SUCCESS_MARKER,
    Location,
    ManagedFolder,
    create_staging_folder,
    writer_with_success_marker,
    empty_dataframe,
)

# A part's folder name encodes its version range and the last batch in that range.
_PART_NAME_PATTERN = re.compile(
    r"v(?P<first>\d+)-(?P<last>\d+)-(?P<batch>.+)-[0-9a-f]+"
)

REWRITE_BELOW_SETTING = "spark.rowtide.rewritePartsBelowBytes"
_DEFAULT_REWRITE_BELOW_BYTES = 16 << 20

Combiner = Callable[[DataFrame], DataFrame]


@dataclass
class TablePart:
    """A committed folder that holds the merged rows of versions ``first`` through ``last``."""

    location: Location
    first: int
    last: int
    batch: str
    written_schema: StructType | None = None

    @cached_property
    def size(self) -> int:
        return self.location.size()

    @cached_property
    def schema(self) -> StructType:
        return (
            self.written_schema
            or self.location.spark.read.parquet(self.location.path).schema
        )


class KeyedTable:
    """A merge-on-read table: a base part and a few smaller deltas, which ``combine`` reduces to one row per key.

    Parquet cannot be updated in place, and rewriting a large table for every small batch does not
    scale. Each write therefore creates one new part, compacting into it only the trailing parts, starting
    at the first that is small or no larger than all newer parts combined. A small table always has one
    part, and a large table's part count grows logarithmically with its size.

    ``combine`` must give the same result however its input is split and recombined. A part becomes visible
    once its success marker exists, so readers see only complete batches. Concurrent writers are not supported.
    """

    def __init__(
        self,
        location: Location,
        combine: Combiner,
        keep_seconds: float = 3600,
        order: Sequence[str] = (),
    ):
        """Superseded parts are retained for ``keep_seconds`` for active readers. Files are sorted by ``order``."""
        self.location = location
        self._order = order
        self._combine = combine
        self._keep_seconds = keep_seconds
        self._known: dict[str, TablePart] = {}
        self._replaced: list[tuple[float, ManagedFolder]] = []

    def parts(self) -> list[TablePart]:
        """Return the table's active parts, oldest first, or an empty list if it does not exist."""
        parts: list[TablePart] = []
        for name_match in sorted(
            self._names(), key=lambda name_match: int(name_match["last"]), reverse=True
        ):
            is_superseded = parts and int(name_match["last"]) >= parts[0].first
            if not is_superseded and (part := self._finished_part(name_match)):
                parts.insert(0, part)
        return parts

    def stale_folders(self) -> list[str]:
        """Return the folders that were superseded or left by a failed write. New queries do not read them."""
        version = self.version()
        candidate_paths = {
            (self.location / name_match.string).path
            for name_match in self._names()
            if int(name_match["last"]) <= version
        }
        return sorted(candidate_paths - {part.location.path for part in self.parts()})

    def exists(self) -> bool:
        return bool(self.parts())

    def version(self) -> int:
        """Return the number of writes committed so far."""
        return max((part.last for part in self.parts()), default=0)

    def has(self, batch: BatchId) -> bool:
        """Return whether this batch was the last one written."""
        return any(part.batch == str(batch) for part in self.parts()[-1:])

    def read(self) -> DataFrame:
        parts = self._existing_parts()
        df = self._scan(parts, parts[-1].schema)
        return df if len(parts) == 1 else self._combine(df)

    def read_uncombined(self) -> DataFrame:
        """Read all parts without merging or shuffling. A key can appear once per part."""
        parts = self._existing_parts()
        return self._scan(parts, parts[-1].schema)

    def write(
        self, df: DataFrame, batch: BatchId | None = None, unique: bool = False
    ) -> None:
        """Merge rows into the table unless ``batch`` is a replay. New columns are added to the schema.

        Rows that are ``unique`` by key are not shuffled, unless older parts are compacted with them.
        """
        if batch is not None and self.has(batch):
            return
        parts = self.parts()
        parts_to_compact = self._outgrown(parts)
        if parts:
            existing_df = self._scan(
                parts_to_compact, widen_schema(parts[-1].schema, df.schema)
            )
            df = existing_df.unionByName(df, allowMissingColumns=True)
        self._commit(
            df if unique and not parts_to_compact else self._combine(df),
            parts,
            parts_to_compact,
            batch,
        )

    def draft(self, df: DataFrame) -> CommitCallback:
        """Stage rows that are unique by chunk and key in one job, and return a callback that commits one chunk.

        Each chunk becomes a separate part, so call :meth:`fold` periodically to compact them.
        """
        parts = self.parts()
        if parts:
            empty_df = self._scan([], widen_schema(parts[-1].schema, df.schema))
            df = empty_df.unionByName(df, allowMissingColumns=True)
        staging_folder, schema = (
            create_staging_folder(self.location),
            df.drop(CHUNK_COLUMN).schema.toNullable(),
        )
        sorted_df = df.hint("rebalance", CHUNK_COLUMN).sortWithinPartitions(
            CHUNK_COLUMN, *self._order
        )
        sorted_df.write.partitionBy(CHUNK_COLUMN).parquet(staging_folder.path)
        version, last_batch = (parts[-1].last, parts[-1].batch) if parts else (0, None)

        def commit(batch: BatchId) -> None:
            nonlocal version
            chunk_folder = staging_folder / f"{CHUNK_COLUMN}={batch.piece}"
            if str(batch) != last_batch and chunk_folder.exists():
                version += 1
                folder = ManagedFolder(self.location, f"v{version}-{version}-{batch}")
                chunk_folder.move_to(folder)
                (folder / SUCCESS_MARKER).create_text("")
                self._known[folder.name] = TablePart(
                    folder, version, version, str(batch), schema
                )

        return commit

    def fold(self) -> None:
        """Compact the newest parts using the same policy as :meth:`write`."""
        parts = self.parts()
        parts_to_compact = self._outgrown(parts)
        if len(parts_to_compact) > 1:
            self._commit(
                self._combine(self._scan(parts_to_compact, parts[-1].schema)),
                parts,
                parts_to_compact,
                None,
            )

    def rewrite(self, predicate: str = "true") -> None:
        """Compact the whole table into one part for the fastest reads, keeping only rows that match ``predicate``."""
        parts = self.parts()
        self._commit(self.read().where(predicate), parts, parts, None)

    def _commit(
        self,
        df: DataFrame,
        parts: list[TablePart],
        parts_to_compact: list[TablePart],
        batch: BatchId | None,
    ) -> None:
        last_version = parts[-1].last + 1 if parts else 1
        first_version = parts_to_compact[0].first if parts_to_compact else last_version
        last_batch = str(batch or (parts[-1].batch if parts else "load"))
        folder = ManagedFolder(
            self.location, f"v{first_version}-{last_version}-{last_batch}"
        )
        if self._order:
            partitioned_df = (
                df.repartitionByRange(*self._order)
                if any(map(self._is_large, parts_to_compact))
                else df
            )
            df = partitioned_df.sortWithinPartitions(*self._order)
        writer_with_success_marker(df).parquet(folder.path)
        self._known[folder.name] = TablePart(
            folder, first_version, last_version, last_batch, df.schema.toNullable()
        )
        self._retire([part.location for part in parts_to_compact])

    def _retire(self, folders: list[Location], at_once: bool = False) -> None:
        """Delete superseded folders once their retention period expires. Folders from earlier runs are not deleted."""
        now = time.monotonic()
        self._replaced += [
            (now + self._keep_seconds, folder)
            for folder in folders
            if isinstance(folder, ManagedFolder)
        ]
        while self._replaced and (at_once or self._replaced[0][0] < now):
            _, folder = self._replaced.pop(0)
            folder.remove()
            self._known.pop(folder.name, None)

    def _is_large(self, part: TablePart) -> bool:
        return part.size >= int(
            self.location.spark.conf.get(
                REWRITE_BELOW_SETTING, str(_DEFAULT_REWRITE_BELOW_BYTES)
            )
        )

    def _outgrown(self, parts: list[TablePart]) -> list[TablePart]:
        for index, part in enumerate(parts):
            if not self._is_large(part) or part.size <= sum(
                newer_part.size for newer_part in parts[index + 1 :]
            ):
                return parts[index:]
        return []

    def _scan(self, parts: list[TablePart], schema: StructType) -> DataFrame:
        spark = self.location.spark
        paths = [part.location.path for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _existing_parts(self) -> list[TablePart]:
        if parts := self.parts():
            return parts
        raise FileNotFoundError(f"no table at {self.location.path}")

    def _names(self) -> list[re.Match[str]]:
        return [
            name_match
            for name_match in map(_PART_NAME_PATTERN.fullmatch, self.location.names())
            if name_match
        ]

    def _finished_part(self, name_match: re.Match[str]) -> TablePart | None:
        folder = self.location / name_match.string
        if name_match.string not in self._known and folder.is_complete():
            self._known.setdefault(
                name_match.string,
                TablePart(
                    folder,
                    int(name_match["first"]),
                    int(name_match["last"]),
                    name_match["batch"],
                ),
            )
        return self._known.get(name_match.string)
