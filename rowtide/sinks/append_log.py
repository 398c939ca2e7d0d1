"""An append-only table with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.sinks.log_stores import FileStore, open_store
from rowtide.storage import Location, ManagedFolder, empty_dataframe
from rowtide.tables import schema_ddl


class AppendLog:
    """An append-only table, shared by the streams and batch loads of one process.

    Spark's streaming file sink supports a single query and hides files added by other writers, so each
    batch uses a regular Spark append instead. A marker folder (the receipt) is created before the write,
    and a commit marker (the signature) is added to it afterwards. Replaying a committed batch is a no-op.
    Replaying an uncommitted batch appends only the rows that the interrupted attempt did not write.
    """

    def __init__(
        self,
        location: Location,
        columns: Mapping[str, str],
        data_format: str = "parquet",
        partition_by: Sequence[str] = (),
        identity: Sequence[str] = (),
        catalog_name: str | None = None,
    ) -> None:
        """``identity`` lists the key columns used to match rows on replay. Set it if other columns can change.

        A ``data_format`` that is not a file format requires a ``catalog_name`` of the form ``database.table``.
        """
        self.location = location
        self.columns = columns
        self._store = open_store(
            location, columns, data_format, partition_by, catalog_name
        )
        self._identity = list(identity or columns)
        self._receipt_folder = location / "_batches"
        self._receipts: dict[tuple[str, str], ManagedFolder] = {}
        self._one_write = Lock()

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. The result is empty if no batch has been written."""
        return (
            empty_dataframe(self.location.spark, schema_ddl(self.columns))
            if self.is_new()
            else self._store.read()
        )

    def is_new(self) -> bool:
        """Return True if no write to the log has ever started."""
        return not self._store.exists()

    def size(self) -> int:
        """Return the stored size in bytes."""
        return 0 if self.is_new() else self.location.size()

    def has(self, batch: BatchId, signature: str = "done") -> bool:
        """Return whether the batch is committed. Only reliable for a writer's latest batch."""
        return any(
            (marker_folder / signature).exists()
            for marker_folder in self._receipts_of(batch)
        )

    def append(self, df: DataFrame, batch: BatchId, signature: str = "done") -> None:
        """Append the rows unless the batch is already committed.

        Callers that write separate parts of the same batch must each use a different ``signature``.
        """
        if self.has(batch, signature):
            return
        df = df.select(*self.columns)
        with self._one_write:
            self._store.prepare()
            if self._receipts_of(batch):
                df = self._beyond(df, self._store.read_batch(str(batch)))
            with self._receipted(batch, signature):
                self._store.add(df, str(batch))

    @property
    def can_draft(self) -> bool:
        """Whether writes can be staged. False for table formats, which write and commit files in one step."""
        return isinstance(self._store, FileStore)

    def draft_appends(self, df: DataFrame, signature: str = "done") -> CommitCallback:
        """Stage rows tagged with a chunk number in one job, and return a callback that commits one chunk."""
        staging_store = self._store.draft(df.select(*self.columns, CHUNK_COLUMN))

        def commit(batch: BatchId) -> None:
            chunk = staging_store.piece(batch.piece)
            if not chunk.exists():
                return
            if self._receipts_of(batch):
                self.append(chunk.read(), batch, signature)
            else:
                with self._one_write, self._receipted(batch, signature):
                    self._store.take(chunk, str(batch))

        return commit

    def create(self, df: DataFrame) -> None:
        """Create the log in a single write. It must not already exist."""
        self._store.create(df.select(*self.columns))

    @contextmanager
    def _receipted(self, batch: BatchId, signature: str) -> Iterator[None]:
        marker_folder = ManagedFolder(self._receipt_folder, str(batch))
        marker_folder.create_folder()
        yield
        (marker_folder / signature).create_folder()
        self._keep_only(marker_folder, (batch.writer, signature))

    def _receipts_of(self, batch: BatchId) -> list[Location]:
        return [
            self._receipt_folder / name
            for name in self._receipt_folder.names(f"{batch}-*")
        ]

    def _beyond(self, df: DataFrame, written_df: DataFrame) -> DataFrame:
        """Return the rows not yet written. Duplicates are numbered so the anti join matches them one to one."""
        row_number = F.row_number().over(
            Window.partitionBy(*self._identity).orderBy(*self._identity)
        )
        df, written_df = (
            side.withColumn("_copy", struct(*self._identity, row_number))
            for side in (df, written_df)
        )
        return df.join(written_df, "_copy", "left_anti").drop("_copy")

    def _keep_only(
        self, marker_folder: ManagedFolder, caller_key: tuple[str, str]
    ) -> None:
        """Replace the caller's previous marker folder, since only its latest batch can be replayed."""
        if caller_key in self._receipts:
            self._receipts[caller_key].remove()
        self._receipts[caller_key] = marker_folder
