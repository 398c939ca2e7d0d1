"""Split micro-batches into chunks that respect the row limit, and repartition them for parallelism.

A file source cannot split a file across batches, and reads a large file in only a few tasks, so every batch
is counted on arrival. A batch over the limit is processed in chunks, which the outputs treat as separate batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rowtide.operators.running_totals import with_chunk_id
from rowtide.operators.skew import repartition_by_size
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, BatchWriter
from rowtide.storage import (
    Location,
    ManagedFolder,
    cached,
    scratch_scope,
    materialize,
    materialize_by,
)

_ROWS_PER_TASK = 2_500
_MIN_SPEEDUP = 2

# Takes rows tagged with a chunk ID, commits the given chunks in order, and yields each one once it is committed.
ChunkWriter = Callable[[DataFrame, Sequence[BatchId]], Iterator[BatchId]]


class ChunkedBatchWriter:
    """Writes the chunks of a batch sequentially, and stores a completion marker for each in the checkpoint.

    After a failure Spark redelivers the whole batch, but only the interrupted chunk is replayed.
    """

    def __init__(self, checkpoint: Location) -> None:
        self._location = checkpoint / "pieces"
        self._own_notes: ManagedFolder | None = None

    def write(
        self,
        df: DataFrame,
        chunk_column: str,
        chunk_ids: Iterable[int],
        write: BatchWriter,
        batch: BatchId,
    ) -> None:
        """For each pending chunk, write the rows that have its ID in ``chunk_column``, dropping that column."""
        marker_dir = self._notes(batch)
        completed = set(marker_dir.names())
        for chunk_id, chunk_df in materialize_by(
            df,
            chunk_column,
            [name for name in map(str, chunk_ids) if name not in completed],
        ).items():
            with scratch_scope():
                write(chunk_df, replace(batch, piece=int(chunk_id)))
            (marker_dir / chunk_id).create_folder()

    def write_drafted(
        self,
        df: DataFrame,
        chunk_ids: Iterable[int],
        write: ChunkWriter,
        batch: BatchId,
    ) -> None:
        """Like :meth:`write`, for a writer that stages the files for all chunks in a few shared Spark jobs."""
        marker_dir = self._notes(batch)
        completed = set(marker_dir.names())
        if pending := [
            replace(batch, piece=chunk_id)
            for chunk_id in chunk_ids
            if str(chunk_id) not in completed
        ]:
            for committed in write(
                materialize(df.where(col(CHUNK_COLUMN) >= pending[0].piece)), pending
            ):
                (marker_dir / str(committed.piece)).create_folder()

    def cap_for(self, batch: BatchId, cap: int | None) -> int | None:
        """Pin and return the batch's row limit, so a replay yields the same chunks even if the setting has changed."""
        cap_file = self._notes(batch) / "cap"
        if not cap_file.exists():
            cap_file.create_text(str(cap or 0))
            return cap
        return int(cap_file.read_text()) or None

    def _notes(self, batch: BatchId) -> Location:
        if existing_dirs := self._location.names(f"{batch.number}-*"):
            return self._location / existing_dirs[0]
        if self._own_notes:
            self._own_notes.remove()
        self._own_notes = ManagedFolder(self._location, str(batch.number))
        self._own_notes.create_folder()
        return self._own_notes


def chunk_by_row_limit(
    write: BatchWriter,
    checkpoint: Location,
    cap: int | None,
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    write_chunks: ChunkWriter | None = None,
) -> BatchWriter:
    """Return a writer that writes at most ``cap`` rows at a time and skips empty batches.

    ``transform`` must map rows one-to-one, as parsing does. It runs once per batch, across all cores. Chunks
    follow the ``order`` columns, on which only duplicate rows may tie. The batch is cached so the source
    is read once; its size is bounded by the source's rate limit. It must come from the source unshuffled.

    A batch over the limit goes to ``write_chunks``, if provided, to avoid separate Spark jobs for every chunk.
    """
    chunked_writer = ChunkedBatchWriter(checkpoint)

    def write_in_chunks(
        chunked_df: DataFrame, batch: BatchId, chunk_ids: range
    ) -> None:
        if write_chunks:
            chunked_writer.write_drafted(chunked_df, chunk_ids, write_chunks, batch)
        else:
            chunked_writer.write(
                chunked_df.hint("rebalance", CHUNK_COLUMN),
                CHUNK_COLUMN,
                chunk_ids,
                write,
                batch,
            )

    def write_with_row_limit(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(repartition_by_size(batch_df)) as df:
            partition_counts = df.groupBy(spark_partition_id()).count()
            n_rows, max_partition_rows = partition_counts.select(
                F.sum("count"), F.max("count")
            ).first()
            if not n_rows:
                return
            n_tasks = min(
                df.sparkSession.sparkContext.defaultParallelism,
                ceil(n_rows / _ROWS_PER_TASK),
            )
            transformed_df = transform(
                df.repartition(n_tasks)
                if max_partition_rows * n_tasks >= _MIN_SPEEDUP * n_rows
                else df
            )
            limit = chunked_writer.cap_for(batch, cap)
            if limit is None or n_rows <= limit:
                write(transformed_df, batch)
            else:
                chunked_df = with_chunk_id(
                    transformed_df, df.select(*order), limit, CHUNK_COLUMN
                )
                write_in_chunks(chunked_df, batch, range(ceil(n_rows / limit)))

    return write_with_row_limit


def chunk_by_column(
    write: BatchWriter, checkpoint: Location, chunk_column: str
) -> BatchWriter:
    """Return a writer for rows batched upstream: one chunk per value of an integer column, in ascending order."""
    chunked_writer = ChunkedBatchWriter(checkpoint)

    def write_in_chunks(df: DataFrame, batch: BatchId) -> None:
        chunk_id_rows = (
            df.select(chunk_column).distinct().orderBy(chunk_column).toLocalIterator()
        )
        chunked_writer.write(
            df, chunk_column, (chunk_id for (chunk_id,) in chunk_id_rows), write, batch
        )

    return write_in_chunks
