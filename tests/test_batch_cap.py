"""Tests that the row limit and task count are applied per batch, regardless of the files present at startup."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from rowtide import DRAIN, FolderSource, Pace, StartOffsets
from rowtide.sources.messages import MESSAGE_ORDER
from rowtide.streaming.pieces import chunk_by_row_limit
from rowtide.streaming.runner import await_all, start_stream
from tests.support.messages import NOTES, deliver, make_messages


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def start(folder, inbox):
    def start_capped_stream(write_batch, cap, pace=DRAIN):
        checkpoint = folder / "checkpoint"
        messages = FolderSource(str(inbox)).stream(
            checkpoint, None, StartOffsets(), cap
        )
        return start_stream(
            messages,
            chunk_by_row_limit(write_batch, checkpoint, cap, MESSAGE_ORDER, with_task),
            checkpoint,
            pace,
        )

    return start_capped_stream


def with_task(rows):
    return rows.withColumn("task", spark_partition_id())


def make_recording_writer(written):
    return lambda rows, batch_id: written.append(
        (batch_id.number, batch_id.piece, sorted(row.offset for row in rows.collect()))
    )


def make_tombstones(first_offset, count):
    return make_messages(NOTES, [None] * count, first_offset)


def test_large_file_with_many_duplicates_is_chunked_in_order(inbox, start):
    written = []
    deliver(inbox, reversed(make_tombstones(0, 12) + make_tombstones(5, 1) * 13))
    await_all([start(make_recording_writer(written), cap=10)])
    assert written == [
        (0, 0, [0, 1, 2, 3, 4] + [5] * 5),
        (0, 1, [5] * 9 + [6]),
        (0, 2, [7, 8, 9, 10, 11]),
    ]


def test_small_files_are_combined_into_one_batch(inbox, start):
    written = []
    await_all([start(make_recording_writer(written), cap=10)])
    for offset in range(5):
        deliver(inbox, make_tombstones(offset, 1))
    await_all([start(make_recording_writer(written), cap=10)])
    assert written == [(0, 0, [0, 1, 2, 3, 4])]


@pytest.mark.parametrize("at_start", [0, 1], ids=["empty folder", "tiny file"])
def test_large_file_after_startup_respects_row_limit_and_uses_all_cores(
    spark, inbox, start, at_start
):
    n_cores = min(8, spark.sparkContext.defaultParallelism)
    chunk_stats = []

    def record_chunk_stats(rows, batch_id):
        chunk_stats.append(
            tuple(rows.select(F.count("*"), count_distinct("task")).first())
        )

    if at_start:
        deliver(inbox, make_tombstones(0, 1))
    query = start(record_chunk_stats, 20_000, Pace("100 milliseconds"))
    try:
        query.processAllAvailable()
        for count in (20_000, 40_000):
            deliver(inbox, make_tombstones(count, count))
            query.processAllAvailable()
    finally:
        query.stop()
    assert chunk_stats[at_start:] == [(20_000, n_cores)] * 3


def test_replay_resumes_at_failed_chunk_with_original_row_limit(inbox, start):
    written = []

    def fail_on_second_chunk(rows, batch_id):
        if batch_id.piece == 1:
            raise RuntimeError("crash")

    deliver(inbox, make_tombstones(0, 5))
    with pytest.raises(StreamingQueryException, match="crash"):
        await_all([start(fail_on_second_chunk, cap=2)])
    await_all([start(make_recording_writer(written), cap=None)])
    assert written == [(0, 1, [2, 3]), (0, 2, [4])]
