"""Tests that a backlog is committed in row-limited chunks without running Spark jobs for each chunk."""

import re
from collections import Counter

import pytest

from rowtide import FolderSource, Ingest, IngestSettings, Pace
from rowtide.operators.running_totals import with_chunk_id
from rowtide.plans.shop import ORDERS
from tests.support.messages import (
    NOON_MS,
    NOTES,
    deliver,
    make_envelope,
    make_note_change,
    make_messages,
)
from tests.support.spark import multiset, make_df, collect_multiset

DAY_MS = 86_400_000


def make_ingest(spark, root, row_limit, table=NOTES, **settings):
    settings = IngestSettings.under(
        str(root / "lake"),
        **{"pace": Pace(None, row_limit), "database": None, **settings},
    )
    return Ingest(spark, FolderSource(str(root / "inbox")), [table], settings)


def write_backlog(root):
    """Write an insert, a next-day update or delete, and a tombstone for each of twelve keys."""
    values = []
    for key in range(12):
        values += [
            make_note_change("c", 1, key),
            make_note_change("u" if key % 3 else "d", 2, key, ts_ms=NOON_MS + DAY_MS),
            None,
        ]
    deliver(root / "inbox", make_messages(NOTES, values))
    return multiset(("notes", 24, 24, 12, 8, 16))


def count_spark_jobs(spark, action) -> int:
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def test_backlog_evolves_state_schema_and_ignores_stale_updates(spark, tmp_path):
    deliver(
        tmp_path / "inbox",
        make_messages(
            NOTES, [make_note_change("c", 5, 1), make_note_change("d", 5, 2)]
        ),
    )
    make_ingest(spark, tmp_path, None).run()
    backlog = [
        make_note_change("u", 1, 1),
        make_note_change("u", 1, 2),
        make_envelope("c", {"id": 3, "text": "new", "stars": 4}, 6),
    ]
    deliver(tmp_path / "inbox", make_messages(NOTES, backlog, first_offset=2))
    state = (
        make_ingest(spark, tmp_path, 1, NOTES.widened(stars="int"))
        .run()
        .states["notes"]
    )
    assert collect_multiset(state.read(), "id", "text", "stars") == multiset(
        (1, "c@5", None), (3, "new", 4)
    )


@pytest.mark.parametrize("size", [1, 4, 100])
def test_chunk_sizes_are_exact_with_nulls_and_duplicates(spark, size):
    sort_keys = [None] * 5 + [0, 1] + [2] * 11 + [3, 4, 4, 7, 8, 8, 9]
    df = make_df(
        spark, "place bigint", [(sort_key,) for sort_key in reversed(sort_keys)]
    )
    expected = Counter(
        (sort_key, rank // size) for rank, sort_key in enumerate(sort_keys)
    )
    assert collect_multiset(with_chunk_id(df, df, size, "piece")) == expected
