"""Test that data per task stays bounded and results stay correct regardless of a micro-batch's file sizes."""

import pytest

from rowtide import FolderSource, Ingest, IngestSettings, StartOffsets
from rowtide.plans.sql import load_statements
from tests.support.cached_batches import assert_cached_in_small_tasks
from tests.support.messages import NOTES, deliver, make_note_change, make_messages
from tests.support.spark import multiset, collect_multiset


def test_backfill_is_cached_in_small_tasks(spark, tmp_path):
    deliver(
        tmp_path / "inbox",
        make_messages(
            NOTES,
            [make_note_change("c", lsn, lsn, str(lsn**20)) for lsn in range(1000)],
        ),
    )
    settings = IngestSettings.under(
        str(tmp_path / "out"),
        database=None,
        starting_offsets=StartOffsets.parse("latest"),
    )
    with assert_cached_in_small_tasks(spark):
        ingest = Ingest(
            spark, FolderSource(str(tmp_path / "inbox")), [NOTES], settings
        ).backfill()
    assert collect_multiset(ingest.archives[NOTES.name].read(), "offset") == multiset(
        *((offset,) for offset in range(1000))
    )
