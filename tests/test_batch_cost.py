"""Tests that a small batch avoids a full scan of a large history, even with a late change and a null LSN."""

import pytest
from pyspark.sql.functions import coalesce, col, lit

from rowtide import DRAIN, FolderSource, StartOffsets
from rowtide.operators.key_ranges import KeyRanges
from rowtide.operators.parsing import parse_messages, validate_parsed
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import REWRITE_BELOW_SETTING
from rowtide.streaming.feed import DeduplicatedFeed
from rowtide.streaming.history import ColumnHistory
from rowtide.streaming.runner import await_all
from rowtide.streaming.totals import LiveTotals
from tests.support.messages import (
    NOTES,
    deliver,
    make_events_df,
    make_note_change,
    make_messages,
)
from tests.support.spark import multiset, configured, make_df, collect_multiset

N_KEYS = 10_000
SMALL_BATCH = [
    make_note_change("u", 5, key=17),
    make_note_change("u", None, key=5_000),
    make_note_change("u", 10**6, key=N_KEYS - 1),
]


@pytest.fixture(autouse=True)
def small_pages(spark):
    with configured(
        spark, {REWRITE_BELOW_SETTING: "0", "parquet.page.row.count.limit": "100"}
    ):
        yield


def count_scanned_rows(spark, action) -> int:
    """Run ``action`` and return the number of rows its stages read from files."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_latest_stage_id() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        latest_job_id = spark_context.statusStore().jobsList(None).head().jobId()
        return max(
            spark.sparkContext.statusTracker().getJobInfo(latest_job_id).stageIds
        )

    previous_stage_id = get_latest_stage_id()
    action()
    stage_ids = range(previous_stage_id + 1, get_latest_stage_id() + 1)
    return sum(
        spark_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def long_history(spark):
    changes_df = spark.range(2 * N_KEYS).selectExpr(
        f"struct(id % {N_KEYS} AS id, STRING(id) AS text) AS after",
        "id AS offset",
        "0 AS partition",
        "'u' AS cdc_op",
    )
    ordering_columns = dict.fromkeys(
        ["src_lsn", "src_ts_ms", "cdc_ts_ms"], col("offset")
    )
    return validate_parsed(
        changes_df.withColumns(ordering_columns | {"before": col("after")}), NOTES
    )


@pytest.mark.parametrize(
    "view_at",
    [
        lambda folder: ColumnHistory(folder, NOTES, ["text"]),
        lambda folder: LiveTotals(folder, NOTES, ["text"], {}),
    ],
    ids=["history", "totals"],
)
def test_view_scans_only_pages_containing_batch_keys(spark, folder, view_at):
    view = view_at(folder)
    view.write(long_history(spark), BatchId("stream", 0))
    batch_df = make_events_df(spark, NOTES, SMALL_BATCH, 2 * N_KEYS)
    assert (
        0
        < count_scanned_rows(spark, lambda: view.write(batch_df, BatchId("stream", 1)))
        < N_KEYS / 5
    )


def test_feed_scans_only_new_messages(spark, folder, tmp_path):
    feed = DeduplicatedFeed(folder / "feed", NOTES)
    source = FolderSource(str(tmp_path / "inbox"))

    def process_available_messages():
        messages = source.stream(folder / "checkpoint", None, StartOffsets(), None)
        await_all(
            [
                feed.start(
                    parse_messages(messages, [NOTES]), folder / "checkpoint", DRAIN
                )
            ]
        )

    deliver(
        tmp_path / "inbox",
        make_messages(
            NOTES, [make_note_change("u", lsn, key=17) for lsn in range(1_000)]
        ),
    )
    process_available_messages()
    deliver(tmp_path / "inbox", make_messages(NOTES, SMALL_BATCH, 1_000))
    assert count_scanned_rows(spark, process_available_messages) == len(SMALL_BATCH)
    assert feed.read().count() == 1_002


@pytest.mark.parametrize("kind", ["bigint", "string", "double"])
def test_key_ranges_include_every_key_at_its_lower_bound(spark, kind):
    batch_df = spark.range(300).selectExpr(
        f"CAST(id * id AS {kind}) AS key", "nullif(id % 50, 7) AS floor"
    )
    ranges = KeyRanges(batch_df, "key", col("floor"))
    assert batch_df.where(ranges.may_hold(coalesce("floor", lit(-1)))).count() == 300


def test_late_key_does_not_affect_lower_bound_of_other_keys(spark):
    ranges = KeyRanges(
        make_df(spark, "key int, floor int", [(1, None), (5, 90)]), "key", col("floor")
    )
    df = make_df(
        spark, "key int, lsn int", [(key, lsn) for key in (1, 3, 5) for lsn in (10, 90)]
    )
    assert collect_multiset(df.where(ranges.may_hold(col("lsn")))) == multiset(
        (1, 10), (1, 90), (5, 90)
    )
