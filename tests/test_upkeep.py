from datetime import date, timedelta

import pytest

from rowtide import Lake
from rowtide.operators.dead_letters import STILL_DEAD, revalidate_dead_letters
from rowtide.operators.positions import (
    DataLossError,
    find_missing_offsets,
    find_arrival_gaps,
)
from rowtide.operators.retention import filter_retained_messages
from rowtide.plans import upkeep
from rowtide.plans.shop import ORDERS, TABLES
from rowtide.sinks.archive import Archive
from rowtide.sinks.archive_upkeep import compact, compact_all, redact_deleted_rows
from rowtide.sinks.batches import BatchId
from rowtide.sinks.dead_letters import DeadLetterLog
from rowtide.sinks.state import StateTable
from tests.support.messages import (
    NOON,
    NOTES,
    Message,
    make_envelope,
    make_events_df,
    make_messages_df,
    make_note_change,
)
from tests.support.spark import multiset, list_data_files, make_df, collect_multiset

MILLISECOND = timedelta(milliseconds=1)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("copies", [2, 30], ids=["few repeats", "flood of repeats"])
def test_compaction_removes_only_duplicate_offsets(spark, folder, copies):
    source = Lake(folder / "old", [NOTES])
    target = Lake(folder / "new", [NOTES])
    archive = source.archives["notes"]
    events_df = make_events_df(
        spark, NOTES, [make_note_change("c", 1), make_note_change("c", 1), "broken"]
    )
    archive.write(events_df, BatchId("load", 0))
    original_rows = collect_multiset(archive.read())
    archive.write(
        events_df.selectExpr("*", f"explode(sequence(2, {copies}))"), BatchId("load", 1)
    )

    report_df = compact_all(source, target)
    assert collect_multiset(report_df, "event_date", "n_rows", "n_removed") == multiset(
        (NOON.date(), 2, 2 * (copies - 1)), (None, 1, copies - 1)
    )
    assert collect_multiset(target.archives["notes"].read()) == original_rows
    assert archive.read().count() == 3 * copies


def test_compaction_splits_large_date_partition_by_target_file_size(
    spark, folder, tmp_path
):
    source = Archive(folder / "old")
    target = Archive(folder / "new")
    source.write(
        make_events_df(
            spark, NOTES, [make_note_change("c", lsn, lsn) for lsn in range(5_000)]
        ),
        BatchId("load"),
    )
    n_files = 2 * spark.sparkContext.defaultParallelism
    compact(source, target, target_file_bytes=source.size() // n_files + 1)
    assert len(list_data_files(tmp_path / "new")) == n_files


def test_redaction_removes_deleted_row_values_from_files(spark, folder, tmp_path):
    # The "secret" values are dummy test data.
    values = [
        make_note_change("c", 1, key=1, text="secret one"),
        make_note_change("d", 2, key=1),
        make_envelope("t", {"id": 1, "text": "secret two"}, 3),
        make_note_change("c", 1, key=2, text="kept"),
        make_note_change("d", 2, key=2),
        make_note_change("c", 3, key=2, text="back again"),
    ]
    source = Archive(folder / "old")
    target = Archive(folder / "new", "json")
    source.write(make_events_df(spark, NOTES, values), BatchId("load"))
    redact_deleted_rows(source, target, NOTES)
    assert collect_multiset(target.read(), "offset", "raw_value") == multiset(
        *enumerate([None] * 3 + values[3:])
    )
    assert not any(
        b"secret" in file.read_bytes()
        for file in (tmp_path / "new").rglob("*")
        if file.is_file()
    )


def test_read_dates_prunes_partitions_outside_range(spark, folder, tmp_path):
    archive = Archive(folder / "raw")
    day_ms = 86_400_000
    archive.write(
        make_events_df(
            spark,
            NOTES,
            [make_note_change("u", day, ts_ms=day * day_ms) for day in range(362, 368)],
        ),
        BatchId("load"),
    )
    for pruned_partition in ("year=1970/month=12/day=30", "year=1971/month=1/day=2"):
        for file in list_data_files(tmp_path / "raw" / pruned_partition):
            file.write_text("made unreadable for the test")
    assert collect_multiset(
        archive.read_dates(date(1970, 12, 31), date(1971, 1, 1)), "src_lsn"
    ) == multiset((364,), (365,))


def test_dead_letter_replay_recovers_mergeable_changes_only_once(
    spark, folder, awkward_shop
):
    outcomes_df = upkeep.replay_dead_letters(spark, str(awkward_shop), folder.path)
    recovered_df = spark.read.parquet((folder / "recovered").path).where(
        "table_name = 'orders'"
    )
    state = StateTable(folder / "orders", ORDERS)
    state.merge(recovered_df)
    recovered_ids = collect_multiset(
        outcomes_df.where(f"topic = '{ORDERS.topic}' AND id IS NOT NULL"), "id"
    )
    assert recovered_ids and set(collect_multiset(state.read_stored(), "id")) == set(
        recovered_ids
    )
    assert set(
        collect_multiset(
            revalidate_dead_letters(DeadLetterLog(folder / "dlq").read(), TABLES),
            "outcome",
        )
    ) == {(STILL_DEAD,)}


def test_retention_boundary_is_inclusive(spark):
    retention_ms_by_topic = {
        "short": 5,
        "none": 0,
        "huge": 2**63 - 1,
        "forever": -1,
        "default": None,
    }
    ages = [
        -MILLISECOND,
        5 * MILLISECOND,
        5.001 * MILLISECOND,
        timedelta(days=7),
        timedelta(days=7) + MILLISECOND,
    ]
    messages = [
        Message(topic, 0, offset, NOON - age, None, None)
        for topic in [*retention_ms_by_topic, "unlisted"]
        for offset, age in enumerate(ages)
    ]
    settings_df = make_df(
        spark, "topic string, retention_ms bigint", retention_ms_by_topic.items()
    )
    retained_df = filter_retained_messages(
        make_messages_df(spark, messages), settings_df, NOON
    )
    assert collect_multiset(retained_df.groupBy("topic").count()) == multiset(
        ("none", 1),
        ("short", 2),
        ("default", 4),
        ("unlisted", 4),
        ("huge", 5),
        ("forever", 5),
    )


def test_offset_gaps_are_found_across_bitmap_words_and_raise_only_if_requested(spark):
    offsets = [62, 63, 64, 64, 66, 127, 129, 2**62]
    messages_df = make_messages_df(
        spark, [Message("t", 0, offset, NOON, None, None) for offset in offsets]
    )
    assert collect_multiset(
        find_missing_offsets(messages_df), "first_missing", "last_missing"
    ) == multiset((65, 65), (67, 126), (128, 128), (130, 2**62 - 1))
    with pytest.raises(DataLossError):
        find_missing_offsets(messages_df, fail_on_data_loss=True)
    assert find_missing_offsets(
        messages_df.where("offset < 65"), fail_on_data_loss=True
    ).isEmpty()


def test_arrival_gaps_are_reported_only_above_threshold(spark):
    arrival_times = [
        NOON + millis * MILLISECOND for millis in (0, 999, 1999, 1999, 3000, 9000)
    ]
    messages_df = make_messages_df(
        spark,
        [
            Message("t", 0, offset, timestamp, None, None)
            for offset, timestamp in enumerate(arrival_times)
        ],
    )
    assert collect_multiset(
        find_arrival_gaps(messages_df, timedelta(seconds=1)), "silent_ms"
    ) == multiset((1001,), (6000,))
