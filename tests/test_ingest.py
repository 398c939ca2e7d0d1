import logging
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rowtide import (
    DRAIN,
    FolderSource,
    Ingest,
    IngestSettings,
    Location,
    Pace,
    StartOffsets,
)
from rowtide.sinks.messages import write_topics
from tests.support.messages import (
    NOTES,
    deliver,
    make_messages_df,
    make_note_change,
    make_messages,
)
from tests.support.spark import multiset, list_data_files, collect_multiset

MEMOS = replace(NOTES, name="memos", namespace="office")
NEW_YEAR_MS = 1_735_689_600_000


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def ingest(spark, inbox, tmp_path):
    """Return a factory that creates a new Ingest over the same directories on each call, simulating a restart."""

    def make_ingest(tables=(NOTES,), listener=None, **settings):
        settings = IngestSettings.under(
            str(tmp_path / "lake"), **{"pace": DRAIN, "database": None, **settings}
        )
        return Ingest(spark, FolderSource(str(inbox)), tables, settings, listener)

    return make_ingest


def offsets(log):
    return sorted(row.offset for row in log.read().collect())


@pytest.mark.usefixtures("far_from_utc")
def test_messages_are_routed_to_correct_sinks(spark, inbox, ingest, tmp_path):
    values = [
        make_note_change("c", 1, 1, ts_ms=NEW_YEAR_MS - 1),
        make_note_change("c", 2, 2, ts_ms=NEW_YEAR_MS),
        None,
        "",
        make_note_change("t", 3, 3),
    ]
    deliver(
        inbox,
        make_messages(NOTES, values)
        + make_messages(
            replace(NOTES, name="notes_audit"), [make_note_change("c", 9, 9), None]
        ),
    )
    completed_job = ingest(database="ingested").run()

    assert collect_multiset(spark.table("ingested.notes"), "id") == multiset((1,), (2,))
    assert collect_multiset(
        completed_job.archives["notes"].read(),
        "offset",
        "op_label",
        "make_date(year, month, day)",
    ) == multiset(
        (0, "INSERT", date(2024, 12, 31)),
        (1, "INSERT", date(2025, 1, 1)),
        (3, "UNKNOWN", None),
        (4, "UNKNOWN", date(2025, 1, 2)),
    )
    assert collect_multiset(
        completed_job.dead_letters.read(), "offset", "raw_value", "failure_reason"
    ) == multiset(
        (2, None, "null_value_or_parse_error"),
        (3, "", "null_value_or_parse_error"),
        (4, values[4], "unknown_op"),
    )
    assert list_data_files(tmp_path / "lake/raw/notes/year=2024/month=12/day=31")


def test_failure_in_one_table_stops_all_streams(spark, inbox, ingest):
    def fail_on_memos(events_df, batch_id, seconds_by_output):
        if "raw/memos" in seconds_by_output:
            raise RuntimeError("crash")

    deliver(inbox, make_messages(MEMOS, [make_note_change("c", 1)]))
    with pytest.raises(StreamingQueryException, match="crash"):
        ingest(
            [NOTES, MEMOS], fail_on_memos, pace=Pace("1 second", None), outputs=["raw"]
        ).run()
    assert not spark.streams.active


def test_processing_time_trigger_ingests_messages_as_they_arrive(inbox, ingest):
    job = ingest(pace=Pace("100 milliseconds"), outputs=["current"])
    with job.running() as (query,):
        for lsn in (1, 2):
            deliver(
                inbox,
                make_messages(NOTES, [make_note_change("u", lsn)], first_offset=lsn),
            )
            query.processAllAvailable()
            assert collect_multiset(job.states["notes"].read(), "text") == multiset(
                (f"u@{lsn}",)
            )
    assert not query.isActive


def test_discovers_topic_directories_created_after_startup(spark, inbox, ingest):
    job = ingest(pace=Pace("100 milliseconds"), outputs=["raw"])
    with job.running() as (query,):
        write_topics(
            make_messages_df(spark, make_messages(NOTES, [make_note_change("c", 1)])),
            Location(spark, str(inbox)),
        )
        query.processAllAvailable()
    assert offsets(job.archives["notes"]) == [0]


def test_batch_without_rows_for_a_table_writes_nothing(inbox, ingest, tmp_path):
    deliver(inbox, make_messages(MEMOS, [make_note_change("c", 1)]))
    ingest().run()
    assert [entry.name for entry in (tmp_path / "lake").iterdir()] == ["checkpoints"]


def test_each_batch_reports_its_upserts_and_deletes(inbox, ingest, tmp_path, caplog):
    first_batch = [
        make_note_change("c", 5, 1),
        make_note_change("u", 6, 1),
        make_note_change("c", 5, 2),
        make_note_change("c", 5, 3),
        make_note_change("d", 5, 9),
    ]
    deliver(
        inbox,
        make_messages(
            NOTES,
            [
                *first_batch,
                make_note_change("u", 1, 1),
                make_note_change("d", 7, 2),
                make_note_change("u", 7, 3),
                None,
            ],
        ),
    )
    with caplog.at_level(logging.INFO, "rowtide"):
        completed_job = ingest(
            pace=Pace(None, 5),
            outputs=["current"],
            merge_log_path=str(tmp_path / "merges"),
        ).run()
    assert "of notes: 5 events, 3 upserted keys, 1 deleted keys" in caplog.text
    assert collect_multiset(completed_job.merge_logs["notes"].read()) == multiset(
        (0, 0, 5, 3, 1, 3, 0, 0, 3), (0, 1, 4, 2, 1, 0, 1, 1, 2)
    )


def test_latest_starting_offsets_skip_backlog_only_on_first_run(inbox, ingest):
    settings = {"starting_offsets": StartOffsets.parse("latest"), "outputs": ["raw"]}
    deliver(
        inbox,
        make_messages(
            NOTES, [make_note_change("c", 1), make_note_change("u", 2)], first_offset=10
        ),
    )
    ingest(**settings).run()
    deliver(
        inbox,
        make_messages(NOTES, [make_note_change("u", 2), make_note_change("u", 3)], 11)
        + make_messages(NOTES, [make_note_change("c", 4, 2)], partition=1),
    )
    assert offsets(ingest(**settings).run().archives["notes"]) == [0, 12]


def test_backfill_and_stream_cover_all_messages_without_overlap(inbox, ingest):
    settings = {"starting_offsets": StartOffsets({(NOTES.topic, 0): 2})}
    deliver(
        inbox,
        make_messages(
            NOTES, [make_note_change("u", 9), None, make_note_change("u", 3), None]
        ),
    )
    assert offsets(ingest(**settings).backfill().archives["notes"]) == [0]
    completed_job = ingest(**settings).backfill().run()
    assert (
        offsets(completed_job.archives["notes"]),
        offsets(completed_job.dead_letters),
    ) == ([0, 2], [1, 3])
    assert collect_multiset(completed_job.states["notes"].read(), "text") == multiset(
        ("u@9",)
    )


def test_subscription_requires_exact_topic_match(ingest):
    assert ingest(
        [NOTES, MEMOS], topics=[MEMOS.topic, f"{NOTES.topic}_audit"]
    ).tables == [MEMOS]


@pytest.mark.parametrize(
    "mistake",
    [
        {"topics": ["elsewhere"]},
        {"outputs": ["everything"]},
        {"archive_format": "iceberg"},
        {"tables": [NOTES, replace(NOTES, namespace="staging")]},
    ],
    ids=lambda invalid_settings: next(iter(invalid_settings)),
)
def test_invalid_settings_are_rejected_before_any_write(ingest, tmp_path, mistake):
    with pytest.raises(ValueError):
        ingest(**mistake)
    assert not (tmp_path / "lake").exists()
