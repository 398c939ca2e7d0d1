"""Test recovery from a crash between a view's two writes, and views that depend on change arrival order."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from rowtide import Table
from rowtide.operators.parsing import parse_messages
from rowtide.plans.live_views import stream_enrich_with_live_state
from rowtide.plans.shop import ORDERS, PRODUCTS
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.state import StateTable
from rowtide.streaming.enrichment import EnrichedChanges, Lookup
from rowtide.streaming.history import ColumnHistory
from rowtide.streaming.tombstones import TombstoneMatches
from rowtide.streaming.totals import LiveTotals
from tests.support.messages import (
    NOON,
    NOTES,
    deliver,
    make_envelope,
    make_events_df,
    make_messages_df,
    make_note_change,
    make_messages,
)
from tests.support.spark import multiset, collect_multiset

LINES = Table("lines", {"id": "bigint", "note_id": "bigint", "words": "bigint"})


@pytest.fixture
def write_with_crash(monkeypatch):
    """Return a helper that fails a batch write on the first call to a given method, then retries to simulate a restart."""

    def crash(*args):
        raise RuntimeError("crash")

    def crash_and_retry(view, batch_df, batch_number, target_class, method_name):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
            patch.setattr(target_class, method_name, crash)
            view.write(batch_df, BatchId("stream", batch_number))
        view.write(batch_df, BatchId("stream", batch_number))

    return crash_and_retry


def make_line_change(op, lsn, key, note_id=None, words=None):
    return make_envelope(op, {"id": key, "note_id": note_id, "words": words}, lsn)


def test_totals_retract_previous_values_on_update_and_delete(
    spark, folder, write_with_crash
):
    totals = LiveTotals(folder, LINES, ["note_id"], {"words": col("words")})
    first_batch = [
        make_line_change("c", 1, 1, 10, 5),
        make_line_change("c", 1, 2, 10),
        make_line_change("c", 1, 3, 20, 7),
        make_line_change("c", 5, 4, None, 0),
    ]
    write_with_crash(
        totals,
        make_events_df(spark, LINES, first_batch),
        0,
        StateTable,
        "merge_prepared",
    )
    assert collect_multiset(totals.read()) == multiset(
        (10, 2, 5), (20, 1, 7), (None, 1, 0)
    )

    second_batch = [
        make_line_change("u", 2, 1, 30, 6),
        make_line_change("d", 2, 3),
        make_line_change("d", 4, 4),
    ]
    write_with_crash(
        totals,
        make_events_df(spark, LINES, second_batch, 10),
        1,
        StateTable,
        "merge_prepared",
    )
    assert collect_multiset(totals.read()) == multiset(
        (10, 1, None), (30, 1, 6), (None, 1, 0)
    )


def test_late_arriving_change_splits_existing_validity_period(
    spark, folder, write_with_crash
):
    history = ColumnHistory(folder, NOTES, ["text"])
    batches = [
        [
            make_note_change("c", 10, text="a"),
            make_note_change("u", 30, text="a"),
            make_note_change("d", 40),
        ],
        [make_note_change("u", 20, text="b")],
    ]
    for batch_number, values in enumerate(batches):
        write_with_crash(
            history,
            make_events_df(spark, NOTES, values, 10 * batch_number),
            batch_number,
            KeyedTable,
            "write",
        )
    assert collect_multiset(
        history.read(), "period", "text", "valid_from_lsn", "valid_to_lsn", "is_current"
    ) == multiset(
        (1, "a", 10, 20, False), (2, "b", 20, 30, False), (3, "a", 30, 40, False)
    )


def test_tombstone_matches_delete_from_later_batch(spark, folder, write_with_crash):
    delete, tombstone, keyless_tombstone = make_messages(
        NOTES, [make_note_change("d", 20), None, None]
    )
    matches = TombstoneMatches(folder, [NOTES])
    for batch_number, batch in enumerate(
        [[tombstone._replace(key=b'{"payload":{"id":1}}')], [delete, keyless_tombstone]]
    ):
        write_with_crash(
            matches, make_messages_df(spark, batch), batch_number, KeyedTable, "write"
        )
    assert collect_multiset(
        matches.read(), "offset", "id", "matched", "delete_offset", "delete_lsn"
    ) == multiset((1, 1, True, 0, 20), (2, None, False, None, None))


def test_change_is_enriched_with_state_as_of_arrival(spark, folder):
    notes_state = StateTable(folder / "notes", NOTES)
    enriched_view = EnrichedChanges(
        folder / "enriched",
        LINES,
        [Lookup("note_id", notes_state, {"note_text": "text"})],
    )

    def write_batch(batch_number, *note_changes):
        messages = make_messages(
            LINES, [make_line_change("u", batch_number, 1, note_id=1)], batch_number
        ) + make_messages(NOTES, note_changes, batch_number)
        enriched_view.write(
            parse_messages(make_messages_df(spark, messages), [LINES, NOTES]),
            BatchId("stream", batch_number),
        )

    write_batch(0)
    write_batch(1, make_note_change("c", 1))
    StateTable(folder / "notes", NOTES).merge(
        make_events_df(spark, NOTES, [make_note_change("u", 2)])
    )
    write_batch(2)
    write_batch(3, make_note_change("d", 3))
    assert collect_multiset(enriched_view.read(), "offset", "note_text") == multiset(
        (0, None), (1, "c@1"), (2, "u@2"), (3, None)
    )


def test_order_uses_price_as_of_arrival_within_batch_and_after_replay(
    spark, tmp_path, monkeypatch
):
    def make_message_at(minute, table, op, row, lsn):
        return make_messages(table, [make_envelope(op, row, lsn)], minute)[0]._replace(
            timestamp=NOON + timedelta(minutes=minute)
        )

    def merge_and_crash(*args):
        original_merge(*args)
        raise RuntimeError("crash")

    price_changes = [
        (1, "c", "old", 10),
        (3, "u", "new", 30),
        (5, "u", "stale", 20),
        (7, "d", None, 40),
    ]
    messages = [
        make_message_at(minute, PRODUCTS, op, {"id": 1, "price": price}, lsn)
        for minute, op, price, lsn in price_changes
    ]
    messages += [
        make_message_at(minute, ORDERS, "c", {"id": minute, "product_id": 1}, 1)
        for minute in (0, 2, 4, 6, 8)
    ]
    deliver(tmp_path / "cdc_messages.parquet", messages)
    original_merge = StateTable.merge
    job_dirs = (str(tmp_path), str(tmp_path / "work"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(StateTable, "merge", merge_and_crash)
        stream_enrich_with_live_state(spark, *job_dirs)
    assert collect_multiset(
        stream_enrich_with_live_state(spark, *job_dirs), "id", "current_price"
    ) == multiset((0, None), (2, "old"), (4, "new"), (6, "new"), (8, None))


def test_views_are_empty_before_first_batch(folder):
    views = [
        LiveTotals(folder / "totals", LINES, ["note_id"], {"words": col("words")}),
        ColumnHistory(folder / "history", NOTES, ["text"]),
        TombstoneMatches(folder / "matches", [NOTES]),
    ]
    assert all(view.read().isEmpty() for view in views)
