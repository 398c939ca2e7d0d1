import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import UnsupportedOperationException

from rowtide import Table
from rowtide.operators.merging import SchemaChangeError
from rowtide.operators.parsing import parse_messages
from rowtide.sinks.catalog import create_table
from rowtide.sinks.keyed_table import REWRITE_BELOW_SETTING
from rowtide.sinks.state import StateTable, read_state
from rowtide.storage import create_scratch_folder
from tests.support.messages import (
    NOTES,
    make_envelope,
    make_events_df,
    make_messages_df,
    make_note_change,
    make_messages,
)
from tests.support.spark import (
    LARGE_DATA_SETTINGS,
    multiset,
    configured,
    list_data_files,
    collect_multiset,
)

LAYOUTS = {
    "one folder": {},
    "few changes": {REWRITE_BELOW_SETTING: "0"},
    "many changes": LARGE_DATA_SETTINGS,
}

# Each scenario holds the (op, lsn) batches for one key and the expected winning change (None if deleted).
HISTORIES = {
    "out of order in a batch": ([[("c", 10), ("u", 30), ("u", 20)]], "u@30"),
    "delete": ([[("c", 10)], [("d", 20)]], None),
    "repeated delete of an unknown key": ([[("d", 20), ("d", 21)]], None),
    "null lsn loses": ([[("u", 10)], [("u", None)]], "u@10"),
    "change in flight during the snapshot": ([[("r", 50)], [("u", 40)]], "u@40"),
    "snapshot read after a delete": ([[("d", None)], [("r", 50)]], None),
    "redelivered batch": ([[("c", 10), ("u", 20)], [("c", 10), ("u", 20)]], "u@20"),
    "insert after a delete": ([[("c", 10)], [("d", 20), ("c", 30)]], "c@30"),
    "delete in the first batch": ([[("c", 10), ("d", 20)]], None),
    "late update": ([[("u", 30)], [("u", 20)]], "u@30"),
    "late delete": ([[("c", 30)], [("d", 20)]], "c@30"),
    "late update after a delete": ([[("c", 10)], [("d", 30)], [("u", 20)]], None),
    "tied lsn goes to the later offset": ([[("u", 10)], [("c", 10)]], "c@10"),
}


@pytest.fixture(scope="module", params=LAYOUTS)
def final_texts(request, spark):
    """Merge all scenarios into one table, each under its own key, and return the final text by scenario."""
    state = StateTable(create_scratch_folder(spark, "state"), NOTES)
    with configured(spark, LAYOUTS[request.param]):
        for batch_index in range(3):
            values = [
                make_note_change(op, lsn, key)
                for key, (batches, _) in enumerate(HISTORIES.values())
                for batch in batches[batch_index : batch_index + 1]
                for op, lsn in batch
            ]
            state.merge(
                make_events_df(spark, NOTES, values, first_offset=100 * batch_index)
            )
        return {list(HISTORIES)[row.id]: row.text for row in state.read().collect()}


@pytest.fixture(params=LAYOUTS)
def any_layout(request, spark):
    with configured(spark, LAYOUTS[request.param]):
        yield


@pytest.mark.parametrize("history", HISTORIES)
def test_latest_change_determines_final_state(final_texts, history):
    assert final_texts.get(history) == HISTORIES[history][1]


CHANGES = st.lists(
    st.tuples(
        st.integers(0, 5), st.sampled_from("cudr"), st.none() | st.integers(0, 4)
    ),
    min_size=10,
    max_size=40,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(CHANGES, st.randoms(use_true_random=False))
def test_state_is_independent_of_batching_arrival_order_and_duplicates(
    spark, changes, random
):
    expected = {}
    for key, op, lsn in sorted(
        changes,
        key=lambda change: (change[1] != "r", -1 if change[2] is None else change[2]),
    ):
        expected[key] = None if op == "d" else f"{op}@{lsn}"

    messages = make_messages(
        NOTES, [make_note_change(op, lsn, key) for key, op, lsn in changes]
    )
    messages += random.sample(messages, 5)
    random.shuffle(messages)
    split_index = random.randrange(len(messages))
    state = StateTable(create_scratch_folder(spark, "state"), NOTES)
    for batch in (messages[:split_index], messages[split_index:]):
        state.merge(parse_messages(make_messages_df(spark, batch), [NOTES]))
    assert collect_multiset(state.read(), "id", "text") == multiset(
        *(item for item in expected.items() if item[1])
    )


def test_batch_without_a_valid_change_writes_nothing(spark, folder, tmp_path):
    state = StateTable(folder, NOTES)
    invalid_df = make_events_df(spark, NOTES, [None, "{}"])
    state.merge(invalid_df)
    assert not state.exists() and state.read().isEmpty()

    state.merge(make_events_df(spark, NOTES, [make_note_change("c", 1)]))
    files_before = list_data_files(tmp_path)
    state.merge(invalid_df)
    assert list_data_files(tmp_path) == files_before


def test_merge_is_idempotent_including_processing_time(spark, folder):
    state = StateTable(folder, NOTES)
    state.merge(make_events_df(spark, NOTES, [make_note_change("c", 1)]))
    original_rows = collect_multiset(state.read())
    state.merge(make_events_df(spark, NOTES, [make_note_change("c", 1)]))
    assert collect_multiset(state.read()) == original_rows


def test_update_replaces_whole_row_and_delete_clears_values(spark, folder):
    state = StateTable(folder, NOTES)
    state.merge(
        make_events_df(
            spark,
            NOTES,
            [make_note_change("c", 1, key=1), make_note_change("c", 1, key=2)],
        )
    )
    state.merge(
        make_events_df(
            spark,
            NOTES,
            [
                make_note_change("u", 2, key=1, text=None),
                make_envelope("d", {"id": 2, "text": "old"}, 2),
            ],
        )
    )
    assert collect_multiset(
        state.read_stored(), "id", "text", "_cdc_deleted"
    ) == multiset((1, None, False), (2, None, True))


def test_composite_key_is_compared_column_by_column(spark, folder):
    table = Table(
        "cells", {"a": "string", "b": "string", "offset": "int"}, keys=["a", "b"]
    )
    rows = [
        {"a": "x", "b": "yz", "offset": 1},
        {"a": "xy", "b": "z", "offset": 2},
        {"a": "X", "b": "yz", "offset": 3},
    ]
    state = StateTable(folder, table)
    state.merge(
        make_events_df(
            spark,
            table,
            [
                *(make_envelope("c", row, 1) for row in rows),
                make_envelope("d", rows[0], 2),
            ],
        )
    )
    assert collect_multiset(state.read(), "a", "b", "offset") == multiset(
        ("xy", "z", 2), ("X", "yz", 3)
    )


@pytest.mark.usefixtures("any_layout")
def test_added_column_persists_after_merge_with_old_schema(spark, folder):
    evolved_table = NOTES.widened(stars="int")
    StateTable(folder, NOTES).merge(
        make_events_df(
            spark, NOTES, [make_note_change("c", 1, key) for key in range(1, 200)]
        )
    )
    assert "stars" in StateTable(folder, evolved_table).read().columns

    StateTable(folder, evolved_table).merge(
        make_events_df(
            spark, evolved_table, [make_envelope("u", {"id": 2, "stars": 5}, 2)]
        )
    )
    old_schema_state = StateTable(folder, NOTES, "widened")
    old_schema_state.merge(
        make_events_df(
            spark,
            NOTES,
            [make_note_change("u", 3, key=3), make_note_change("d", 3, key=4)],
        )
    )
    assert collect_multiset(
        old_schema_state.read().where("id <= 4"), "id", "stars"
    ) == multiset((1, None), (2, 5), (3, None))
    assert collect_multiset(spark.table("widened.notes")) == collect_multiset(
        old_schema_state.read()
    )


@pytest.mark.usefixtures("any_layout")
def test_merge_allows_integer_widening_but_rejects_incompatible_type(spark, folder):
    def merge(data_type, value):
        table = NOTES.widened(stars=data_type)
        StateTable(folder, table).merge(
            make_events_df(
                spark, table, [make_envelope("c", {"id": value, "stars": value}, 1)]
            )
        )

    merge("int", 1)
    merge("bigint", 2**40)
    with pytest.raises(SchemaChangeError, match="stars"):
        merge("string", 3)
    assert collect_multiset(StateTable(folder, NOTES).read(), "stars") == multiset(
        (1,), (2**40,)
    )


def test_bootstrapped_row_is_overwritten_only_by_higher_lsn(spark, folder):
    source_state = StateTable(folder / "earlier", NOTES)
    source_state.merge(
        make_events_df(
            spark, NOTES, [make_note_change("c", 10, key) for key in (1, 2, 3)]
        )
    )
    state = StateTable(folder / "adopting", NOTES)
    state.adopt(source_state.read())
    state.merge(
        make_events_df(
            spark,
            NOTES,
            [
                make_note_change("d", 9, 1),
                make_note_change("u", 10, 2),
                make_note_change("u", 11, 3),
            ],
            first_offset=50,
        )
    )
    assert collect_multiset(state.read(), "id", "text") == multiset(
        (1, "c@10"), (2, "c@10"), (3, "u@11")
    )


def test_compaction_purges_only_delete_markers_below_given_lsn(spark, folder):
    state = StateTable(folder, NOTES)
    state.merge(
        make_events_df(
            spark,
            NOTES,
            [
                make_note_change("c", 1, 1),
                make_note_change("d", 2, 2),
                make_note_change("d", 5, 3),
                make_note_change("d", None, 4),
            ],
        )
    )
    state.compact()
    assert state.read_stored().count() == 4
    state.compact(forget_deletes_below=5)
    assert collect_multiset(state.read_stored(), "id") == multiset((1,), (3,), (4,))


def test_catalog_table_reflects_every_merge(spark, folder):
    state = StateTable(folder, NOTES, "followed")
    state.merge(
        make_events_df(
            spark, NOTES, [make_note_change("c", 1, 1), make_note_change("c", 1, 2)]
        )
    )
    state.register()
    state.merge(
        make_events_df(
            spark, NOTES, [make_note_change("d", 2, 1), make_note_change("u", 2, 2)]
        )
    )
    assert collect_multiset(
        spark.sql("SELECT id, text FROM followed.notes")
    ) == multiset((2, "u@2"))
    assert spark.table("followed.notes").dtypes == state.read().dtypes


@pytest.mark.usefixtures("any_layout")
def test_path_and_catalog_reads_match_after_multiple_merges(spark, folder):
    state = StateTable(folder, NOTES, "located")
    for values in (
        [make_note_change("c", 1, key) for key in range(50)],
        [make_note_change("d", 2, 1)],
        [make_note_change("u", 2, 2)],
    ):
        state.merge(make_events_df(spark, NOTES, values))
    assert (
        collect_multiset(read_state(spark, folder.path))
        == collect_multiset(spark.table("located.notes"))
        == collect_multiset(state.read())
    )


def test_compaction_registers_external_table_and_cleanup_purges_deleted_values(
    spark, folder, tmp_path
):
    state = StateTable(folder, NOTES, "plain")
    for values in [
        make_note_change("c", 1, 1, "private"),
        make_note_change("c", 1, 2),
    ], [make_note_change("d", 5, 1)]:
        state.merge(make_events_df(spark, NOTES, values))
        state.compact()
    state.remove_replaced()
    assert (
        spark.catalog.getTable("plain.notes").tableType == "EXTERNAL"
        and state.stale_folders() == []
    )
    assert collect_multiset(
        spark.read.parquet(*spark.table("plain.notes").inputFiles())
    ) == collect_multiset(state.read())
    assert set(
        collect_multiset(
            spark.read.parquet(*map(str, list_data_files(tmp_path))), "text"
        )
    ) == {("c@1",), (None,)}

    state.merge(
        make_events_df(
            spark, NOTES, [make_note_change("u", 2, 1), make_note_change("u", 2, 2)]
        )
    )
    assert collect_multiset(spark.table("plain.notes"), "id", "text") == multiset(
        (2, "u@2")
    )


def test_registration_does_not_replace_unrelated_table(spark, folder):
    create_table(folder / "theirs", "taken", "notes", "own int", "parquet")
    StateTable(folder / "state", NOTES, "taken").merge(
        make_events_df(spark, NOTES, [make_note_change("c", 1)])
    )
    assert spark.table("taken.notes").columns == ["own"]


def test_registration_failure_only_logs_warning(spark, folder, caplog):
    state = StateTable(folder, NOTES, "no such name")
    with caplog.at_level(logging.WARNING, "rowtide"):
        state.merge(make_events_df(spark, NOTES, [make_note_change("c", 1)]))
    assert "could not be registered" in caplog.text
    assert state.read().count() == 1


def test_table_format_evolves_catalog_schema_and_resolves_merge_into(spark, folder):
    """No built-in Spark format supports MERGE INTO, so use ORC to test everything up to its execution."""
    for table in (NOTES, NOTES.widened(stars="int")):
        with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
            StateTable(folder / "it's here", table, "merged", "orc").merge(
                make_events_df(spark, table, [make_note_change("c", 1)])
            )
    assert ("stars", "int") in spark.table("merged.notes_stored").dtypes
    with pytest.raises(ValueError, match="needs a database"):
        StateTable(folder, NOTES, table_format="orc")
