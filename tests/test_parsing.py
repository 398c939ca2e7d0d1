"""Test parsing with hand-written messages, some of them intentionally malformed."""

import pytest
from pyspark.sql import Row

from rowtide import Table
from rowtide.functions.times import FIRST_MILLI, LAST_MILLI
from rowtide.operators.parsing import parse_messages, parse_valid_changes
from rowtide.tables import ENVELOPE, FLATTENED
from tests.support.messages import (
    NOTES,
    make_envelope,
    make_events_df,
    make_messages_df,
    make_note_change,
    make_messages,
)
from tests.support.spark import multiset, collect_multiset

ITEMS = Table("items", {"id": "bigint", "n": "int", "ok": "boolean", "text": "string"})


def insert(fields_json: str) -> str:
    return '{"payload":{"op":"c","after":{' + fields_json + "}}}"


EXPECTED_FAILURE_REASONS = {
    insert('"id":1'): None,
    " \n" + insert('"id" : 1') + "\t": None,
    insert('"id":1,"n":null,"ok":null,"undeclared":[{}]'): None,
    insert('"id":-9223372036854775808,"n":2147483647'): None,
    '{"payload":{"after":{"id":1},"op":"\\u0063"},"schema":7}': None,
    None: "tombstone",
    "": "parse_error",
    "null": "parse_error",
    "plain text": "parse_error",
    '{"payload":': "parse_error",
    "{'payload':{}}": "parse_error",
    "[" + insert('"id":1') + "]": "parse_error",
    insert('"id":1') + "x": "parse_error",
    insert('"id":1') + "]}": "parse_error",
    insert('"id":1') + "," + insert('"id":2'): "parse_error",
    insert('"id":"1"'): "parse_error",
    insert('"id":1.0'): "parse_error",
    insert('"id":01'): "parse_error",
    insert('"id":9223372036854775808'): "parse_error",
    insert('"id":1,"n":2147483648'): "parse_error",
    insert('"id":1,"ok":"true"'): "parse_error",
    insert('"id":1,"undeclared":NaN'): "parse_error",
    '{"payload":{"op":"c","after":{"id":1},"source":{"lsn":"5"}}}': "parse_error",
    '{"payload":{"op":"c","after":{"id":1},"before":[]}}': "parse_error",
    "{}": "unknown_op",
    '{"Payload":{"op":"c","after":{"id":1}}}': "unknown_op",
    '{"payload":{"op":"C","after":{"id":1}}}': "unknown_op",
    '{"payload":{"id":1,"__op":"c"}}': "unknown_op",
    '{"payload":{"op":"u","before":{"id":1}}}': "missing_image",
    '{"payload":{"op":"d","after":{"id":1}}}': "missing_image",
    insert('"ID":1'): "null_key",
}


@pytest.fixture(scope="module")
def judged(spark):
    return {
        event.raw_value: event
        for event in make_events_df(spark, ITEMS, EXPECTED_FAILURE_REASONS).collect()
    }


@pytest.mark.parametrize("value", EXPECTED_FAILURE_REASONS, ids=repr)
def test_message_gets_first_matching_failure_reason(judged, value):
    event = judged[value]
    assert event.failure_reason == EXPECTED_FAILURE_REASONS[value]
    assert event.is_tombstone == (value is None)
    assert event.is_malformed == (EXPECTED_FAILURE_REASONS[value] == "parse_error")


def test_malformed_value_has_no_partially_parsed_fields(judged):
    parsed_fields = {
        (e.cdc_op, e.before, e.after, e.src_lsn)
        for e in judged.values()
        if e.is_malformed
    }
    assert parsed_fields == {(None, None, None, None)}


def test_envelope_fields_map_to_columns(spark):
    value = """{"schema":null,"payload":{"before":{"id":7},"after":{"text":"caf\\u00e9 \\"x\\"","id":7},
        "source":{"db":"shop","schema":"public","table":"notes","txId":41,"lsn":200,"ts_ms":1000},
        "op":"u","ts_ms":1001,"transaction":{"id":"41:200","total_order":3,"data_collection_order":2}}}"""
    events_df = make_events_df(spark, NOTES, [value])
    assert collect_multiset(
        events_df,
        "table_name",
        "cdc_op",
        "cdc_ts_ms",
        "unix_millis(event_time)",
        "src_ts_ms",
    ) == multiset(("notes", "u", 1001, 1001, 1000))
    assert collect_multiset(
        events_df,
        "src_db",
        "src_table",
        "src_lsn",
        "src_tx_id",
        "tx_id",
        "tx_table_order",
    ) == multiset(("shop", "notes", 200, 41, "41:200", 2))
    assert collect_multiset(events_df, "before", "image") == multiset(
        (Row(7, None), Row(7, 'café "x"'))
    )


def test_flattened_row_maps_to_before_image_only_for_deletes(spark):
    values = [
        '{"payload":{"id":7,"text":"a","__op":"u","__table":"notes","__lsn":2,"__source_ts_ms":5,"__deleted":"true"}}',
        '{"payload":{"id":8,"__op":"d"}}',
        '{"payload":{"id":9}}',
        '{"payload":{"id":9,"__op":"c","__lsn":"2"}}',
    ]
    events_df = make_events_df(spark, NOTES.sent_as(FLATTENED), values)
    assert collect_multiset(
        events_df,
        "before.id",
        "after.id",
        "src_table",
        "src_lsn",
        "cdc_ts_ms",
        "failure_reason",
    ) == multiset(
        (None, 7, "notes", 2, 5, None),
        (8, None, None, None, None, None),
        (None, 9, None, None, None, "unknown_op"),
        (None, None, None, None, None, "parse_error"),
    )


def test_string_field_reads_non_string_values_as_json_text(spark):
    values = [
        make_envelope("c", {"id": 1, "text": text}, 1)
        for text in (12, True, {"a": [1]})
    ]
    assert collect_multiset(
        make_events_df(spark, NOTES, values), "after.text"
    ) == multiset(("12",), ("true",), ('{"a":[1]}',))


@pytest.mark.parametrize("wire", [ENVELOPE, FLATTENED])
def test_json_injection_into_wrapper_document_is_rejected(spark, wire):
    valid_value = '{"payload":{"op":"c","after":{"id":1},"__op":"c","id":1}}'
    malformed_values = [
        valid_value + '],"x":[1',
        '],"objects":[' + valid_value,
        valid_value + '],"ended":true} junk',
        valid_value + ',{}],"x":[1',
    ]
    events_df = make_events_df(
        spark, NOTES.sent_as(wire), [valid_value, *malformed_values]
    )
    assert collect_multiset(events_df, "failure_reason") == multiset(
        (None,), *[("parse_error",)] * len(malformed_values)
    )


@pytest.mark.parametrize("wire", [ENVELOPE, FLATTENED])
def test_number_in_string_field_is_preserved_verbatim(spark, wire):
    numbers = ["10000000.50", "1234567890123456.78", "-0.10", "1E+3", "9" * 30]
    rows = [
        f'"id":1,"weight":2.5,"text" : {number}'
        for number in [*numbers, r'"\"text\":1.50,"', "1.", "01.5"]
    ]
    values = [
        insert(row) if wire == ENVELOPE else '{"payload":{"__op":"c",' + row + "}}"
        for row in rows
    ]
    events_df = make_events_df(
        spark, NOTES.widened(weight="double").sent_as(wire), values
    )
    expected_rows = [(text, 2.5) for text in [*numbers, '"text":1.50,']]
    assert collect_multiset(events_df, "after.text", "after.weight") == multiset(
        *expected_rows, (None, None), (None, None)
    )


def test_out_of_range_event_time_is_null(spark):
    timestamps_ms = [
        FIRST_MILLI - 1,
        FIRST_MILLI,
        LAST_MILLI,
        LAST_MILLI + 1,
        2**63 - 1,
    ]
    events_df = make_events_df(
        spark, NOTES, [make_note_change("c", 1, ts_ms=ts_ms) for ts_ms in timestamps_ms]
    )
    assert collect_multiset(events_df, "unix_millis(event_time)") == multiset(
        (FIRST_MILLI,), (LAST_MILLI,), *[(None,)] * 3
    )


def test_multi_table_scan_validates_each_table_against_its_own_schema(spark):
    codes_table = Table(
        "codes", {"code": "string", "text": "int"}, keys=["code"], wire=FLATTENED
    )
    messages = [
        *make_messages(
            NOTES, [make_envelope("c", {"id": 1, "text": "one", "code": 5}, 1)]
        ),
        *make_messages(
            codes_table,
            [
                '{"payload":{"code":"a","text":2,"id":"x","__op":"c"}}',
                '{"payload":{"text":"two"}}',
            ],
        ),
        *make_messages(ITEMS, [make_note_change("c", 1)]),
    ]
    events_df = parse_messages(make_messages_df(spark, messages), [NOTES, codes_table])
    assert collect_multiset(
        events_df,
        "table_name",
        "image.id",
        "image.code",
        "image.text",
        "failure_reason",
    ) == multiset(
        ("notes", 1, None, "one", None),
        ("codes", None, "a", "2", None),
        ("codes", None, None, None, "parse_error"),
    )


def test_operation_filter_matches_unicode_escaped_op_codes(spark):
    values = [
        make_note_change("d", 1),
        make_note_change("d", 2).replace('"d"', '"\\u0064"'),
        make_note_change("u", 3, text="d"),
        make_note_change("u", 4),
    ]
    deletes_df = parse_valid_changes(
        make_messages_df(spark, make_messages(NOTES, values)), [NOTES], operations=["d"]
    )
    assert collect_multiset(deletes_df, "src_lsn") == multiset((1,), (2,))
