import json
from collections import defaultdict

import pytest

from rowtide import DRAIN, FolderSource, Ingest, IngestSettings
from rowtide.operators.parsing import parse_messages
from rowtide.operators.publishing import capture_errors, publish_changes
from rowtide.operators.schemas import extract_embedded_schemas
from rowtide.operators.wire_columns import encode_columns
from rowtide.plans import capture
from rowtide.plans.shop import TABLES, read_table
from rowtide.sinks.messages import TopicLog
from rowtide.tables import ENVELOPE, FLATTENED
from tests.support.messages import NOTES, make_messages_df, make_messages
from tests.support.spark import multiset, collect_multiset


@pytest.fixture(scope="module")
def captured(spark, awkward_shop):
    return read_table(spark, str(awkward_shop), "captured_changes")


def sent_as(wire_format):
    return [table.sent_as(wire_format) for table in TABLES]


def test_each_key_maps_to_one_partition_and_tombstone_follows_each_delete(captured):
    messages_by_key = defaultdict(list)
    for message in publish_changes(captured, TABLES).orderBy("offset").collect():
        messages_by_key[message.topic, json.loads(message.key)["payload"]["id"]].append(
            message
        )

    for messages in messages_by_key.values():
        assert (
            len({message.partition for message in messages}) == 1
            and 0 <= messages[0].partition < 6
        )
        ops = "".join(
            json.loads(message.value)["payload"]["op"] if message.value else "-"
            for message in messages
        )
        assert ops.count("d-") == ops.count("d") == ops.count("-")


def test_both_wire_formats_parse_to_same_changes(captured):
    def publish_and_parse(wire_format):
        events_df = parse_messages(
            publish_changes(captured, sent_as(wire_format)), sent_as(wire_format)
        )
        return collect_multiset(
            events_df,
            "failure_reason",
            "topic",
            "offset",
            "cdc_op",
            "src_lsn",
            "src_ts_ms",
            "image",
        )

    envelope_events = publish_and_parse(ENVELOPE)
    assert envelope_events == publish_and_parse(FLATTENED)
    assert {event[0] for event in envelope_events} == {None, "tombstone"}


def test_every_included_change_is_either_published_or_reported_as_error(captured):
    published_df = (
        publish_changes(captured, TABLES)
        .where("value IS NOT NULL")
        .selectExpr("shiftright(offset, 1)")
    )
    errors_df = capture_errors(captured, TABLES)
    included_df = captured.where("source.schema = 'public'")
    assert collect_multiset(published_df) + collect_multiset(
        errors_df, "change_id"
    ) == collect_multiset(included_df, "change_id")
    assert set(collect_multiset(errors_df, "failure_reason")) == {
        ("unknown_op",),
        ("missing_image",),
        ("null_key",),
    }


def test_flattened_messages_embed_declared_schema(captured):
    schemas_df = extract_embedded_schemas(
        publish_changes(captured, sent_as(FLATTENED))
    ).where("topic LIKE '%customers'")
    assert collect_multiset(schemas_df, "row_schema") == multiset(
        ("id:int64,name:string,email:string,phone:string,created_at:int64",)
    )


def test_snapshot_ingest_reproduces_source_tables(spark, awkward_shop, tmp_path):
    capture.initial_snapshot(spark, str(awkward_shop), str(tmp_path))
    settings = IngestSettings.under(
        str(tmp_path / "lake"), pace=DRAIN, outputs=["current"], database=None
    )
    states = (
        Ingest(spark, FolderSource(str(tmp_path / "topics")), TABLES, settings)
        .run()
        .states
    )
    for table in TABLES:
        source_df = encode_columns(
            read_table(spark, str(awkward_shop), f"source_{table.name}")
        )
        assert collect_multiset(
            states[table.name].read(), *table.columns
        ) == collect_multiset(source_df, *table.columns)


def test_publishing_is_idempotent_and_offsets_are_unique_per_partition(
    spark, awkward_shop, tmp_path
):
    def publish_snapshot_and_changes():
        for job in (capture.initial_snapshot, capture.publish_envelopes):
            result_df = job(spark, str(awkward_shop), str(tmp_path))
        positions = collect_multiset(
            spark.read.parquet(str(tmp_path / "topics")), "topic", "partition", "offset"
        )
        return (
            positions,
            collect_multiset(result_df),
            spark.read.parquet(str(tmp_path / "errors")).count(),
        )

    first_run = publish_snapshot_and_changes()
    assert (
        set(first_run[0].values()) == {1}
        and publish_snapshot_and_changes() == first_run
    )
    assert first_run[1] == collect_multiset(
        capture.publish_envelopes(spark, str(awkward_shop))
    )


def test_retry_after_partial_publish_writes_missing_messages_in_order(spark, folder):
    topic_log = TopicLog(folder / "topics")
    messages_df = make_messages_df(spark, make_messages(NOTES, [None] * 4))
    topic_log.publish(messages_df, "first")
    topic_log.publish(messages_df.where("offset IN (0, 2)"), "second")
    topic_log.publish(messages_df, "second")
    assert collect_multiset(topic_log.read("second"), "number", "offset") == multiset(
        (0, 4), (1, 5), (2, 6), (3, 7)
    )
