"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest

from rowtide import FolderSource, StartOffsets
from rowtide.plans import merging, monitoring, reporting
from rowtide.sinks.keyed_table import REWRITE_BELOW_SETTING
from rowtide.sinks.state import StateTable
from tests.support.messages import NOTES, make_events_df, make_note_change
from tests.support.spark import configured

UNTRUNCATED_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.debug.maxToStringFields": "200",
}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        with configured(spark, UNTRUNCATED_PLAN_SETTINGS):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_live_orders_by_status_parses_once_and_pre_aggregates_before_shuffle(
    spark, sample_shop, plan_of
):
    plan = plan_of(reporting.live_orders_by_status(spark, str(sample_shop)))
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,dbserver1.public.orders)" in plan
    assert (
        "ReadSchema: struct<partition:int,offset:bigint,value:binary,topic:string>"
        in plan
    )
    assert "partial_max_by" in plan and plan.count("Exchange") == 2
    assert not re.search("Python|Window|Cartesian", plan)


def test_latest_per_key_reads_three_tables_in_one_scan(spark, sample_shop, plan_of):
    plan = plan_of(merging.latest_per_key(spark, str(sample_shop)))
    assert (
        plan.count("FileScan"),
        plan.count("from_json("),
        plan.count("Exchange"),
    ) == (1, 3, 1)


def test_start_offset_filters_are_pushed_down(spark, sample_shop, plan_of):
    messages_df = FolderSource(str(sample_shop / "cdc_messages.parquet")).read(spark)
    start_offsets = StartOffsets({("t", 0): 700, ("t", 1): 900})
    stream_plan, backlog_plan = (
        plan_of(messages_df.where(make_filter(["t"])))
        for make_filter in (start_offsets.reached, start_offsets.not_reached)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(offset,700\)", stream_plan)
    assert re.search(r"PushedFilters: .*LessThan\(offset,900\)", backlog_plan)


def test_forecast_prunes_payload_columns_and_pushes_down_timestamp_filter(
    spark, sample_shop, plan_of
):
    plan = plan_of(monitoring.traffic_forecast(spark, str(sample_shop)))
    assert "binary" not in plan and "GreaterThanOrEqual(timestamp," in plan


def test_reconciliation_join_reuses_aggregate_partitioning(spark, sample_shop, plan_of):
    assert (
        plan_of(monitoring.reconcile_with_source(spark, str(sample_shop))).count(
            "Exchange"
        )
        == 2
    )


def test_dimensions_are_broadcast_only_within_size_threshold(
    spark, sample_shop, plan_of, request
):
    assert (
        plan_of(reporting.enriched_orders(spark, str(sample_shop))).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    request.getfixturevalue("as_if_large")
    plan = plan_of(reporting.enriched_orders(spark, str(sample_shop)))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.fixture
def state_with_small_change(spark, folder):
    state = StateTable(folder, NOTES, "planned")
    with configured(spark, {REWRITE_BELOW_SETTING: "0"}):
        for lsn in (1, 2):
            state.merge(make_events_df(spark, NOTES, [make_note_change("u", lsn)]))
    return state


def test_small_key_lookup_filters_state_before_shuffle(
    spark, state_with_small_change, plan_of
):
    plan = plan_of(state_with_small_change.read(matching=spark.range(2)))
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
    )


def test_state_read_shuffles_only_changed_keys(spark, state_with_small_change, plan_of):
    for df in (state_with_small_change.read(), spark.table("planned.notes")):
        unchanged_plan, changed_plan = plan_of(df).split("Exchange hashpartitioning")
        assert re.search("BroadcastHashJoin.*LeftAnti", unchanged_plan) and re.search(
            "BroadcastHashJoin.*LeftSemi", changed_plan
        )
