import pytest
from pyspark.sql.functions import spark_partition_id

from rowtide import KafkaSource, StartOffsets
from rowtide.operators.skew import rebalance_scan
from rowtide.sources.offsets import EARLIEST, LATEST
from rowtide.storage import materialize
from tests.support.spark import multiset, make_df, collect_multiset


@pytest.mark.parametrize(
    "text", ["earliest", "latest", '{"a": {"0": 5, "1": -1}, "b": {"2": -2}}']
)
def test_start_offsets_round_trip_as_text(text):
    assert str(StartOffsets.parse(text)) == text


@pytest.mark.parametrize("default", [EARLIEST, LATEST])
def test_each_partition_starts_at_configured_offset(spark, default):
    start_offsets = StartOffsets(
        {("t", 0): 5, ("t", 1): LATEST, ("t", 2): EARLIEST}, default
    )
    topic_partitions = [("t", 0), ("t", 1), ("t", 2), ("t", 3), ("other", 0)]
    df = make_df(
        spark,
        "topic string, partition int, offset bigint",
        [(*tp, offset) for tp in topic_partitions for offset in (4, 5)],
    )
    unlisted_positions = [
        (*tp, offset)
        for tp in topic_partitions[3:]
        for offset in (4, 5)
        if default == EARLIEST
    ]
    assert collect_multiset(df.where(start_offsets.reached())) == multiset(
        ("t", 0, 5), ("t", 2, 4), ("t", 2, 5), *unlisted_positions
    )


@pytest.mark.parametrize("default", [EARLIEST, LATEST])
@pytest.mark.parametrize("second", [3, LATEST, EARLIEST])
def test_pushdown_bounds_do_not_change_filter_results(spark, default, second):
    start_offsets = StartOffsets(
        {("t", 1): 5, ("t", 2): second, ("t", 4): 1, ("u", -3): 2}, default
    )
    topics = ["t", "u", "unlisted"]
    positions = [
        (topic, partition, offset)
        for topic in topics
        for partition in range(-3, 6)
        for offset in range(7)
    ]
    df = make_df(spark, "topic string, partition int, offset bigint", positions)
    exact_filter = start_offsets.reached()
    assert df.where(
        (start_offsets.reached(topics) == exact_filter)
        & (start_offsets.not_reached(topics) == ~exact_filter)
    ).count() == len(positions)


def test_kafka_source_maps_settings_to_reader_options(spark):
    source = KafkaSource(
        "broker.example:9092", {"kafka.security.protocol": "SSL", "minPartitions": "64"}
    )
    start_offsets = StartOffsets({("a", 0): 5, ("unsubscribed", 0): 9})
    assert source.reader_options(spark, ["a", "b"], start_offsets, 10_000) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": '{"a": {"0": 5}}',
        "maxOffsetsPerTrigger": "10000",
        "minPartitions": "64",
        "failOnDataLoss": "false",
    }


def test_scan_is_rebalanced_only_if_few_tasks_would_read_most_input(spark):
    cores = spark.sparkContext.defaultParallelism
    if cores < 3:
        pytest.skip("too few cores to gain from dealing out")

    def make_materialized_df(n_rows, n_files):
        return materialize(
            spark.range(n_rows, numPartitions=n_files).selectExpr("xxhash64(id) AS n")
        )

    small_df = make_materialized_df(1_000, 1)
    balanced_df = make_materialized_df(250_000 * cores, cores)
    assert rebalance_scan(small_df) is small_df
    assert rebalance_scan(small_df, files=spark.range(2**50)) is small_df
    assert rebalance_scan(balanced_df) is balanced_df
    for single_file_df in (
        make_materialized_df(150_000, 1),
        make_materialized_df(250_000 * cores, 1),
    ):
        assert (
            rebalance_scan(single_file_df)
            .select(spark_partition_id())
            .distinct()
            .count()
            >= 3
        )
