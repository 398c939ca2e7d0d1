"""Helpers for checking the partition sizes of cached micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rowtide.plans.shop import ORDERS
from rowtide.storage import cached
from rowtide.streaming import ingest, pieces, runner
from tests.support.awkward_shop import EdgeCaseShopGenerator
from tests.support.spark import configured

_SMALL_TASK_SETTINGS = {"spark.rowtide.batchTaskBytes": "4000"}
_MAX_ROWS_PER_TASK = 150


def write_shop_with_duplicates(data_dir: Path) -> Path:
    """Write a synthetic shop dataset whose single CDC file duplicates an order message beyond the per-task row limit."""
    shop_dir = EdgeCaseShopGenerator().write(data_dir, files=1)
    (file,) = pq.ParquetDataset(shop_dir / "cdc_messages.parquet").files
    messages = pq.read_table(file)
    orders = messages.filter(
        (pc.field("topic") == ORDERS.topic) & pc.field("value").is_valid()
    )
    duplicates = orders.sort_by("timestamp").take([0] * _MAX_ROWS_PER_TASK)
    pq.write_table(pa.concat_tables([messages, duplicates]), file)
    return shop_dir


@contextmanager
def assert_cached_in_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the task size to a few kilobytes and assert that streams in the block cache no oversized partitions."""
    partition_sizes = []

    @contextmanager
    def cache_and_record_sizes(df: DataFrame) -> Iterator[DataFrame]:
        with cached(df):
            partition_sizes.extend(
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            )
            yield df

    with configured(spark, _SMALL_TASK_SETTINGS), pytest.MonkeyPatch.context() as patch:
        for module in (ingest, pieces, runner):
            patch.setattr(module, "cached", cache_and_record_sizes)
        yield
    assert (
        max(partition_sizes) <= _MAX_ROWS_PER_TASK
    ), f"one task held {max(partition_sizes)} rows"
