"""Helpers for configuring Spark sessions and for creating and collecting small DataFrames."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.operators.skew import MIN_HOT_ROWS_SETTING
from rowtide.session import SESSION_SETTINGS
from rowtide.sinks.keyed_table import REWRITE_BELOW_SETTING

# Force a few hundred rows through the large-input code paths: hot keys, no broadcast joins, multi-directory tables.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "8",
    REWRITE_BELOW_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "Pacific/Chatham"}

# The tests run thousands of tiny queries, so compilation rather than row processing dominates the run time.
_FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    **SESSION_SETTINGS,
}


def start_session(scratch_dir: Path) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=settings | _FAST_STARTUP_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables, such as {scale}"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list a directory's data files, skipping the ``_`` and ``.`` prefixed paths that readers ignore."""
    files = (file for file in directory.rglob("*") if file.is_file())
    return sorted(
        f
        for f in files
        if not any(
            part.startswith(("_", ".")) for part in f.relative_to(directory).parts
        )
    )
