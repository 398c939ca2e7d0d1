from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.log_stores import FileStore, TableStore
from rowtide.streaming.totals import open_sums_table
from tests.support.spark import multiset, list_data_files, make_df, collect_multiset

COLUMNS = {"n": "bigint", "shelf": "string"}


def make_numbers_df(spark, *values):
    return make_df(
        spark, "n bigint, shelf string", [(value, "ab"[value % 2]) for value in values]
    )


def make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('lost task'), id) AS n", "'a' AS shelf"
    )


def test_log_append_is_idempotent_per_writer_and_batch(spark, folder):
    for batch_id, value in [
        (BatchId("a", 0), 1),
        (BatchId("a", 1), 2),
        (BatchId("a", 1), 99),
        (BatchId("b", 1), 3),
    ]:
        AppendLog(folder / "log", COLUMNS, partition_by=["shelf"]).append(
            make_numbers_df(spark, value), batch_id
        )
    assert collect_multiset(spark.read.parquet((folder / "log").path), "n") == multiset(
        (1,), (2,), (3,)
    )


def test_failed_log_write_commits_no_rows_and_can_be_retried(spark, folder):
    log = AppendLog(folder / "log", COLUMNS)
    with pytest.raises(PySparkException, match="lost task"):
        log.append(make_failing_df(spark), BatchId("a"))
    assert log.read().isEmpty()
    log.append(make_numbers_df(spark, 1), BatchId("a"))
    assert collect_multiset(log.read(), "n") == multiset((1,))


@pytest.mark.parametrize("n_committed", [2, 4])
@pytest.mark.parametrize(
    "store, data_format",
    [(FileStore, "parquet"), (TableStore, "org.apache.spark.sql.parquet")],
)
def test_log_retry_completes_partially_committed_batch(
    spark, folder, monkeypatch, store, data_format, n_committed
):
    """Spark has no built-in table format, so simulate one with a provider the log does not treat as a file format."""
    original_add = store.add
    catalog_name = f"logs.partly_{n_committed}"

    def commit_then_fail(self, df, batch):
        original_add(self, df.orderBy("n").limit(n_committed), batch)
        raise OSError("crash")

    def open_log():
        return AppendLog(
            folder / "log",
            COLUMNS,
            data_format,
            partition_by=["shelf"],
            catalog_name=catalog_name,
        )

    open_log().append(make_numbers_df(spark, 2), BatchId("a", 1, piece=1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(store, "add", commit_then_fail)
        open_log().append(make_numbers_df(spark, 1, 2, 2, 3), BatchId("a", 1))
    open_log().append(make_numbers_df(spark, 1, 2, 2, 3), BatchId("a", 1))
    expected = multiset((1,), (2,), (2,), (2,), (3,))
    assert (
        collect_multiset(open_log().read(), "n")
        == collect_multiset(spark.read.parquet((folder / "log").path), "n")
        == expected
    )


def test_log_does_not_commit_task_output_from_killed_write(spark, folder):
    make_numbers_df(spark, 7).write.parquet(
        (folder / "log/_temporary/0/task_20250101000000_0001_m_000000").path
    )
    log = AppendLog(folder / "log", COLUMNS)
    log.append(make_numbers_df(spark, 1), BatchId("a"))
    assert collect_multiset(log.read(), "n") == multiset((1,))


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_supported_formats_round_trip_losslessly(spark, folder, file_format):
    timestamps = [
        datetime(year, 1, 1, 0, 0, 0, 123_456, UTC) for year in (1, 1969, 2025, 9999)
    ]
    df = make_df(
        spark,
        "text string, at timestamp",
        zip([None, "", 'a\r\n"b"\x00', "茶🙂" * 100_000], timestamps),
    )
    log = AppendLog(folder / "log", {"text": "string", "at": "timestamp"}, file_format)
    log.create(df)
    assert collect_multiset(log.read(), "text", "unix_micros(at)") == collect_multiset(
        df, "text", "unix_micros(at)"
    )


@pytest.mark.parametrize("file_format", ["csv", "delta", "avro"])
def test_lossy_or_unavailable_format_is_rejected_before_writing(
    folder, tmp_path, file_format
):
    with pytest.raises(ValueError, match=file_format):
        AppendLog(folder / "log", COLUMNS, file_format)
    assert not list(tmp_path.iterdir())


def test_keyed_table_ignores_replayed_batch_after_rewrite(spark, folder):
    open_sums_table(folder, ["shelf"]).write(
        make_numbers_df(spark, 1, 2, 3), BatchId("a", 0)
    )
    open_sums_table(folder, ["shelf"]).write(make_numbers_df(spark, 5), BatchId("a", 1))
    open_sums_table(folder, ["shelf"]).rewrite()
    open_sums_table(folder, ["shelf"]).write(make_numbers_df(spark, 5), BatchId("a", 1))
    assert collect_multiset(open_sums_table(folder, ["shelf"]).read()) == multiset(
        ("a", 2), ("b", 9)
    )


def test_failed_keyed_table_write_commits_no_rows(spark, folder):
    table = open_sums_table(folder, ["shelf"])
    table.write(make_numbers_df(spark, 2), BatchId("a", 0))
    with pytest.raises(PySparkException, match="lost task"):
        KeyedTable(folder, lambda df: df).write(make_failing_df(spark), BatchId("a", 1))
    assert collect_multiset(table.read()) == multiset(("a", 2))
    table.write(make_numbers_df(spark, 4), BatchId("a", 1))
    assert collect_multiset(table.read()) == multiset(("a", 6))


@pytest.mark.usefixtures("as_if_large")
def test_small_batches_do_not_rewrite_large_base(spark, folder):
    table = open_sums_table(folder, ["shelf"])
    table.write(spark.range(50_000).selectExpr("1L AS n", "md5(STRING(id)) AS shelf"))
    base_path = table.parts()[0].location.path
    for _ in range(7):
        table.write(make_numbers_df(spark, 1))
    assert table.parts()[0].location.path == base_path
    assert len(table.parts()) <= 5
    assert collect_multiset(table.read().where("shelf = 'b'")) == multiset(("b", 7))


def test_cleanup_removes_only_folders_written_by_current_run(spark, folder, tmp_path):
    KeyedTable(folder, lambda df: df.distinct()).write(make_numbers_df(spark, 0))
    previous_run_files = list_data_files(tmp_path)
    table = KeyedTable(folder, lambda df: df.distinct(), keep_seconds=0)
    for value in (1, 2, 3, 4):
        table.write(make_numbers_df(spark, value))
    assert all(file.exists() for file in previous_run_files)
    assert len(folder.names()) == 3
    assert table.stale_folders() == [
        (folder / name).path for name in folder.names()[:2]
    ]
    assert table.read().count() == 5
