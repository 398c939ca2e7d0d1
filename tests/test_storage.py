from types import SimpleNamespace

import pytest

from rowtide.concurrency import run_concurrently
from rowtide.storage import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    scratch_scope,
    materialize,
    materialize_by,
)
from tests.support.spark import multiset, collect_multiset


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_scratch_folder_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )


def test_scratch_scope_removes_only_its_own_folders_across_threads(spark):
    def create_nonempty_folder():
        scratch_folder = create_scratch_folder(spark, "test")
        (scratch_folder / "note").create_text("x")
        return scratch_folder

    unscoped_folder = create_nonempty_folder()
    with scratch_scope():
        scoped_folders = run_concurrently(
            spark, create_nonempty_folder, create_nonempty_folder
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_materialize_by_returns_empty_df_for_missing_value(spark):
    dfs_by_kind = materialize_by(
        spark.range(2).selectExpr("id", "IF(id = 0, 'a', 'b') AS kind"), "kind", "abc"
    )
    assert [collect_multiset(dfs_by_kind[kind], "id") for kind in "abc"] == [
        multiset((0,)),
        multiset((1,)),
        multiset(),
    ]


def test_concurrent_failure_is_raised_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
