import json
import signal
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from rowtide import Lake
from rowtide.cli import main
from rowtide.plans.index import get_all_jobs
from rowtide.sinks.dead_letters import DeadLetterLog
from tests.support.messages import (
    NOTES,
    deliver,
    make_envelope,
    make_note_change,
    make_messages,
)
from tests.support.spark import multiset, collect_multiset

MESSAGE_VALUES = [
    make_note_change("c", 1, key=1),
    make_envelope("c", {"id": 2, "text": "two", "stars": 5}, 2),
    make_note_change("d", 3, key=1),
    None,
    '{"payload":{"id":3,"text":"flattened","__op":"c","__lsn":4}}',
]


def rowtide(*args):
    main([str(arg) for arg in args])


def write_table_declarations(path, *tables):
    path.write_text(
        json.dumps([{"name": table.name, "columns": table.columns} for table in tables])
    )
    return path


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """Ingest MESSAGE_VALUES, one file per message, and return the directory containing the outputs."""
    root = tmp_path_factory.mktemp("ingested")
    for message in make_messages(replace(NOTES, server="east"), MESSAGE_VALUES):
        deliver(root / "inbox", [message])
    path_args = [
        f"--{name}-path={root / name}"
        for name in ("target", "checkpoint", "dead-letter", "progress")
    ]
    table_args = [
        "--tables",
        write_table_declarations(root / "tables.json", NOTES),
        "--server",
        "east",
    ]
    rowtide(
        "ingest",
        "--source",
        root / "inbox",
        *path_args,
        *table_args,
        "--drain",
        "--batch-cap",
        3,
        "--database",
        "",
    )
    return root


@pytest.fixture
def lake(ingested):
    return [
        "--target-path",
        ingested / "target",
        "--tables",
        ingested / "tables.json",
        "--server",
        "east",
    ]


def test_ingest_respects_batch_cap_and_logs_progress(spark, ingested):
    progress_df = spark.read.parquet(str(ingested / "progress")).where(
        "output = 'raw/notes'"
    )
    assert collect_multiset(progress_df, "batch_id", "piece", "rows_read") == multiset(
        (0, 0, 3), (0, 1, 2)
    )
    assert collect_multiset(
        spark.read.json(str(ingested / "dead-letter")), "offset"
    ) == multiset((3,), (4,))


def test_processing_time_ingest_stops_gracefully_on_sigterm(
    spark, ingested, tmp_path, monkeypatch
):
    original_await_termination = StreamingQuery.awaitTermination

    def send_sigterm_and_await(query, timeout):
        signal.raise_signal(signal.SIGTERM)
        return original_await_termination(query, timeout)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", send_sigterm_and_await)
    path_args = [
        f"--{name}-path={tmp_path / name}"
        for name in ("target", "checkpoint", "dead-letter")
    ]
    rowtide(
        "ingest",
        "--source",
        ingested / "inbox",
        "--tables",
        ingested / "tables.json",
        *path_args,
    )
    assert not spark.streams.active


def test_compacted_state_is_queryable_by_name(lake, capsys):
    rowtide("compact-states", *lake, "--forget-deletes-below", 100)
    stale_paths = capsys.readouterr().out.split()
    assert stale_paths and all(Path(path).is_dir() for path in stale_paths)
    rowtide(
        "query",
        *lake,
        "--database",
        "shown",
        "SELECT concat('note ', id, ' is ', text) FROM shown.notes",
    )
    assert "note 2 is two" in capsys.readouterr().out


def test_rebuild_states_backfills_newly_declared_column(lake, folder, tmp_path):
    declarations_path = write_table_declarations(
        tmp_path / "wider.json", NOTES.widened(stars="int")
    )
    rowtide(
        "rebuild-states",
        *lake,
        "--tables",
        declarations_path,
        "--into",
        tmp_path / "new",
    )
    assert collect_multiset(
        Lake(folder / "new", [NOTES]).states["notes"].read(), "id", "stars"
    ) == multiset((2, 5))


def test_compact_archives_writes_report(spark, lake, tmp_path):
    rowtide(
        "compact-archives",
        *lake,
        "--into",
        tmp_path / "new",
        "--output",
        tmp_path / "report",
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "report")), "sum(n_rows)", "sum(n_removed)"
    ) == multiset((4, 0))


def test_deleted_rows_are_erased_from_archive_copy(lake, folder, tmp_path):
    rowtide("erase-deleted", *lake, "--into", tmp_path / "new")
    erased_df = Lake(folder / "new", [NOTES]).read_archives().where("raw_value IS NULL")
    assert collect_multiset(erased_df, "offset") == multiset((0,), (2,))


def test_replayed_dead_letter_is_merged_using_its_own_table_schema(
    spark, ingested, lake, folder, tmp_path
):
    conflicting_table = replace(NOTES, name="codes", columns={"id": "string"})
    tables = write_table_declarations(tmp_path / "more.json", NOTES, conflicting_table)
    dead_letter_args = [
        "--dead-letter-path",
        ingested / "dead-letter",
        "--into",
        tmp_path / "new",
    ]
    rowtide(
        "replay-dead-letters",
        *lake,
        "--tables",
        tables,
        "--database",
        "replayed",
        *dead_letter_args,
    )
    assert collect_multiset(spark.table("replayed.notes"), "id", "text") == multiset(
        (2, "two"), (3, "flattened")
    )
    assert collect_multiset(
        DeadLetterLog(folder / "new/dlq").read(), "offset"
    ) == multiset((3,))


@pytest.mark.parametrize("days, n_kept", [(1, 2), (0, 0)])
def test_dead_letters_expire_by_wall_clock_time(
    ingested, folder, tmp_path, days, n_kept
):
    dead_letter_args = [
        "--dead-letter-path",
        ingested / "dead-letter",
        "--into",
        tmp_path / "new",
    ]
    rowtide("expire-dead-letters", *dead_letter_args, "--days", days)
    assert DeadLetterLog(folder / "new").read().count() == n_kept


def test_rebuild_states_requires_existing_lake_and_new_output_directory(lake, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        rowtide("rebuild-states", *lake, "--into", tmp_path)
    with pytest.raises(SystemExit, match="nothing has been ingested"):
        rowtide(
            "rebuild-states",
            "--target-path",
            tmp_path / "missing",
            "--into",
            tmp_path / "new",
        )


def test_job_writes_result_and_retains_work_dir_outputs(spark, awkward_shop, tmp_path):
    rowtide(
        "run",
        "hard_delete",
        "--data-dir",
        awkward_shop,
        "--work-dir",
        tmp_path,
        "--output",
        tmp_path / "result",
    )
    result_df, orders_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "orders")
    )
    assert (
        collect_multiset(result_df, "id")
        == collect_multiset(orders_df, "id")
        != multiset()
    )


def test_every_job_is_listed_with_its_description(capsys):
    rowtide("jobs")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)

    rowtide("jobs", "orphan_orders")
    assert "foreign keys" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "no_such_job", "--data-dir", "tables"],
        ["run", "topic_metrics", "--data-dir", "tables", "--work-dir", "work"],
        ["run", "topic_metrics", "--data-dir", "tables", "--conf", "no-value"],
        [
            "ingest",
            "--target-path",
            "a",
            "--checkpoint-path",
            "b",
            "--dead-letter-path",
            "c",
        ],
    ],
    ids=" ".join,
)
def test_invalid_arguments_exit_with_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        rowtide(*arguments)
    assert exc_info.value.code
