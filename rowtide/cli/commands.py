"""CLI command implementations. Each command's docstring is used as its help text."""

from __future__ import annotations

import inspect
import signal
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.operators.retention import filter_retained_dead_letters
from rowtide.plans import shop
from rowtide.plans.index import get_all_jobs
from rowtide.session import SESSION_SETTINGS
from rowtide.sinks import archive_upkeep
from rowtide.sinks.dead_letters import DeadLetterLog, replay
from rowtide.sinks.lake import Lake
from rowtide.sinks.log_stores import FILE_FORMATS
from rowtide.sources.messages import FolderSource, KafkaSource, MessageSource
from rowtide.storage import Location
from rowtide.streaming.ingest import Ingest, IngestSettings
from rowtide.streaming.runner import Pace
from rowtide.tables import Table, tables_from_json

MAX_SHOW_ROWS = 100


def ingest(args: Namespace) -> None:
    """Ingest a change stream into an archive and a current-state table per table, plus a shared dead-letter log."""
    settings = IngestSettings(
        args.target_path,
        args.checkpoint_path,
        args.dead_letter_path,
        topics=args.topics.split(",") if args.topics else None,
        starting_offsets=args.starting_offsets,
        database=args.database or None,
        archive_format=args.archive_format,
        state_format=args.state_format,
        pace=Pace(None if args.drain else args.trigger, args.batch_cap or None),
        outputs=args.outputs,
        merge_log_path=args.merge_log_path,
        progress_path=args.progress_path,
    )
    job = Ingest(_get_spark_session(args), _source(args), _tables(args), settings)
    if args.backfill:
        job.backfill()
    with _stop_on_signal() as stop_event:
        job.run(stop_event)
    if args.remove_replaced:
        for state in job.states.values():
            state.remove_replaced()


def query(args: Namespace) -> None:
    """Run a SQL query against the current-state tables, referenced as <database>.<table>."""
    for state in _open_lake(args).states.values():
        state.register()
    _write_or_show(_get_spark_session(args).sql(args.sql), args)


def compact_states(args: Namespace) -> None:
    """Compact the state tables into plain tables and list stale directories that can be deleted. Stop ingestion first."""
    for state in _open_lake(args).states.values():
        if state.exists():
            state.compact(args.forget_deletes_below)
            for path in state.stale_folders():
                print(path)


def rebuild_states(args: Namespace) -> None:
    """Build new Parquet state tables from the archives alone, using the current table definitions."""
    archives = _open_lake(args).archives
    for name, state in _create_target_lake(args).states.items():
        state.merge(archives[name].events(state.table))


def compact_archives(args: Namespace) -> None:
    """Write a compacted, deduplicated copy of each archive and report per-day statistics."""
    _write_or_show(
        archive_upkeep.compact_all(_open_lake(args), _create_target_lake(args)), args
    )


def erase_deleted(args: Namespace) -> None:
    """Copy each archive, redacting the message payloads of deleted rows."""
    source_archives = _open_lake(args).archives
    target_archives = _create_target_lake(args).archives
    for table in _tables(args):
        archive_upkeep.redact_deleted_rows(
            source_archives[table.name], target_archives[table.name], table
        )


def replay_dead_letters(args: Namespace) -> None:
    """Merge dead letters that are now valid and copy the rest to a new log. Stop ingestion first."""
    dead_letters_df = DeadLetterLog(
        _resolve_location(args, args.dead_letter_path)
    ).read()
    recovered_df, _ = replay(
        dead_letters_df, _tables(args), _resolve_new_location(args)
    )
    for name, state in _open_lake(args).states.items():
        state.merge(recovered_df.where(col("table_name") == name))


def expire_dead_letters(args: Namespace) -> None:
    """Copy dead letters within the retention period to a new log."""
    dead_letters_df = DeadLetterLog(
        _resolve_location(args, args.dead_letter_path)
    ).read()
    DeadLetterLog(_resolve_new_location(args)).create(
        filter_retained_dead_letters(
            dead_letters_df, datetime.now(UTC), timedelta(days=args.days)
        )
    )


def jobs(args: Namespace) -> None:
    """List the built-in jobs, or describe one."""
    if args.job:
        print(inspect.getdoc(get_all_jobs()[args.job]))
        return
    for name, job in get_all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def run(args: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    job = get_all_jobs()[args.job]
    if args.work_dir and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} keeps no outputs of its own, so it takes no --work-dir"
        )
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    _write_or_show(job(_get_spark_session(args), args.data_dir, **options), args)


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown instead of an immediate exit."""
    stop_event = Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _get_spark_session(args: Namespace) -> SparkSession:
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **SESSION_SETTINGS,
        **dict(args.conf),
    }
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("rowtide").config(map=settings).getOrCreate()
    )


def _tables(args: Namespace) -> list[Table]:
    tables = (
        tables_from_json(args.tables.read_text(encoding="utf-8"))
        if args.tables
        else shop.TABLES
    )
    return [replace(table, server=args.server or table.server) for table in tables]


def _source(args: Namespace) -> MessageSource:
    if args.source:
        return FolderSource(args.source, intake_bytes=args.intake_bytes)
    return KafkaSource(
        args.bootstrap_servers, dict(args.kafka_option), args.fail_on_data_loss
    )


def _resolve_location(args: Namespace, path: str) -> Location:
    return Location(_get_spark_session(args), path)


def _resolve_new_location(args: Namespace) -> Location:
    location = _resolve_location(args, args.into)
    if location.exists():
        raise SystemExit(
            f"{args.into} exists already, and --into must name a new folder"
        )
    return location


def _open_lake(args: Namespace) -> Lake:
    target = _resolve_location(args, args.target_path)
    if not target.exists():
        raise SystemExit(f"nothing has been ingested into {args.target_path}")
    return Lake(
        target,
        _tables(args),
        args.database or None,
        args.archive_format,
        args.state_format,
    )


def _create_target_lake(args: Namespace) -> Lake:
    """Create the destination lake. It has no catalog entries, so table-format archives are copied as Parquet."""
    file_format = (
        args.archive_format if args.archive_format in FILE_FORMATS else "parquet"
    )
    return Lake(_resolve_new_location(args), _tables(args), None, file_format)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_SHOW_ROWS)
