"""Replicate database tables from CDC messages, maintain the outputs, and report on them."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, ArgumentTypeError
from pathlib import Path

from rowtide.cli import commands
from rowtide.operators.retention import DEAD_LETTER_RETENTION
from rowtide.plans.index import get_all_jobs
from rowtide.sinks.catalog import DEFAULT_DATABASE
from rowtide.sources.folders import DEFAULT_MAX_BYTES_PER_TRIGGER
from rowtide.sources.offsets import StartOffsets
from rowtide.streaming.ingest import ALL_OUTPUTS
from rowtide.streaming.runner import Pace


def build_parser() -> ArgumentParser:
    options_by_command = {
        commands.ingest: [_lake, _dead_letters, _stream, _spark],
        commands.query: [_sql, _lake, _result, _spark],
        commands.compact_states: [_lake, _old_deletes, _spark],
        commands.rebuild_states: [_lake, _copy, _spark],
        commands.compact_archives: [_lake, _copy, _result, _spark],
        commands.erase_deleted: [_lake, _copy, _spark],
        commands.replay_dead_letters: [_lake, _dead_letters, _copy, _spark],
        commands.expire_dead_letters: [_dead_letters, _age, _copy, _spark],
        commands.jobs: [_explained_job],
        commands.run: [_job, _result, _spark],
    }
    parser = ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in options_by_command.items():
        name = command.__name__.replace("_", "-")
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=doc,
            description=doc,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
    return parser


def _lake(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--target-path", required=True, help="folder of raw/<table> and current/<table>"
    )
    add(
        "--tables",
        type=Path,
        help="JSON file of table declarations; without it, the shop's three tables",
    )
    add(
        "--server",
        help="server name that starts every table's topic, if not the declared one",
    )
    add(
        "--database",
        default=DEFAULT_DATABASE,
        help="catalog database of the state tables; empty for none",
    )
    add(
        "--archive-format",
        default="parquet",
        help="parquet, orc, json, or an installed format such as delta",
    )
    add(
        "--state-format",
        default="parquet",
        help="parquet, or an installed table format with MERGE INTO, like delta",
    )


def _dead_letters(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dead-letter-path",
        required=True,
        help="folder of tombstones and unusable messages",
    )


def _stream(parser: ArgumentParser) -> None:
    add = parser.add_argument
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="Parquet file or folder of broker records"
    )
    source_group.add_argument(
        "--bootstrap-servers", help="Kafka brokers, separated by commas"
    )
    add("--checkpoint-path", required=True, help="folder from which a restart resumes")
    add("--progress-path", help="folder for a log of every output's batches")
    add(
        "--merge-log-path",
        help="folder for a log of what every batch did to each state",
    )
    add(
        "--outputs",
        nargs="+",
        choices=ALL_OUTPUTS,
        default=ALL_OUTPUTS,
        help="the outputs to feed in this run",
    )
    add(
        "--topics",
        help="topics to subscribe to, separated by commas; without it, those of all tables",
    )
    add(
        "--starting-offsets",
        type=StartOffsets.parse,
        default="earliest",
        help="earliest, latest or JSON by topic",
    )
    add(
        "--backfill",
        action="store_true",
        help="first load the messages before the starting offsets as one batch",
    )
    add(
        "--trigger", default=Pace.interval, help="time from one micro-batch to the next"
    )
    add(
        "--drain",
        action="store_true",
        help="work off what is there without pausing, then stop",
    )
    add(
        "--batch-cap",
        type=int,
        default=Pace.batch_cap,
        help="most messages written at a time; 0 for no cap",
    )
    add(
        "--intake-bytes",
        type=int,
        default=DEFAULT_MAX_BYTES_PER_TRIGGER,
        help="most bytes of new files taken per trigger",
    )
    add(
        "--remove-replaced",
        action="store_true",
        help="on stopping, remove the state folders that this run replaced",
    )
    add(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="connector option",
    )
    add(
        "--fail-on-data-loss",
        action="store_true",
        help="stop if the broker no longer has offsets that are due",
    )


def _sql(parser: ArgumentParser) -> None:
    parser.add_argument("sql", help="the query")


def _old_deletes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--forget-deletes-below",
        type=int,
        metavar="LSN",
        help="a log position below which no change will come again",
    )


def _age(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        type=float,
        default=DEAD_LETTER_RETENTION.days,
        help="how long a letter is kept",
    )


def _copy(parser: ArgumentParser) -> None:
    parser.add_argument("--into", required=True, help="new folder to write to")


def _explained_job(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job",
        nargs="?",
        choices=get_all_jobs(),
        metavar="JOB",
        help="the job to explain",
    )


def _job(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="JOB",
        help="a name from the list of jobs",
    )
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--work-dir", help="folder in which the job keeps its outputs and checkpoints"
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help=f"new Parquet folder for the result, or else {commands.MAX_SHOW_ROWS} rows show",
    )


def _spark(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
