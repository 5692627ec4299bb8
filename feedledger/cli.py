"""CLI that exposes each job, service and tool as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedledger import schemas, tools
from feedledger.functions.clock import to_naive_utc
from feedledger.jobs import download, ingest, load, queue, sync, upkeep
from feedledger.queries.catalog import QUERIES
from feedledger.session import build_session
from feedledger.sources.database import Database
from feedledger.sources.fetch import FIXED_PARAMETERS, http_source
from feedledger.sources.tables import read_table, stream_table
from feedledger.sources.warehouse import Warehouse
from feedledger.streaming import feed, monitors, tasks

JOBS = (
    upkeep.adopt_export,
    upkeep.adopt_tables,
    download.poll,
    download.fetch_windows,
    download.fetch_missing_days,
    download.backfill_from_source,
    download.unpack_archives,
    ingest.ingest_archives,
    ingest.ingest_batch,
    ingest.ingest_whole_batches,
    ingest.ingest_with_quarantine,
    ingest.ingest_rows,
    ingest.ingest_cycle,
    ingest.legacy_ingest,
    ingest.audit_batches,
    load.store_publications,
    load.enqueue_tasks,
    load.backfill_missing_tasks,
    queue.ingest_to_work_list,
    queue.drain_cycle,
    queue.legacy_drain_cycle,
    queue.recover_stuck,
    queue.claim_next_tasks,
    queue.mark_running,
    queue.mark_done,
    queue.mark_failed_or_retry,
    queue.requeue_tasks,
    queue.reprioritize_tasks,
    queue.apply_retry_budget,
    queue.migrate_ledger,
    queue.rebuild_history,
    upkeep.configure_members,
    upkeep.compact,
    sync.import_tables,
    sync.export_tables,
    sync.sync_database_tables,
    sync.sync_archives,
)
SERVICES = (
    feed.keep_polling,
    feed.stream_ingest,
    feed.stream_first_deliveries,
    feed.stream_dedup,
    feed.stream_high_water_marks,
    tasks.stream_task_state,
    tasks.stream_apply_outcomes,
    monitors.stream_stuck_alerts,
    monitors.stream_queue_throughput,
    monitors.stream_failure_bursts,
)
TOOLS = (
    tools.report,
    tools.sql,
    tools.query,
    tools.write_export,
    tools.superseded_folders,
)


@dataclass(frozen=True)
class CliOption:
    """Definition of the command-line option for a parameter.

    `parse` validates the raw string before Spark starts. `convert` then receives the session and
    the parsed value. If `table` is set, the value is instead read as a path to that table.
    """

    help: str
    convert: Callable[[SparkSession, Any], Any] = lambda _, value: value
    parse: Callable[[str], Any] = str
    table: schemas.Table | None = None
    nargs: str | None = None
    choices: Sequence[str] | None = None
    default: str | None = None


def _time(text: str) -> datetime:
    return to_naive_utc(
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    )


def _seconds(text: str) -> int | None:
    return None if text == "once" else int(text)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _sent(_: SparkSession, changes: list[str]) -> dict[str, str]:
    merged = FIXED_PARAMETERS | dict(_pair(text) for text in changes if "=" in text)
    return {name: value for name, value in merged.items() if name not in changes}


def _aliases(_: SparkSession, pairs: list[tuple[str, str]]) -> dict[str, list[str]]:
    return {
        column: [alias for target, alias in pairs if target == column]
        for column, _ in pairs
    }


def _parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _ids(spark: SparkSession, given: list[str]) -> DataFrame:
    if all(text.isdigit() for text in given):
        return spark.createDataFrame(
            [(int(text),) for text in given], "queue_id bigint"
        )
    return spark.read.parquet(*given)


def _database(spark: SparkSession, path: str) -> Database:
    return Database(spark, **json.loads(Path(path).read_text()))


OPTIONS = {
    "warehouse": CliOption("the warehouse's folder", Warehouse),
    "export": CliOption("a folder with one <table>.parquet per table"),
    "dimension": CliOption("Parquet path of the dimension table"),
    "facts": CliOption("Parquet path of the fact table"),
    "ledger": CliOption("Parquet path of the task table"),
    "folder": CliOption("a landing folder of ZIP files"),
    "landing": CliOption("the landing folder to fill"),
    "dump": CliOption("Parquet path of a task table of either schema"),
    "rows": CliOption("Parquet path of typed deliveries", table=schemas.FEED_ROWS),
    "records": CliOption("Parquet path of text records", table=schemas.FEED_RECORDS),
    "outcomes": CliOption("Parquet path of worker results", table=schemas.RUN_OUTCOMES),
    "requests": CliOption(
        "Parquet path of priority requests", table=schemas.TASK_REQUESTS
    ),
    "events": CliOption("Parquet path of task events", table=schemas.TASK_EVENTS),
    "windows": CliOption("Parquet path with startdatetime and enddatetime", _parquet),
    "loads": CliOption("Parquet path of facts with a load_id", _parquet),
    "settings": CliOption(
        "Parquet path with xref_id, sys_string and priority", _parquet
    ),
    "ids": CliOption("task ids, or a Parquet path with queue_id", _ids, nargs="+"),
    "source": CliOption("URL of the publication log", lambda _, url: http_source(url)),
    "parameters": CliOption(
        "NAME=VALUE to send, or a default's NAME to drop", _sent, nargs="+"
    ),
    "aliases": CliOption(
        "further header names, each as COLUMN=NAME", _aliases, _pair, nargs="+"
    ),
    "database": CliOption(
        "a JSON file with url and, optionally, properties and names", _database
    ),
    "as_of": CliOption(
        "the present as an ISO time, in UTC by default", parse=_time, default="now"
    ),
    "posted_at": CliOption(
        "the batch's stamp as an ISO time", parse=_time, default="now"
    ),
    "count": CliOption("how many tasks to claim", parse=int),
    "minutes": CliOption(
        "how long a task may run before it counts as stuck", parse=int
    ),
    "delay_minutes": CliOption(
        "how far behind the newest row another may be", parse=int
    ),
    "every": CliOption(
        "seconds between batches, or 'once' to stop when caught up", parse=_seconds
    ),
    "attempts": CliOption("how often to ask for a window at most", parse=int),
    "table": CliOption("a table's name"),
    "kind": CliOption("the report's name", choices=sorted(tools.REPORTS)),
    "name": CliOption("the query's name", choices=sorted(QUERIES)),
    "statement": CliOption("a Spark SQL statement"),
    "out": CliOption(
        "write the whole result to this new folder instead of showing its first rows"
    ),
}


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(command).parameters.values()
        if param.name != "run"
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, service and tool, using docstrings as help."""
    parser = argparse.ArgumentParser(prog="feedledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*JOBS, *SERVICES, *TOOLS):
        name = command.__name__.replace("_", "-")
        doc = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    if command in JOBS:
        parser.add_argument(
            "--warehouse", required=True, help=OPTIONS["warehouse"].help
        )
        parser.add_argument(
            "--run-id", help="a name under which the run takes effect only once"
        )
    for param in _get_command_parameters(command):
        option = OPTIONS[param.name]
        is_required = param.default is param.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=is_required and option.default is None,
            default=option.default if is_required else argparse.SUPPRESS,
            type=option.parse,
            nargs=option.nargs,
            choices=option.choices,
            help=option.help,
        )


def _resolve_arguments(
    spark: SparkSession, given: argparse.Namespace
) -> dict[str, Any]:
    """Convert parsed options to command arguments. Services read their input table as a stream."""
    reader = stream_table if given.command in SERVICES else read_table

    def resolve_argument(name: str) -> Any:
        option = OPTIONS[name]
        value = getattr(given, name)
        return (
            reader(spark, option.table, value)
            if option.table
            else option.convert(spark, value)
        )

    names = [param.name for param in _get_command_parameters(given.command)]
    return {name: resolve_argument(name) for name in names if name in given}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job prints its metrics as JSON; a service runs until it is stopped."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command_kwargs = _resolve_arguments(spark, args)
    if args.command in JOBS:
        warehouse = Warehouse(spark, args.warehouse)
        print(
            json.dumps(
                warehouse.run(
                    args.command, run_id=args.run_id, **command_kwargs
                ).metrics
            )
        )
    elif args.command in SERVICES:
        args.command(**command_kwargs).awaitTermination()
    elif (
        "warehouse" in command_kwargs
        and not command_kwargs["warehouse"].snapshot().tables
    ):
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    else:
        args.command(**command_kwargs)
