"""Schema definitions for the input logs and the three stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NATURAL_KEY = ("report_name", "status", "feed_section", "market_run_id", "pubversion")
STAGING_KEY = (*NATURAL_KEY, "publication_id")
FEED = ("report_name", "market_run_id")
SLOT = ("opr_dt", "opr_hr", "opr_interval")
PUBLISHED_VALUES = ("publication_date", *SLOT)
WINDOW = ("startdatetime", "enddatetime")
# Tasks that match on these columns are duplicates; at most one of them may be active.
TASK_DEDUP_KEY = ("sys_string", "source_posted_at")
# Columns updated by task runs.
RUN_COLUMNS = (
    "status",
    "attempt_count",
    "started_at",
    "completed_at",
    "last_error",
    "rescrape_target_time",
)

ARRIVAL_ORDER = ("posted_at", "seq")
RECORD_ORDER = ("posted_at", "archive_id", "entry_index", "record_index")
EVENT_ORDER = ("event_time", "event_seq")
OUTCOME_ORDER = ("finished_at", "outcome_id")


class SchemaError(ValueError):
    """Raised when data does not match the target table's schema."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, column SQL types, primary key and other non-null columns.

    Each SQL expression in `partitions` adds one level of partition directories. The maximum of
    each `tracked` column is persisted across runs.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partitions: dict[str, str] = field(default_factory=dict)
    tracked: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def pick(self, *names: str) -> dict[str, str]:
        """Return the named columns with their types, for defining a related table."""
        return {name: self.types[name] for name in names}

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer prunes from joins and unions."""
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {nulls} WHERE false")

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition by the table's partition expressions to reduce the number of output files."""
        partition_exprs = map(F.expr, self.partitions.values())
        return df.repartition(*partition_exprs) if self.partitions else df

    def conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Select columns in schema order. `df` must match it exactly, plus `extra_columns`."""
        actual = {
            (name, dtype) for name, dtype in df.dtypes if name not in extra_columns
        }
        expected = set(self.types.items())
        if actual != expected:
            raise SchemaError(
                f"rows do not fit {self.name}: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return df.selectExpr(*self.columns, *extra_columns)


FEED_ARCHIVES = Table(
    "feed_archives",
    {
        "archive_id": "bigint",
        "posted_at": "timestamp_ntz",
        "startdatetime": "string",
        "enddatetime": "string",
        "http_status": "int",
        "content": "binary",
    },
    key=("archive_id",),
)
BACKFILL_ARCHIVES = replace(FEED_ARCHIVES, name="backfill_archives")

FEED_RECORDS = Table(
    "feed_records",
    {
        "seq": "bigint",
        "posted_at": "timestamp_ntz",
        "header": "array<string>",
        "cells": "array<string>",
    },
    key=("seq",),
)

FEED_ROWS = Table(
    "feed_rows",
    {
        "seq": "bigint",
        "posted_at": "timestamp_ntz",
        **dict.fromkeys(NATURAL_KEY, "string"),
        "publication_id": "bigint",
        "publication_date": "timestamp_ntz",
        "opr_dt": "date",
        "opr_hr": "int",
        "opr_interval": "int",
    },
    key=("seq",),
)

REPORT_XREF = Table(
    "report_xref",
    {
        "xref_id": "bigint",
        **FEED_ROWS.pick(*NATURAL_KEY),
        "sys_string": "string",
        "priority": "int",
    },
    key=("xref_id",),
    required=NATURAL_KEY,
    tracked=("xref_id",),
)

PUBLICATIONS = Table(
    "publications",
    {
        "publication_id": "bigint",
        "xref_id": "bigint",
        **FEED_ROWS.pick(*PUBLISHED_VALUES, "posted_at"),
    },
    key=("publication_id",),
    required=("xref_id",),
    tracked=("xref_id", "publication_date"),
)

# The legacy task table has no priority, no retry time and no enforced constraints.
LEGACY_LEDGER = Table(
    "legacy_ledger",
    {
        "queue_id": "bigint",
        "sys_string": "string",
        **FEED_ROWS.pick(*FEED, *SLOT),
        "source_posted_at": "timestamp_ntz",
        "status": "string",
        "attempt_count": "int",
        "max_attempts": "int",
        "queued_at": "timestamp_ntz",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "last_error": "string",
    },
    required=("queue_id",),
    tracked=("queue_id",),
)

# Partitioning by status lets reads of active tasks skip finished ones. Partitioning by id range
# limits an update to rewriting at most this many other tasks.
TASKS_PER_PARTITION = 1_000_000

TASK_LEDGER = Table(
    "task_ledger",
    {**LEGACY_LEDGER.types, "priority": "int", "rescrape_target_time": "timestamp_ntz"},
    key=("queue_id",),
    required=(
        "sys_string",
        *FEED,
        "source_posted_at",
        "status",
        "attempt_count",
        "max_attempts",
        "queued_at",
    ),
    partitions={"status": "status", "id_range": f"queue_id div {TASKS_PER_PARTITION}"},
    tracked=("queue_id",),
)

STORED_TABLES = (REPORT_XREF, PUBLICATIONS, TASK_LEDGER)

RUN_OUTCOMES = Table(
    "run_outcomes",
    {
        "outcome_id": "bigint",
        "queue_id": "bigint",
        "finished_at": "timestamp_ntz",
        "exit_code": "int",
        "stderr": "string",
        "timed_out": "boolean",
        "exception_text": "string",
    },
    key=("outcome_id",),
)

TASK_REQUESTS = Table(
    "task_requests",
    {
        "request_id": "bigint",
        "queue_id": "bigint",
        "requested_at": "timestamp_ntz",
        "kind": "string",
        "priority": "int",
    },
    key=("request_id",),
)

TASK_EVENTS = Table(
    "task_events",
    {
        "event_seq": "bigint",
        "queue_id": "bigint",
        "event_time": "timestamp_ntz",
        "kind": "string",
        **FEED_ROWS.pick(*FEED),
        "priority": "int",
        "error": "string",
    },
    key=("event_seq",),
)
