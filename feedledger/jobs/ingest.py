"""Ingestion jobs, which differ in their input format and in how they handle invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.clock import moment
from feedledger.functions.counts import count_by_value, to_count_part, sum_counts
from feedledger.jobs import load
from feedledger.operators import deliveries, screening, staging, tasks, windows
from feedledger.operators.normalize import NO_ALIASES, Aliases, validate_records
from feedledger.plans.joins import lookup_join, lookup_dimension
from feedledger.policy import DEFAULT_PRIORITY
from feedledger.schemas import (
    ARRIVAL_ORDER,
    FEED_RECORDS,
    FEED_ROWS,
    LEGACY_LEDGER,
    PUBLICATIONS,
    RECORD_ORDER,
    REPORT_XREF,
    STAGING_KEY,
    TASK_LEDGER,
    Table,
)
from feedledger.sources.archives import read_archives, scan_archives
from feedledger.sources.warehouse import Run

BATCH_LOG = Table(
    "batch_log",
    {
        "posted_at": "timestamp_ntz",
        "outcome": "string",
        "reason": "string",
        **dict.fromkeys(
            ("fetched", "staged", "new_members", "new_facts", "enqueued"), "bigint"
        ),
    },
)
ARCHIVE_LOG = Table(
    "archive_log",
    {"archive_id": "bigint", **BATCH_LOG.types},
    key=("posted_at", "archive_id"),
)
# When several publications produce the same command, keep the task from the earliest archive.
ARCHIVE_LOAD_ORDER = ("archive_id", "publication_id")
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    {**FEED_RECORDS.types, "broken_rules": "array<string>"},
    key=ARRIVAL_ORDER,
)
RECORD_RECEIPTS = Table(
    "record_receipts",
    {
        "seq": "bigint",
        "publication_id": "bigint",
        "disposition": "string",
        "new_member": "boolean",
        "sys_string": "string",
    },
)
BATCH_AUDIT = Table(
    "batch_audit",
    {
        "posted_at": "timestamp_ntz",
        **dict.fromkeys(
            (
                "fetched",
                "invalid",
                "staged",
                "new_members",
                "new_facts",
                "derived",
                "enqueued",
            ),
            "bigint",
        ),
    },
    key=("posted_at",),
)


class RejectedBatchError(ValueError):
    """Raised when an all-or-nothing batch contains an invalid record."""


def ingest_archives(run: Run, folder: str, aliases: Aliases = NO_ALIASES) -> None:
    """Load new ZIP files from a landing folder, as if processed sequentially in download order."""
    load_archives(
        run,
        find_unlogged_archives(run, read_archives(run.spark, folder)),
        aliases,
        ARCHIVE_LOAD_ORDER,
    )


def find_unlogged_archives(
    run: Run, archives: DataFrame, log_table: Table = ARCHIVE_LOG
) -> DataFrame:
    """Return the archives that are not recorded in `log_table`.

    In a landing folder they are identified by file name, and files older than the earliest
    unlogged archive are not read.
    """
    if log_table.name not in run.tables:
        return archives
    logged = run.read(log_table)
    join_keys = list(log_table.key)
    unlogged = archives.select(*join_keys).join(logged, join_keys, "left_anti")
    is_recent = F.col("posted_at") >= moment(
        unlogged.agg(F.min("posted_at")).first()[0]
    )
    return archives.filter(is_recent).join(
        logged.filter(is_recent), join_keys, "left_anti"
    )


def load_archives(
    run: Run,
    archives: DataFrame,
    aliases: Aliases = NO_ALIASES,
    twin_order: Sequence[str] = ("publication_id",),
) -> DataFrame:
    """Load each archive atomically. Log and return its row counts or the reason it was skipped."""
    validated = screening.validate_archives(scan_archives(archives), aliases)
    load_log = _load_valid_units(run, validated, "archive_id", RECORD_ORDER, twin_order)
    return run.upsert(ARCHIVE_LOG, load_log)


def ingest_whole_batches(
    run: Run, records: DataFrame, aliases: Aliases = NO_ALIASES
) -> None:
    """Load each batch of text records atomically with its own timestamp, and log the outcome."""
    validated = screening.validate_record_batches(records, aliases)
    load_log = _load_valid_units(
        run, validated, "posted_at", ARRIVAL_ORDER, ["publication_id"]
    )
    run.append(BATCH_LOG, load_log)


def validate_units(
    run: Run, validated: DataFrame, unit_key: str, arrival_order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the load units with no invalid records, and the outcome of every unit."""
    records = run.stage(validated, fetched=F.count(arrival_order[-1]))
    skip_counts = count_by_value("outcome", "unreadable", "empty", "rejected")
    outcomes = run.stage(
        screening.summarize_load_outcomes(records, unit_key, arrival_order),
        **skip_counts,
    )
    rejected = outcomes.filter("outcome = 'rejected'").select(unit_key)
    accepted = lookup_join(records.drop("reason"), rejected, [unit_key], "left_anti")
    return staging.valid_rows(accepted), outcomes


def _load_valid_units(
    run: Run,
    validated: DataFrame,
    unit_key: str,
    arrival_order: Sequence[str],
    twin_order: Sequence[str],
) -> DataFrame:
    """Load the units with no invalid records, and return every unit's outcome and row counts."""
    accepted, outcomes = validate_units(run, validated, unit_key, arrival_order)
    twin_order = list(dict.fromkeys([*twin_order, unit_key]))
    inserted = load.load_rows(
        run, accepted, arrival_order, twin_order, run.metrics["fetched"]
    )
    counts = sum_counts(
        unit_key,
        to_count_part(
            accepted.select(unit_key, *STAGING_KEY).distinct(), unit_key, "staged"
        ),
        to_count_part(inserted.members, unit_key, "new_members"),
        to_count_part(inserted.facts, unit_key, "new_facts"),
        to_count_part(inserted.tasks, unit_key, "enqueued"),
    )
    return outcomes.join(counts, unit_key, "left").fillna(0)


def ingest_batch(
    run: Run, records: DataFrame, posted_at: datetime, aliases: Aliases = NO_ALIASES
) -> None:
    """Load text records as one batch, rejecting it before any write if a record is invalid."""
    validated = validate_records(records, aliases).withColumn(
        "posted_at", moment(posted_at)
    )
    rows = run.stage(
        validated.select(*FEED_ROWS.columns, "broken_rules"),
        fetched=F.count("*"),
        invalid=F.count_if(F.size("broken_rules") > 0),
    )
    if run.metrics["invalid"]:
        raise RejectedBatchError(
            "{invalid} of {fetched} records are invalid".format_map(run.metrics)
        )
    load.load_rows(run, rows.drop("broken_rules"), max_rows=run.metrics["fetched"])


def ingest_with_quarantine(
    run: Run, records: DataFrame, aliases: Aliases = NO_ALIASES
) -> None:
    """Load text records, quarantine the invalid ones, and write a receipt for every record."""
    is_invalid = F.size("broken_rules") > 0
    raw_columns = {
        name: F.when(is_invalid, F.col(name)) for name in ("header", "cells")
    }
    validated = run.stage(
        validate_records(records, aliases).withColumns(
            {**raw_columns, "invalid": is_invalid}
        ),
        fetched=F.count("*"),
    )
    quarantined = validated.filter("invalid").select(*QUARANTINED_RECORDS.columns)
    run.set_aside(QUARANTINED_RECORDS, quarantined, quarantined=F.count("*"))
    valid_rows = validated.filter("NOT invalid").select(*FEED_ROWS.columns)
    inserted = load.load_rows(run, valid_rows, max_rows=run.metrics["fetched"])
    receipts = _build_receipts(
        validated.select("seq", "publication_id", "invalid"), inserted
    )
    run.replace(RECORD_RECEIPTS, receipts)


def _build_receipts(records: DataFrame, inserted: load.Load) -> DataFrame:
    commands = inserted.tasks.select("publication_id", "sys_string")
    new_facts = inserted.facts.selectExpr("publication_id", "seq AS stored_seq")
    facts_with_commands = new_facts.join(commands, "publication_id", "left")
    new_members = inserted.members.selectExpr("seq", "true AS new_member")
    is_loaded = F.col("seq") == F.col("stored_seq")
    disposition = (
        F.when(F.col("invalid"), "quarantined")
        .when(is_loaded, "loaded")
        .when(F.isnotnull("stored_seq"), "repeat")
        .otherwise("already_stored")
    )
    enriched = lookup_join(records, facts_with_commands, ["publication_id"], "left")
    return lookup_dimension(enriched, new_members, ["seq"], "left").select(
        "seq",
        "publication_id",
        disposition.alias("disposition"),
        F.isnotnull("new_member").alias("new_member"),
        F.when(is_loaded, F.col("sys_string")).alias("sys_string"),
    )


def next_window(run: Run, as_of: datetime) -> DataFrame:
    """Return the window after the fact table's high-water mark, as a single-row DataFrame."""
    high_water_mark = windows.compute_high_water_mark(
        run.greatest(PUBLICATIONS, "publication_date"), as_of
    )
    high_water_mark_df = run.spark.sql("VALUES (1)").select(
        high_water_mark.alias("mark")
    )
    return windows.with_next_window(high_water_mark_df, as_of)


def ingest_cycle(run: Run, rows: DataFrame, as_of: datetime) -> None:
    """Poll a table of typed rows and load the next window as one batch with timestamp `as_of`."""
    start, end = map(
        moment, next_window(run, as_of).select("window_start", "window_end").first()
    )
    published_at = F.col("publication_date")
    fetched = run.stage(
        rows.filter((published_at >= start) & (published_at < end)),
        fetched=F.count("*"),
    )
    run.metrics["staged"] = 0
    if not run.metrics["fetched"]:
        return
    staged = staging.valid_rows(fetched).select(*STAGING_KEY).distinct()
    run.meanwhile(lambda: run.metrics.update(staged=staged.count()))
    load.set_aside_invalid(run, fetched)
    batch = fetched.withColumns(
        {"delivered_at": F.col("posted_at"), "posted_at": moment(as_of)}
    )
    load.load_rows(run, batch, ("delivered_at", "seq"), max_rows=run.metrics["fetched"])


def ingest_rows(run: Run, rows: DataFrame) -> load.Load:
    """Load typed rows with their own batch timestamps, and quarantine the invalid ones."""
    members = load.admit_rows(run, rows)
    facts = load.add_facts(run, rows)
    return load.Load(members, facts, load.add_tasks(run, facts))


def legacy_ingest(run: Run, rows: DataFrame) -> None:
    """Load rows with the legacy loader's semantics, enqueuing into the legacy task table.

    The legacy loader ignores priorities and keys a task by its publication time instead of the
    batch timestamp, so tasks are also deduplicated across batches.
    """
    load.admit_rows(run, rows)
    facts = load.add_facts(run, rows)
    dedup_order = ("posted_at", "publication_id")
    default_priority_xref = run.read(REPORT_XREF).withColumn(
        "priority", F.lit(DEFAULT_PRIORITY)
    )
    candidates = tasks.build_candidate_tasks(
        facts, default_priority_xref, "publication_date", keep=dedup_order
    )
    valid_tasks = load.screen_tasks(run, candidates)
    new_tasks = tasks.dedup_against_active_tasks(
        valid_tasks, run.read(LEGACY_LEDGER), dedup_order
    )
    load.append_pending(
        run, new_tasks, F.col("posted_at"), LEGACY_LEDGER, run.metrics["new_facts"]
    )


def audit_batches(run: Run, rows: DataFrame) -> None:
    """Record what each batch of `rows` would add to the tables, without loading it."""
    existing_tables = map(run.read, (REPORT_XREF, PUBLICATIONS, TASK_LEDGER))
    run.upsert(
        BATCH_AUDIT,
        deliveries.batch_metrics(rows, *existing_tables),
        batches=F.count("*"),
    )
