"""Jobs that manage task lifecycle transitions.

Each job writes the tasks it changes, with audit columns describing the change, and rewrites only
the affected partitions of the task table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.clock import to_naive_utc
from feedledger.functions.counts import count_by_value
from feedledger.functions.lifecycle import has_status, is_active, is_stranded
from feedledger.jobs.ingest import ingest_rows
from feedledger.operators import backlog, ledger, migration, replay, reports
from feedledger.plans.joins import filter_to_batch_range
from feedledger.policy import STUCK_MINUTES, WORKERS
from feedledger.schemas import (
    RUN_COLUMNS,
    TASK_LEDGER,
    TASK_REQUESTS,
    TASK_DEDUP_KEY,
    Table,
)
from feedledger.sources.tables import read_table
from feedledger.sources.warehouse import Run

WORK_LIST = Table(
    "work_list",
    {
        "claim_order": "bigint",
        **TASK_LEDGER.pick("queue_id", *TASK_DEDUP_KEY, "priority", "queued_at"),
        **TASK_LEDGER.pick("attempt_count", "max_attempts"),
    },
    key=("claim_order",),
)
CLAIMS = Table(
    "claims", {"claim_id": "bigint", **WORK_LIST.types}, key=("claim_id", "claim_order")
)
REQUEUE_RECEIPTS = Table(
    "requeue_receipts",
    {
        "queue_id": "bigint",
        **dict.fromkeys(("receipt", "message", "previous_status"), "string"),
        **TASK_LEDGER.pick(*RUN_COLUMNS),
    },
)
REFUSED_REQUESTS = Table(
    "refused_requests",
    {**TASK_REQUESTS.types, "refusal": "string"},
    key=("request_id",),
)
QUARANTINED_TASKS = Table(
    "quarantined_tasks", {**TASK_LEDGER.types, "refusal": "string"}
)


def _save_tasks(run: Run, tasks: DataFrame, **metrics: Column) -> DataFrame:
    """Upsert `tasks`, keeping columns outside the ledger schema as audit columns for this run."""
    audit_cols = [name for name in tasks.columns if name not in TASK_LEDGER.columns]
    return run.upsert(TASK_LEDGER, tasks, audit_cols, **metrics)


def _read_tasks_in_id_range(run: Run, ids: DataFrame) -> DataFrame:
    return filter_to_batch_range(run.read(TASK_LEDGER), ids, "queue_id")


def _report_queue_depths(run: Run) -> None:
    run.metrics.update(dict.fromkeys(("pending", "running", "failed"), 0))
    run.metrics.update(reports.status_counts(run.read(TASK_LEDGER)).collect())


def recover_stuck(run: Run, as_of: datetime, minutes: int = STUCK_MINUTES) -> DataFrame:
    """Recover tasks that have been running for more than `minutes`."""
    tasks = ledger.recover_stuck(run.read(TASK_LEDGER), as_of, minutes)
    return _save_tasks(run, tasks.filter("recovered"), recovered=F.count("*"))


def claim_next_tasks(run: Run, as_of: datetime, count: int = WORKERS) -> None:
    """Start the next `count` tasks in claim order and append them to `claims`.

    The rows are stored under the `claim_id` reported in the job metrics. Tasks are selected and
    started in one run, so no two claims get the same task as long as the warehouse has one writer.
    """
    ready = backlog.ready_tasks(run.read(TASK_LEDGER), as_of)
    started = ledger.start_ready(
        backlog.top_k_tasks(ready, backlog.CLAIM_ORDER, count), as_of
    )
    claimed = _save_tasks(run, started, claimed=F.count("*"))
    run.metrics["claim_id"] = run.commit.version
    key_exprs = [
        f"{run.commit.version}L AS claim_id",
        "bigint(claim_order) AS claim_order",
    ]
    run.append(CLAIMS, claimed.selectExpr(*key_exprs, *WORK_LIST.columns[1:]))


def mark_running(run: Run, ids: DataFrame, as_of: datetime) -> None:
    """Mark each ready task in `ids` as running."""
    tasks = ledger.mark_running(run.read(TASK_LEDGER), ids, as_of)
    _save_tasks(run, tasks.filter("started"), started=F.count("*"))


def mark_done(run: Run, outcomes: DataFrame) -> None:
    """Record the reported successes."""
    tasks = ledger.mark_done(_read_tasks_in_id_range(run, outcomes), outcomes)
    _save_tasks(run, tasks.filter("updated"), updated=F.count("*"))


def mark_failed_or_retry(run: Run, outcomes: DataFrame) -> None:
    """Record the reported failures, with backoff for the tasks that have attempts left."""
    tasks = ledger.mark_failed_or_retry(
        _read_tasks_in_id_range(run, outcomes), outcomes
    )
    _save_tasks(run, tasks.filter("updated"), updated=F.count("*"))


def requeue_tasks(run: Run, ids: DataFrame) -> None:
    """Reset and requeue the tasks in `ids`, and log a receipt for each id."""
    # Any active task may be a conflicting duplicate; inactive tasks matter only if requested.
    tasks = (
        run.read(TASK_LEDGER)
        .filter(is_active())
        .union(_read_tasks_in_id_range(run, ids).filter(~is_active()))
    )
    requested = run.stage(ledger.requeue(tasks, ids).filter("receipt IS NOT NULL"))
    counts = count_by_value("receipt", "ok", "conflict", "not_found")
    receipts = ledger.requeue_receipts(requested, ids)
    run.meanwhile(lambda: run.append(REQUEUE_RECEIPTS, receipts, **counts))
    _save_tasks(run, requested.filter("receipt = 'ok'"))


def reprioritize_tasks(run: Run, requests: DataFrame) -> None:
    """Apply the requested priority and retry budget changes, and log rejected requests."""
    tasks = _read_tasks_in_id_range(run, requests)
    rejected = ledger.rejected_priority_requests(tasks, requests)
    run.set_aside(REFUSED_REQUESTS, rejected, refused=F.count("*"))
    changed = ledger.reprioritize(tasks, requests).filter("updated")
    _save_tasks(run, changed, updated=F.count("*"), stranded=F.count_if(is_stranded()))


def apply_retry_budget(run: Run) -> None:
    """Recompute each task's retry budget from its priority."""
    tasks = run.read(TASK_LEDGER).withColumn("was_unranked", F.isnull("priority"))
    changed = ledger.apply_retry_budget(tasks).filter(
        "was_unranked OR effect <> 'same'"
    )
    _save_tasks(
        run, changed, **count_by_value("effect", "freed", "stranded", "changed")
    )


def drain_cycle(
    run: Run, outcomes: DataFrame, as_of: datetime, minutes: int = STUCK_MINUTES
) -> None:
    """Run one worker cycle: recover stuck tasks, start all ready tasks, then record outcomes.

    The started tasks become the work list. A cycle is a no-op unless `as_of` is later than the
    `last_drain` watermark, so a rerun consumes no extra attempts, even without a run id.
    """
    if (watermark := run.mark("last_drain")) and to_naive_utc(as_of) <= watermark:
        return
    run.advance("last_drain", as_of)
    tasks = ledger.recover_stuck(
        run.read(TASK_LEDGER).filter(is_active()), as_of, minutes
    )
    with_outcomes = ledger.record_first_outcomes(
        ledger.start_ready(tasks, as_of), outcomes
    )
    counts = {flag: F.count_if(flag) for flag in ("recovered", "started", "processed")}
    # There are few active tasks, and rewriting them all compacts the output of many small loads.
    saved = _save_tasks(run, with_outcomes, **counts)
    run.meanwhile(lambda: _report_queue_depths(run))
    work_list = backlog.with_claim_order(
        backlog.fill_default_priority(saved.filter("started"))
    )
    run.replace(WORK_LIST, work_list.select(*WORK_LIST.columns))


def legacy_drain_cycle(
    run: Run, outcomes: DataFrame, as_of: datetime, minutes: int = STUCK_MINUTES
) -> None:
    """Run a legacy cycle: recover stuck tasks, then retry tasks to completion without backoff."""
    tasks = ledger.recover_stuck(
        run.read(TASK_LEDGER).filter(is_active()), as_of, minutes
    )
    drained = ledger.retry_without_backoff(tasks, outcomes)
    processed = F.coalesce(F.sum("runs"), F.lit(0))
    _save_tasks(run, drained, recovered=F.count_if("recovered"), processed=processed)
    _report_queue_depths(run)


def ingest_to_work_list(
    run: Run, rows: DataFrame, as_of: datetime, minutes: int = STUCK_MINUTES
) -> None:
    """Ingest `rows`, recover stuck tasks, and write ready tasks to the work list in claim order."""
    previous_max_id = F.coalesce(run.greatest(TASK_LEDGER, "queue_id"), F.lit(0))
    ingest_rows(run, rows)
    pending = run.read(TASK_LEDGER).filter(has_status("pending"))
    recovered = recover_stuck(run, as_of, minutes)
    tasks = recovered.unionByName(pending.withColumn("recovered", F.lit(False)))
    work_list = backlog.build_work_list(
        backlog.ready_tasks(tasks, as_of), F.col("queue_id") > previous_max_id
    )
    run.replace(WORK_LIST, work_list.select(*WORK_LIST.columns, "origin"), ["origin"])


def rebuild_history(run: Run, events: DataFrame) -> None:
    """Rebuild the task history table by replaying an event log."""
    run.replace(
        replay.TASK_HISTORY, replay.task_state_history(events), versions=F.count("*")
    )


def migrate_ledger(run: Run, dump: str) -> None:
    """Merge the task table at `dump`, in the legacy or current schema, into the current ledger.

    Rows that violate a ledger constraint are quarantined with a rejection reason. Rows already in
    the ledger or the quarantine table are skipped, so the migration is idempotent.
    """
    current = run.read(TASK_LEDGER)
    unmigrated = run.stage(
        migration.get_unmigrated_rows(read_table(run.spark, TASK_LEDGER, dump), current)
    )
    validated = run.stage(migration.validate_legacy_rows(unmigrated, current))
    flagged = run.stage(migration.flag_active_duplicates(validated, current))
    rejected = flagged.filter(F.isnotnull("refusal"))
    quarantined = run.read(QUARANTINED_TASKS)
    run.append(
        QUARANTINED_TASKS,
        migration.exclude_matching_tasks(rejected, quarantined),
        set_aside=F.count("*"),
    )
    accepted = flagged.filter(F.isnull("refusal")).drop("refusal")
    merged = migration.upgrade_ledger(current.unionByName(accepted))
    run.replace(TASK_LEDGER, merged, tasks=F.count("*"))
