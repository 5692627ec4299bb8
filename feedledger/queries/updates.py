"""Queries that run a job to update the task ledger and return the resulting tasks."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedledger.functions.lifecycle import is_stranded
from feedledger.jobs import queue, upkeep
from feedledger.operators import outcomes
from feedledger.operators.backlog import HEAD_SIZE
from feedledger.operators.ledger import requests_of_kind
from feedledger.queries import shared_sql as sql
from feedledger.queries.export import EXPORT_TIME, create_warehouse, read
from feedledger.queries.monitoring import QUEUE_HEALTH_SQL
from feedledger.schemas import (
    LEGACY_LEDGER,
    RUN_COLUMNS,
    RUN_OUTCOMES,
    TASK_LEDGER,
    TASK_REQUESTS,
)
from feedledger.session import create_isolated_session
from feedledger.sources.tables import table_path
from feedledger.views import register_functions, register_warehouse


def _ledger_after_job(
    spark: SparkSession, data_dir: str, job: Callable, *args: Any
) -> DataFrame:
    """Run `job` and return all tasks with its extra columns. Unchanged tasks have false flags."""
    result = create_warehouse(spark, data_dir, TASK_LEDGER).run(job, *args)
    written_dtypes = result.written(TASK_LEDGER).dtypes
    return result.read(replace(TASK_LEDGER, types=dict(written_dtypes))).fillna(False)


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return requests_of_kind(read(spark, data_dir, TASK_REQUESTS), kind)


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run outcome as success, exit, timeout or exception, with its error text."""
    return outcomes.classify_outcomes(read(spark, data_dir, RUN_OUTCOMES))


CLASSIFY_OUTCOMES_SQL = f"SELECT * FROM {sql.OUTCOMES}"


def recover_stuck(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Reset tasks left running by a dead worker to pending, or mark them as failed."""
    tasks = _ledger_after_job(spark, data_dir, queue.recover_stuck, as_of)
    return tasks.select("queue_id", "recovered", *RUN_COLUMNS)


RECOVER_STUCK_SQL = (
    f"SELECT queue_id, recovered, {sql.RUN_COLUMNS} FROM {sql.RECOVERED_LEDGER}"
)


def mark_running(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Start the requested tasks that are ready."""
    requests = _read_requests(spark, data_dir, "start")
    tasks = _ledger_after_job(spark, data_dir, queue.mark_running, requests, as_of)
    return tasks.select("queue_id", "started", *RUN_COLUMNS)


_STARTED = f"""* REPLACE (if(started, 'running', status) AS status,
    attempt_count + started::INT AS attempt_count,
    if(started, {sql.NOW}, started_at) AS started_at)"""

MARK_RUNNING_SQL = f"""
    SELECT {_STARTED} FROM (
        SELECT queue_id,
            {sql.IS_READY} AND queue_id IN (SELECT queue_id FROM task_requests WHERE kind = 'start')
                AS started,
            {sql.RUN_COLUMNS}
        FROM task_ledger)
"""


def claim_next_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Select and start the next 100 tasks in one step, and return the claimed tasks."""
    warehouse = create_warehouse(spark, data_dir, TASK_LEDGER)
    result = warehouse.run(queue.claim_next_tasks, as_of, HEAD_SIZE)
    return result.written(queue.CLAIMS).drop("claim_id")


CLAIM_NEXT_TASKS_SQL = f"""
    SELECT row_number() OVER (ORDER BY priority, queued_at, queue_id) AS claim_order,
        queue_id, sys_string, source_posted_at, priority, queued_at,
        attempt_count + 1 AS attempt_count, max_attempts
    FROM task_ledger WHERE {sql.IS_READY} QUALIFY claim_order <= 100
"""


def mark_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the reported successes."""
    tasks = _ledger_after_job(
        spark, data_dir, queue.mark_done, read(spark, data_dir, RUN_OUTCOMES)
    )
    return tasks.select("queue_id", "updated", *RUN_COLUMNS)


_AFTER_OUTCOME = f"""
    CASE WHEN outcome = 'success' THEN 'done' WHEN outcome IS NULL THEN status
        ELSE {sql.STATUS_AFTER_FAILURE} END AS status,
    attempt_count,
    if(outcome <> 'success', NULL, started_at) AS started_at,
    if(outcome = 'success', finished_at, completed_at) AS completed_at,
    if(outcome <> 'success', left(error, 2000), last_error) AS last_error,
    if(outcome <> 'success', finished_at + {sql.BACKOFF}, rescrape_target_time)
        AS rescrape_target_time"""

MARK_DONE_SQL = f"""
    SELECT queue_id, outcome IS NOT NULL AS updated, {_AFTER_OUTCOME}
    FROM task_ledger LEFT JOIN (
        SELECT DISTINCT ON (queue_id) * FROM {sql.OUTCOMES}
        WHERE outcome = 'success' ORDER BY finished_at DESC) USING (queue_id)
"""


def mark_failed_or_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the reported failures, with backoff for the tasks that have attempts left."""
    run_outcomes = read(spark, data_dir, RUN_OUTCOMES)
    tasks = _ledger_after_job(spark, data_dir, queue.mark_failed_or_retry, run_outcomes)
    return tasks.select("queue_id", "updated", *RUN_COLUMNS)


MARK_FAILED_OR_RETRY_SQL = f"""
    SELECT queue_id, outcome IS NOT NULL AS updated, {_AFTER_OUTCOME}
    FROM task_ledger LEFT JOIN (
        SELECT DISTINCT ON (queue_id) * FROM {sql.OUTCOMES}
        WHERE outcome <> 'success' ORDER BY finished_at DESC, outcome_id DESC) USING (queue_id)
"""


def requeue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the requested tasks to pending, and return a receipt for each id."""
    warehouse = create_warehouse(spark, data_dir, TASK_LEDGER)
    result = warehouse.run(
        queue.requeue_tasks, _read_requests(spark, data_dir, "requeue")
    )
    return result.written(queue.REQUEUE_RECEIPTS)


REQUEUE_TASKS_SQL = f"""
    WITH listed AS (SELECT DISTINCT queue_id FROM task_requests WHERE kind = 'requeue'),
    decided AS (
        SELECT *, CASE
            WHEN status IS NULL THEN 'not_found'
            WHEN NOT {sql.IS_ACTIVE} AND EXISTS (
                FROM task_ledger twin
                WHERE twin.sys_string = t.sys_string AND twin.source_posted_at = t.source_posted_at
                    AND (twin.{sql.IS_ACTIVE}
                        OR twin.queue_id < t.queue_id AND twin.queue_id IN (FROM listed)))
                THEN 'conflict'
            ELSE 'ok' END AS receipt
        FROM listed LEFT JOIN task_ledger t USING (queue_id))
    SELECT queue_id, receipt,
        CASE receipt
            WHEN 'ok' THEN 'OK: queue_id ' || queue_id || ' reset from ' || status || ' → pending'
            WHEN 'not_found' THEN 'ERROR: queue_id ' || queue_id || ' not found' END AS message,
        status AS previous_status, if(receipt = 'ok', 'pending', status) AS status,
        if(receipt = 'ok', 0, attempt_count) AS attempt_count,
        if(receipt = 'ok', NULL, started_at) AS started_at,
        if(receipt = 'ok', NULL, completed_at) AS completed_at,
        if(receipt = 'ok', NULL, last_error) AS last_error, rescrape_target_time
    FROM decided
"""


def monitor_and_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Query the monitoring views before and after stuck-task recovery, then after requeuing."""
    spark = create_isolated_session(spark)
    warehouse = create_warehouse(spark, data_dir, TASK_LEDGER)
    warehouse.run(upkeep.compact, TASK_LEDGER.name)
    register_warehouse(warehouse, as_of)

    def query_health(stage: str) -> DataFrame:
        statement = """
            SELECT :stage AS stage, *,
                (SELECT count(*) FROM stuck_report) AS stuck_rows,
                (SELECT count(*) FROM failed_report) AS failed_rows
            FROM queue_health"""
        return spark.sql(statement, {"stage": stage})

    before_recovery = query_health("before")
    warehouse.run(queue.recover_stuck, as_of)
    after_recovery = query_health("swept")
    warehouse.run(queue.requeue_tasks, _read_requests(spark, data_dir, "requeue"))
    return before_recovery.union(after_recovery).union(query_health("requeued"))


_VIEWS_SQL = f"""
    SELECT *, (SELECT count(*) FROM task_ledger WHERE {sql.IS_STUCK}) AS stuck_rows,
        (SELECT count(*) FROM task_ledger WHERE status = 'failed') AS failed_rows
    FROM ({QUEUE_HEALTH_SQL})"""

MONITOR_AND_REPAIR_SQL = f"""
    WITH swept AS (FROM {sql.RECOVERED_LEDGER}),
    receipts AS (WITH task_ledger AS (FROM swept) FROM ({REQUEUE_TASKS_SQL}) WHERE receipt = 'ok'),
    requeued AS (
        FROM swept ANTI JOIN receipts USING (queue_id)
        UNION ALL BY NAME SELECT receipts.*, queued_at FROM receipts JOIN swept USING (queue_id))
    SELECT 'before' AS stage, * FROM ({_VIEWS_SQL})
    UNION ALL SELECT 'swept', * FROM (WITH task_ledger AS (FROM swept) {_VIEWS_SQL})
    UNION ALL SELECT 'requeued', * FROM (WITH task_ledger AS (FROM requeued) {_VIEWS_SQL})
"""


def reprioritize_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update priorities and retry budgets as requested, and flag tasks that can no longer run."""
    requests = _read_requests(spark, data_dir, "reprioritize")
    stranded_flag = is_stranded().alias("stranded")
    return _ledger_after_job(
        spark, data_dir, queue.reprioritize_tasks, requests
    ).select(
        "queue_id",
        "updated",
        "priority",
        "max_attempts",
        "status",
        "attempt_count",
        stranded_flag,
    )


REPRIORITIZE_TASKS_SQL = f"""
    WITH winners AS (
        SELECT DISTINCT ON (queue_id) queue_id, coalesce(priority, 3) AS wanted,
            {sql.RETRY_BUDGET} AS budget
        FROM task_requests WHERE kind = 'reprioritize' AND wanted BETWEEN 1 AND 3
        ORDER BY requested_at DESC, request_id DESC)
    SELECT queue_id, wanted IS NOT NULL AS updated, coalesce(wanted, priority) AS priority,
        coalesce(budget, max_attempts) AS max_attempts, status, attempt_count,
        status = 'pending' AND attempt_count >= coalesce(budget, max_attempts) AS stranded
    FROM task_ledger LEFT JOIN winners USING (queue_id)
"""


def apply_retry_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each retry budget from its priority. Exposes the rule in SQL as `retry_budget`."""
    register_functions(spark)
    return _ledger_after_job(spark, data_dir, queue.apply_retry_budget).selectExpr(
        "queue_id",
        "priority",
        "coalesce(old_max_attempts, max_attempts) AS old_max_attempts",
        "max_attempts",
        "coalesce(effect, 'same') AS effect",
    )


APPLY_RETRY_BUDGET_SQL = f"""
    SELECT queue_id, priority, old AS old_max_attempts, budget AS max_attempts,
        CASE WHEN status = 'pending' AND attempt_count >= old AND attempt_count < budget
            THEN 'freed'
            WHEN status = 'pending' AND attempt_count < old AND attempt_count >= budget
                THEN 'stranded'
            WHEN old <> budget THEN 'changed' ELSE 'same' END AS effect
    FROM (SELECT *, max_attempts AS old, {sql.RETRY_BUDGET} AS budget FROM task_ledger)
"""


def drain_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run one worker cycle: recover stuck tasks, start ready tasks, and record run outcomes."""
    run_outcomes = read(spark, data_dir, RUN_OUTCOMES)
    tasks = _ledger_after_job(spark, data_dir, queue.drain_cycle, run_outcomes, as_of)
    return tasks.select("queue_id", "recovered", "started", *RUN_COLUMNS)


DRAIN_CYCLE_SQL = f"""
    WITH tasks AS (
        SELECT {_STARTED} FROM (SELECT *, {sql.IS_READY} AS started FROM {sql.RECOVERED_LEDGER}))
    SELECT tasks.queue_id, recovered, started, {_AFTER_OUTCOME}
    FROM tasks LEFT JOIN (
        SELECT DISTINCT ON (queue_id) *
        FROM {sql.OUTCOMES} ORDER BY finished_at, outcome_id) earliest
        ON earliest.queue_id = if(status = 'running', tasks.queue_id, NULL)
"""


def legacy_drain_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Drain the queue without backoff, like the legacy worker. Return tasks that were eligible."""
    run_outcomes = read(spark, data_dir, RUN_OUTCOMES)
    return (
        _ledger_after_job(
            spark, data_dir, queue.legacy_drain_cycle, run_outcomes, as_of
        )
        .filter("runs IS NOT NULL")
        .select(
            "queue_id", "runs", "status", "attempt_count", "completed_at", "last_error"
        )
    )


LEGACY_DRAIN_CYCLE_SQL = f"""
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER (PARTITION BY queue_id ORDER BY finished_at, outcome_id) AS n
        FROM {sql.OUTCOMES}),
    steps AS (
        SELECT queue_id, 0 AS runs, status, attempt_count, completed_at, last_error, max_attempts
        FROM {sql.RECOVERED_LEDGER} WHERE status = 'pending' AND attempt_count < max_attempts
        UNION ALL
        SELECT queue_id, runs + 1,
            CASE WHEN outcome = 'success' THEN 'done'
                WHEN attempt_count + 1 >= max_attempts THEN 'failed' ELSE 'pending' END,
            attempt_count + 1, if(outcome = 'success', finished_at, completed_at),
            coalesce(left(error, 2000), last_error), max_attempts
        FROM steps JOIN numbered USING (queue_id) WHERE status = 'pending' AND n = runs + 1)
    SELECT DISTINCT ON (queue_id) * EXCLUDE (max_attempts) FROM steps ORDER BY runs DESC
"""


def migrate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy ledger into the current one and recompute all retry budgets."""
    return _ledger_after_job(
        spark, data_dir, queue.migrate_ledger, table_path(data_dir, LEGACY_LEDGER)
    )


MIGRATE_LEDGER_SQL = f"""
    WITH sound AS (
        SELECT DISTINCT * FROM legacy_ledger
        WHERE status IN ('pending', 'running', 'done', 'failed')
            AND sys_string || report_name || market_run_id || source_posted_at
                || attempt_count || queued_at IS NOT NULL),
    uncontested AS (
        FROM sound ANTI JOIN task_ledger USING (queue_id)
        QUALIFY count(*) OVER (PARTITION BY queue_id) = 1),
    kept AS (
        FROM uncontested t WHERE NOT {sql.IS_ACTIVE} OR NOT EXISTS (
            FROM (FROM task_ledger UNION ALL BY NAME FROM uncontested) twin
            WHERE twin.{sql.IS_ACTIVE} AND (twin.priority IS NOT NULL OR twin.queue_id < t.queue_id)
                AND twin.sys_string = t.sys_string AND twin.source_posted_at = t.source_posted_at))
    SELECT * REPLACE ({sql.RETRY_BUDGET} AS max_attempts)
    FROM (FROM task_ledger UNION ALL BY NAME SELECT *, 3 AS priority FROM kept)
"""
