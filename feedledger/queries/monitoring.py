"""Monitoring reports on the task ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import backlog, quality, reports
from feedledger.queries import shared_sql as sql
from feedledger.queries.export import EXPORT_TIME, read
from feedledger.schemas import LEGACY_LEDGER, TASK_LEDGER
from feedledger.views import register_temp_view


def queue_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize count, age, runtime and retries by status and register the `queue_health` view."""
    return register_temp_view(
        reports.queue_health(read(spark, data_dir, TASK_LEDGER)), "queue_health"
    )


QUEUE_HEALTH_SQL = f"""
    SELECT status, count(*) AS job_count,
        min(queued_at) AS oldest_queued_at, max(queued_at) AS newest_queued_at,
        round(avg({sql.RUNTIME})) AS avg_runtime_secs, max({sql.RUNTIME}) AS max_runtime_secs,
        sum(attempt_count)::BIGINT AS total_attempts,
        count(*) FILTER (attempt_count > 1) AS jobs_with_retries
    FROM task_ledger GROUP BY ALL
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending, running and failed tasks."""
    return reports.status_counts(read(spark, data_dir, TASK_LEDGER))


STATUS_COUNTS_SQL = """
    SELECT status, count(*) AS n FROM task_ledger WHERE status <> 'done' GROUP BY ALL
"""


def stuck_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return tasks running past the stuck threshold and register the `stuck_report` view."""
    return register_temp_view(
        reports.stuck_report(read(spark, data_dir, TASK_LEDGER), as_of), "stuck_report"
    )


STUCK_REPORT_SQL = f"""
    SELECT queue_id, priority, report_name, market_run_id, opr_dt, opr_hr, sys_string,
        attempt_count, max_attempts, started_at,
        (epoch_us({sql.NOW}) - epoch_us(started_at)) / 6e7 AS running_minutes, last_error
    FROM task_ledger WHERE {sql.IS_STUCK}
"""


def failed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permanently failed tasks and register the `failed_report` view."""
    return register_temp_view(
        reports.failed_report(read(spark, data_dir, TASK_LEDGER)), "failed_report"
    )


FAILED_REPORT_SQL = """
    SELECT queue_id, priority, report_name, market_run_id, opr_dt, opr_hr, opr_interval,
        sys_string, attempt_count, max_attempts, queued_at, last_error, completed_at
    FROM task_ledger WHERE status = 'failed'
"""


def eligible_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return all pending tasks that are ready to run."""
    return backlog.eligible_tasks(read(spark, data_dir, TASK_LEDGER), as_of)


ELIGIBLE_TASKS_SQL = f"""
    SELECT queue_id, sys_string, priority, queued_at, attempt_count,
        max_attempts - attempt_count AS attempts_left, rescrape_target_time
    FROM task_ledger WHERE {sql.IS_READY}
"""


def next_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the next 100 tasks to be claimed."""
    return backlog.next_tasks(read(spark, data_dir, TASK_LEDGER), as_of)


NEXT_TASKS_SQL = f"""
    SELECT row_number() OVER (ORDER BY priority, queued_at, queue_id)::INT AS claim_order,
        queue_id, priority, queued_at, sys_string, attempt_count, max_attempts
    FROM task_ledger WHERE {sql.IS_READY} QUALIFY claim_order <= 100
"""


def next_tasks_market_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 100 tasks by the legacy ranking, which puts the day-ahead market first."""
    return backlog.next_tasks_market_first(read(spark, data_dir, TASK_LEDGER))


NEXT_TASKS_MARKET_FIRST_SQL = """
    SELECT
        row_number() OVER (ORDER BY market_run_id <> 'DAM', source_posted_at, queue_id)::INT
            AS claim_order,
        queue_id, market_run_id, source_posted_at, sys_string, attempt_count, max_attempts
    FROM task_ledger WHERE status = 'pending' AND attempt_count < max_attempts
    QUALIFY claim_order <= 100
"""


def backlog_positions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each ready task's queue position and estimated wait time."""
    return backlog.backlog_positions(read(spark, data_dir, TASK_LEDGER), as_of)


BACKLOG_POSITIONS_SQL = f"""
    WITH timed AS (
        SELECT *, coalesce(
            avg({sql.KNOWN_RUNTIME}) OVER (PARTITION BY report_name, market_run_id),
            avg({sql.KNOWN_RUNTIME}) OVER (), 0) AS expected_secs
        FROM task_ledger)
    SELECT queue_id, count(*) OVER ahead + 1 AS claim_order, priority, expected_secs,
        coalesce(sum(expected_secs) OVER ahead, 0) / 3 AS wait_secs
    FROM timed WHERE {sql.IS_READY}
    WINDOW ahead AS (
        ORDER BY priority, queued_at, queue_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Summarize pending tasks by priority, readiness and age band."""
    return backlog.backlog_aging(read(spark, data_dir, TASK_LEDGER), as_of)


BACKLOG_AGING_SQL = f"""
    WITH pending AS (
        SELECT *, (epoch_us({sql.NOW}) - epoch_us(queued_at)) / 36e8 AS hours,
            CASE WHEN attempt_count >= max_attempts THEN 'stranded'
                WHEN rescrape_target_time >= {sql.NOW} THEN 'backoff' ELSE 'ready' END AS state
        FROM task_ledger WHERE status = 'pending')
    SELECT priority, state,
        CASE WHEN hours < 1 THEN 'under_1h' WHEN hours < 24 THEN 'under_1d'
            WHEN hours < 168 THEN 'under_7d' WHEN hours < 720 THEN 'under_30d'
            ELSE 'older' END AS age_band,
        count(*) AS n_tasks, min(queued_at) AS oldest_queued_at,
        min(rescrape_target_time) FILTER (state = 'backoff') AS next_retry_at
    FROM pending GROUP BY ALL
"""


def stranded_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active tasks that cannot be claimed or recovered, and the priority to unblock them."""
    return backlog.stranded_tasks(read(spark, data_dir, TASK_LEDGER))


STRANDED_TASKS_SQL = """
    SELECT queue_id, if(status = 'pending', 'budget_spent', 'no_start_time') AS reason,
        priority, attempt_count, max_attempts, queued_at,
        CASE WHEN status = 'running' THEN NULL WHEN attempt_count < 3 THEN 3
            WHEN attempt_count < 5 THEN 2 WHEN attempt_count < 10 THEN 1 END AS freeing_priority
    FROM task_ledger
    WHERE status = 'pending' AND attempt_count >= max_attempts
        OR status = 'running' AND started_at IS NULL
"""


def priority_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks that started while higher-priority tasks were waiting."""
    return backlog.priority_inversions(read(spark, data_dir, TASK_LEDGER))


PRIORITY_INVERSIONS_SQL = """
    WITH tasks AS (FROM task_ledger WHERE status = 'done' AND attempt_count = 1)
    SELECT a.queue_id, a.priority, a.started_at,
        count(*) AS n_overtaken, min(b.priority) AS best_overtaken
    FROM tasks a JOIN tasks b
        ON b.queued_at < a.started_at AND b.started_at > a.started_at AND b.priority < a.priority
    GROUP BY ALL
"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group task errors by message after normalizing numbers and whitespace."""
    return reports.error_signatures(read(spark, data_dir, TASK_LEDGER))


ERROR_SIGNATURES_SQL = r"""
    SELECT
        left(trim(regexp_replace(regexp_replace(last_error, '[0-9]+', '#', 'g'),
            '[ \t\r\n]+', ' ', 'g'), ' '), 120) AS signature,
        count(*) AS n_tasks, count(*) FILTER (status = 'failed') AS n_failed,
        count(*) FILTER (status = 'done') AS n_done, count(DISTINCT report_name) AS n_reports,
        min(queue_id) AS example_id, max(queued_at) AS last_queued_at
    FROM task_ledger WHERE last_error IS NOT NULL GROUP BY ALL
"""


def report_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly failure rate, retries and runtime for each feed."""
    return reports.report_reliability(read(spark, data_dir, TASK_LEDGER))


REPORT_RELIABILITY_SQL = f"""
    WITH weeks AS (
        SELECT report_name, market_run_id, date_trunc('week', queued_at)::DATE AS week_start,
            count(*) AS n_finished, count(*) FILTER (status = 'failed') AS n_failed,
            n_failed / n_finished AS failure_rate,
            count(*) FILTER (attempt_count > 1) AS n_retried,
            avg({sql.KNOWN_RUNTIME}) AS avg_runtime_secs
        FROM task_ledger WHERE status IN ('done', 'failed') GROUP BY 1, 2, 3)
    SELECT *, (
        SELECT sum(n_failed) / sum(n_finished) FROM weeks b
        WHERE b.report_name = a.report_name AND b.market_run_id = a.market_run_id
            AND a.week_start - b.week_start BETWEEN 0 AND 21) AS rate_4w
    FROM weeks a
"""


def repeated_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commands that were enqueued more than once."""
    return reports.repeated_commands(read(spark, data_dir, TASK_LEDGER))


REPEATED_COMMANDS_SQL = f"""
    SELECT sys_string, count(*) AS n_tasks, count(DISTINCT source_posted_at) AS n_batches,
        count(*) FILTER ({sql.IS_ACTIVE}) AS n_active, count(*) FILTER (status = 'done') AS n_done,
        first(queue_id ORDER BY queued_at, queue_id) AS first_id,
        list_sum(list(attempt_count ORDER BY queued_at, queue_id)[2:])::BIGINT AS extra_attempts,
        max(queued_at) AS last_queued_at
    FROM task_ledger GROUP BY sys_string HAVING n_tasks > 1
"""


def check_ledger_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constraint violations in the legacy and current ledgers, checked independently."""
    legacy_violations_df, current_violations_df = (
        quality.check_ledger_constraints(read(spark, data_dir, table)).select(
            F.lit(table.name).alias("source_table"), "*"
        )
        for table in (LEGACY_LEDGER, TASK_LEDGER)
    )
    return legacy_violations_df.union(current_violations_df)


CHECK_LEDGER_CONSTRAINTS_SQL = f"""
    WITH tasks AS (
        SELECT 'legacy_ledger' AS source_table, * FROM legacy_ledger
        UNION ALL BY NAME SELECT 'task_ledger' AS source_table, * FROM task_ledger),
    checked AS (
        SELECT source_table, queue_id,
            sys_string IS NULL AS null_sys_string, report_name IS NULL AS null_report_name,
            market_run_id IS NULL AS null_market_run_id,
            source_posted_at IS NULL AS null_source_posted_at, status IS NULL AS null_status,
            attempt_count IS NULL AS null_attempt_count, max_attempts IS NULL AS null_max_attempts,
            queued_at IS NULL AS null_queued_at,
            status NOT IN ('pending', 'running', 'done', 'failed') AS bad_status,
            priority NOT IN (1, 2, 3) AS bad_priority,
            count(*) OVER (PARTITION BY source_table, queue_id) > 1 AS repeated_id,
            {sql.IS_ACTIVE} AND count(sys_string || source_posted_at) FILTER ({sql.IS_ACTIVE})
                OVER (PARTITION BY source_table, sys_string, source_posted_at) > 1 AS active_twin
        FROM tasks)
    SELECT source_table, queue_id, rule, count(*) AS n_rows
    FROM (
        UNPIVOT checked ON COLUMNS(* EXCLUDE (source_table, queue_id)) INTO NAME rule VALUE broken)
    WHERE broken GROUP BY ALL
"""
