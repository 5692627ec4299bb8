"""Monitoring reports over the task table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger import policy
from feedledger.functions import clock, lifecycle
from feedledger.functions.lifecycle import has_status
from feedledger.schemas import FEED, SLOT

SIGNATURE_CHARS = 120


def queue_health(ledger: DataFrame) -> DataFrame:
    """Summarize task count, age, runtime and retries per status, with actionable statuses first."""
    runtime = lifecycle.runtime_seconds()
    mean_runtime = F.try_divide(F.sum(runtime), F.count(runtime))
    return (
        ledger.groupBy("status")
        .agg(
            F.count("*").alias("job_count"),
            F.min("queued_at").alias("oldest_queued_at"),
            F.max("queued_at").alias("newest_queued_at"),
            F.round(mean_runtime).cast("double").alias("avg_runtime_secs"),
            F.max(runtime).cast("double").alias("max_runtime_secs"),
            F.sum("attempt_count").alias("total_attempts"),
            F.count_if(F.col("attempt_count") > 1).alias("jobs_with_retries"),
        )
        .orderBy(F.array_position(F.lit(list(policy.STATUSES)), F.col("status")))
    )


def status_counts(ledger: DataFrame) -> DataFrame:
    """Count pending, running and failed tasks."""
    unfinished_tasks = ledger.filter(has_status("pending", "running", "failed"))
    return unfinished_tasks.groupBy("status").agg(F.count("*").alias("n"))


def stuck_report(
    ledger: DataFrame, as_of: datetime | Column, minutes: int = policy.STUCK_MINUTES
) -> DataFrame:
    """Return tasks that have been running for more than `minutes`, earliest start first."""
    now = as_of if isinstance(as_of, Column) else clock.moment(as_of)
    return (
        ledger.filter(lifecycle.is_stuck(now, minutes))
        .select(
            "queue_id",
            "priority",
            *FEED,
            "opr_dt",
            "opr_hr",
            "sys_string",
            "attempt_count",
            "max_attempts",
            "started_at",
            clock.minutes_between(F.col("started_at"), now).alias("running_minutes"),
            "last_error",
        )
        .orderBy("started_at", "queue_id")
    )


def failed_report(ledger: DataFrame) -> DataFrame:
    """Return permanently failed tasks, ordered by urgency and then most recently queued."""
    return (
        ledger.filter(has_status("failed"))
        .select(
            "queue_id",
            "priority",
            *FEED,
            *SLOT,
            "sys_string",
            "attempt_count",
            "max_attempts",
            "queued_at",
            "last_error",
            "completed_at",
        )
        .orderBy("priority", F.desc("queued_at"), "queue_id")
    )


def error_signatures(ledger: DataFrame) -> DataFrame:
    """Group error messages that differ only in numbers and whitespace."""
    masked_error = F.regexp_replace("last_error", "[0-9]+", "#")
    signature = F.trim(F.regexp_replace(masked_error, r"[ \t\r\n]+", " ")).substr(
        1, SIGNATURE_CHARS
    )
    return (
        ledger.filter(F.isnotnull("last_error"))
        .groupBy(signature.alias("signature"))
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_if(has_status("failed")).alias("n_failed"),
            F.count_if(has_status("done")).alias("n_done"),
            F.count_distinct("report_name").alias("n_reports"),
            F.min("queue_id").alias("example_id"),
            F.max("queued_at").alias("last_queued_at"),
        )
    )


def report_reliability(ledger: DataFrame) -> DataFrame:
    """Report weekly failures, retries and runtime per feed, with a rolling 4-week failure rate."""
    queued_date = F.col("queued_at").cast("date")
    # The window runs over one row per feed and week, regardless of the number of tasks.
    rolling_window = (
        Window.partitionBy(*FEED)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    n_failed = F.count_if(has_status("failed"))
    return (
        ledger.filter(has_status("done", "failed"))
        .groupBy(
            *FEED, F.date_sub(queued_date, F.weekday(queued_date)).alias("week_start")
        )
        .agg(
            F.count("*").alias("n_finished"),
            n_failed.alias("n_failed"),
            (n_failed / F.count("*")).alias("failure_rate"),
            F.count_if(F.col("attempt_count") > 1).alias("n_retried"),
            clock.mean_seconds(lifecycle.valid_runtime_seconds()).alias(
                "avg_runtime_secs"
            ),
        )
        .withColumn(
            "rate_4w",
            F.sum("n_failed").over(rolling_window)
            / F.sum("n_finished").over(rolling_window),
        )
    )


def repeated_commands(ledger: DataFrame) -> DataFrame:
    """Return commands queued more than once, with the extra attempts spent on the duplicates."""
    first_task = F.min(F.struct("queued_at", "queue_id", "attempt_count"))
    return (
        ledger.groupBy("sys_string")
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_distinct("source_posted_at").alias("n_batches"),
            F.count_if(lifecycle.is_active()).alias("n_active"),
            F.count_if(has_status("done")).alias("n_done"),
            first_task["queue_id"].alias("first_id"),
            (F.sum("attempt_count") - first_task["attempt_count"]).alias(
                "extra_attempts"
            ),
            F.max("queued_at").alias("last_queued_at"),
        )
        .filter("n_tasks > 1")
    )
