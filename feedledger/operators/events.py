"""Run metrics derived from the event log as recorded, without enforcing lifecycle rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import clock
from feedledger.plans.ordered import (
    OrderedGroups,
    count_before,
    group_sum,
    max_before,
    min_after,
    scan,
    sum_before,
)
from feedledger.plans.scratch import materialize
from feedledger.policy import STUCK_MINUTES
from feedledger.schemas import EVENT_ORDER, FEED

RESULTS = ("succeed", "fail")
THROUGHPUT_COUNTS = {
    "enqueued": "enqueue",
    "started": "start",
    "succeeded": "succeed",
    "failed": "fail",
}
BURST_GAP_MINUTES = 10


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching events of any of the given kinds."""
    return F.col("kind").isin(*kinds)


def _prepare_task_events(
    events: DataFrame, *extra_cols: str
) -> tuple[OrderedGroups, DataFrame]:
    """Return the per-task event ordering and the deduplicated events to scan with it."""
    projected = events.select("queue_id", *EVENT_ORDER, "kind", *extra_cols)
    by_task = OrderedGroups(projected, ["queue_id"], EVENT_ORDER)
    return by_task, by_task.distinct(projected)


def _match_starts_to_results(
    events: DataFrame, start_cols: list[str], result_cols: list[str]
) -> DataFrame:
    """Return start events with their `attempt_no` and matching `result` event, if any."""
    attempt_events = events.filter(is_kind("start", "requeue", *RESULTS))
    by_task, task_events = _prepare_task_events(
        attempt_events, *start_cols, *result_cols
    )
    with_start_counts = by_task.scan(
        task_events,
        earlier_starts=count_before(is_kind("start")),
        next=min_after(
            F.when(~is_kind("requeue"), F.struct(*EVENT_ORDER, "kind", *result_cols))
        ),
    )
    with_requeue_offsets = by_task.scan(
        with_start_counts.filter(~is_kind(*RESULTS)),
        forgotten=max_before(F.when(is_kind("requeue"), F.col("earlier_starts"))),
    )
    return with_requeue_offsets.filter(is_kind("start")).withColumns(
        {
            "attempt_no": F.expr("int(earlier_starts - coalesce(forgotten, 0) + 1)"),
            "result": F.when(F.col("next.kind") != "start", F.col("next")),
        }
    )


def task_attempts(events: DataFrame) -> DataFrame:
    """Return every attempt with its result, including attempts overwritten in the task table."""
    started_at = F.col("event_time")
    ended_at = F.col("result.event_time")
    return _match_starts_to_results(events, [], ["error"]).select(
        F.col("event_seq").alias("start_seq"),
        "queue_id",
        "attempt_no",
        started_at.alias("started_at"),
        F.coalesce("result.kind", F.lit("none")).alias("result"),
        ended_at.alias("ended_at"),
        clock.seconds_between(started_at, ended_at)
        .cast("double")
        .alias("runtime_secs"),
        F.when(F.col("result.kind") == "fail", F.col("result.error")).alias("error"),
    )


def retry_success_by_attempt(events: DataFrame) -> DataFrame:
    """Compute the success rate per market and attempt number."""
    counts = materialize(
        _match_starts_to_results(events, ["market_run_id"], [])
        .groupBy("market_run_id", "attempt_no")
        .agg(
            F.count("*").alias("n_starts"),
            F.count_if(F.col("result.kind") == "succeed").alias("n_succeeded"),
            F.count_if(F.col("result.kind") == "fail").alias("n_failed"),
            F.count_if(F.isnull("result")).alias("n_unanswered"),
        )
    )
    n_succeeded = F.col("n_succeeded")
    return scan(
        counts,
        ["market_run_id"],
        ["attempt_no"],
        sooner=sum_before(n_succeeded),
        total=group_sum(n_succeeded),
    ).selectExpr(
        *counts.columns,
        "n_succeeded / n_starts AS success_rate",
        "try_divide(sooner + n_succeeded, total) AS cumulative_share",
    )


def logged_runs(events: DataFrame, timeout_minutes: int = STUCK_MINUTES) -> DataFrame:
    """Return each run's interval, ending at the task's next start or result, or on timeout."""
    started_at = F.col("event_time")
    by_task, task_events = _prepare_task_events(
        events.filter(is_kind("start", *RESULTS))
    )
    ended_at = F.least("next", started_at + clock.minute_interval(timeout_minutes))
    return (
        by_task.scan(task_events, next=min_after(started_at))
        .filter(is_kind("start"))
        .select("event_seq", started_at.alias("began"), ended_at.alias("ended"))
        .filter("ended > began")
    )


def peak_concurrency(
    events: DataFrame, timeout_minutes: int = STUCK_MINUTES
) -> DataFrame:
    """Compute daily peak concurrency from a running sum of run starts and ends.

    When timestamps tie, ends are ordered before starts.
    """
    duration = clock.seconds_between(F.col("began"), F.col("ended"))
    boundaries = (
        materialize(logged_runs(events, timeout_minutes).withColumn("secs", duration))
        .unpivot(["event_seq", "secs"], ["began", "ended"], "edge", "at")
        .withColumn("change", F.expr("if(edge = 'began', 1, -1)"))
    )
    return (
        scan(
            boundaries,
            [],
            ["at", "change", "event_seq"],
            others=sum_before(F.col("change")),
        )
        .filter("change = 1")
        .groupBy(F.col("at").cast("date").alias("run_day"))
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("secs").cast("double").alias("busy_secs"),
            (F.max("others") + 1).alias("peak_running"),
            F.min_by("at", F.struct(-F.col("others"), "at")).alias("peak_at"),
        )
    )


def timed_out_starts(
    events: DataFrame, log_end: Column, timeout_minutes: int = STUCK_MINUTES
) -> DataFrame:
    """Return starts whose deadline passed before `log_end` without a result for their task."""
    by_task, task_events = _prepare_task_events(
        events.filter(is_kind("start", *RESULTS)), *FEED
    )
    deadline = F.col("event_time") + clock.minute_interval(timeout_minutes)
    result_at = F.col("answered_at")
    return (
        by_task.scan(
            task_events,
            answered_at=min_after(F.when(is_kind(*RESULTS), F.col("event_time"))),
        )
        .filter(is_kind("start") & (deadline < log_end))
        .filter(result_at.isNull() | (result_at > deadline))
        .select(
            F.col("event_seq").alias("start_seq"),
            "queue_id",
            *FEED,
            F.col("event_time").alias("started_at"),
            deadline.alias("deadline"),
        )
    )


def failure_bursts(
    failures: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Sessionize already deduplicated `failures` per feed, splitting on gaps over `gap_minutes`."""
    event_time = F.col("event_time")
    failures = failures.select(*FEED, *EVENT_ORDER, "queue_id")
    by_feed = OrderedGroups(failures, FEED, EVENT_ORDER)
    is_same_burst = event_time <= F.col("previous") + clock.minute_interval(gap_minutes)
    burst_start = F.when(is_same_burst, None).otherwise(event_time)
    with_previous = by_feed.scan(failures, previous=max_before(event_time))
    sessionized = by_feed.scan(with_previous, opened_before=max_before(burst_start))
    return sessionized.groupBy(
        *FEED, F.coalesce(burst_start, "opened_before").alias("first_at")
    ).agg(
        F.max(event_time).alias("last_at"),
        F.count("*").alias("n_failures"),
        F.count_distinct("queue_id").alias("n_tasks"),
    )


def sliding_counts(
    events: DataFrame,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Count already deduplicated `events` of each throughput kind per market and sliding window."""
    window_start = F.window("event_time", window_duration, slide_duration)["start"]
    return (
        events.filter(is_kind(*THROUGHPUT_COUNTS.values()))
        .groupBy(window_start.alias("window_start"), "market_run_id")
        .agg(
            *[
                F.count_if(is_kind(kind)).alias(name)
                for name, kind in THROUGHPUT_COUNTS.items()
            ]
        )
    )
