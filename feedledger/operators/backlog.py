"""Backlog queries: pending tasks, their claim order, and tasks that can never be claimed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger import policy
from feedledger.functions import clock, lifecycle
from feedledger.plans.joins import lookup_dimension
from feedledger.plans.keys import is_small
from feedledger.plans.ordered import OrderedGroups, count_before, scan, sum_before
from feedledger.plans.scratch import materialize
from feedledger.schemas import FEED

CLAIM_ORDER = ("priority", "queued_at", "queue_id")
AGE_BAND_HOURS = {
    "under_1h": 1,
    "under_1d": 24,
    "under_7d": 7 * 24,
    "under_30d": 30 * 24,
}
HEAD_SIZE = 100

# Columns that a worker needs to run a task.
_WORK_COLUMNS = ("sys_string", "attempt_count", "max_attempts")


def ready_tasks(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ledger rows that a worker may claim at `as_of`."""
    return fill_default_priority(ledger.filter(lifecycle.is_ready(clock.moment(as_of))))


def fill_default_priority(tasks: DataFrame) -> DataFrame:
    """Fill null priorities with the default, e.g. for tasks from the legacy table."""
    return tasks.withColumn("priority", lifecycle.effective_priority())


def eligible_tasks(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pending tasks that have attempts left and whose retry time has passed."""
    return ready_tasks(ledger, as_of).selectExpr(
        "queue_id",
        "sys_string",
        "priority",
        "queued_at",
        "attempt_count",
        "max_attempts - attempt_count AS attempts_left",
        "rescrape_target_time",
    )


def next_tasks(ledger: DataFrame, as_of: datetime, k: int = HEAD_SIZE) -> DataFrame:
    """Return the first `k` ready tasks, ordered by priority and then FIFO."""
    top_k = top_k_tasks(
        ready_tasks(ledger, as_of).select(*CLAIM_ORDER, *_WORK_COLUMNS), CLAIM_ORDER, k
    )
    return top_k.select(
        "claim_order", "queue_id", "priority", "queued_at", *_WORK_COLUMNS
    )


def next_tasks_market_first(
    ledger: DataFrame, k: int = HEAD_SIZE, market: str = policy.FIRST_MARKET
) -> DataFrame:
    """Return the first `k` tasks by the legacy ranking: `market` first, then by source time."""
    pending = ledger.filter(lifecycle.has_pending_attempts())
    is_other_market = (F.col("market_run_id") != market).alias("other_market")
    candidates = pending.select(
        "queue_id", "market_run_id", "source_posted_at", *_WORK_COLUMNS, is_other_market
    )
    return top_k_tasks(
        candidates, ["other_market", "source_posted_at", "queue_id"], k
    ).drop("other_market")


def top_k_tasks(tasks: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first `k` tasks with `claim_order`. Small `k` uses a per-partition top-k."""
    if not is_small(k):
        top_k = with_claim_order(tasks, order_by).filter(F.col("claim_order") <= k)
        return top_k.select(F.col("claim_order").cast("int"), *tasks.columns)
    entry = F.struct(*order_by, F.struct(*tasks.columns).alias("task"))
    top_k = tasks.orderBy(*order_by).limit(k).agg(F.collect_list(entry).alias("head"))
    ranked = top_k.select(F.posexplode(F.sort_array("head")))
    return ranked.select((F.col("pos") + 1).alias("claim_order"), "col.task.*")


def with_claim_order(
    tasks: DataFrame, order_by: Sequence[str] = CLAIM_ORDER
) -> DataFrame:
    """Add `claim_order` as a 1-based row number. Scales to any number of tasks."""
    ranked = scan(tasks, [], order_by, claim_order=count_before())
    return ranked.withColumn("claim_order", F.col("claim_order") + 1)


def build_work_list(tasks: DataFrame, is_new: Column) -> DataFrame:
    """Add `claim_order` and `origin` (new, recovered or waiting) to tasks after a sweep.

    New tasks have unordered ids, so in a tie they sort after existing tasks, then by command.
    """
    origin = (
        F.when(is_new, "new").when(F.col("recovered"), "recovered").otherwise("waiting")
    )
    tie_break = F.struct(
        is_new.alias("is_new"),
        F.when(~is_new, F.col("queue_id")).alias("id"),
        F.when(is_new, F.col("sys_string")).alias("command"),
    )
    annotated = tasks.withColumns({"origin": origin, "tie_break": tie_break})
    return with_claim_order(annotated, ["priority", "queued_at", "tie_break"]).drop(
        "tie_break"
    )


def backlog_positions(
    ledger: DataFrame, as_of: datetime, workers: int = policy.WORKERS
) -> DataFrame:
    """Return each ready task's queue position and its estimated wait for the tasks ahead of it.

    A task's expected runtime is the mean for its feed, falling back to the global mean.
    """
    runtime = lifecycle.valid_runtime_seconds()
    feed_runtimes = materialize(
        ledger.filter(lifecycle.has_status("done"))
        .groupBy(*FEED)
        .agg(F.sum(runtime).alias("secs"), F.count(runtime).alias("runs"))
    )
    global_mean = feed_runtimes.selectExpr(
        "try_divide(double(sum(secs)), sum(runs))"
    ).scalar()
    expected_secs = F.coalesce(
        F.expr("try_divide(double(secs), runs)"), global_mean, F.lit(0.0)
    )

    ready = ready_tasks(ledger, as_of).select(*CLAIM_ORDER, *FEED)
    with_runtime = lookup_dimension(ready, feed_runtimes, FEED, "left")
    ranked = OrderedGroups(ready, [], CLAIM_ORDER).scan(
        with_runtime.select(*CLAIM_ORDER, expected_secs.alias("expected_secs")),
        ahead=count_before(),
        # Decimal sums do not depend on partitioning, so the cumulative wait never decreases.
        secs_ahead=sum_before(F.col("expected_secs").cast("decimal(27,15)")),
    )
    return ranked.select(
        "queue_id",
        (F.col("ahead") + 1).alias("claim_order"),
        "priority",
        "expected_secs",
        (F.col("secs_ahead").cast("double") / workers).alias("wait_secs"),
    )


def backlog_aging(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize pending tasks by priority, state (ready, backoff or stranded) and age band."""
    now = clock.moment(as_of)
    state = (
        F.when(lifecycle.is_exhausted(), "stranded")
        .when(lifecycle.is_ready(now), "ready")
        .otherwise("backoff")
    )
    bands = [
        F.when(F.col("queued_at") > now - clock.minute_interval(60 * hours), band)
        for band, hours in AGE_BAND_HOURS.items()
    ]
    return (
        ledger.filter(lifecycle.has_status("pending"))
        .withColumns({"state": state, "age_band": F.coalesce(*bands, F.lit("older"))})
        .groupBy("priority", "state", "age_band")
        .agg(
            F.count("*").alias("n_tasks"),
            F.min("queued_at").alias("oldest_queued_at"),
            F.expr(
                "min(rescrape_target_time) FILTER (WHERE state = 'backoff') AS next_retry_at"
            ),
        )
    )


def stranded_tasks(ledger: DataFrame) -> DataFrame:
    """Return active tasks that no worker will claim and the sweep will not recover.

    `freeing_priority` is the least urgent priority whose retry budget allows another attempt.
    """
    is_exhausted = lifecycle.is_stranded()
    missing_start_time = lifecycle.has_status("running") & F.isnull("started_at")
    retryable_priorities = [
        F.when(F.col("attempt_count") < budget, priority)
        for priority, budget in policy.RETRY_BUDGETS.items()
    ]
    return ledger.filter(is_exhausted | missing_start_time).select(
        "queue_id",
        F.when(is_exhausted, "budget_spent").otherwise("no_start_time").alias("reason"),
        "priority",
        "attempt_count",
        "max_attempts",
        "queued_at",
        F.when(is_exhausted, F.greatest(*retryable_priorities)).alias(
            "freeing_priority"
        ),
    )


def priority_inversions(ledger: DataFrame) -> DataFrame:
    """Find tasks that started while more urgent ones waited, among first-attempt successes.

    A running count of waiting tasks per priority is read at each start, which avoids a self-join.
    Events with the same timestamp are ordered as dequeues, then start checks, then enqueues.
    """
    tasks = ledger.filter(
        "status = 'done' AND attempt_count = 1 AND started_at IS NOT NULL"
    )
    urgent_levels = sorted(policy.RETRY_BUDGETS)[:-1]
    has_urgent_wait = F.col("priority").isin(urgent_levels) & (
        F.col("queued_at") < F.col("started_at")
    )

    def make_event(condition: Column, time_column: str, delta: int) -> Column:
        return F.when(
            condition,
            F.struct(F.col(time_column).alias("at"), F.lit(delta).alias("change")),
        )

    events = F.array(
        make_event(has_urgent_wait, "queued_at", 1),
        make_event(has_urgent_wait, "started_at", -1),
        make_event(F.col("priority") > urgent_levels[0], "started_at", 0),
    )
    timeline = tasks.select("queue_id", "priority", F.inline(events)).filter(
        F.isnotnull("at")
    )
    waiting_counts = {
        f"waiting_{level}": sum_before(
            F.when(F.col("priority") == level, F.col("change"))
        )
        for level in urgent_levels
    }
    overtaken_counts = {
        level: F.expr(f"if(priority > {level}, waiting_{level}, 0)")
        for level in urgent_levels
    }
    most_urgent = F.coalesce(
        *[F.when(n > 0, level) for level, n in overtaken_counts.items()]
    )
    return (
        scan(materialize(timeline), [], ["at", "change", "queue_id"], **waiting_counts)
        .filter("change = 0")
        .select(
            "queue_id",
            "priority",
            F.col("at").alias("started_at"),
            sum(overtaken_counts.values()).alias("n_overtaken"),
            most_urgent.alias("best_overtaken"),
        )
        .filter("n_overtaken > 0")
    )
