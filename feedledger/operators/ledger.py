"""Bulk updates of the task table.

Each update returns the next version of the full table, with extra columns describing what changed.
Requests and outcomes are reduced to one row per task first, so every join is one-to-one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import lifecycle
from feedledger.functions.clock import moment
from feedledger.functions.lifecycle import guard_transition
from feedledger.operators.outcomes import classify_outcomes, is_success, label_outcomes
from feedledger.plans.joins import lookup_join
from feedledger.plans.keys import first_per_key, last_per_key
from feedledger.plans.ordered import OrderedGroups, count_before
from feedledger.plans.scratch import materialize
from feedledger.policy import STUCK_MINUTES
from feedledger.schemas import OUTCOME_ORDER, RUN_COLUMNS, TASK_DEDUP_KEY


def _apply_transition(
    tasks: DataFrame, flag_col: str, condition: Column, transition: lifecycle.Transition
) -> DataFrame:
    return tasks.withColumn(flag_col, condition).withColumns(
        guard_transition(F.col(flag_col), transition)
    )


def _flag_listed_tasks(ledger: DataFrame, task_ids: DataFrame) -> DataFrame:
    listed_ids = (
        task_ids.select("queue_id").distinct().withColumn("listed", F.lit(True))
    )
    return ledger.join(listed_ids, "queue_id", "left").fillna({"listed": False})


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Filter requests by kind: `requeue`, `reprioritize` or `start`."""
    return requests.filter(F.col("kind") == kind)


def recover_stuck(
    ledger: DataFrame, as_of: datetime, timeout_minutes: int = STUCK_MINUTES
) -> DataFrame:
    """Recover tasks left running by a dead worker. Adds `recovered`."""
    now = moment(as_of)
    is_stuck = lifecycle.is_stuck(now, timeout_minutes)
    return _apply_transition(
        ledger, "recovered", is_stuck, lifecycle.recover(now, timeout_minutes)
    )


def start_ready(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Start every ready task and increment its attempt count. Adds `started`."""
    now = moment(as_of)
    return _apply_transition(
        ledger, "started", lifecycle.is_ready(now), lifecycle.start(now)
    )


def mark_running(ledger: DataFrame, task_ids: DataFrame, as_of: datetime) -> DataFrame:
    """Start the tasks in `task_ids` that are ready. Adds `started`."""
    now = moment(as_of)
    should_start = F.col("listed") & lifecycle.is_ready(now)
    return _apply_transition(
        _flag_listed_tasks(ledger, task_ids),
        "started",
        should_start,
        lifecycle.start(now),
    ).drop("listed")


def mark_done(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record each task's latest success, regardless of its current status. Adds `updated`."""
    successes = label_outcomes(outcomes).filter(is_success())
    latest_successes = successes.groupBy("queue_id").agg(
        F.max("finished_at").alias("finished_at")
    )
    finished_at = F.col("finished_at")
    tasks = ledger.join(latest_successes, "queue_id", "left")
    updated = _apply_transition(
        tasks, "updated", finished_at.isNotNull(), lifecycle.succeed(finished_at)
    )
    return updated.drop("finished_at")


def mark_failed_or_retry(
    ledger: DataFrame, outcomes: DataFrame, backoff: bool = True
) -> DataFrame:
    """Record each task's latest failure, regardless of its current status. Adds `updated`."""
    failures = label_outcomes(outcomes).filter(~is_success())
    latest_failures = last_per_key(failures, ["queue_id"], OUTCOME_ORDER)
    on_failure = lifecycle.fail(F.col("finished_at"), F.col("error"), backoff)
    tasks = ledger.join(latest_failures, "queue_id", "left")
    updated = _apply_transition(tasks, "updated", F.isnotnull("outcome"), on_failure)
    return updated.select(*ledger.columns, "updated")


def record_first_outcomes(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply each running task's earliest outcome, if it has one. Adds `processed`."""
    first_outcomes = first_per_key(
        label_outcomes(outcomes), ["queue_id"], OUTCOME_ORDER
    )
    is_processed = F.col("processed")
    finished_at = F.col("finished_at")
    on_success = lifecycle.succeed(finished_at)
    on_failure = lifecycle.fail(finished_at, F.col("error"))
    return (
        ledger.join(first_outcomes, "queue_id", "left")
        .withColumn(
            "processed", lifecycle.has_status("running") & F.isnotnull("outcome")
        )
        .withColumns(guard_transition(is_processed & is_success(), on_success))
        .withColumns(guard_transition(is_processed & ~is_success(), on_failure))
        .select(*ledger.columns, "processed")
    )


def retry_without_backoff(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Process pending tasks without backoff, matching the legacy worker.

    Each task consumes its outcomes in order until one succeeds or its retry budget is exhausted.
    Adds `runs`, which is null unless the task was pending with attempts remaining.
    """
    is_eligible = lifecycle.has_pending_attempts()
    attempts_left = (F.col("max_attempts") - F.col("attempt_count")).alias(
        "attempts_left"
    )
    ranked_outcomes = OrderedGroups(outcomes, ["queue_id"], OUTCOME_ORDER).scan(
        classify_outcomes(outcomes),
        earlier_runs=count_before(),
        earlier_successes=count_before(is_success()),
    )
    retry_budgets = ledger.filter(is_eligible).select("queue_id", attempts_left)
    # No task consumes more outcomes than the largest retry budget, so cap the rows per join key.
    within_max_budget = (
        F.col("earlier_runs") < retry_budgets.agg(F.max("attempts_left")).scalar()
    )
    run_summaries = materialize(
        ranked_outcomes.filter((F.col("earlier_successes") == 0) & within_max_budget)
        .join(retry_budgets, "queue_id")
        .filter("earlier_runs < attempts_left")
        .groupBy("queue_id")
        .agg(
            F.count("*").cast("int").alias("runs"),
            F.max(F.when(is_success(), F.col("finished_at"))).alias("succeeded_at"),
            F.max(F.when(~is_success(), F.struct(*OUTCOME_ORDER, "error"))).alias(
                "failure"
            ),
        )
    )
    on_failure = lifecycle.fail(
        F.col("failure.finished_at"), F.col("failure.error"), backoff=False
    )
    return (
        ledger.join(run_summaries, "queue_id", "left")
        .withColumn("runs", F.when(is_eligible, F.coalesce("runs", F.lit(0))))
        .withColumn(
            "attempt_count", F.col("attempt_count") + F.coalesce("runs", F.lit(0))
        )
        .withColumns(guard_transition(F.isnotnull("failure"), on_failure))
        .withColumns(
            guard_transition(
                F.isnotnull("succeeded_at"), lifecycle.succeed(F.col("succeeded_at"))
            )
        )
        .select(*ledger.columns, "runs")
    )


def merge_outcomes(
    ledger: DataFrame, new_outcomes: DataFrame, applied_outcomes: DataFrame
) -> DataFrame:
    """Return the tasks affected by `new_outcomes`, as if all outcomes arrived in completion order.

    `applied_outcomes` are already reflected in the ledger. Outcomes do not consume attempts, so
    only a task's latest success and latest failure matter, and the later one sets the status. A
    late-arriving outcome that is superseded by an applied outcome has no effect.
    """
    outcomes = label_outcomes(new_outcomes).withColumn("fresh", F.lit(True))
    outcomes = outcomes.union(
        label_outcomes(applied_outcomes).withColumn("fresh", F.lit(False))
    )
    outcome_struct = F.struct(*OUTCOME_ORDER, "fresh", "error")
    latest_outcomes = (
        outcomes.groupBy("queue_id")
        .agg(
            F.max(F.when(is_success(), outcome_struct)).alias("success"),
            F.max(F.when(~is_success(), outcome_struct)).alias("failure"),
        )
        .filter("success.fresh OR failure.fresh")
    )

    def skip_if_superseded(
        outcome_col: str, transition: lifecycle.Transition
    ) -> lifecycle.Transition:
        is_latest = F.col(outcome_col) == F.greatest("success", "failure")
        transition = {
            **transition,
            **guard_transition(is_latest, {"status": transition["status"]}),
        }
        return guard_transition(F.col(f"{outcome_col}.fresh"), transition)

    on_failure = lifecycle.fail(F.col("failure.finished_at"), F.col("failure.error"))
    on_success = lifecycle.succeed(F.col("success.finished_at"))
    return (
        ledger.join(latest_outcomes, "queue_id")
        .withColumns(skip_if_superseded("failure", on_failure))
        .withColumns(skip_if_superseded("success", on_success))
        .select(*ledger.columns)
    )


def requeue(ledger: DataFrame, task_ids: DataFrame) -> DataFrame:
    """Reset the tasks in `task_ids` to pending, with an attempt count of zero.

    Adds `previous_status` and `receipt`, which is `ok`, `conflict`, or null if the task was not
    listed. Only one task per dedup key may be active: the one that is already active, or otherwise
    the listed task with the lowest id.
    """
    tasks = _flag_listed_tasks(ledger, task_ids)
    is_listed = F.col("listed")
    is_active = lifecycle.is_active()
    eligible_ids = (
        tasks.filter(is_listed | is_active)
        .groupBy(*TASK_DEDUP_KEY)
        .agg(
            F.min("queue_id").alias("queue_id"),
            F.bool_and(~is_active).alias("revivable"),
        )
        .filter("revivable")
        .drop(*TASK_DEDUP_KEY)
    )
    receipt = F.when(is_listed & (is_active | F.isnotnull("revivable")), "ok").when(
        is_listed, "conflict"
    )
    return (
        tasks.join(eligible_ids, "queue_id", "left")
        .select(
            *ledger.columns,
            F.col("status").alias("previous_status"),
            receipt.alias("receipt"),
        )
        .withColumns(guard_transition(F.col("receipt") == "ok", lifecycle.requeue()))
    )


def requeue_receipts(requeued: DataFrame, task_ids: DataFrame) -> DataFrame:
    """Build one receipt per listed id from the output of `requeue`. Unknown ids get `not_found`."""
    receipt = F.coalesce("receipt", F.lit("not_found"))
    ok_message = F.format_string(
        "OK: queue_id %d reset from %s → pending", "queue_id", "previous_status"
    )
    not_found_message = F.format_string("ERROR: queue_id %d not found", "queue_id")
    message = F.when(receipt == "ok", ok_message).when(
        receipt == "not_found", not_found_message
    )
    return (
        task_ids.select("queue_id")
        .distinct()
        .join(requeued.filter(F.isnotnull("receipt")), "queue_id", "left")
        .withColumns({"receipt": receipt, "message": message})
        .select("queue_id", "receipt", "message", "previous_status", *RUN_COLUMNS)
    )


def reprioritize(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply each task's latest valid requested priority and its retry budget. Adds `updated`."""
    requested_priority = lifecycle.effective_priority()
    latest_requests = (
        requests.filter(lifecycle.is_known_priority(requested_priority))
        .groupBy("queue_id")
        .agg(
            F.max_by(requested_priority, F.struct("requested_at", "request_id")).alias(
                "wanted"
            )
        )
    )
    tasks = ledger.join(latest_requests, "queue_id", "left")
    transition = lifecycle.reprioritize(F.col("wanted"))
    return _apply_transition(tasks, "updated", F.isnotnull("wanted"), transition).drop(
        "wanted"
    )


def rejected_priority_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests that `reprioritize` cannot apply, with the reason in `refusal`."""
    known_ids = ledger.select("queue_id", F.lit(True).alias("known"))
    has_valid_priority = lifecycle.is_known_priority(lifecycle.effective_priority())
    reason = F.when(~has_valid_priority, "bad_priority").when(
        F.isnull("known"), "not_found"
    )
    joined = lookup_join(requests, known_ids, ["queue_id"], "left")
    return joined.select(*requests.columns, reason.alias("refusal")).filter(
        F.isnotnull("refusal")
    )


def apply_retry_budget(ledger: DataFrame) -> DataFrame:
    """Recompute each task's retry budget from its priority. Adds `old_max_attempts` and `effect`."""
    was_stranded = F.col("was_stranded")
    is_stranded = lifecycle.is_stranded()
    effect = (
        F.when(was_stranded & ~is_stranded, "freed")
        .when(~was_stranded & is_stranded, "stranded")
        .when(F.col("old_max_attempts") != F.col("max_attempts"), "changed")
        .otherwise("same")
    )
    previous_state = {
        "old_max_attempts": F.col("max_attempts"),
        "was_stranded": is_stranded,
    }
    transition = lifecycle.reprioritize(lifecycle.effective_priority())
    updated = ledger.withColumns({**previous_state, **transition})
    return updated.withColumn("effect", effect).drop("was_stranded")
