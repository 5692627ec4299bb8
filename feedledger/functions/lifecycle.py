"""The task state machine, as column expressions over the task table.

A transition maps the columns it updates to their new values. All values are computed from the row
before the update, and `guard_transition` restricts a transition to matching rows. When a task is
stored as a struct instead of a row, `field` resolves its fields by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedledger import policy
from feedledger.functions import clock

Transition = dict[str, Column]
FieldResolver = Callable[[str], Column]


def effective_priority() -> Column:
    """Return the `priority` column, falling back to the default where it is null."""
    return F.coalesce("priority", F.lit(policy.DEFAULT_PRIORITY))


def is_known_priority(priority: Column) -> Column:
    """True if `priority` is valid for the task table."""
    return priority.isin(*policy.RETRY_BUDGETS)


def retry_budget(priority: Column) -> Column:
    """Return the maximum attempts for a priority. Null and unknown priorities use the default."""
    budgets = [
        F.when(priority == level, budget)
        for level, budget in policy.RETRY_BUDGETS.items()
    ]
    return F.coalesce(*budgets, F.lit(policy.RETRY_BUDGETS[policy.DEFAULT_PRIORITY]))


def has_status(*statuses: str) -> Column:
    """True if the task's status is one of `statuses`."""
    return F.col("status").isin(*statuses)


def is_active() -> Column:
    """True if the task is pending or running, and therefore blocks duplicate tasks."""
    return has_status(*policy.ACTIVE_STATUSES)


def is_exhausted(field: FieldResolver = F.col) -> Column:
    """True if the task has exhausted its retry budget."""
    return field("attempt_count") >= field("max_attempts")


def has_pending_attempts() -> Column:
    """True if the task is pending with attempts remaining, regardless of its retry time."""
    return has_status("pending") & ~is_exhausted()


def is_stranded() -> Column:
    """True if the task is pending with no attempts remaining, so it is never claimed or failed."""
    return has_status("pending") & is_exhausted()


def is_ready(as_of: Column) -> Column:
    """True if the task is pending with attempts remaining and is strictly past any retry time."""
    retry_time = F.col("rescrape_target_time")
    return has_pending_attempts() & (retry_time.isNull() | (retry_time < as_of))


def is_stuck(
    as_of: Column, minutes: int = policy.STUCK_MINUTES, field: FieldResolver = F.col
) -> Column:
    """True if the task has been running strictly longer than `minutes`.

    A task with no start time is never considered stuck.
    """
    started_at = field("started_at")
    is_overdue = started_at.isNotNull() & (
        started_at < as_of - clock.minute_interval(minutes)
    )
    return (field("status") == "running") & is_overdue


def runtime_seconds() -> Column:
    """Return the seconds from the last start to completion. Clock skew can make this negative."""
    return clock.seconds_between(F.col("started_at"), F.col("completed_at"))


def valid_runtime_seconds() -> Column:
    """Return the runtime if the task is done and the runtime is non-negative, otherwise null."""
    return F.when(
        has_status("done") & (F.col("completed_at") >= F.col("started_at")),
        runtime_seconds(),
    )


def guard_transition(condition: Column, transition: Transition) -> Transition:
    """Restrict `transition` to the rows matching `condition`, leaving other rows unchanged."""
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in transition.items()
    }


def enqueue(queued_at: Column) -> Transition:
    """Initialize a pending task with the retry budget for its priority."""
    return {
        **requeue(),
        **reprioritize(effective_priority()),
        "queued_at": queued_at,
        "rescrape_target_time": clock.moment(None),
    }


def start(started_at: Column, field: FieldResolver = F.col) -> Transition:
    """Mark a task claimed by a worker as running, and increment its attempt count."""
    return {
        "status": F.lit("running"),
        "attempt_count": field("attempt_count") + 1,
        "started_at": started_at,
    }


def succeed(completed_at: Column) -> Transition:
    """Mark the task as done, preserving any earlier error."""
    return {"status": F.lit("done"), "completed_at": completed_at}


def fail(
    failed_at: Column, error: Column, backoff: bool = True, field: FieldResolver = F.col
) -> Transition:
    """Record a failed attempt, optionally with uncapped exponential backoff in whole minutes."""
    updates = _release_task(error.substr(1, policy.MAX_ERROR_CHARS), field)
    if backoff:
        delay = F.floor(
            F.pow(2, field("attempt_count") - 1) * policy.INITIAL_BACKOFF_MINUTES
        )
        updates["rescrape_target_time"] = failed_at + clock.minute_interval(delay)
    return updates


def recover(
    recovered_at: Column,
    minutes: int = policy.STUCK_MINUTES,
    field: FieldResolver = F.col,
) -> Transition:
    """Release a stuck task without backoff, recording its previous state in `last_error`."""
    recovery_note = F.format_string(
        policy.RECOVERY_NOTE,
        clock.format_timestamp(recovered_at),
        F.lit(minutes),
        clock.format_timestamp(field("started_at")),
        field("attempt_count"),
        field("max_attempts"),
        F.coalesce(field("last_error"), F.lit("none")),
    )
    return _release_task(recovery_note, field)


def requeue() -> Transition:
    """Reset the task to pending with an attempt count of zero. Any retry time still applies."""
    return {
        "status": F.lit("pending"),
        "attempt_count": F.lit(0),
        "started_at": clock.moment(None),
        "completed_at": clock.moment(None),
        "last_error": F.lit(None).cast("string"),
    }


def reprioritize(priority: Column) -> Transition:
    """Set a new priority and the corresponding retry budget."""
    return {"priority": priority, "max_attempts": retry_budget(priority)}


def _release_task(error: Column, field: FieldResolver) -> Transition:
    return {
        "status": F.when(is_exhausted(field), "failed").otherwise("pending"),
        "started_at": clock.moment(None),
        "last_error": error,
    }
