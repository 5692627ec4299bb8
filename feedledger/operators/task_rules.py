"""Task state machine, written as column expressions over a task struct and an event struct.

A task has the fields in `TASK_FIELDS`, and its status is null until it is enqueued. An event has
`event_time`, `kind`, `priority` and `error`. The transitions are defined in `functions.lifecycle`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedledger.functions import clock, lifecycle
from feedledger.functions.binding import let
from feedledger.policy import STUCK_MINUTES
from feedledger.schemas import RUN_COLUMNS, TASK_LEDGER

TASK_FIELDS = {
    **TASK_LEDGER.pick("priority", "max_attempts", "queued_at", *RUN_COLUMNS),
    "failed_at": "timestamp_ntz",
    "transition": "string",
    "valid_from": "timestamp_ntz",
    "version": "int",
}
EVENT_KINDS = ("enqueue", "start", "succeed", "fail", "requeue", "reprioritize")


def build_initial_task(*columns: str) -> Column:
    """Build a task struct at version 0 from `columns`, with all other fields null."""
    initial_values = {**{name: name for name in columns}, "version": "0"}
    fields = [
        f"CAST({initial_values.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in TASK_FIELDS.items()
    ]
    return F.expr(f"struct({', '.join(fields)})")


def after(task: Column, event: Column) -> Column:
    """Return the task state after applying any due stuck-task recovery and then the event."""
    event_time = event["event_time"]
    kind = event["kind"]

    def apply_event(state: Column) -> Column:
        get_field = state.getField
        priority_updates = lifecycle.reprioritize(event["priority"])
        transitions = {
            "enqueue": {
                **lifecycle.requeue(),
                **priority_updates,
                "queued_at": event_time,
            },
            "start": lifecycle.start(event_time, get_field),
            "succeed": lifecycle.succeed(event_time),
            "fail": {
                **lifecycle.fail(event_time, event["error"], field=get_field),
                "failed_at": event_time,
            },
            "requeue": lifecycle.requeue(),
            "reprioritize": priority_updates,
        }
        base_fields = _next_version(state, kind, event_time)
        next_state = F.when(rejection_reason(state, event).isNotNull(), state)
        for name in EVENT_KINDS:
            next_state = next_state.when(
                kind == name, _struct_with_updates(base_fields, transitions[name])
            )
        return next_state

    return let(recover_if_stuck(task, event_time), apply_event)


def recover_if_stuck(task: Column, as_of: Column) -> Column:
    """Return the task state just before `as_of`, recovered at its deadline if still running then."""
    deadline = task["started_at"] + clock.minute_interval(STUCK_MINUTES)
    base_fields = _next_version(task, F.lit("recover"), deadline)
    recovered_task = _struct_with_updates(
        base_fields, lifecycle.recover(deadline, field=task.getField)
    )
    return F.when(
        lifecycle.is_stuck(as_of, field=task.getField), recovered_task
    ).otherwise(task)


def rejection_reason(task: Column, event: Column) -> Column:
    """Return the first reason the event is invalid for the task, or null if it is valid."""
    kind, status = event["kind"], task["status"]
    sets_priority = kind.isin("enqueue", "reprioritize")
    return (
        F.when(~kind.isin(*EVENT_KINDS), "unknown_kind")
        .when(
            sets_priority & ~lifecycle.is_known_priority(event["priority"]),
            "bad_priority",
        )
        .when(kind == "enqueue", F.when(status.isNotNull(), "already_enqueued"))
        .when(status.isNull(), "no_task")
        .when(kind != "start", None)
        .when(status != "pending", "not_pending")
        .when(lifecycle.is_exhausted(task.getField), "exhausted")
        .when(event["event_time"] <= task["rescrape_target_time"], "in_backoff")
    )


def _next_version(
    task: Column, transition: Column, valid_from: Column
) -> dict[str, Column]:
    version_fields = {
        "transition": transition,
        "valid_from": valid_from,
        "version": task["version"] + 1,
    }
    return {
        name: version_fields.get(name, task[name]).alias(name) for name in TASK_FIELDS
    }


def _struct_with_updates(
    fields: dict[str, Column], updates: lifecycle.Transition
) -> Column:
    return F.struct(
        *(
            fields | {name: value.alias(name) for name, value in updates.items()}
        ).values()
    )
