"""Streaming services that update task tables. Input rows may be duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedledger.functions import lifecycle
from feedledger.functions.clock import minute_interval, moment
from feedledger.operators.ledger import merge_outcomes
from feedledger.operators.replay import TASK_STATES, task_states
from feedledger.plans.joins import lookup_join, filter_to_batch_range
from feedledger.policy import STUCK_MINUTES, WORKER_POLL_SECONDS
from feedledger.schemas import EVENT_ORDER, RUN_OUTCOMES, TASK_EVENTS, TASK_LEDGER
from feedledger.sources.warehouse import Run, Warehouse
from feedledger.streaming.service import (
    define_journal_table,
    start_service,
    append_to_journal,
)

EVENT_JOURNAL = define_journal_table(
    TASK_EVENTS, "task_state", "queue_id", *EVENT_ORDER, "kind", "priority", "error"
)
OUTCOME_JOURNAL = define_journal_table(RUN_OUTCOMES, "outcome")

_LOG_END = "task_state_log_end"


def stream_task_state(
    events: DataFrame, warehouse: Warehouse, every: int | None = WORKER_POLL_SECONDS
) -> StreamingQuery:
    """Incrementally update the `task_states` table to match a full replay of the event log."""
    return start_service(events, warehouse, "task_state", update_task_states, every)


def update_task_states(run: Run, events: DataFrame) -> None:
    """Apply new events to the stored states and recover timed-out tasks.

    A late event can invalidate later state, so only tasks with late events are fully replayed.
    """
    journal_df = run.read(EVENT_JOURNAL)
    states_df = run.read(TASK_STATES)
    previous_log_end = run.mark(_LOG_END)
    is_late = F.col("event_time") <= moment(previous_log_end)
    metrics = {"new_events": F.count("*"), "late_events": F.count_if(is_late)}
    new_events_df = append_to_journal(
        run, EVENT_JOURNAL, events, "event_time", **metrics
    )
    log_end = run.advance(_LOG_END, new_events_df.agg(F.max("event_time")).first()[0])
    if not previous_log_end:
        run.upsert(
            TASK_STATES, task_states(new_events_df, log_end), updated=F.count("*")
        )
        return

    replay_events_df = new_events_df
    initial_states_df = filter_to_batch_range(states_df, new_events_df, "queue_id")
    if run.metrics["late_events"]:
        late_task_ids_df = new_events_df.filter(is_late).select("queue_id").distinct()
        replay_events_df = new_events_df.union(
            _filter_by_tasks(journal_df, late_task_ids_df)
        )
        initial_states_df = initial_states_df.join(
            late_task_ids_df, "queue_id", "left_anti"
        )
    recovered_df = (
        states_df.filter(lifecycle.is_stuck(moment(log_end)))
        .join(new_events_df.select("queue_id").distinct(), "queue_id", "left_anti")
        .withColumns(
            lifecycle.recover(F.col("started_at") + minute_interval(STUCK_MINUTES))
        )
    )
    updated_df = task_states(replay_events_df, log_end, initial_states_df).unionByName(
        recovered_df
    )
    run.upsert(TASK_STATES, updated_df, updated=F.count("*"))


def stream_apply_outcomes(
    outcomes: DataFrame, warehouse: Warehouse, every: int | None = WORKER_POLL_SECONDS
) -> StreamingQuery:
    """Merge worker outcomes into the task ledger as they arrive."""
    return start_service(outcomes, warehouse, "apply_outcomes", apply_outcomes, every)


def apply_outcomes(run: Run, outcomes: DataFrame) -> None:
    """Update only the tasks that have new outcomes."""
    previous_outcomes_df = run.read(OUTCOME_JOURNAL)
    new_outcomes_df = append_to_journal(
        run, OUTCOME_JOURNAL, outcomes, "finished_at", new_outcomes=F.count("*")
    )
    tasks_df = filter_to_batch_range(run.read(TASK_LEDGER), new_outcomes_df, "queue_id")
    updated_df = merge_outcomes(
        tasks_df,
        new_outcomes_df,
        _filter_by_tasks(previous_outcomes_df, new_outcomes_df),
    )
    run.upsert(TASK_LEDGER, updated_df, updated=F.count("*"))


def _filter_by_tasks(journal_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    in_range_df = filter_to_batch_range(journal_df, tasks_df, "queue_id")
    matched_df = lookup_join(
        in_range_df, tasks_df.select("queue_id").distinct(), ["queue_id"], "left_semi"
    )
    return matched_df.select(*journal_df.columns)
