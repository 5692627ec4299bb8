"""Rebuild task state by replaying the event log under the queue's transition rules.

Whether a start is accepted depends on all prior events, which a window function cannot express.
Each task's sorted events are therefore folded with `aggregate`.

To handle skew, a hot task's log is split into slices. The slices are folded in parallel from their
candidate entry states, and the results are then chained. Slices are also split after a requeue,
which resets all state except the length of a pending backoff. About a dozen candidate states cover
every case at that boundary, so uncertainty does not propagate to the next slice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions import clock, lifecycle
from feedledger.operators import task_rules
from feedledger.plans.joins import lookup_join
from feedledger.plans.ordered import OrderedGroups, scan, sum_before
from feedledger.plans.scratch import materialize
from feedledger.policy import MAX_ERROR_CHARS, INITIAL_BACKOFF_MINUTES, RETRY_BUDGETS
from feedledger.schemas import EVENT_ORDER, RUN_COLUMNS, TASK_LEDGER, Table

TASK_HISTORY = Table(
    "task_history",
    {
        "queue_id": "bigint",
        "version": "int",
        "transition": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        **TASK_LEDGER.pick("status", "attempt_count", "priority", "max_attempts"),
    },
    key=("queue_id", "version"),
)
TASK_STATES = Table(
    "task_states",
    TASK_LEDGER.pick("queue_id", "priority", "max_attempts", "queued_at", *RUN_COLUMNS),
    key=("queue_id",),
    partitions=TASK_LEDGER.partitions,
)

_STATE_COLUMNS = TASK_STATES.columns[1:]
_RESET_FIELDS = {"transition", *RUN_COLUMNS} - {"rescrape_target_time"}
_TASK_TYPE = f"struct<{Table('task', task_rules.TASK_FIELDS).ddl}>"

# (task id, slice id, task state at the start of the slice)
SliceEntry = tuple[int, int, dict]


def task_state_history(events: DataFrame) -> DataFrame:
    """Return every version of each task, with its transition and validity interval."""
    versions_expr = """inline(array(
        if(swept.version > task.version, struct(task old, swept.valid_from valid_to), NULL),
        if(event IS NULL OR reason IS NULL, struct(swept old, event.event_time valid_to), NULL)
    ))"""
    versions = (
        _replay_events(events)
        .selectExpr("queue_id", versions_expr)
        .filter("old.version > 0")
    )
    return versions.select("queue_id", "valid_to", "old.*").select(
        *TASK_HISTORY.columns
    )


def illegal_task_events(events: DataFrame) -> DataFrame:
    """Return events rejected by the transition rules, each with the first matching `reason`."""
    rejected_df = _replay_events(events).filter(
        "event IS NOT NULL AND reason IS NOT NULL"
    )
    return rejected_df.select(
        "event.event_seq", "queue_id", "event.event_time", "event.kind", "reason"
    )


def task_states(
    events: DataFrame,
    log_end: datetime | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Return the state of each task in `events` as of `log_end` (default: the last event time).

    Tasks present in `snapshot`, a previous result that predates all their `events`, resume from
    that state.
    """
    truncated_error = F.when(
        F.col("kind") == "fail", F.col("error").substr(1, MAX_ERROR_CHARS)
    )
    slices = _slice_events(
        events.withColumn("error", truncated_error), snapshot
    ).filter("is_last")
    end_time = clock.moment(log_end) if log_end else _log_end(events)
    final_state = F.aggregate(
        "events",
        "entry",
        task_rules.after,
        lambda t: task_rules.recover_if_stuck(t, end_time),
    )
    states = slices.select("queue_id", F.inline(F.array(final_state)))
    return states.filter("status IS NOT NULL").select(*TASK_STATES.columns)


def queue_depth_timeline(history: DataFrame) -> DataFrame:
    """Count tasks per status at the end of each hour that has a transition in `history`."""
    statuses = ["pending", "running", "done", "failed"]
    bounds = history.unpivot(
        "status", ["valid_from", "valid_to"], "bound", "at"
    ).dropna()
    deltas = bounds.withColumn("change", F.expr("if(bound = 'valid_from', 1, -1)"))
    hourly_deltas = materialize(
        deltas.groupBy(clock.truncate_to_hour(F.col("at")).alias("hour_start")).agg(
            F.expr("count_if(change > 0) AS n_transitions"),
            *[
                F.expr(f"sum(if(status = '{name}', change, 0)) AS {name}")
                for name in statuses
            ],
        )
    )
    prior_totals = {f"earlier_{name}": sum_before(F.col(name)) for name in statuses}
    return scan(hourly_deltas, [], ["hour_start"], **prior_totals).selectExpr(
        "hour_start",
        "n_transitions",
        *[f"earlier_{name} + {name} AS {name}" for name in statuses],
    )


def _log_end(events: DataFrame) -> Column:
    return clock.moment(events.agg(F.max("event_time")).first()[0])


def _replay_events(events: DataFrame) -> DataFrame:
    """Return each `event` with the prior `task` state and its rejection `reason`, if any.

    `swept` is the prior state after stuck-task recovery. Each task's last step has a null event,
    which represents the end of the log.
    """
    slices = _slice_events(events.withColumn("error", F.lit(None).cast("string")))
    states = _accumulate_states(F.col("entry"), F.col("events"))
    steps = slices.select(
        "queue_id",
        "is_last",
        F.inline(F.arrays_zip(states, "events")).alias("task", "event"),
    )
    step_time = F.coalesce("event.event_time", _log_end(events))
    return (
        steps.filter("is_last OR event IS NOT NULL")
        .withColumn("swept", task_rules.recover_if_stuck(F.col("task"), step_time))
        .withColumn(
            "reason", task_rules.rejection_reason(F.col("swept"), F.col("event"))
        )
    )


def _accumulate_states(entry_state: Column, events: Column) -> Column:
    """Return an array of the task's state before each event and after the last one.

    Appending copies the array, so n states are accumulated in blocks of roughly sqrt(n).
    """
    block_size = F.ceil(F.sqrt(F.size(events))).cast("int") + 16

    def append_state(states: Column, event: Column) -> Column:
        last_state = F.slice(states, -1, 1)
        return F.concat(
            states, F.transform(last_state, lambda task: task_rules.after(task, event))
        )

    def append_block(blocks: Column, first: Column) -> Column:
        last_state = F.slice(F.element_at(blocks, -1), -1, 1)
        block = F.aggregate(
            F.slice(events, first, block_size), last_state, append_state
        )
        return F.concat(blocks, F.array(F.slice(block, 2, block_size)))

    block_starts = F.sequence(F.lit(1), F.size(events), block_size)
    initial_blocks = F.array(F.array(entry_state)).cast(f"array<array<{_TASK_TYPE}>>")
    return F.flatten(F.aggregate(block_starts, initial_blocks, append_block))


def _slice_events(events: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Return one row per task and `slice` with its sorted `events`, `entry` state and `is_last`."""
    event_cols = [*EVENT_ORDER, "kind", "priority", "error"]
    groups = OrderedGroups(events, ["queue_id"], EVENT_ORDER)
    normalized_df = events.withColumn("priority", lifecycle.effective_priority())
    sliced_df = groups.with_slice(
        groups.distinct(normalized_df.select("queue_id", *event_cols)), "part"
    )
    slice_window = Window.partitionBy("queue_id", "part").orderBy(*EVENT_ORDER)
    follows_requeue = F.expr("any(kind = 'requeue' AND part IS NOT NULL)").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = (
        sliced_df.withColumn(
            "half", follows_requeue.eqNullSafe(True) if groups.any_cut else F.lit(False)
        )
        .groupBy("queue_id", "part", "half")
        .agg(F.sort_array(F.collect_list(F.struct(*event_cols))).alias("events"))
        .withColumn("slice", F.expr("2 * part + int(half)"))
    )
    snapshot_cols = []
    if snapshot is not None:
        slices = lookup_join(slices, snapshot, ["queue_id"], "left", like=events)
        snapshot_cols = _STATE_COLUMNS
    entry_state = (
        task_rules.build_initial_task(*snapshot_cols).cast(_TASK_TYPE).alias("entry")
    )
    slices = slices.select("queue_id", "slice", "events", entry_state)
    if not groups.any_cut:
        return slices.withColumn("is_last", F.lit(True))

    hot_slices = slices.filter(groups.is_cut()).persist()
    try:
        entries = _resolve_entry_states(hot_slices)
    finally:
        hot_slices.unpersist()
    last_slice_ids = {task_id: slice_id for task_id, slice_id, _ in entries}
    tagged_entries = [
        (task_id, slice_id, state, slice_id == last_slice_ids[task_id])
        for task_id, slice_id, state in entries
    ]
    return _with_entry_states(slices, tagged_entries, "left").withColumn(
        "is_last", F.expr("tag IS NULL OR tag = 1")
    )


def _with_entry_states(
    slices: DataFrame, tagged_entries: Iterable[tuple], how: str
) -> DataFrame:
    """Override the slices' entry states using a broadcast join.

    The number of overrides is bounded by the size of the sample used to split the slices.
    """
    rows = [
        (task_id, slice_id, state, int(tag))
        for task_id, slice_id, state, tag in tagged_entries
    ]
    schema = f"queue_id bigint, slice int, given {_TASK_TYPE}, tag int"
    overrides = F.broadcast(slices.sparkSession.createDataFrame(rows, schema))
    joined_df = slices.join(overrides, ["queue_id", "slice"], how)
    return joined_df.withColumn("entry", F.coalesce("given", "entry"))


def _resolve_entry_states(hot_slices: DataFrame) -> list[SliceEntry]:
    """Speculatively fold hot tasks' slices until every slice's entry state is confirmed."""
    chains: dict[int, _SliceChain] = {}
    for task_id, slice_id, entry_state in hot_slices.drop("events").collect():
        chains.setdefault(task_id, _SliceChain(entry_state.asDict())).numbers.append(
            slice_id
        )
    exit_state_expr = F.aggregate("events", "entry", task_rules.after)
    while candidates := [
        (task_id, *item) for task_id, chain in chains.items() for item in chain.follow()
    ]:
        candidate_slices = _with_entry_states(
            hot_slices, [(*item, tag) for tag, item in enumerate(candidates)], "inner"
        )
        for tag, exit_state in sorted(
            candidate_slices.select("tag", exit_state_expr).collect(), reverse=True
        ):
            task_id, slice_id, entry_state = candidates[tag]
            chains[task_id].learn(slice_id, entry_state, exit_state.asDict())
    return [
        (task_id, *item)
        for task_id, chain in chains.items()
        for item in chain.entries.items()
    ]


class _SliceChain:
    """Cache of the known entry-to-exit state mappings for each slice of one task."""

    def __init__(self, first: dict):
        self.first = first
        self.numbers: list[int] = []
        self.entries: dict[int, dict] = {}
        self._exits: dict[tuple, dict] = {}
        self._usual_changes: dict[int, dict] = defaultdict(dict)

    def learn(self, slice_id: int, entry_state: dict, exit_state: dict) -> None:
        """Cache a fold from version 0 and use its changes as the prediction for other entry states.

        The retry budget limits the starts accepted between two requeues. Most slices in that range
        accept none, so predictions converge in about as many passes as the budget allows starts,
        regardless of the number of slices.
        """
        self._exits[slice_id, _state_key(entry_state)] = exit_state
        changed_fields = {
            name for name in exit_state if exit_state[name] != entry_state[name]
        }
        if exit_state["version"] and exit_state["transition"] == "requeue":
            changed_fields |= _RESET_FIELDS
        self._usual_changes[slice_id] = {
            name: exit_state[name] for name in changed_fields
        }

    def follow(self) -> list[tuple[int, dict]]:
        """Set `entries` to the most likely states and return the folds still to evaluate.

        The result is empty once all entry states are confirmed.
        """
        states, candidates, is_resolved = [self.first], [], True
        for slice_id in sorted(self.numbers):
            self.entries[slice_id] = states[0]
            is_resolved &= (slice_id, _state_key(states[0])) in self._exits
            next_states = {}
            for entry_state in states:
                if exit_state := self._exits.get((slice_id, _state_key(entry_state))):
                    exit_state = {
                        **exit_state,
                        "version": entry_state["version"] + exit_state["version"],
                    }
                else:
                    candidates.append((slice_id, {**entry_state, "version": 0}))
                    exit_state = {**entry_state, **self._usual_changes[slice_id]}
                next_states.setdefault(_state_key(exit_state), exit_state)
            states = list(next_states.values())
            # The most likely state may have rejected a start that the others accepted.
            if all(state["transition"] == "requeue" for state in states):
                states = [states[0], *_backoff_variants(states[0])]
        return [] if is_resolved else candidates


def _state_key(task: dict) -> tuple:
    """Build a cache key without `version`, which only numbers rows and does not affect a fold."""
    return tuple(task[name] for name in task_rules.TASK_FIELDS if name != "version")


def _backoff_variants(task: dict) -> list[dict]:
    """Return copies of the task with the backoff for each other attempt count at its last failure."""
    attempt_counts = range(max(RETRY_BUDGETS.values()) + 1) if task["failed_at"] else []
    retry_times = [
        task["failed_at"] + timedelta(minutes=INITIAL_BACKOFF_MINUTES * 2**n // 2)
        for n in attempt_counts
    ]
    other_times = [
        retry_at for retry_at in retry_times if retry_at != task["rescrape_target_time"]
    ]
    return [{**task, "rescrape_target_time": retry_at} for retry_at in other_times]
