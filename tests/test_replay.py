"""Tests for event log replay: boundary conditions and sliced replay of skewed tasks."""

from random import Random

import pytest

from feedledger.operators import replay
from feedledger.plans import skew
from feedledger.queries.catalog import get_reference_sql
from feedledger.queries.export import read
from feedledger.schemas import TASK_EVENTS
from tests.awkward import generate_edge_case_events
from tests.support import (
    MINUTE,
    NOW,
    assert_same_rows,
    make_event,
    frame,
    collect_rows,
    run_sql,
    values,
    write_export,
)


def test_task_is_recovered_only_when_log_passes_deadline_without_result(spark):
    timelines = {
        1: [(0, "start"), (10, "succeed")],
        2: [(0, "start"), (11, "succeed")],
        3: [(0, "start")],
        4: [(1, "start")],
    }
    events = [
        make_event(10 * queue_id + n, kind, minute, queue_id)
        for queue_id, timeline in timelines.items()
        for n, (minute, kind) in enumerate([(0, "enqueue"), *timeline])
    ]
    history = replay.task_state_history(frame(spark, TASK_EVENTS, *events))
    recoveries = history.filter("transition = 'recover'")
    assert values(recoveries, "queue_id", "valid_from", "valid_to") == [
        (2, NOW + 10 * MINUTE, NOW + 11 * MINUTE),
        (3, NOW + 10 * MINUTE, None),
    ]


@pytest.mark.parametrize(
    "kinds",
    [
        ["enqueue"] + ["start"] * 20,
        ["enqueue", "requeue"] + ["start"] * 40 + ["reprioritize"] * 8,
        ["enqueue", "requeue", "fail", "fail"] + ["start"] * 20,
    ],
    ids=["only starts", "rare resets", "long backoffs"],
)
def test_replay_of_skewed_tasks_with_long_lived_state_matches_reference_sql(
    spark, tmp_path, kinds
):
    export = write_export(
        tmp_path,
        {
            "task_events": generate_edge_case_events(
                Random(2), 400, [1, 1, 1, 2, 2, 3], kinds, 200
            )
        },
    )
    events = read(spark, export, TASK_EVENTS)
    assert_same_rows(
        collect_rows(replay.task_state_history(events)),
        run_sql(export, get_reference_sql("task_state_history")),
    )
    assert_same_rows(
        collect_rows(replay.task_states(events)),
        run_sql(export, get_reference_sql("stream_task_state")),
    )


def test_replay_pass_count_does_not_grow_with_slice_count(spark, monkeypatch):
    # Throughout the log, every second start falls within the previous attempt's backoff period.
    kinds = ["enqueue", *["requeue", "start", "fail"] * 1000]
    events = frame(
        spark,
        TASK_EVENTS,
        *[make_event(n, kind, n * 2) for n, kind in enumerate(kinds)]
    )
    original_follow = replay._SliceChain.follow
    slice_counts = []

    def spy_on_follow(chain):
        slice_counts.append(len(chain.numbers))
        return original_follow(chain)

    monkeypatch.setattr(replay._SliceChain, "follow", spy_on_follow)
    rejected_events = values(replay.illegal_task_events(events), "event_seq", "reason")
    assert rejected_events == [(n, "in_backoff") for n in range(5, 3000, 6)]
    assert slice_counts[0] > 50 and len(slice_counts) <= 6


def test_slices_ending_on_start_after_requeue_add_no_passes(spark, monkeypatch):
    kinds = ["enqueue", *["requeue", "start", "fail"] * 200]
    events = frame(
        spark,
        TASK_EVENTS,
        *[make_event(n, kind, n * 2) for n, kind in enumerate(kinds)]
    )
    original_follow = replay._SliceChain.follow
    slice_counts = []

    def sample_after_accepted_starts(df, *columns, min_rows):
        return df.filter("event_seq % 15 = 3").select(*columns).orderBy(1).collect()

    def spy_on_follow(chain):
        slice_counts.append(len(chain.numbers))
        return original_follow(chain)

    monkeypatch.setattr(skew, "draw_sample", sample_after_accepted_starts)
    monkeypatch.setattr(replay._SliceChain, "follow", spy_on_follow)
    rejected_events = values(replay.illegal_task_events(events), "event_seq", "reason")
    assert rejected_events == [(n, "in_backoff") for n in range(5, 600, 6)]
    assert slice_counts[0] == 40 and len(slice_counts) <= 5
