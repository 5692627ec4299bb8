"""Test queries on small edge-case inputs against hand-computed results."""

from datetime import date, datetime
from typing import NamedTuple

import pytest

from feedledger.queries.catalog import QUERIES
from tests.support import (
    MINUTE,
    NOW,
    MICROSECOND,
    make_delivery,
    make_event,
    make_dimension_row,
    make_outcome,
    run_cases_concurrently,
    make_task,
    values,
    write_export,
)

# Defaults from `make_delivery`: posted_at, publication_date and the derived task command.
POSTED_AT = NOW - 30 * MINUTE
NOON = datetime(2024, 1, 30, 12)
COMMAND = "job -m DAM -d 2024-01-05 -r 7 -i 0 -v 1"


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def make_fact(publication_id, xref_id=1, **overrides):
    return {**make_delivery(0, publication_id), "xref_id": xref_id, **overrides}


def make_fact_task(queue_id, hour=7, **overrides):
    command = COMMAND.replace("-r 7", f"-r {hour}")
    return make_task(
        queue_id, sys_string=command, source_posted_at=POSTED_AT, **overrides
    )


def make_publication_date_override(minutes_after_noon):
    return {"publication_date": NOON + minutes_after_noon * MINUTE}


ATTEMPT_EVENTS = [
    make_event(1, "start", 0),
    make_event(2, "fail", 1, error="boom"),
    make_event(2, "fail", 1, error="boom"),
    make_event(3, "start", 2),
    make_event(4, "requeue", 3),
    make_event(5, "start", 4),
    make_event(6, "succeed", 64),
    make_event(7, "start", 1, queue_id=2),
]

EXAMPLES = {
    "dedup_staging": Example(
        {
            "feed_rows": [
                make_delivery(2, 10, opr_hr=9),
                make_delivery(1, 10, opr_hr=None),
                make_delivery(3, 10, status="published"),
                make_delivery(4, 10, posted_at=NOW),
                make_delivery(5, None),
            ]
        },
        "seq opr_hr",
        [(1, None), (3, 7), (4, 7)],
    ),
    "new_dimension_members": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 10, status="", posted_at=NOW),
                make_delivery(3, 11, status="Published "),
                make_delivery(4, 11, status="Published ", posted_at=NOW),
                make_delivery(5, None, status="Lost"),
            ],
        },
        "status first_posted_at n_publications",
        [("", NOW, 1), ("Published ", POSTED_AT, 1)],
    ),
    "resolve_dimension_keys": Example(
        {
            "report_xref": [make_dimension_row(8)],
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 10),
                make_delivery(3, 10, posted_at=NOW),
                make_delivery(4, 11, status="Unknown"),
            ],
        },
        "seq publication_id xref_id",
        [(1, 10, 8), (3, 10, 8)],
    ),
    "check_feed_constraints": Example(
        {
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 10, status="NULL"),
                make_delivery(3, 10, status="NULL"),
                make_delivery(4, 10, posted_at=NOW),
                make_delivery(5, None, pubversion=None),
            ]
        },
        "seq rule",
        [
            (2, "id_under_second_key"),
            (3, "id_under_second_key"),
            (3, "repeated_key"),
            (5, "null_publication_id"),
            (5, "null_pubversion"),
        ],
    ),
    "check_ledger_constraints": Example(
        {
            "legacy_ledger": [
                make_task(1),
                make_task(1),
                make_task(2, status="Done"),
                make_task(3, status=None),
            ],
            "task_ledger": [
                make_task(1, priority=4),
                make_task(2, sys_string="job 1", status="done"),
            ],
        },
        "source_table queue_id rule n_rows",
        [
            ("legacy_ledger", 1, "active_twin", 2),
            ("legacy_ledger", 1, "repeated_id", 2),
            ("legacy_ledger", 2, "bad_status", 1),
            ("legacy_ledger", 3, "null_status", 1),
            ("task_ledger", 1, "bad_priority", 1),
        ],
    ),
    "request_windows": Example(
        {
            "report_xref": [
                make_dimension_row(1),
                make_dimension_row(2, market_run_id="RTM"),
            ],
            "publications": [
                make_fact(1, publication_date=datetime(2023, 7, 1, 5, 0, 59)),
                make_fact(2, 9),
            ],
        },
        "market_run_id mark startdatetime enddatetime",
        [
            (
                "DAM",
                datetime(2023, 7, 1, 4, 0, 59),
                "20230701T03:00-0700",
                "20240131T00:00-0800",
            ),
            (
                "RTM",
                datetime(2024, 1, 30),
                "20240129T23:00-0800",
                "20240131T00:00-0800",
            ),
        ],
    ),
    "batch_metrics": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "publications": [make_fact(9)],
            "feed_rows": [
                *[make_delivery(seq, n) for seq, n in enumerate([9, 10, 10, 11, None])],
                make_delivery(7, 10, status="New", posted_at=NOW),
            ],
        },
        "posted_at fetched invalid staged new_members new_facts derived enqueued",
        [(POSTED_AT, 5, 1, 3, 0, 2, 2, 1), (NOW, 1, 0, 1, 1, 0, 0, 0)],
    ),
    "mark_running": Example(
        {
            "task_ledger": [
                make_task(1),
                make_task(2, rescrape_target_time=NOW),
                make_task(3),
            ],
            "task_requests": [{"queue_id": n, "kind": "start"} for n in (1, 1, 2, 9)],
        },
        "queue_id started status attempt_count started_at",
        [
            (1, True, "running", 1, NOW),
            *[(n, False, "pending", 0, None) for n in (2, 3)],
        ],
    ),
    "mark_done": Example(
        {
            "task_ledger": [
                make_task(1, status="failed", last_error="old"),
                make_task(2),
            ],
            "run_outcomes": [
                make_outcome(1, 1, 0),
                make_outcome(2, 1, 0, finished_at=POSTED_AT),
                make_outcome(3, 2, 0, timed_out=True),
            ],
        },
        "queue_id updated status completed_at last_error",
        [(1, True, "done", NOW, "old"), (2, False, "pending", None, None)],
    ),
    "apply_retry_budget": Example(
        {
            "task_ledger": [
                make_task(1, priority=2, attempt_count=3),
                make_task(2, max_attempts=9, attempt_count=3),
                make_task(3, max_attempts=9, attempt_count=3, status="done"),
                make_task(4),
            ]
        },
        "queue_id old_max_attempts max_attempts effect",
        [
            (1, 3, 5, "freed"),
            (2, 9, 3, "stranded"),
            (3, 9, 3, "changed"),
            (4, 3, 3, "same"),
        ],
    ),
    "next_tasks_market_first": Example(
        {
            "task_ledger": [
                make_task(1, market_run_id="dam", priority=1),
                make_task(2, source_posted_at=NOW),
                make_task(3, rescrape_target_time=NOW + MINUTE),
                make_task(4, attempt_count=3),
            ]
        },
        "claim_order queue_id",
        [(1, 3), (2, 2), (3, 1)],
    ),
    "ingest_to_work_list": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 11),
                make_delivery(3, 12, status="New"),
            ],
            "task_ledger": [
                make_task(1, queued_at=POSTED_AT),
                make_task(
                    2,
                    status="running",
                    started_at=NOW - 10 * MINUTE - MICROSECOND,
                    priority=1,
                ),
                make_task(3, status="running", started_at=NOW - 10 * MINUTE),
            ],
        },
        "claim_order origin existing_id sys_string",
        [
            (1, "recovered", 2, "job 2"),
            (2, "waiting", 1, "job 1"),
            (3, "new", None, COMMAND),
        ],
    ),
    "legacy_drain_cycle": Example(
        {
            "task_ledger": [
                make_task(1),
                make_task(2, attempt_count=2),
                make_task(3),
                make_task(4, status="done"),
            ],
            "run_outcomes": [
                make_outcome(n, queue_id, exit_code)
                for n, (queue_id, exit_code) in enumerate(
                    [(1, 5), (1, 0), (1, 6), (2, 7), (2, 0)]
                )
            ],
        },
        "queue_id runs status attempt_count last_error",
        [
            (1, 2, "done", 2, "exit=5 | stderr="),
            (2, 1, "failed", 3, "exit=7 | stderr="),
            (3, 0, "pending", 0, None),
        ],
    ),
    "monitor_and_repair": Example(
        {
            "task_ledger": [
                make_task(1, status="running", started_at=POSTED_AT, attempt_count=3)
            ],
            "task_requests": [{"queue_id": n, "kind": "requeue"} for n in (1, 1, 9)],
        },
        "stage status total_attempts stuck_rows failed_rows",
        [
            ("before", "running", 3, 1, 0),
            ("requeued", "pending", 0, 0, 0),
            ("swept", "failed", 3, 0, 1),
        ],
    ),
    "ignored_revisions": Example(
        {
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 10),
                make_delivery(3, 10, status="", opr_hr=None),
            ]
        },
        "seq first_seq changed_columns",
        [(3, 1, "status,opr_hr")],
    ),
    "late_publications": Example(
        {
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 11, **make_publication_date_override(-500)),
                make_delivery(
                    3, 12, posted_at=NOW, **make_publication_date_override(-120)
                ),
                make_delivery(
                    4, 13, posted_at=NOW, **make_publication_date_override(-120.5)
                ),
            ]
        },
        "publication_id newest_before minutes_behind",
        [(13, NOON, 120.5)],
    ),
    "lookback_tradeoff": Example(
        {
            "feed_rows": [
                make_delivery(1, 10),
                make_delivery(2, 10, posted_at=NOW),
                make_delivery(
                    3, 11, posted_at=NOW, **make_publication_date_override(-60)
                ),
            ]
        },
        "lookback_minutes caught missed repeats_fetched",
        [
            (0, 1, 1, 1),
            (30, 1, 1, 1),
            *[(n, 2, 0, 1) for n in (60, 120, 240, 720, 1440)],
        ],
    ),
    "reconcile_feed_with_store": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "feed_rows": [make_delivery(n, n) for n in range(1, 6)],
            "publications": [
                make_fact(1, posted_at=NOW),
                make_fact(2, 9),
                make_fact(3, opr_hr=None),
                make_fact(7),
            ],
        },
        "delivered missing other_key other_values matching",
        [(5, 2, 1, 1, 1)],
    ),
    "ingest_lag": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "publications": [
                make_fact(1),
                make_fact(2, **make_publication_date_override(211)),
                make_fact(3, posted_at=None),
            ],
        },
        "load_day n p50_secs p95_secs",
        [(date(2024, 1, 30), 2, -60, 3.5 * 3600)],
    ),
    "overdue_feeds": Example(
        {
            "report_xref": [
                make_dimension_row(1),
                make_dimension_row(2, market_run_id="RTM"),
            ],
            "publications": [
                make_fact(n, **make_publication_date_override(minutes))
                for n, minutes in enumerate([-250, -240, 0, 0])
            ],
        },
        "market_run_id n_times median_gap_secs p95_gap_secs silent_secs overdue",
        [("DAM", 3, 600, 14_400, 14_400, False), ("RTM", 0, None, None, None, False)],
    ),
    "missing_operating_hours": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "publications": [
                make_fact(n, opr_dt=date(2023, 3, 12), opr_hr=n) for n in (2, 3, 24)
            ],
        },
        "first_hr last_hr hours_in_day",
        [(1, 1, 23), (4, 23, 23)],
    ),
    "latest_publication_per_slot": Example(
        {
            "report_xref": [
                make_dimension_row(1),
                make_dimension_row(2, pubversion="2"),
            ],
            "publications": [
                make_fact(1, 2),
                make_fact(2),
                make_fact(3, publication_date=None),
                make_fact(4, opr_hr=None),
            ],
        },
        "publication_id pubversion n_publications n_versions",
        [(2, "1", 3, 2), (4, "1", 1, 1)],
    ),
    "publication_volume_rollup": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "publications": [make_fact(1), make_fact(2, publication_date=None)],
        },
        "depth feed_section market_run_id pub_month n_publications n_members",
        [
            (0, "*", "*", "*", 2, 1),
            (1, "ENERGY", "*", "*", 2, 1),
            (2, "ENERGY", "DAM", "*", 2, 1),
            (3, "ENERGY", "DAM", "2024-01", 1, 1),
            (3, "ENERGY", "DAM", "undated", 1, 1),
        ],
    ),
    "publication_id_gaps": Example(
        {
            "publications": [make_fact(n) for n in (1, 2, 4, 10**10)],
            "feed_rows": [
                make_delivery(1, 3, status=None),
                make_delivery(2, 3),
                make_delivery(3, 0),
            ],
        },
        "first_id last_id n_missing n_in_feed",
        [(3, 3, 1, 1), (5, 10**10 - 1, 10**10 - 5, 0)],
    ),
    "task_coverage": Example(
        {
            "report_xref": [
                make_dimension_row(1),
                make_dimension_row(2, status="Plain", sys_string=None),
                make_dimension_row(3, status="Rushed", priority=0),
            ],
            "publications": [
                *[make_fact(hour, opr_hr=hour) for hour in (1, 2, 3, 4)],
                make_fact(5, 2, opr_hr=None),
                make_fact(6, 3, opr_hr=None),
                make_fact(7, 3),
            ],
            "task_ledger": [
                make_fact_task(1, 1, status="done"),
                make_fact_task(2, 1),
                make_fact_task(3, 2),
                make_fact_task(4, 3, status="failed"),
            ],
        },
        "n_publications no_template incomplete bad_priority never_queued done active failed",
        [(7, 1, 1, 1, 1, 1, 1, 1)],
    ),
    "task_lineage": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "publications": [make_fact(11), make_fact(10), make_fact(9, posted_at=NOW)],
            "task_ledger": [
                make_fact_task(1),
                make_fact_task(2, status="done"),
                make_task(3),
            ],
        },
        "queue_id n_sources publication_id",
        [(1, 2, 10), (2, 2, 10), (3, 0, None)],
    ),
    "publication_to_done_latency": Example(
        {
            "report_xref": [make_dimension_row(1)],
            "publications": [make_fact(10), make_fact(11, opr_hr=8)],
            "task_ledger": [
                make_fact_task(1, status="done", completed_at=NOW + MINUTE, priority=1),
                make_fact_task(2, status="done", completed_at=NOW),
                make_fact_task(3, 8, status="done"),
            ],
        },
        "priority n avg_load_secs avg_queue_secs p95_total_secs",
        [(3, 1, 3.5 * 3600, 1800, 4 * 3600)],
    ),
    "task_attempts": Example(
        {"task_events": ATTEMPT_EVENTS},
        "start_seq attempt_no result runtime_secs error",
        [
            (1, 1, "fail", 60, "boom"),
            (3, 2, "none", None, None),
            (5, 1, "succeed", 3600, None),
            (7, 1, "none", None, None),
        ],
    ),
    "retry_success_by_attempt": Example(
        {"task_events": ATTEMPT_EVENTS},
        "attempt_no n_starts n_succeeded n_failed n_unanswered cumulative_share",
        [(1, 3, 1, 1, 1, 1), (2, 1, 0, 0, 1, 1)],
    ),
    "peak_concurrency": Example(
        {"task_events": ATTEMPT_EVENTS},
        "n_runs busy_secs peak_running peak_at",
        [(4, 60 + 120 + 600 + 600, 2, NOW + 2 * MINUTE)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name):
        example = EXAMPLES[name]
        export = write_export(root / name, example.tables)
        return values(QUERIES[name](spark, export), *example.columns.split())

    yield from run_cases_concurrently(request, run_example, "name")


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert results[(name,)].result() == EXAMPLES[name].rows
