"""Tests for task lifecycle edge cases and the output of queue jobs."""

import re
from datetime import timedelta

from pyspark.sql import functions as F

from feedledger import views
from feedledger.jobs import queue
from feedledger.operators import backlog, ledger, reports
from feedledger.operators.migration import upgrade_ledger
from feedledger.operators.outcomes import classify_outcomes
from feedledger.schemas import LEGACY_LEDGER, RUN_OUTCOMES, TASK_LEDGER, TASK_REQUESTS
from feedledger.sources.warehouse import Warehouse
from tests.support import (
    MINUTE,
    NOW,
    MICROSECOND,
    frame,
    make_outcome,
    get_physical_plan,
    collect_rows,
    write_table,
    make_task,
    values,
    write_rows,
)

STALE_TIMESTAMP = NOW - 11 * MINUTE


def collect_column(df, column="queue_id"):
    return [row[column] for row in df.collect()]


def test_time_thresholds_are_exclusive(spark):
    tasks = frame(
        spark,
        TASK_LEDGER,
        make_task(1, rescrape_target_time=NOW),
        make_task(2, rescrape_target_time=NOW - MICROSECOND),
        make_task(3, status="running", started_at=NOW - 10 * MINUTE),
        make_task(4, status="running", started_at=NOW - 10 * MINUTE - MICROSECOND),
        make_task(5, status="running"),
    )
    assert collect_column(backlog.eligible_tasks(tasks, NOW)) == [2]
    assert collect_column(reports.stuck_report(tasks, NOW)) == [4]
    assert collect_column(reports.stuck_report(tasks, NOW, minutes=0)) == [4, 3]


def test_backoff_is_exponential_and_also_set_on_final_failure(spark):
    tasks = frame(
        spark,
        TASK_LEDGER,
        *[make_task(n, attempt_count=n, status="running") for n in range(4)],
    )
    failures = frame(spark, RUN_OUTCOMES, *[make_outcome(n, n, 1) for n in range(4)])
    backoff_df = ledger.mark_failed_or_retry(tasks, failures)
    assert values(backoff_df, "rescrape_target_time", "status") == [
        (NOW + 2 * MINUTE, "pending"),
        (NOW + 5 * MINUTE, "pending"),
        (NOW + 10 * MINUTE, "pending"),
        (NOW + 20 * MINUTE, "failed"),
    ]
    no_backoff_df = ledger.mark_failed_or_retry(tasks, failures, backoff=False)
    assert set(values(no_backoff_df, "rescrape_target_time")) == {None}


def test_stderr_is_stripped_before_truncation(spark):
    outcome = make_outcome(
        1, 1, None, stderr="\n\N{IDEOGRAPHIC SPACE}" + "\N{ELECTRIC PLUG}" * 600
    )
    assert values(
        classify_outcomes(frame(spark, RUN_OUTCOMES, outcome, outcome)), "error"
    ) == ["exit=None | stderr=" + "\N{ELECTRIC PLUG}" * 500]


def test_stuck_task_recovery_writes_audit_message_once(warehouse):
    stuck_fields = {"status": "running", "started_at": NOW - 6 * MINUTE - MICROSECOND}
    write_table(
        warehouse,
        TASK_LEDGER,
        make_task(1, attempt_count=2, **stuck_fields),
        make_task(2, attempt_count=3, last_error="", **stuck_fields),
    )
    runs = [warehouse.run(queue.recover_stuck, NOW, minutes) for minutes in (10, 5, 5)]
    assert [run.metrics["recovered"] for run in runs] == [0, 2, 0]
    audit_template = (
        "Recovered by stuck-job sweep at 2024-01-31 00:00:00 after 5 min threshold "
        "(was running since 2024-01-30 23:53:59, attempt {}/3). Prior error: {}"
    )
    assert values(
        warehouse.read(TASK_LEDGER), "status", "started_at", "last_error"
    ) == [
        ("failed", None, audit_template.format(3, "")),
        ("pending", None, audit_template.format(2, "none")),
    ]


def test_drain_cycle_writes_work_list_without_double_counting_attempts(
    spark, warehouse
):
    tasks = [
        make_task(1),
        make_task(2, priority=1),
        make_task(
            3, status="running", started_at=STALE_TIMESTAMP, queued_at=NOW - 99 * MINUTE
        ),
    ]
    write_table(warehouse, TASK_LEDGER, *tasks)
    outcomes_df = frame(
        spark,
        RUN_OUTCOMES,
        make_outcome(1, 1, 7, finished_at=STALE_TIMESTAMP),
        make_outcome(2, 2, 0),
    )
    result = warehouse.run(queue.drain_cycle, outcomes_df, NOW)
    assert result.metrics == {
        "recovered": 1,
        "started": 3,
        "processed": 2,
        "pending": 1,
        "running": 1,
        "failed": 0,
    }
    for as_of in (NOW, NOW - MINUTE):
        warehouse.run(queue.drain_cycle, outcomes_df, as_of)
    assert values(warehouse.read(queue.WORK_LIST), "claim_order", "queue_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    assert values(warehouse.read(TASK_LEDGER), "attempt_count") == [1, 1, 1]


def test_requeue_never_creates_duplicate_active_tasks(spark, warehouse):
    failed_fields = {
        "status": "failed",
        "attempt_count": 3,
        "rescrape_target_time": NOW + MINUTE,
    }
    duplicate_tasks = [
        make_task(1, sys_string="a"),
        make_task(2, sys_string="a", **failed_fields),
    ]
    write_table(
        warehouse,
        TASK_LEDGER,
        *duplicate_tasks,
        make_task(3, sys_string="b", **failed_fields),
        make_task(4, sys_string="b", **failed_fields),
    )
    result = warehouse.run(
        queue.requeue_tasks,
        frame(spark, TASK_REQUESTS, *[{"queue_id": n} for n in (2, 3, 4, 4, 9)]),
    )
    assert values(
        result.read(queue.REQUEUE_RECEIPTS), "queue_id", "receipt", "message"
    ) == [
        (2, "conflict", None),
        (3, "ok", "OK: queue_id 3 reset from failed → pending"),
        (4, "conflict", None),
        (9, "not_found", "ERROR: queue_id 9 not found"),
    ]
    assert values(
        result.read(TASK_LEDGER).filter("status = 'pending'"), "queue_id"
    ) == [1, 3]
    assert collect_column(backlog.eligible_tasks(result.read(TASK_LEDGER), NOW)) == [1]


def test_lowering_priority_can_exhaust_retries_and_rejected_requests_are_logged(
    spark, warehouse
):
    write_table(
        warehouse,
        TASK_LEDGER,
        make_task(1, priority=1, max_attempts=10, attempt_count=4),
    )
    requests = [
        {
            "request_id": request_id,
            "queue_id": queue_id,
            "requested_at": NOW,
            "priority": priority,
        }
        for request_id, (queue_id, priority) in enumerate([(1, None), (1, 4), (2, 1)])
    ]
    result = warehouse.run(
        queue.reprioritize_tasks, frame(spark, TASK_REQUESTS, *requests)
    )
    exhausted_df = backlog.stranded_tasks(result.read(TASK_LEDGER))
    assert values(exhausted_df, "max_attempts", "freeing_priority") == [(3, 2)]
    assert values(result.read(queue.REFUSED_REQUESTS), "request_id", "refusal") == [
        (1, "bad_priority"),
        (2, "not_found"),
    ]


def test_migration_records_rejection_reasons_and_is_idempotent(warehouse, tmp_path):
    write_table(warehouse, TASK_LEDGER, make_task(1, sys_string="a", priority=1))
    legacy_tasks = [
        make_task(1),
        make_task(2, sys_string="a"),
        make_task(3, status="Done"),
        make_task(3, max_attempts=None),
        make_task(4, queued_at=None),
    ]
    warehouse.run(
        queue.migrate_ledger,
        write_rows(tmp_path / "old.parquet", LEGACY_LEDGER, legacy_tasks),
    )
    assert values(warehouse.read(queue.QUARANTINED_TASKS), "queue_id", "refusal") == [
        (1, "repeated_id"),
        (2, "active_twin"),
        (3, "bad_status"),
        (4, "null_queued_at"),
    ]
    merged_df = warehouse.read(TASK_LEDGER)
    assert values(merged_df, "queue_id", "priority", "max_attempts") == [
        (1, 1, 10),
        (3, 3, 3),
    ]
    quarantined_rows = values(warehouse.read(queue.QUARANTINED_TASKS))
    write_rows(tmp_path / "new.parquet", TASK_LEDGER, collect_rows(merged_df))
    for filename in ("old.parquet", "new.parquet"):
        warehouse.run(queue.migrate_ledger, str(tmp_path / filename))
        assert values(warehouse.read(TASK_LEDGER)) == values(merged_df)
        assert values(warehouse.read(queue.QUARANTINED_TASKS)) == quarantined_rows


def test_upgrade_accepts_legacy_and_current_schemas(spark):
    task = make_task(1, priority=2, max_attempts=7, rescrape_target_time=NOW)
    from_legacy_df, from_current_df = (
        upgrade_ledger(frame(spark, table, task))
        for table in (LEGACY_LEDGER, TASK_LEDGER)
    )
    assert (
        from_legacy_df.dtypes
        == from_current_df.dtypes
        == list(TASK_LEDGER.types.items())
    )
    assert values(
        from_legacy_df.union(from_current_df),
        "priority",
        "max_attempts",
        "rescrape_target_time",
    ) == [
        (2, 5, NOW),
        (3, 3, None),
    ]


def test_reports_are_sorted_and_registered_as_sql_views(spark):
    def make_completed_task(queue_id, seconds):
        return make_task(
            queue_id,
            status="done",
            started_at=NOW,
            completed_at=NOW + timedelta(seconds=seconds),
        )

    failed_tasks = [
        make_task(5, status="failed"),
        make_task(6, status="failed", queued_at=NOW),
        make_task(7, status="failed", priority=1),
    ]
    tasks = [
        make_completed_task(1, 1.5),
        make_completed_task(2, 3.5),
        make_task(3),
        make_task(4, status="running", started_at=NOW),
        *failed_tasks,
    ]
    views.register_views(frame(spark, TASK_LEDGER, *tasks))
    views.register_functions(spark)

    health_df = spark.sql("SELECT * FROM queue_health")
    assert collect_column(health_df, "status") == [
        "running",
        "pending",
        "failed",
        "done",
    ]
    completed_df = health_df.filter(F.col("status") == "done")
    assert values(completed_df, "avg_runtime_secs", "max_runtime_secs") == [(3, 3.5)]
    assert collect_column(spark.sql("SELECT * FROM failed_report")) == [7, 6, 5]
    assert collect_column(spark.sql("SELECT * FROM stuck_report")) == [4]
    retry_budgets_df = spark.sql(
        "SELECT retry_budget(p) AS budget FROM VALUES (1), (2), (3), (9), (NULL) AS given(p)"
    )
    assert collect_column(retry_budgets_df, "budget") == [10, 5, 3, 3, 3]


def test_successive_claims_never_get_the_same_task(warehouse):
    write_table(
        warehouse,
        TASK_LEDGER,
        make_task(1),
        make_task(2),
        make_task(3, priority=1),
        make_task(4, status="done"),
    )
    claims = [warehouse.run(queue.claim_next_tasks, NOW, count=2) for _ in range(3)]
    first_claim_id, second_claim_id, _ = (claim.metrics["claim_id"] for claim in claims)
    claim_rows = values(
        warehouse.read(queue.CLAIMS), "claim_id", "claim_order", "queue_id"
    )
    assert claim_rows == [
        (first_claim_id, 1, 3),
        (first_claim_id, 2, 1),
        (second_claim_id, 1, 2),
    ]
    assert values(warehouse.read(TASK_LEDGER), "attempt_count") == [0, 1, 1, 1]


def test_next_tasks_treats_null_priority_as_lowest_for_any_limit(spark):
    tasks = frame(
        spark,
        TASK_LEDGER,
        make_task(1, priority=None),
        make_task(2, priority=1),
        make_task(3),
    )
    for k in (3, 10**6):
        top_k_df = backlog.next_tasks(tasks, NOW, k)
        assert values(top_k_df, "claim_order", "queue_id") == [(1, 2), (2, 1), (3, 3)]


def test_requeue_rewrites_only_affected_partition_and_active_reads_prune_partitions(
    spark, warehouse
):
    failed_tasks = [make_task(n, status="failed") for n in (1, 2, 10**9)]
    write_table(
        warehouse, TASK_LEDGER, *failed_tasks, make_task(3, status="done"), make_task(4)
    )
    original_files = warehouse.read(TASK_LEDGER).inputFiles()
    warehouse.run(queue.requeue_tasks, frame(spark, TASK_REQUESTS, {"queue_id": 1}))
    tasks = warehouse.read(TASK_LEDGER)
    rewritten_df = tasks.withColumn("file", F.input_file_name()).filter(
        ~F.col("file").isin(original_files)
    )
    assert values(rewritten_df, "queue_id", "status") == [(1, "pending"), (2, "failed")]
    assert tasks.dtypes == list(TASK_LEDGER.types.items()) and tasks.count() == 5
    assert re.search(
        r"PartitionFilters: [^]]*= pending",
        get_physical_plan(backlog.next_tasks(tasks, NOW)),
    )
    assert re.search(
        r"PartitionFilters: [^]]*= running",
        get_physical_plan(reports.stuck_report(tasks, NOW)),
    )


def test_views_in_open_session_reflect_later_runs(spark, warehouse):
    write_table(
        warehouse,
        TASK_LEDGER,
        make_task(1, status="running", started_at=STALE_TIMESTAMP, attempt_count=3),
    )
    session = spark.newSession()
    views.register_warehouse(Warehouse(session, warehouse.root), NOW)
    assert collect_column(session.table("stuck_report")) == [1]
    warehouse.run(queue.recover_stuck, NOW)
    assert collect_column(session.table("stuck_report")) == []
    assert collect_column(session.table("failed_report")) == [1]
