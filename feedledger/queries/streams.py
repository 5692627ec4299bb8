"""Queries that run a streaming service over the whole export and return its output table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.jobs.load import Load
from feedledger.operators.replay import TASK_STATES
from feedledger.queries import shared_sql as sql
from feedledger.queries.events import REPLAY_STEPS_SQL
from feedledger.queries.export import (
    EXPORT_TIME,
    create_landing_folder,
    create_warehouse,
    read_stream,
)
from feedledger.schemas import (
    FEED_ROWS,
    PUBLICATIONS,
    REPORT_XREF,
    RUN_COLUMNS,
    RUN_OUTCOMES,
    STORED_TABLES,
    TASK_EVENTS,
    TASK_LEDGER,
    Table,
)
from feedledger.session import BULK_LISTING, overridden
from feedledger.sources.warehouse import Warehouse
from feedledger.streaming import feed, monitors, tasks


def _run_service(
    spark: SparkSession, data_dir: str, service: Callable, source: Table, *stored: Table
) -> Warehouse:
    """Seed a new warehouse with `stored`, run `service` over all of `source`, and return it."""
    warehouse = create_warehouse(spark, data_dir, *stored)
    service(
        read_stream(spark, data_dir, source), warehouse, every=None
    ).awaitTermination()
    return warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion over the downloaded archives and return the new fact rows."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    initial_snapshot = warehouse.snapshot()
    landing_dir = create_landing_folder(spark, data_dir)
    with overridden(spark, BULK_LISTING):
        feed.stream_ingest(landing_dir, warehouse, every=None).awaitTermination()
    return Load.between(initial_snapshot, warehouse.snapshot()).describe(
        warehouse.read(REPORT_XREF)
    )


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each publication, including late and undated ones."""
    warehouse = _run_service(spark, data_dir, feed.stream_first_deliveries, FEED_ROWS)
    return warehouse.read(feed.FIRST_DELIVERIES)


STREAM_FIRST_DELIVERIES_SQL = f"""
    SELECT publication_id, seq, posted_at, {sql.KEY}, {sql.VALUES} FROM {sql.FIRST_DELIVERIES}
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dated deliveries, keeping only recent ids in state."""
    warehouse = _run_service(spark, data_dir, feed.stream_dedup, FEED_ROWS)
    return warehouse.read(feed.DEDUPED_ROWS)


def stream_high_water_marks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute each feed's high-water mark from the stored facts and the delivery stream."""
    service = partial(feed.stream_high_water_marks, as_of=as_of)
    warehouse = _run_service(
        spark, data_dir, service, FEED_ROWS, REPORT_XREF, PUBLICATIONS
    )
    return warehouse.read(feed.FEED_MARKS)


STREAM_HIGH_WATER_MARKS_SQL = f"""
    SELECT report_name, market_run_id, max(publication_date) AS newest,
        coalesce(newest - INTERVAL 1 HOUR, TIMESTAMP '2024-01-30') AS mark,
        count(seq) AS n_streamed, max(posted_at) FILTER (seq IS NOT NULL) AS last_posted_at
    FROM (
        FROM {sql.VALID_ROWS} UNION ALL BY NAME
        FROM report_xref LEFT JOIN publications USING (xref_id))
    GROUP BY 1, 2
"""


def stream_task_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each task's current state from the event stream."""
    warehouse = _run_service(spark, data_dir, tasks.stream_task_state, TASK_EVENTS)
    return warehouse.read(TASK_STATES)


STREAM_TASK_STATE_SQL = f"""
    SELECT DISTINCT ON (queue_id) queue_id, priority, max_attempts, queued_at, {sql.RUN_COLUMNS}
    FROM ({REPLAY_STEPS_SQL}) WHERE reason IS NULL ORDER BY version DESC
"""


def stream_apply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of run outcomes and return each task with its outcome count."""
    warehouse = _run_service(
        spark, data_dir, tasks.stream_apply_outcomes, RUN_OUTCOMES, TASK_LEDGER
    )
    outcome_counts = warehouse.read(tasks.OUTCOME_JOURNAL).groupBy("queue_id").count()
    return (
        warehouse.read(TASK_LEDGER)
        .join(outcome_counts, "queue_id", "left")
        .select(
            "queue_id", F.coalesce("count", F.lit(0)).alias("n_outcomes"), *RUN_COLUMNS
        )
    )


STREAM_APPLY_OUTCOMES_SQL = f"""
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER (PARTITION BY queue_id ORDER BY finished_at, outcome_id) AS n,
            outcome = 'success' AS ok
        FROM {sql.OUTCOMES}),
    steps AS (
        SELECT queue_id, 0::BIGINT AS n_outcomes, {sql.RUN_COLUMNS}, max_attempts FROM task_ledger
        UNION ALL
        SELECT queue_id, n, if(ok, 'done', {sql.STATUS_AFTER_FAILURE}), attempt_count,
            if(ok, started_at, NULL),
            if(ok, finished_at, completed_at), if(ok, last_error, left(error, 2000)),
            if(ok, rescrape_target_time, finished_at + {sql.BACKOFF}), max_attempts
        FROM steps JOIN numbered USING (queue_id) WHERE n = n_outcomes + 1)
    SELECT DISTINCT ON (queue_id) * EXCLUDE (max_attempts) FROM steps ORDER BY n_outcomes DESC
"""


def stream_stuck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each start event with no outcome within ten minutes."""
    warehouse = _run_service(spark, data_dir, monitors.stream_stuck_alerts, TASK_EVENTS)
    return monitors.standing_alerts(warehouse)


STREAM_STUCK_ALERTS_SQL = f"""
    SELECT event_seq AS start_seq, queue_id, report_name, market_run_id, event_time AS started_at,
        event_time + INTERVAL 10 MINUTE AS deadline
    FROM {sql.EVENTS} s
    WHERE kind = 'start' AND deadline < (SELECT max(event_time) FROM task_events) AND NOT EXISTS (
        FROM task_events r
        WHERE r.queue_id = s.queue_id AND r.kind IN ('succeed', 'fail')
            AND (r.event_time, r.event_seq) > (s.event_time, s.event_seq)
            AND r.event_time <= s.event_time + INTERVAL 10 MINUTE)
"""


def stream_queue_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's arrivals, completions and failure rate per 15-minute sliding window."""
    warehouse = _run_service(
        spark, data_dir, monitors.stream_queue_throughput, TASK_EVENTS
    )
    return warehouse.read(monitors.QUEUE_THROUGHPUT)


STREAM_QUEUE_THROUGHPUT_SQL = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
        market_run_id,
        count(*) FILTER (kind = 'enqueue') AS enqueued, count(*) FILTER (kind = 'start') AS started,
        count(*) FILTER (kind = 'succeed') AS succeeded, count(*) FILTER (kind = 'fail') AS failed,
        failed / nullif(succeeded + failed, 0) AS failure_rate
    FROM {sql.EVENTS}, unnest([0, 5, 10]) offsets(back)
    WHERE kind IN ('enqueue', 'start', 'succeed', 'fail') GROUP BY 1, 2
"""


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents in which a feed failed at least three times in close succession."""
    warehouse = _run_service(
        spark, data_dir, monitors.stream_failure_bursts, TASK_EVENTS
    )
    return monitors.incidents(warehouse)


STREAM_FAILURE_BURSTS_SQL = f"""
    WITH failures AS (
        SELECT *, event_time > lag(event_time) OVER feed + INTERVAL 10 MINUTE AS opens
        FROM {sql.EVENTS} WHERE kind = 'fail'
        WINDOW feed AS (PARTITION BY report_name, market_run_id ORDER BY event_time)),
    chained AS (
        SELECT *, count(*) FILTER (opens)
            OVER (PARTITION BY report_name, market_run_id ORDER BY event_time) AS burst
        FROM failures)
    SELECT report_name, market_run_id, min(event_time) AS first_at, max(event_time) AS last_at,
        count(*) AS n_failures, count(DISTINCT queue_id) AS n_tasks
    FROM chained GROUP BY report_name, market_run_id, burst HAVING n_failures >= 3
"""
