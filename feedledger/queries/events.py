"""Reports from the queue's event log."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.jobs import queue
from feedledger.operators import events, replay
from feedledger.queries import shared_sql as sql
from feedledger.queries.export import create_warehouse, read
from feedledger.schemas import TASK_EVENTS

# One row per replay step, with the resulting task state. Each task's final step only checks for
# a stuck-task recovery that is due before the end of the log.
REPLAY_STEPS_SQL = f"""
    WITH RECURSIVE log AS (
        SELECT queue_id, event_seq AS seq, event_time, kind, coalesce(priority, 3) AS asked, error,
            row_number() OVER (PARTITION BY queue_id ORDER BY event_time, event_seq NULLS LAST) AS n
        FROM (
            FROM {sql.EVENTS} UNION ALL BY NAME
            SELECT DISTINCT queue_id, max(event_time) OVER () AS event_time FROM task_events)),
    steps AS (
        SELECT DISTINCT queue_id, 1 AS n, NULL::BIGINT AS event_seq, NULL::TEXT AS transition,
            NULL::TIMESTAMP AS valid_from, 'before the log' AS reason, 0 AS version,
            NULL::TEXT AS status, 0 AS attempt_count, 0 AS priority, NULL::TIMESTAMP AS queued_at,
            NULL::TIMESTAMP AS started_at, NULL::TIMESTAMP AS completed_at,
            NULL::TEXT AS last_error, NULL::TIMESTAMP AS rescrape_target_time
        FROM task_events
        UNION ALL
        SELECT queue_id, n + (NOT stuck)::INT, seq, coalesce(move, kind), time, refusal,
            version + (move IS NOT NULL)::INT,
            CASE WHEN move IN ('enqueue', 'requeue') THEN 'pending'
                WHEN move = 'start' THEN 'running'
                WHEN move = 'succeed' THEN 'done'
                WHEN move IN ('fail', 'recover') THEN {sql.STATUS_AFTER_FAILURE}
                ELSE status END,
            CASE move WHEN 'start' THEN attempt_count + 1
                WHEN 'requeue' THEN 0 ELSE attempt_count END,
            if(move IN ('enqueue', 'reprioritize'), asked, priority),
            if(move = 'enqueue', time, queued_at),
            CASE WHEN move = 'start' THEN time WHEN move IN ('fail', 'recover', 'requeue') THEN NULL
                ELSE started_at END,
            CASE move WHEN 'succeed' THEN time WHEN 'requeue' THEN NULL ELSE completed_at END,
            CASE move WHEN 'fail' THEN left(error, 2000)
                WHEN 'recover' THEN {sql.recovery_note("time")}
                WHEN 'requeue' THEN NULL ELSE last_error END,
            if(move = 'fail', time + {sql.BACKOFF}, rescrape_target_time)
        FROM (
            SELECT *, {sql.RETRY_BUDGET} AS max_attempts,
                coalesce(status = 'running' AND started_at + INTERVAL 10 MINUTE < event_time, false)
                    AS stuck,
                if(stuck, started_at + INTERVAL 10 MINUTE, event_time) AS time,
                CASE WHEN stuck THEN NULL
                    WHEN kind IS NULL THEN 'after the log'
                    WHEN kind NOT IN (
                        'enqueue', 'start', 'succeed', 'fail', 'requeue', 'reprioritize')
                        THEN 'unknown_kind'
                    WHEN kind IN ('enqueue', 'reprioritize') AND asked NOT IN (1, 2, 3)
                        THEN 'bad_priority'
                    WHEN kind = 'enqueue' THEN if(status IS NULL, NULL, 'already_enqueued')
                    WHEN status IS NULL THEN 'no_task'
                    WHEN kind <> 'start' THEN NULL
                    WHEN status <> 'pending' THEN 'not_pending'
                    WHEN attempt_count >= max_attempts THEN 'exhausted'
                    WHEN event_time <= rescrape_target_time THEN 'in_backoff' END AS refusal,
                CASE WHEN stuck THEN 'recover' WHEN refusal IS NULL THEN kind END AS move
            FROM steps JOIN log USING (queue_id, n)))
    SELECT *, {sql.RETRY_BUDGET} AS max_attempts FROM steps
"""


def task_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full state history of every task, as versions with validity intervals."""
    events_df = read(spark, data_dir, TASK_EVENTS)
    run = create_warehouse(spark, data_dir).run(queue.rebuild_history, events_df)
    return run.written(replay.TASK_HISTORY)


TASK_STATE_HISTORY_SQL = f"""
    SELECT queue_id, version, transition, valid_from,
        lead(valid_from) OVER (PARTITION BY queue_id ORDER BY version) AS valid_to,
        status, attempt_count, priority, max_attempts
    FROM ({REPLAY_STEPS_SQL}) WHERE reason IS NULL
"""


def illegal_task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that violate the queue's state transition rules."""
    return replay.illegal_task_events(read(spark, data_dir, TASK_EVENTS))


ILLEGAL_TASK_EVENTS_SQL = f"""
    SELECT event_seq, queue_id, valid_from AS event_time, transition AS kind, reason
    FROM ({REPLAY_STEPS_SQL}) WHERE reason IS NOT NULL AND event_seq IS NOT NULL
"""


def queue_depth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of pending, running, done and failed tasks."""
    history_df = replay.task_state_history(read(spark, data_dir, TASK_EVENTS))
    return replay.queue_depth_timeline(history_df)


QUEUE_DEPTH_TIMELINE_SQL = f"""
    WITH history AS MATERIALIZED ({TASK_STATE_HISTORY_SQL}),
    hours AS (
        SELECT date_trunc('hour', valid_from) AS hour_start, count(*) AS n_transitions
        FROM history GROUP BY 1)
    SELECT hour_start, n_transitions,
        count(*) FILTER (status = 'pending') AS pending,
        count(*) FILTER (status = 'running') AS running,
        count(*) FILTER (status = 'done') AS done, count(*) FILTER (status = 'failed') AS failed
    FROM hours JOIN history ON valid_from < hour_start + INTERVAL 1 HOUR
        AND coalesce(valid_to, 'infinity') >= hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
"""


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each start event with the result of that attempt."""
    return events.task_attempts(read(spark, data_dir, TASK_EVENTS))


TASK_ATTEMPTS_SQL = f"""
    WITH lives AS (
        SELECT *, count(*) FILTER (kind = 'requeue')
            OVER (PARTITION BY queue_id ORDER BY event_time, event_seq) AS life
        FROM {sql.EVENTS}),
    paired AS (
        SELECT *, lead({{'kind': kind, 'time': event_time, 'error': error}})
                OVER (PARTITION BY queue_id ORDER BY event_time, event_seq) AS next
        FROM lives WHERE kind IN ('start', 'succeed', 'fail'))
    SELECT event_seq AS start_seq, queue_id,
        row_number()
            OVER (PARTITION BY queue_id, life ORDER BY event_time, event_seq)::INT AS attempt_no,
        event_time AS started_at, if(next.kind <> 'start', next.kind, 'none') AS result,
        if(result <> 'none', next.time, NULL) AS ended_at,
        (epoch_us(ended_at) - epoch_us(event_time)) / 1e6 AS runtime_secs,
        if(result = 'fail', next.error, NULL) AS error
    FROM paired WHERE kind = 'start'
"""


def retry_success_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per market and attempt number."""
    return events.retry_success_by_attempt(read(spark, data_dir, TASK_EVENTS))


RETRY_SUCCESS_BY_ATTEMPT_SQL = f"""
    SELECT market_run_id, attempt_no, count(*) AS n_starts,
        count(*) FILTER (result = 'succeed') AS n_succeeded,
        count(*) FILTER (result = 'fail') AS n_failed,
        count(*) FILTER (result = 'none') AS n_unanswered, n_succeeded / n_starts AS success_rate,
        sum(n_succeeded) OVER (PARTITION BY market_run_id ORDER BY attempt_no)
            / nullif(sum(n_succeeded) OVER (PARTITION BY market_run_id), 0) AS cumulative_share
    FROM ({TASK_ATTEMPTS_SQL}) JOIN {sql.EVENTS} ON event_seq = start_seq GROUP BY 1, 2
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per day."""
    return events.peak_concurrency(read(spark, data_dir, TASK_EVENTS))


PEAK_CONCURRENCY_SQL = f"""
    WITH runs AS (
        SELECT event_seq, event_time AS began, least(event_time + INTERVAL 10 MINUTE,
            lead(event_time) OVER (PARTITION BY queue_id ORDER BY event_time, event_seq)) AS ended
        FROM {sql.EVENTS}
        WHERE kind IN ('start', 'succeed', 'fail') QUALIFY kind = 'start' AND ended > began),
    counted AS (
        SELECT a.*, count(*) AS running
        FROM runs a JOIN runs b ON b.began <= a.began AND b.ended > a.began GROUP BY ALL)
    SELECT began::DATE AS run_day, count(*) AS n_runs,
        sum(epoch_us(ended) - epoch_us(began)) / 1e6 AS busy_secs,
        max(running) AS peak_running, first(began ORDER BY running DESC, began) AS peak_at
    FROM counted GROUP BY 1
"""
