"""Streaming monitors for task events.

Each monitor recomputes only the time range affected by a micro-batch, so its output does not
depend on batch boundaries or on how late an event arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedledger.functions.clock import minute_interval, moment
from feedledger.operators import events as log
from feedledger.plans.joins import lookup_dimension, filter_to_batch_range
from feedledger.policy import STUCK_MINUTES, WORKER_POLL_SECONDS
from feedledger.schemas import EVENT_ORDER, FEED, TASK_EVENTS, Table
from feedledger.sources.warehouse import Run, Warehouse
from feedledger.streaming.service import (
    define_journal_table,
    start_service,
    append_to_journal,
)

MIN_BURST_FAILURES = 3

STUCK_ALERTS = Table(
    "stuck_alerts",
    {
        "start_seq": "bigint",
        **TASK_EVENTS.pick("queue_id", *FEED),
        "started_at": "timestamp_ntz",
        "deadline": "timestamp_ntz",
    },
    key=("start_seq",),
)
FALSE_ALERTS = Table("false_alerts", STUCK_ALERTS.types, key=STUCK_ALERTS.key)
QUEUE_THROUGHPUT = Table(
    "queue_throughput",
    {
        "window_start": "timestamp_ntz",
        "market_run_id": "string",
        **dict.fromkeys(log.THROUGHPUT_COUNTS, "bigint"),
        "failure_rate": "double",
    },
    key=("window_start", "market_run_id"),
)
FAILURE_BURSTS = Table(
    "failure_bursts",
    {
        **TASK_EVENTS.pick(*FEED),
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "n_failures": "bigint",
        "n_tasks": "bigint",
    },
    key=(*FEED, "first_at"),
)

_ALERT_JOURNAL = define_journal_table(
    TASK_EVENTS, "stuck_alerts", *EVENT_ORDER, "kind", "queue_id", *FEED
)
_THROUGHPUT_JOURNAL = define_journal_table(
    TASK_EVENTS, "queue_throughput", *EVENT_ORDER, "kind", "market_run_id"
)
_BURST_JOURNAL = define_journal_table(
    TASK_EVENTS, "failure_bursts", *EVENT_ORDER, "queue_id", *FEED
)


def stream_stuck_alerts(
    events: DataFrame, warehouse: Warehouse, every: int | None = WORKER_POLL_SECONDS
) -> StreamingQuery:
    """Append an alert for each start that times out without a result. See `standing_alerts`."""
    return start_service(events, warehouse, "stuck_alerts", raise_alerts, every)


def raise_alerts(run: Run, events: DataFrame) -> None:
    """Append alerts for timed-out starts.

    Alerts are append-only. If a result met its deadline but arrived late, the false positive is
    recorded separately in `FALSE_ALERTS`.
    """
    new_events_df = append_to_journal(run, _ALERT_JOURNAL, events, "event_time")
    earliest, latest = new_events_df.agg(
        F.min("event_time"), F.max("event_time")
    ).first()
    if earliest is None:
        return
    cutoff = moment(
        min(earliest, run.mark("alerts_log_end") or earliest)
    ) - minute_interval(STUCK_MINUTES)
    recent_df = run.read(_ALERT_JOURNAL).filter(F.col("event_time") >= cutoff)
    timed_out_df = run.stage(
        log.timed_out_starts(recent_df, moment(run.advance("alerts_log_end", latest)))
    )
    active_alerts_df = standing_alerts(run).filter(F.col("started_at") >= cutoff)
    run.append(
        STUCK_ALERTS,
        timed_out_df.join(active_alerts_df, "start_seq", "left_anti"),
        raised=F.count("*"),
    )
    run.append(
        FALSE_ALERTS,
        active_alerts_df.join(timed_out_df, "start_seq", "left_anti"),
        withdrawn=F.count("*"),
    )


def standing_alerts(tables: Run | Warehouse) -> DataFrame:
    """Return stuck-task alerts, excluding known false positives."""
    return tables.read(STUCK_ALERTS).join(
        tables.read(FALSE_ALERTS), "start_seq", "left_anti"
    )


def stream_queue_throughput(
    events: DataFrame, warehouse: Warehouse, every: int | None = WORKER_POLL_SECONDS
) -> StreamingQuery:
    """Track arrivals, starts, results and failure rate per market in 15-minute sliding windows."""
    throughput_events_df = events.filter(log.is_kind(*log.THROUGHPUT_COUNTS.values()))
    return start_service(
        throughput_events_df, warehouse, "queue_throughput", add_throughput, every
    )


def add_throughput(run: Run, events: DataFrame) -> None:
    """Add new events to their windows' counts and upsert the totals."""
    key_columns = list(QUEUE_THROUGHPUT.key)
    new_counts_df = log.sliding_counts(
        append_to_journal(run, _THROUGHPUT_JOURNAL, events, "event_time")
    )
    in_range_df = filter_to_batch_range(
        run.read(QUEUE_THROUGHPUT), new_counts_df, "window_start"
    )
    existing_counts_df = in_range_df.join(new_counts_df, key_columns, "left_semi")
    totals_df = (
        new_counts_df.unionByName(existing_counts_df.drop("failure_rate"))
        .groupBy(*key_columns)
        .agg(*[F.sum(name).alias(name) for name in log.THROUGHPUT_COUNTS])
        .withColumn("failure_rate", F.expr("try_divide(failed, succeeded + failed)"))
    )
    run.upsert(QUEUE_THROUGHPUT, totals_df, windows=F.count("*"))


def stream_failure_bursts(
    events: DataFrame, warehouse: Warehouse, every: int | None = WORKER_POLL_SECONDS
) -> StreamingQuery:
    """Sessionize each feed's closely spaced failures into bursts. See `incidents`."""
    failures = events.filter(log.is_kind("fail"))
    return start_service(failures, warehouse, "failure_bursts", extend_bursts, every)


def extend_bursts(run: Run, failures: DataFrame) -> None:
    """Recompute each feed's bursts, starting from the earliest one its new failures can affect.

    A burst that has been merged into another remains in the table with zero counts.
    """
    new_failures_df = append_to_journal(run, _BURST_JOURNAL, failures, "event_time")
    earliest_df = new_failures_df.groupBy(*FEED).agg(F.min("event_time").alias("since"))
    reopened_df = lookup_dimension(run.read(FAILURE_BURSTS), earliest_df, FEED).filter(
        F.col("last_at") >= F.col("since") - minute_interval(log.BURST_GAP_MINUTES)
    )
    start_times_df = earliest_df.union(reopened_df.select(*FEED, "first_at"))
    cutoffs_df = run.stage(
        start_times_df.groupBy(*FEED).agg(F.min("since").alias("since"))
    )

    min_cutoff = cutoffs_df.agg(F.min("since")).scalar()
    recent_df = run.read(_BURST_JOURNAL).filter(F.col("event_time") >= min_cutoff)
    affected_df = lookup_dimension(recent_df, cutoffs_df, FEED).filter(
        "event_time >= since"
    )
    bursts_df = run.stage(log.failure_bursts(affected_df))
    key_columns = list(FAILURE_BURSTS.key)
    superseded_df = reopened_df.join(bursts_df, key_columns, "left_anti").select(
        *key_columns
    )
    run.upsert(
        FAILURE_BURSTS,
        bursts_df.unionByName(superseded_df, allowMissingColumns=True).fillna(0),
    )


def incidents(
    warehouse: Warehouse, min_failures: int = MIN_BURST_FAILURES
) -> DataFrame:
    """Return the bursts with at least `min_failures` failures."""
    return warehouse.read(FAILURE_BURSTS).filter(F.col("n_failures") >= min_failures)
