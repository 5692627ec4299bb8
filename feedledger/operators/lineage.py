"""Lineage between publications and tasks.

The task table does not store a publication id, so tasks are joined to publications on the dedup
key: the rendered command and the load timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions import clock, lifecycle
from feedledger.functions.rules import all_not_null
from feedledger.operators.tasks import with_commands
from feedledger.plans.joins import lookup_join
from feedledger.plans.keys import first_per_key
from feedledger.plans.ordered import exact_percentile, with_ranks
from feedledger.plans.scratch import materialize
from feedledger.schemas import FEED, SLOT, TASK_DEDUP_KEY

COVERAGE_STATUSES = (
    "no_template",
    "incomplete",
    "bad_priority",
    "never_queued",
    "done",
    "active",
    "failed",
)


def _with_dedup_keys(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    return with_commands(facts, dimension).filter(
        all_not_null(["template", *SLOT, "posted_at"])
    )


def task_lineage(
    facts: DataFrame, dimension: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each task with its source publication count and its first source publication."""
    publication_cols = ["publication_id", "xref_id", "publication_date"]
    sources = first_per_key(
        _with_dedup_keys(facts, dimension).select(*TASK_DEDUP_KEY, *publication_cols),
        TASK_DEDUP_KEY,
        ["publication_id"],
        n_sources=F.count("*"),
    )
    joined = lookup_join(
        ledger.select("queue_id", "status", *TASK_DEDUP_KEY),
        sources,
        TASK_DEDUP_KEY,
        "left",
    )
    return joined.select("queue_id", "status", "n_sources", *publication_cols).fillna(
        {"n_sources": 0}
    )


def task_coverage(
    facts: DataFrame, dimension: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count each feed's publications that led to a completed task, and the rest by reason."""
    skip_reason = (
        F.when(F.isnull("template"), "no_template")
        .when(~all_not_null([*SLOT, "posted_at"]), "incomplete")
        .when(~lifecycle.is_known_priority(F.col("priority")), "bad_priority")
    )
    # Pre-aggregate both sides by dedup key so that duplicates do not fan out in the join.
    publication_counts = (
        with_commands(facts, dimension)
        .groupBy(*FEED, *TASK_DEDUP_KEY, skip_reason.alias("obstacle"))
        .count()
    )
    progress = (
        F.when(F.bool_or(lifecycle.has_status("done")), "done")
        .when(F.bool_or(lifecycle.is_active()), "active")
        .otherwise("failed")
    )
    task_progress = ledger.groupBy(*TASK_DEDUP_KEY).agg(progress.alias("progress"))
    coverage_status = F.coalesce("obstacle", "progress", F.lit("never_queued"))
    status_counts = [
        F.expr(f"sum(if(verdict = '{name}', count, 0)) AS {name}")
        for name in COVERAGE_STATUSES
    ]
    return (
        publication_counts.join(task_progress, list(TASK_DEDUP_KEY), "left")
        .withColumn("verdict", coverage_status)
        .groupBy(*FEED)
        .agg(F.sum("count").alias("n_publications"), *status_counts)
    )


def publication_to_done_latency(
    facts: DataFrame, dimension: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute latency from publication to first completed task, split into load and queue time."""
    group_cols = ["market_run_id", "priority"]
    done_tasks = ledger.filter(
        lifecycle.has_status("done") & F.isnotnull("completed_at")
    )
    order_cols = ["completed_at", "queue_id"]
    first_done = first_per_key(
        done_tasks.select(*TASK_DEDUP_KEY, *group_cols, *order_cols),
        TASK_DEDUP_KEY,
        order_cols,
    )
    dated_facts = _with_dedup_keys(
        facts.filter(F.isnotnull("publication_date")), dimension
    )
    sources = dated_facts.select("publication_id", "publication_date", *TASK_DEDUP_KEY)
    joined = lookup_join(sources, first_done, TASK_DEDUP_KEY)

    published_at = clock.to_utc(F.col("publication_date"))
    loaded_at = F.col("source_posted_at")
    completed_at = F.col("completed_at")
    durations = materialize(
        joined.select(
            *group_cols,
            "publication_id",
            clock.seconds_between(loaded_at, completed_at).alias("queueing"),
            clock.seconds_between(published_at, completed_at).alias("total"),
        )
    )
    return (
        with_ranks(durations, group_cols, "total", "publication_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            clock.mean_seconds(F.col("total") - F.col("queueing")).alias(
                "avg_load_secs"
            ),
            clock.mean_seconds(F.col("queueing")).alias("avg_queue_secs"),
            exact_percentile("total", 50).cast("double").alias("p50_total_secs"),
            exact_percentile("total", 95).cast("double").alias("p95_total_secs"),
        )
    )
