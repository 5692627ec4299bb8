"""Audit deliveries from overlapping polls: duplicates, revisions, late rows and load results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import clock, lifecycle
from feedledger.functions.counts import to_count_part, sum_counts
from feedledger.operators import staging
from feedledger.operators.tasks import derive_tasks
from feedledger.plans.joins import lookup_join, lookup_dimension
from feedledger.plans.keys import first_per_key
from feedledger.plans.ordered import OrderedGroups, max_before
from feedledger.plans.scratch import materialize
from feedledger.policy import LOOKBACK_MINUTES
from feedledger.schemas import (
    ARRIVAL_ORDER,
    FEED,
    NATURAL_KEY,
    PUBLISHED_VALUES,
    SLOT,
    STAGING_KEY,
    TASK_DEDUP_KEY,
)

LOOKBACK_CHOICES = (0, 30, 60, 120, 240, 720, 1440)


def batch_metrics(
    deliveries: DataFrame, dimension: DataFrame, facts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return row counts per batch and load stage, as if all batches were loaded oldest first."""
    is_valid = staging.is_valid()
    count = F.col("count")
    delivery_counts = deliveries.groupBy("posted_at", *STAGING_KEY).count()
    staging_counts = delivery_counts.select(
        "posted_at",
        count.alias("fetched"),
        F.when(~is_valid, count).alias("invalid"),
        is_valid.cast("int").alias("staged"),
    )
    unmatched = staging.get_unmatched_rows(deliveries, dimension)
    new_members = unmatched.groupBy(*NATURAL_KEY).agg(
        F.min("posted_at").alias("posted_at")
    )

    dimension_keys = dimension.select(*NATURAL_KEY, "xref_id")
    resolved = lookup_dimension(
        staging.valid_rows(deliveries), dimension_keys, NATURAL_KEY, "left"
    )
    projected = resolved.select("publication_id", "xref_id", *SLOT, *ARRIVAL_ORDER)
    first_deliveries = staging.dedup_by_publication_id(projected)
    new_facts = materialize(first_deliveries.join(facts, "publication_id", "left_anti"))

    active_tasks = ledger.filter(lifecycle.is_active()).select(
        *TASK_DEDUP_KEY, F.lit(0).alias("enqueued")
    )
    task_counts = (
        derive_tasks(new_facts, dimension)
        .groupBy(*TASK_DEDUP_KEY)
        .agg(F.count("*").alias("derived"))
        .join(active_tasks.distinct(), list(TASK_DEDUP_KEY), "left")
        .selectExpr(
            "source_posted_at AS posted_at",
            "derived",
            "coalesce(enqueued, 1) AS enqueued",
        )
    )
    return sum_counts(
        "posted_at",
        staging_counts,
        to_count_part(new_members, "posted_at", "new_members"),
        to_count_part(new_facts, "posted_at", "new_facts"),
        task_counts,
    )


def ignored_revisions(deliveries: DataFrame) -> DataFrame:
    """Return deliveries that differ from a publication's first. A load silently drops these."""
    compare_columns = [*NATURAL_KEY, *PUBLISHED_VALUES]
    valid_deliveries = staging.valid_rows(deliveries).select(
        "publication_id", *ARRIVAL_ORDER, F.struct(*compare_columns).alias("content")
    )
    has_revisions = F.min("content") != F.max("content")
    originals = materialize(
        first_per_key(
            valid_deliveries, ["publication_id"], ARRIVAL_ORDER, varies=has_revisions
        )
        .filter("varies")
        .selectExpr("publication_id", "seq AS first_seq", "content AS original")
    )
    diff_exprs = [
        f"if(content.{name} <=> original.{name}, NULL, '{name}')"
        for name in compare_columns
    ]
    changed_columns = f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_columns"
    return (
        lookup_join(valid_deliveries, originals, ["publication_id"], like=deliveries)
        .filter("content <> original")
        .selectExpr("seq", "publication_id", "first_seq", "posted_at", changed_columns)
    )


def late_publications(
    deliveries: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Find publications first delivered outside the lookback window, which a poll could miss."""
    columns = ["publication_id", *FEED, "posted_at", "publication_date"]
    first_deliveries = materialize(
        staging.dedup_by_publication_id(
            staging.valid_rows(deliveries).select(*columns, "seq")
        )
    )
    published_at = F.col("publication_date")
    high_water_mark = F.col("newest_before")
    return (
        lookup_join(
            first_deliveries, _prior_high_water_marks(first_deliveries), ["posted_at"]
        )
        .filter(
            published_at < high_water_mark - clock.minute_interval(lookback_minutes)
        )
        .select(
            *columns,
            high_water_mark,
            clock.minutes_between(published_at, high_water_mark).alias(
                "minutes_behind"
            ),
        )
    )


def lookback_tradeoff(
    deliveries: DataFrame, lookbacks: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Count publications caught and missed, and duplicates fetched, per lookback in minutes."""
    dated_deliveries = staging.valid_rows(deliveries).filter(
        F.isnotnull("publication_date")
    )
    columns = ["publication_date", *ARRIVAL_ORDER]
    first_deliveries = materialize(
        staging.dedup_by_publication_id(dated_deliveries).select(*columns)
    )
    # Count duplicates as all deliveries minus first deliveries, to avoid joining the two.
    count_deltas = first_deliveries.selectExpr(
        *columns, "1 AS firsts", "-1 AS repeats"
    ).union(dated_deliveries.selectExpr(*columns, "0", "1"))
    miss_conditions = {
        minutes: f"behind > INTERVAL {minutes} MINUTES" for minutes in lookbacks
    }
    outcomes_sql = ", ".join(
        f"""struct({minutes} AS lookback_minutes,
            coalesce(sum(if({is_missed}, 0, firsts)), 0) AS caught,
            coalesce(sum(if({is_missed}, firsts, 0)), 0) AS missed,
            coalesce(sum(if({is_missed}, 0, repeats)), 0) AS repeats_fetched)"""
        for minutes, is_missed in miss_conditions.items()
    )
    return (
        lookup_join(
            count_deltas,
            _prior_high_water_marks(first_deliveries, deliveries),
            ["posted_at"],
            like=deliveries,
        )
        .withColumn("behind", F.col("newest_before") - F.col("publication_date"))
        .selectExpr(f"array({outcomes_sql}) AS outcomes")
        .select(F.inline("outcomes"))
    )


def _prior_high_water_marks(
    first_deliveries: DataFrame, other_deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the max `publication_date` of earlier `first_deliveries` per batch of either input."""
    deliveries = first_deliveries
    if other_deliveries is not None:
        deliveries = first_deliveries.unionByName(
            other_deliveries.select("posted_at"), allowMissingColumns=True
        )
    batches = deliveries.groupBy("posted_at").agg(
        F.max("publication_date").alias("newest")
    )
    timeline = OrderedGroups(first_deliveries, [], ["posted_at"])
    high_water_marks = timeline.scan(batches, newest_before=max_before(F.col("newest")))
    return materialize(high_water_marks.drop("newest"))


def reconcile_feed_with_store(
    deliveries: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Reconcile first deliveries with the fact table by id, and count each outcome per feed."""

    def build_structs(prefix: str) -> list[Column]:
        return [
            F.struct(*NATURAL_KEY).alias(f"{prefix}_key"),
            F.struct(*PUBLISHED_VALUES).alias(f"{prefix}_values"),
        ]

    stored_key, stored_values = build_structs("stored")
    first_deliveries = staging.dedup_by_publication_id(staging.valid_rows(deliveries))
    joined = first_deliveries.select(
        "publication_id", *FEED, *build_structs("sent")
    ).join(
        facts.select("publication_id", "xref_id", stored_values),
        "publication_id",
        "left",
    )
    verdict = (
        F.when(F.isnull("xref_id"), "missing")
        .when(~F.col("sent_key").eqNullSafe(F.col("stored_key")), "other_key")
        .when(F.col("sent_values") != F.col("stored_values"), "other_values")
        .otherwise("matching")
    )
    verdicts = ("missing", "other_key", "other_values", "matching")
    return (
        lookup_dimension(
            joined, dimension.select("xref_id", stored_key), ["xref_id"], "left"
        )
        .select(*FEED, verdict.alias("verdict"))
        .groupBy(*FEED)
        .agg(
            F.count("*").alias("delivered"),
            *[F.count_if(F.col("verdict") == name).alias(name) for name in verdicts],
        )
    )
