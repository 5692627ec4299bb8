"""Validate downloads and batches for all-or-nothing loading, and report resulting coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import clock
from feedledger.operators.normalize import (
    FEED_COLUMNS,
    NO_ALIASES,
    Aliases,
    validate_records,
)
from feedledger.plans.ordered import OrderedGroups, max_before, sum_before
from feedledger.plans.scratch import materialize
from feedledger.schemas import ARRIVAL_ORDER, RECORD_ORDER, WINDOW


def validate_archives(records: DataFrame, aliases: Aliases = NO_ALIASES) -> DataFrame:
    """Parse scanned archives into typed rows, with a `reason` on rows that invalidate an archive."""
    location = F.format_string("record %d of %s", "record_index", "entry_name")
    reason = F.when(F.isnull("record_index"), F.col("problem")).otherwise(
        _rejection_reason(location)
    )
    validated_df = validate_records(records, aliases)
    return validated_df.select(*RECORD_ORDER, *FEED_COLUMNS, reason.alias("reason"))


def validate_record_batches(
    records: DataFrame, aliases: Aliases = NO_ALIASES
) -> DataFrame:
    """Parse text records into typed rows, with a `reason` on rows that invalidate a batch."""
    reason = _rejection_reason(F.format_string("record %d", "seq"))
    validated_df = validate_records(records, aliases)
    return validated_df.select(*ARRIVAL_ORDER, *FEED_COLUMNS, reason.alias("reason"))


def _rejection_reason(location: Column) -> Column:
    violated_rules = F.array_join("broken_rules", ", ")
    return F.when(
        F.size("broken_rules") > 0, F.concat_ws(": ", location, violated_rules)
    )


def summarize_load_outcomes(
    validated_df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the record count, `outcome` and first rejection `reason` per `group_col`.

    The outcome is `unreadable`, `empty`, `rejected` or `loaded`.
    """
    has_error = F.isnotnull("reason")
    is_empty = F.col("fetched") == 0
    outcome = (
        F.when(has_error & is_empty, "unreadable")
        .when(is_empty, "empty")
        .when(has_error, "rejected")
    )
    return (
        validated_df.groupBy(*dict.fromkeys([group_col, "posted_at"]))
        .agg(
            F.count(order_cols[-1]).alias("fetched"),
            F.min_by("reason", F.when(has_error, F.struct(*order_cols))).alias(
                "reason"
            ),
        )
        .withColumn("outcome", outcome.otherwise("loaded"))
    )


def skipped_downloads(downloads: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return downloads marked unreadable or rejected in `load_log`, with their coverage gaps.

    A download covers its request window up to the time it was made. Polls overlap, so a skipped
    download is usually covered by others. `uncovered_secs` is the part of its interval that no
    successful download covers; if positive, the window is worth refetching. It is null if either
    bound is not a valid timestamp.
    """
    start, end = (clock.parse_window_bound(F.col(bound)) for bound in WINDOW)
    intervals = materialize(
        downloads.join(
            load_log.select("archive_id", "outcome", "reason"), "archive_id"
        ).select(
            "archive_id",
            *WINDOW,
            "outcome",
            "reason",
            F.col("outcome").isin("loaded", "empty").alias("good"),
            start.alias("begins"),
            F.when(end.isNotNull(), F.greatest(start, F.least(end, "posted_at"))).alias(
                "ends"
            ),
        )
    )
    coverage_gaps = _uncovered_seconds(intervals.dropna(subset=["begins", "ends"]))
    skipped_df = intervals.filter("NOT good").drop("good", "begins", "ends")
    return skipped_df.join(coverage_gaps, "archive_id", "left")


def _uncovered_seconds(intervals: DataFrame) -> DataFrame:
    """Sum uncovered time with a sweep line over all bounds, avoiding pairwise comparisons."""
    bound_time = F.col("at")
    order_cols = ["at", "archive_id", "bound"]
    bounds = intervals.unpivot(
        ["archive_id", "good"], ["begins", "ends"], "bound", "at"
    )
    timeline = OrderedGroups(bounds, [], order_cols)
    open_delta = F.expr("if(good, if(bound = 'begins', 1, -1), 0)")
    coverage_df = timeline.scan(
        bounds, n_open=sum_before(open_delta), previous=max_before(bound_time)
    )
    gap = F.when(
        F.col("n_open") == 0, clock.seconds_between(F.col("previous"), bound_time)
    )
    cumulative_gap = F.col("earlier") + F.coalesce(gap, F.lit(0))
    return (
        timeline.scan(coverage_df, earlier=sum_before(gap))
        .filter("NOT good")
        .groupBy("archive_id")
        .agg(
            (F.max(cumulative_gap) - F.min(cumulative_gap))
            .cast("double")
            .alias("uncovered_secs")
        )
    )
