"""Freshness and completeness metrics for stored publications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import clock
from feedledger.operators.staging import join_dimension
from feedledger.plans.keys import last_per_key
from feedledger.plans.ordered import (
    OrderedGroups,
    exact_percentile,
    max_before,
    scan,
    with_ranks,
)
from feedledger.plans.scratch import materialize
from feedledger.schemas import FEED, SLOT


def _percentile_secs(value_col: str, percent: int) -> Column:
    return exact_percentile(value_col, percent).cast("double")


def ingest_lag(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute exact percentiles of publication-to-load lag per market and load day."""
    group_cols = ["market_run_id", "load_day"]
    dated_facts = facts.dropna(subset=["publication_date", "posted_at"])
    published_at = clock.to_utc(F.col("publication_date"))
    lags = join_dimension(dated_facts, dimension, "market_run_id").select(
        "publication_id",
        "market_run_id",
        F.col("posted_at").cast("date").alias("load_day"),
        clock.seconds_between(published_at, F.col("posted_at")).alias("lag"),
    )
    return (
        with_ranks(materialize(lags), group_cols, "lag", "publication_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            _percentile_secs("lag", 50).alias("p50_secs"),
            _percentile_secs("lag", 95).alias("p95_secs"),
            F.max("lag").cast("double").alias("max_secs"),
        )
    )


def overdue_feeds(facts: DataFrame, dimension: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each feed's publication cadence and flag feeds idle for longer than their p95 gap."""
    published_at = F.col("publication_date")
    previous_at = F.col("previous")
    order_cols = ["publication_date", "publication_id"]
    dated_facts = join_dimension(
        facts.filter(published_at.isNotNull()), dimension, *FEED
    )
    publication_times = materialize(dated_facts.select(*FEED, *order_cols))
    gaps = materialize(
        scan(publication_times, FEED, order_cols, previous=max_before(published_at))
        .filter(~previous_at.eqNullSafe(published_at))
        .select(
            *FEED,
            published_at,
            clock.seconds_between(previous_at, published_at).alias("gap"),
        )
    )
    cadence = (
        with_ranks(gaps, FEED, "gap", "publication_date")
        .groupBy(*FEED)
        .agg(
            F.count("*").alias("n_times"),
            F.max(published_at).alias("last_published"),
            _percentile_secs("gap", 50).alias("median_gap_secs"),
            _percentile_secs("gap", 95).alias("p95_gap_secs"),
        )
    )
    now = clock.to_feed_time(clock.moment(as_of))
    idle_secs = clock.seconds_between(F.col("last_published"), now)
    return (
        dimension.select(*FEED)
        .distinct()
        .join(cadence, list(FEED), "left")
        .withColumn("silent_secs", idle_secs.cast("double"))
        .withColumn("overdue", F.col("silent_secs") > F.col("p95_gap_secs"))
        .fillna({"n_times": 0, "overdue": False})
    )


def missing_operating_hours(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find ranges of missing hours on operating days where a feed has at least one publication.

    Each feed and day is aggregated into a bitmask in which bit h is set if hour h is present.
    """
    hourly_facts = facts.filter(F.isnotnull("opr_dt") & F.col("opr_hr").between(1, 25))
    daily_masks = (
        join_dimension(hourly_facts, dimension, *FEED)
        .groupBy(*FEED, "opr_dt")
        .agg(F.expr("bit_or(1 << opr_hr)").alias("present"))
        .withColumn("hours_in_day", clock.hours_in_day(F.col("opr_dt")))
        .withColumn("whole_day", F.expr("(2 << hours_in_day) - 2"))
        .withColumn("absent", F.expr("whole_day & ~present"))
        .filter("absent <> whole_day")
    )

    def decode_hours(mask_expr: str) -> Column:
        all_hours = F.sequence(F.lit(1), "hours_in_day")
        return F.filter(all_hours, lambda hour: F.bit_get(F.expr(mask_expr), hour) == 1)

    missing_ranges = F.arrays_zip(
        decode_hours("absent & ~(absent << 1)").alias("first_hr"),
        decode_hours("absent & ~(absent >> 1)").alias("last_hr"),
    )
    return daily_masks.select(*FEED, "opr_dt", F.inline(missing_ranges), "hours_in_day")


def latest_publication_per_slot(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the latest publication (original or correction) per feed and operating slot."""
    facts_with_slot = facts.filter(F.isnotnull("opr_dt"))
    versions = join_dimension(
        facts_with_slot, dimension, *FEED, "status", "pubversion"
    ).select("publication_id", *FEED, *SLOT, "publication_date", "status", "pubversion")
    return last_per_key(
        versions,
        [*SLOT, *FEED],
        ["publication_date", "publication_id"],
        n_publications=F.count("*"),
        n_versions=F.count_distinct("pubversion"),
    )


def publication_volume_rollup(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up publication counts by section, market and month, marking subtotals with `*`."""
    rollup_cols = ["feed_section", "market_run_id", "pub_month"]
    month = F.coalesce(clock.format_month(F.col("publication_date")), F.lit("undated"))
    monthly_counts = facts.groupBy("xref_id", month.alias("pub_month")).count()
    return (
        join_dimension(monthly_counts, dimension, "feed_section", *FEED)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("count").alias("n_publications"),
            F.count_distinct("report_name").alias("n_reports"),
            F.count_distinct("xref_id").alias("n_members"),
        )
        .fillna("*", rollup_cols)
        .select("depth", *rollup_cols, "n_publications", "n_reports", "n_members")
    )


def stored_per_day(facts: DataFrame) -> DataFrame:
    """Summarize the fact table by load day, to reconcile a store against its source."""
    load_day = F.coalesce(
        F.col("posted_at").cast("date").cast("string"), F.lit("unstamped")
    )
    return facts.groupBy(load_day.alias("load_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("posted_at").alias("n_batches"),
        F.count_distinct("xref_id").alias("n_members"),
        F.count_if(F.isnull("publication_date")).alias("n_undated"),
        F.min("publication_id").alias("min_id"),
        F.max("publication_id").alias("max_id"),
    )


def publication_id_gaps(facts: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Find gaps in the stored ids and count how many ids in each gap appear in `feed_rows`.

    Stored and delivered ids are sorted together. Each id is assigned to the gap that follows the
    preceding stored id, which avoids exploding ranges or using a range join.
    """
    stored_id = F.when(F.col("stored"), F.col("publication_id"))
    all_ids = (
        facts.select("publication_id", F.lit(True).alias("stored"))
        .union(feed_rows.select("publication_id", F.lit(False)))
        .dropna()
    )
    distinct_ids = all_ids.groupBy("publication_id").agg(
        F.max("stored").alias("stored")
    )
    return (
        OrderedGroups(all_ids, [], ["publication_id"])
        .scan(distinct_ids, stored_before=max_before(stored_id))
        .filter(
            "stored_before IS NOT NULL AND (NOT stored OR publication_id > stored_before + 1)"
        )
        .groupBy((F.col("stored_before") + 1).alias("first_id"))
        .agg(
            (F.max(stored_id) - 1).alias("last_id"),
            F.count_if(~F.col("stored")).alias("n_in_feed"),
        )
        .filter(F.isnotnull("last_id"))
        .selectExpr(
            "first_id", "last_id", "last_id - first_id + 1 AS n_missing", "n_in_feed"
        )
    )
