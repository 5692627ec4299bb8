"""Compute the time windows to request from the source for incremental polls and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger import policy
from feedledger.functions import clock
from feedledger.operators.staging import join_dimension
from feedledger.schemas import FEED, WINDOW


def compute_high_water_mark(latest_time: Column, as_of: datetime) -> Column:
    """Return the latest publication time minus a lag, or the start of yesterday if it is null."""
    yesterday = F.date_sub(clock.moment(as_of).cast("date"), 1).cast("timestamp_ntz")
    return F.coalesce(
        latest_time - clock.minute_interval(policy.HIGH_WATER_MARK_LAG_MINUTES),
        yesterday,
    )


def high_water_mark(
    facts: DataFrame, as_of: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Return the high-water `mark` for the whole fact table, or for each `by` group."""
    return facts.groupBy(*by).agg(
        compute_high_water_mark(F.max("publication_date"), as_of).alias("mark")
    )


def latest_publication_per_feed(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return every feed in the dimension with its `newest` publication time, which may be null."""
    latest_per_member = facts.groupBy("xref_id").agg(
        F.max("publication_date").alias("newest")
    )
    members = dimension.join(latest_per_member, "xref_id", "left")
    return members.groupBy(*FEED).agg(F.max("newest").alias("newest"))


def with_next_window(
    high_water_marks: DataFrame, as_of: datetime, zone: str = policy.FEED_ZONE
) -> DataFrame:
    """Add a request window from each `mark`, minus an overlap, to the next local midnight.

    `window_start` and `window_end` are in the feed's time zone; `startdatetime` and `enddatetime`
    are the same bounds in the source's request format.
    """
    overlap_start = F.col("mark") - clock.minute_interval(policy.WINDOW_OVERLAP_MINUTES)
    today = clock.to_feed_time(clock.moment(as_of), zone).cast("date")
    bounds = {
        "window_start": clock.truncate_to_hour(overlap_start)
        + clock.minute_interval(F.minute(overlap_start)),
        "window_end": F.date_add(today, 1).cast("timestamp_ntz"),
    }
    return high_water_marks.withColumns(bounds).withColumns(
        _format_request_bounds(*map(F.col, bounds), zone)
    )


def request_windows(
    facts: DataFrame,
    dimension: DataFrame,
    as_of: datetime,
    zone: str = policy.FEED_ZONE,
) -> DataFrame:
    """Return each feed's high-water mark and next request window."""
    latest_per_feed = latest_publication_per_feed(facts, dimension)
    high_water_marks = latest_per_feed.withColumn(
        "mark", compute_high_water_mark(F.col("newest"), as_of)
    )
    return with_next_window(high_water_marks, as_of, zone).select(
        *FEED, "mark", *WINDOW
    )


def backfill_windows(
    facts: DataFrame, dimension: DataFrame, zone: str = policy.FEED_ZONE
) -> DataFrame:
    """Return one request window for each gap of consecutive days within a feed's history."""
    member_days = facts.select(
        "xref_id", F.col("publication_date").cast("date").alias("day")
    ).dropna()
    # One row per feed and day, so window partition size is bounded by the number of days.
    feed_days = (
        join_dimension(member_days, dimension, *FEED).select(*FEED, "day").distinct()
    )
    gaps = feed_days.select(
        *FEED,
        F.date_add("day", 1).alias("first_day"),
        F.lead("day").over(Window.partitionBy(*FEED).orderBy("day")).alias("resumes"),
    ).filter("resumes > first_day")
    start, end = (
        F.col(name).cast("timestamp_ntz") for name in ("first_day", "resumes")
    )
    gaps_with_length = gaps.withColumn("n_days", F.datediff("resumes", "first_day"))
    return gaps_with_length.withColumns(_format_request_bounds(start, end, zone)).drop(
        "resumes"
    )


def _format_request_bounds(start: Column, end: Column, zone: str) -> dict[str, Column]:
    return {
        "startdatetime": clock.format_window_bound(start, zone),
        "enddatetime": clock.format_window_bound(end, zone),
    }
