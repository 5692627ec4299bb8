"""Jobs that download archives from the source or extract their contents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.clock import moment
from feedledger.functions.counts import count_by_value
from feedledger.jobs.ingest import (
    ARCHIVE_LOAD_ORDER,
    ARCHIVE_LOG,
    load_archives,
    next_window,
)
from feedledger.operators.normalize import NO_ALIASES, Aliases
from feedledger.operators.windows import backfill_windows
from feedledger.schemas import (
    FEED_ARCHIVES,
    FEED_RECORDS,
    PUBLICATIONS,
    REPORT_XREF,
    WINDOW,
    Table,
)
from feedledger.sources import archives
from feedledger.sources.fetch import (
    FIXED_PARAMETERS,
    Source,
    responses_to_archives,
    download,
    save_responses,
)
from feedledger.sources.warehouse import Run

FETCH_LOG = Table(
    "fetch_log",
    {
        **FEED_ARCHIVES.pick(*WINDOW, "http_status"),
        "outcome": "string",
        "n_bytes": "bigint",
        "sha256": "string",
    },
    key=WINDOW,
)
# Per window: the number of `requests` in its latest backfill and the outcome of the last response.
BACKFILL_LOG = Table(
    "backfill_log",
    {**FEED_ARCHIVES.pick(*WINDOW), "requests": "int", **ARCHIVE_LOG.types},
    key=WINDOW,
)
# Output of an archive scan. Use `archives.csv_records` to extract its records.
ARCHIVE_CONTENTS = Table(
    "archive_contents",
    {
        **FEED_ARCHIVES.pick("archive_id", "posted_at"),
        "problem": "string",
        "entry_index": "int",
        "record_index": "bigint",
        "entry_name": "string",
        **FEED_RECORDS.pick("header", "cells"),
    },
)
UNREADABLE_ARCHIVES = Table(
    "unreadable_archives",
    {**FEED_ARCHIVES.pick("archive_id", "posted_at"), "problem": "string"},
)


def fetch_windows(
    run: Run,
    windows: DataFrame,
    source: Source,
    landing: str,
    parameters: Mapping[str, str] = FIXED_PARAMETERS,
    as_of: datetime | None = None,
) -> None:
    """Download windows in parallel to a landing folder and log each request's outcome.

    Files are timestamped with `as_of`, which defaults to the current time.
    """
    responses = download(windows, source, parameters)
    fetch_log = save_responses(responses, landing, as_of or datetime.now(UTC))
    run.upsert(FETCH_LOG, fetch_log, requested=F.count("*"), saved=F.count("sha256"))


def fetch_missing_days(
    run: Run,
    source: Source,
    landing: str,
    parameters: Mapping[str, str] = FIXED_PARAMETERS,
) -> None:
    """Download the days that are missing from the stored history of any feed."""
    missing_windows = backfill_windows(run.read(PUBLICATIONS), run.read(REPORT_XREF))
    fetch_windows(run, missing_windows, source, landing, parameters)


def backfill_from_source(
    run: Run,
    windows: DataFrame,
    source: Source,
    landing: str,
    as_of: datetime,
    attempts: int = 3,
    parameters: Mapping[str, str] = FIXED_PARAMETERS,
    aliases: Aliases = NO_ALIASES,
) -> None:
    """Download and load the given windows, retrying those that are unreadable or rejected.

    Each attempt's responses are landed and loaded before the next attempt. `backfill_log` records
    which windows still fail and why. Windows loaded by an earlier backfill are skipped.
    """
    is_failed = F.col("outcome").isin("unreadable", "rejected")
    completed = run.read(BACKFILL_LOG).filter(~is_failed)
    pending = (
        windows.select(*WINDOW).distinct().join(completed, list(WINDOW), "left_anti")
    )
    results = BACKFILL_LOG.empty(run.spark)
    join_keys = list(ARCHIVE_LOG.key)
    for attempt in range(1, attempts + 1):
        # Materialize first: recomputing a lost Spark task could return a different response.
        responses = run.stage(
            responses_to_archives(
                download(pending, source, parameters, attempt=attempt), as_of
            ),
            _earliest=F.min("posted_at").cast("string"),
        )
        if not (min_posted_at := run.observed["_earliest"]):
            break
        archives.land_archives(responses, landing)
        landed = archives.read_archives(run.spark, landing)
        recent = landed.filter(
            F.col("posted_at") >= F.lit(min_posted_at).cast("timestamp_ntz")
        )
        attempt_archives = recent.join(responses, join_keys, "left_semi")
        load_log = load_archives(run, attempt_archives, aliases, ARCHIVE_LOAD_ORDER)
        latest = responses.select(
            *WINDOW, *join_keys, F.lit(attempt).alias("requests")
        ).join(load_log, join_keys)
        results = results.filter(~is_failed).unionByName(latest)
        pending = latest.filter(is_failed)

    count_columns = ("fetched", "new_members", "new_facts", "enqueued")
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in count_columns}
    outcome_counts = count_by_value(
        "outcome", "loaded", "empty", "unreadable", "rejected"
    )
    run.upsert(BACKFILL_LOG, results, **totals, **outcome_counts)


def poll(
    run: Run,
    source: Source,
    as_of: datetime,
    parameters: Mapping[str, str] = FIXED_PARAMETERS,
    aliases: Aliases = NO_ALIASES,
) -> None:
    """Download the window after the stored high-water mark and load it with timestamp `as_of`.

    A failed download is logged and does not advance the high-water mark, so the next poll covers
    the missed window.
    """
    window = next_window(run, as_of)
    archive_metadata = {
        "archive_id": F.xxhash64(moment(as_of)),
        "posted_at": moment(as_of),
    }
    # Materialize first: recomputing a lost Spark task could return a different response.
    response = run.stage(download(window, source, parameters))
    load_archives(run, response.withColumns(archive_metadata), aliases)


def unpack_archives(run: Run, folder: str) -> None:
    """Extract a landing folder into a table of archive contents and one of unreadable archives."""
    scanned = archives.scan_archives(archives.read_archives(run.spark, folder))
    contents = run.replace(ARCHIVE_CONTENTS, scanned, records=F.count("record_index"))
    unreadable = archives.unreadable_archives(contents)
    run.replace(UNREADABLE_ARCHIVES, unreadable, unreadable=F.count("*"))
