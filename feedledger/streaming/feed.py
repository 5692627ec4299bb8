"""Streaming services that process feed deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedledger.functions import clock
from feedledger.jobs.download import poll
from feedledger.jobs.ingest import load_archives, find_unlogged_archives
from feedledger.operators import staging
from feedledger.operators.normalize import NO_ALIASES, Aliases
from feedledger.operators.windows import (
    compute_high_water_mark,
    latest_publication_per_feed,
)
from feedledger.policy import LOOKBACK_MINUTES, POLL_SECONDS
from feedledger.schemas import FEED, FEED_ROWS, PUBLICATIONS, REPORT_XREF, Table
from feedledger.session import overridden
from feedledger.sources.archives import stream_archives
from feedledger.sources.fetch import FIXED_PARAMETERS, Source
from feedledger.sources.warehouse import Run, Warehouse
from feedledger.streaming.service import start_service

FIRST_DELIVERIES = Table(
    "first_deliveries",
    {**FEED_ROWS.pick("publication_id"), **FEED_ROWS.types},
    key=("publication_id",),
)
DEDUPED_ROWS = Table(
    "deduped_rows",
    {**FEED_ROWS.pick("seq", "publication_id"), **FEED_ROWS.types},
    key=("seq",),
)
RECENT_IDS = Table("recent_ids", FEED_ROWS.pick("publication_id", "publication_date"))
FEED_MARKS = Table(
    "feed_marks",
    {
        **FEED_ROWS.pick(*FEED),
        "newest": "timestamp_ntz",
        "mark": "timestamp_ntz",
        "n_streamed": "bigint",
        "last_posted_at": "timestamp_ntz",
    },
    key=FEED,
)

# Every state store partition is checkpointed on every trigger, regardless of its size.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def keep_polling(
    source: Source,
    warehouse: Warehouse,
    every: int | None = POLL_SECONDS,
    parameters: Mapping[str, str] = FIXED_PARAMETERS,
    aliases: Aliases = NO_ALIASES,
) -> StreamingQuery:
    """Download and load the next window on every trigger, continuing after failed downloads."""

    def poll_now(run: Run, _: DataFrame) -> None:
        poll(run, source, datetime.now(UTC), parameters, aliases)

    trigger_df = warehouse.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return start_service(trigger_df, warehouse, "poll", poll_now, every)


def stream_ingest(
    folder: str,
    warehouse: Warehouse,
    every: int | None = POLL_SECONDS,
    aliases: Aliases = NO_ALIASES,
) -> StreamingQuery:
    """Watch a landing folder and load each archive once. Invalid archives are logged and skipped.

    Each trigger reads all new files and sorts them by timestamp and id, so the order in which
    they were written does not matter.
    """

    def load_new_archives(run: Run, archives_df: DataFrame) -> None:
        load_archives(run, find_unlogged_archives(run, archives_df), aliases)

    archives_df = stream_archives(warehouse.spark, folder)
    return start_service(archives_df, warehouse, "ingest", load_new_archives, every)


def stream_first_deliveries(
    rows: DataFrame, warehouse: Warehouse, every: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Emit each publication's first row, even if it is late or has no publication date.

    The output table also serves as the deduplication state.
    """

    def emit_first_deliveries(run: Run, batch_df: DataFrame) -> None:
        new_publications_df = staging.get_new_publications(
            batch_df, run.read(FIRST_DELIVERIES)
        )
        run.append(FIRST_DELIVERIES, new_publications_df, emitted=F.count("*"))

    valid_df = staging.valid_rows(rows)
    return start_service(
        valid_df, warehouse, "first_deliveries", emit_first_deliveries, every
    )


def stream_dedup(
    rows: DataFrame,
    warehouse: Warehouse,
    every: int | None = POLL_SECONDS,
    delay_minutes: int = LOOKBACK_MINUTES,
) -> StreamingQuery:
    """Deduplicate rows from overlapping polls, retaining ids within a `delay_minutes` watermark.

    Rows older than the watermark are dropped. This matches `dropDuplicatesWithinWatermark`, except
    that it keeps the first row per id in a micro-batch rather than an arbitrary one.
    """
    publication_date = F.col("publication_date")

    def filter_by_watermark(run: Run, df: DataFrame) -> DataFrame:
        max_event_time = run.mark("dedup_newest")
        if max_event_time is None:
            return df
        return df.filter(
            publication_date
            >= clock.moment(max_event_time) - clock.minute_interval(delay_minutes)
        )

    def dedup_batch(run: Run, batch_df: DataFrame) -> None:
        seen_ids_df = run.read(RECENT_IDS)
        deduped_df = filter_by_watermark(run, staging.dedup_by_publication_id(batch_df))
        new_rows_df = deduped_df.join(seen_ids_df, "publication_id", "left_anti")
        emitted_df = run.append(DEDUPED_ROWS, new_rows_df, emitted=F.count("*"))
        run.advance("dedup_newest", emitted_df.agg(F.max(publication_date)).first()[0])
        all_ids_df = seen_ids_df.union(emitted_df.select(*RECENT_IDS.columns))
        run.replace(
            RECENT_IDS, filter_by_watermark(run, all_ids_df), remembered=F.count("*")
        )

    dated_df = staging.valid_rows(rows).filter(publication_date.isNotNull())
    return start_service(dated_df, warehouse, "dedup", dedup_batch, every)


def stream_high_water_marks(
    rows: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    every: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain each feed's high-water mark, initialized from the fact table.

    The streaming state is one row per feed. A feed with no dated publications defaults to the
    start of the day before `as_of`.
    """

    def merge_marks(run: Run, updates_df: DataFrame) -> None:
        marks_df = (
            run.read(FEED_MARKS)
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*FEED)
            .agg(
                F.max("newest").alias("newest"),
                compute_high_water_mark(F.max("newest"), as_of).alias("mark"),
                F.coalesce(F.max("n_streamed"), F.lit(0)).alias("n_streamed"),
                F.max("last_posted_at").alias("last_posted_at"),
            )
        )
        run.replace(FEED_MARKS, marks_df, feeds=F.count("*"))

    initial_df = latest_publication_per_feed(
        warehouse.read(PUBLICATIONS), warehouse.read(REPORT_XREF)
    )
    warehouse.run(merge_marks, initial_df)
    feed_stats_df = (
        staging.valid_rows(rows)
        .groupBy(*FEED)
        .agg(
            F.max("publication_date").alias("newest"),
            F.count("*").alias("n_streamed"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    with overridden(rows.sparkSession, _SMALL_STATE_CONF):
        return start_service(
            feed_stats_df, warehouse, "high_water_marks", merge_marks, every, "update"
        )
