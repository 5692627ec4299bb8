"""Download, load and enqueue jobs. Each query returns the rows its job wrote."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.jobs import download, ingest, load, queue
from feedledger.operators import screening, tasks
from feedledger.plans.scratch import scratch_path
from feedledger.queries import shared_sql as sql
from feedledger.queries.export import (
    EXPORT_TIME,
    create_landing_folder,
    create_warehouse,
    read,
    read_tables,
)
from feedledger.schemas import (
    BACKFILL_ARCHIVES,
    FEED,
    FEED_ARCHIVES,
    FEED_RECORDS,
    FEED_ROWS,
    LEGACY_LEDGER,
    PUBLICATIONS,
    RECORD_ORDER,
    REPORT_XREF,
    SLOT,
    STORED_TABLES,
    TASK_LEDGER,
    TASK_DEDUP_KEY,
)
from feedledger.sources.archives import csv_records, scan_archives
from feedledger.sources.fetch import recorded_source, replayed_source

# Header aliases used only by the historical backfill source.
HISTORY_ALIASES = {"opr_hr": [" opr_hr"], "pubversion": ["pub_version"]}

_NEW_TASK = (
    "queue_id",
    *TASK_DEDUP_KEY,
    *FEED,
    *SLOT,
    "status",
    "attempt_count",
    "max_attempts",
    "queued_at",
)


def fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each request window from the recorded responses into a landing folder."""
    responses_df = read(spark, data_dir, FEED_ARCHIVES)
    source = recorded_source(responses_df)
    landing_dir = scratch_path(spark, "landing")
    result = create_warehouse(spark, data_dir).run(
        download.fetch_windows, responses_df, source, landing_dir
    )
    return result.written(download.FETCH_LOG)


FETCH_WINDOWS_SQL = """
    SELECT DISTINCT ON (startdatetime, enddatetime) startdatetime, enddatetime, http_status,
        CASE WHEN http_status >= 400 THEN 'http_error'
            WHEN http_status IS NULL OR content IS NULL
                THEN 'no_response' ELSE 'saved' END AS outcome,
        if(outcome = 'saved', octet_length(content), NULL) AS n_bytes,
        if(outcome = 'saved', sha256(content), NULL) AS sha256
    FROM feed_archives ORDER BY posted_at DESC, archive_id DESC
"""


def backfill_from_source(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Fetch and load the recorded history, with up to three attempts per window."""
    responses_df = read(spark, data_dir, BACKFILL_ARCHIVES)
    source = replayed_source(responses_df)
    landing_dir = scratch_path(spark, "landing")
    result = create_warehouse(spark, data_dir, *STORED_TABLES).run(
        download.backfill_from_source,
        responses_df,
        source,
        landing_dir,
        as_of,
        aliases=HISTORY_ALIASES,
    )
    return result.written(download.BACKFILL_LOG).drop("posted_at", "reason", "staged")


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records from all readable archives, with their headers and record order."""
    landing_dir = create_landing_folder(spark, data_dir)
    result = create_warehouse(spark, data_dir).run(
        download.unpack_archives, landing_dir
    )
    return csv_records(result.written(download.ARCHIVE_CONTENTS)).drop("posted_at")


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each downloaded archive atomically and return per-archive load metrics."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(
        ingest.ingest_archives, create_landing_folder(spark, data_dir)
    )
    return result.written(ingest.ARCHIVE_LOG).drop("posted_at", "reason")


def skipped_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped downloads, the reason, and how much of each window no other download covers."""
    downloads_df = read(spark, data_dir, FEED_ARCHIVES)
    validated_df = screening.validate_archives(scan_archives(downloads_df))
    load_log_df = screening.summarize_load_outcomes(
        validated_df, "archive_id", RECORD_ORDER
    )
    return screening.skipped_downloads(downloads_df, load_log_df)


def ingest_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run one incremental load from the stored high-water mark and return the new facts."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(ingest.ingest_cycle, read(spark, data_dir, FEED_ROWS), as_of)
    return (
        load.Load.made_by(result).describe(result.read(REPORT_XREF)).drop("posted_at")
    )


INGEST_CYCLE_SQL = f"""
    WITH facts AS (
        SELECT DISTINCT ON (publication_id) r.* REPLACE ({sql.NOW} AS posted_at)
        FROM {sql.VALID_ROWS} r ANTI JOIN publications USING (publication_id)
        WHERE publication_date < TIMESTAMP '2024-01-31' AND publication_date >= coalesce(
            (SELECT date_trunc('minute', max(publication_date)) - INTERVAL 2 HOUR
            FROM publications),
            TIMESTAMP '2024-01-29 23:00')
        ORDER BY r.posted_at, seq)
    SELECT publication_id, {sql.KEY}, {sql.VALUES}, new_member, t.sys_string, t.priority
    FROM {sql.with_commands("facts")}
        LEFT JOIN (SELECT publication_id, sys_string, priority FROM {sql.enqueued_tasks_sql("facts")}) t
        USING (publication_id)
"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw records, quarantine invalid ones, and return each record's disposition."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(
        ingest.ingest_with_quarantine, read(spark, data_dir, FEED_RECORDS)
    )
    return result.written(ingest.RECORD_RECEIPTS)


INGEST_WITH_QUARANTINE_SQL = f"""
    WITH checked AS (
        SELECT *, {sql.IS_VALID} AND len(cells) <= len(header) AS valid FROM {sql.TYPED_RECORDS}),
    sorted AS (
        SELECT checked.*,
            CASE WHEN NOT valid THEN 'quarantined'
                WHEN publication_id IN (SELECT publication_id FROM publications)
                    THEN 'already_stored'
                WHEN row_number()
                    OVER (PARTITION BY valid, publication_id ORDER BY posted_at, seq) > 1
                    THEN 'repeat'
                ELSE 'loaded' END AS disposition,
            valid AND xref_id IS NULL
                AND row_number()
                    OVER (PARTITION BY valid, {sql.KEY} ORDER BY posted_at, seq) = 1 AS founder
        FROM checked LEFT JOIN report_xref USING ({sql.KEY})),
    facts AS (FROM sorted WHERE disposition = 'loaded')
    SELECT seq, sorted.publication_id, sorted.disposition, sorted.founder AS new_member, sys_string
    FROM sorted LEFT JOIN {sql.enqueued_tasks_sql("facts")} USING (seq)
"""


def ingest_whole_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of raw records atomically and return per-batch load metrics."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(
        ingest.ingest_whole_batches, read(spark, data_dir, FEED_RECORDS)
    )
    return result.written(ingest.BATCH_LOG).drop("reason")


INGEST_WHOLE_BATCHES_SQL = f"""
    WITH records AS (
        SELECT *, bool_and({sql.IS_VALID} AND len(cells) <= len(header))
            OVER (PARTITION BY posted_at) AS sound
        FROM {sql.TYPED_RECORDS}),
    staged AS (SELECT DISTINCT posted_at, {sql.KEY}, publication_id FROM records WHERE sound),
    members AS (
        SELECT min(posted_at) AS posted_at
        FROM staged ANTI JOIN report_xref USING ({sql.KEY}) GROUP BY {sql.KEY}),
    facts AS (
        SELECT DISTINCT ON (publication_id) *
        FROM records ANTI JOIN publications USING (publication_id)
        WHERE sound ORDER BY posted_at, seq),
    tasks AS {sql.enqueued_tasks_sql("facts")}
    SELECT posted_at, if(sound, 'loaded', 'rejected') AS outcome, count(*) AS fetched,
        (SELECT count(*) FROM staged WHERE posted_at = r.posted_at) AS staged,
        (SELECT count(*) FROM members WHERE posted_at = r.posted_at) AS new_members,
        (SELECT count(*) FROM facts WHERE posted_at = r.posted_at) AS new_facts,
        (SELECT count(*) FROM tasks WHERE posted_at = r.posted_at) AS enqueued
    FROM records r GROUP BY posted_at, sound
"""


def legacy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy load, which keys tasks by publication time, and return the new tasks."""
    warehouse = create_warehouse(
        spark, data_dir, REPORT_XREF, PUBLICATIONS, LEGACY_LEDGER
    )
    result = warehouse.run(ingest.legacy_ingest, read(spark, data_dir, FEED_ROWS))
    return result.written(LEGACY_LEDGER).select(*_NEW_TASK)


# Omits `queue_id`, which may be any unused value.
LEGACY_INGEST_SQL = f"""
    SELECT DISTINCT ON (sys_string, publication_date)
        sys_string, publication_date AS source_posted_at, report_name, market_run_id,
        opr_dt, opr_hr, opr_interval, 'pending' AS status, 0 AS attempt_count, 3 AS max_attempts,
        posted_at AS queued_at
    FROM {sql.with_commands(sql.NEW_DELIVERIES)} t
    WHERE sys_string || publication_date IS NOT NULL AND NOT EXISTS (
        FROM legacy_ledger twin
        WHERE twin.{sql.IS_ACTIVE} AND twin.sys_string = t.sys_string
            AND twin.source_posted_at = t.publication_date)
    ORDER BY posted_at, publication_id
"""


def ingest_to_work_list(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Load the feed, recover stuck tasks, and return all ready tasks in claim order."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(
        queue.ingest_to_work_list, read(spark, data_dir, FEED_ROWS), as_of
    )
    return result.written(queue.WORK_LIST).selectExpr(
        "claim_order",
        "origin",
        "if(origin = 'new', NULL, queue_id) AS existing_id",
        *queue.WORK_LIST.columns[2:],
    )


INGEST_TO_WORK_LIST_SQL = f"""
    WITH ready AS (
        SELECT if(recovered, 'recovered', 'waiting') AS origin, queue_id AS existing_id,
            sys_string, source_posted_at, priority, queued_at, attempt_count, max_attempts
        FROM {sql.RECOVERED_LEDGER} WHERE {sql.IS_READY}
        UNION ALL
        SELECT 'new', NULL, sys_string, source_posted_at, priority, posted_at, 0, {sql.RETRY_BUDGET}
        FROM {sql.enqueued_tasks_sql(sql.NEW_DELIVERIES)})
    SELECT row_number()
        OVER (ORDER BY priority, queued_at, existing_id NULLS LAST, sys_string) AS claim_order, *
    FROM ready
"""


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new natural keys into the dimension and return both existing and new members."""
    warehouse = create_warehouse(spark, data_dir, REPORT_XREF)
    result = warehouse.run(load.add_members, read(spark, data_dir, FEED_ROWS))
    existing_df = read(spark, data_dir, REPORT_XREF).withColumn(
        "existing_id", F.col("xref_id")
    )
    members_df = existing_df.unionByName(
        result.written(REPORT_XREF), allowMissingColumns=True
    )
    return members_df.select("xref_id", "existing_id", *REPORT_XREF.columns[1:])


# Omits `xref_id`, which for a new member may be any value above the existing IDs.
UPSERT_DIMENSION_SQL = f"""
    SELECT xref_id AS existing_id, {sql.KEY}, sys_string, priority
    FROM report_xref FULL JOIN (SELECT DISTINCT {sql.KEY} FROM {sql.VALID_ROWS}) USING ({sql.KEY})
"""


def insert_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new publications that match a dimension member; return existing and new facts."""
    warehouse = create_warehouse(spark, data_dir, REPORT_XREF, PUBLICATIONS)
    new_df = warehouse.run(load.add_facts, read(spark, data_dir, FEED_ROWS)).written(
        PUBLICATIONS
    )
    existing_df = read(spark, data_dir, PUBLICATIONS).withColumn("is_new", F.lit(False))
    return existing_df.union(new_df.select(*PUBLICATIONS.columns, F.lit(True)))


INSERT_NEW_FACTS_SQL = f"""
    SELECT *, false AS is_new FROM publications
    UNION ALL (
        SELECT DISTINCT ON (publication_id) publication_id, xref_id, {sql.VALUES}, posted_at, true
        FROM {sql.VALID_ROWS} JOIN report_xref USING ({sql.KEY})
            ANTI JOIN publications USING (publication_id)
        ORDER BY posted_at, seq)
"""


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-batch audit counts of rows fetched, rejected, staged, inserted and enqueued."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(ingest.audit_batches, read(spark, data_dir, FEED_ROWS))
    return result.written(ingest.BATCH_AUDIT)


BATCH_METRICS_SQL = f"""
    WITH facts AS {sql.NEW_DELIVERIES},
    staged AS (SELECT DISTINCT posted_at, {sql.KEY}, publication_id FROM {sql.VALID_ROWS}),
    stages AS (
        SELECT posted_at, 'fetched' AS stage FROM feed_rows
        UNION ALL SELECT posted_at, 'invalid' FROM feed_rows WHERE NOT {sql.IS_VALID}
        UNION ALL SELECT posted_at, 'staged' FROM staged
        UNION ALL SELECT min(posted_at), 'new_members'
            FROM staged ANTI JOIN report_xref USING ({sql.KEY}) GROUP BY {sql.KEY}
        UNION ALL SELECT posted_at, 'new_facts' FROM facts
        UNION ALL SELECT posted_at, 'derived' FROM {sql.with_commands("facts")} WHERE yields
        UNION ALL SELECT posted_at, 'enqueued' FROM {sql.enqueued_tasks_sql("facts")})
    SELECT * FROM stages PIVOT (count(*) FOR stage IN (
        'fetched', 'invalid', 'staged', 'new_members', 'new_facts', 'derived', 'enqueued'))
"""


def derive_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the downstream command and priority for each stored publication."""
    return tasks.derive_tasks(*read_tables(spark, data_dir, PUBLICATIONS, REPORT_XREF))


DERIVE_TASKS_SQL = f"""
    SELECT publication_id, sys_string, report_name, market_run_id, opr_dt, opr_hr, opr_interval,
        source_posted_at, priority
    FROM {sql.with_commands(sql.STORED_FACTS)} WHERE yields
"""


def enqueue_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Enqueue and return tasks for stored publications, skipping duplicates of active tasks."""
    result = create_warehouse(spark, data_dir, *STORED_TABLES).run(
        load.enqueue_tasks, as_of
    )
    return result.written(TASK_LEDGER).select(*_NEW_TASK, "priority")


# Omits `queue_id`, which may be any value above the existing IDs.
ENQUEUE_TASKS_SQL = f"""
    SELECT sys_string, source_posted_at, report_name, market_run_id, opr_dt, opr_hr, opr_interval,
        'pending' AS status, 0 AS attempt_count, {sql.RETRY_BUDGET} AS max_attempts,
        {sql.NOW} AS queued_at, priority
    FROM {sql.enqueued_tasks_sql(sql.STORED_FACTS)}
"""


def backfill_missing_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Enqueue missing tasks for publications loaded before their command template was set."""
    warehouse = create_warehouse(spark, data_dir, *STORED_TABLES)
    result = warehouse.run(load.backfill_missing_tasks, as_of)
    return result.written(TASK_LEDGER).select(
        "sys_string",
        "publication_id",
        "n_publications",
        "source_posted_at",
        "priority",
        "max_attempts",
    )


BACKFILL_MISSING_TASKS_SQL = f"""
    SELECT DISTINCT ON (sys_string) sys_string, publication_id,
        count(*) OVER (PARTITION BY sys_string) AS n_publications,
        source_posted_at, priority, {sql.RETRY_BUDGET} AS max_attempts
    FROM ({DERIVE_TASKS_SQL}) ANTI JOIN task_ledger USING (sys_string) ORDER BY publication_id
"""
