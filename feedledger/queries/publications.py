"""Reports on stored publications and their task lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators import lineage, publications, quality, windows
from feedledger.queries import shared_sql as sql
from feedledger.queries.export import EXPORT_TIME, read, read_tables
from feedledger.schemas import FEED_ROWS, PUBLICATIONS, REPORT_XREF, TASK_LEDGER

_FACTS = (PUBLICATIONS, REPORT_XREF)


def high_water_mark(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the fact table's global high-water mark and the next request window."""
    high_water_mark_df = windows.high_water_mark(
        read(spark, data_dir, PUBLICATIONS), as_of
    )
    return windows.with_next_window(high_water_mark_df, as_of).select(
        "mark", "startdatetime", "enddatetime"
    )


_MARK = (
    "coalesce(max(publication_date) - INTERVAL 1 HOUR, TIMESTAMP '2024-01-30') AS mark"
)
_NEXT_WINDOW = f"""{sql.window_bound("(mark - INTERVAL 1 HOUR)")} AS startdatetime,
    '20240131T00:00-0800' AS enddatetime"""

HIGH_WATER_MARK_SQL = (
    f"SELECT *, {_NEXT_WINDOW} FROM (SELECT {_MARK} FROM publications)"
)


def request_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the high-water mark and next request window for each feed."""
    return windows.request_windows(*read_tables(spark, data_dir, *_FACTS), as_of)


REQUEST_WINDOWS_SQL = f"""
    SELECT *, {_NEXT_WINDOW} FROM (
        SELECT report_name, market_run_id, {_MARK}
        FROM report_xref LEFT JOIN publications USING (xref_id) GROUP BY ALL)
"""


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request windows needed to backfill each feed's missing days."""
    return windows.backfill_windows(*read_tables(spark, data_dir, *_FACTS))


BACKFILL_WINDOWS_SQL = f"""
    WITH days AS (
        SELECT DISTINCT report_name, market_run_id, publication_date::DATE AS day
        FROM {sql.STORED_FACTS}),
    holes AS (
        SELECT report_name, market_run_id, a.day + 1 AS first_day, min(b.day) AS resumes
        FROM days a JOIN days b USING (report_name, market_run_id) WHERE b.day > a.day GROUP BY ALL)
    SELECT report_name, market_run_id, first_day, (resumes - first_day)::INT AS n_days,
        {sql.window_bound("first_day")} AS startdatetime,
        {sql.window_bound("resumes")} AS enddatetime
    FROM holes WHERE n_days > 0
"""


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from publication to ingestion by market and load day."""
    return publications.ingest_lag(*read_tables(spark, data_dir, *_FACTS))


INGEST_LAG_SQL = f"""
    SELECT market_run_id, posted_at::DATE AS load_day, count(*) AS n,
        {sql.percentile_sql("secs", 50)} AS p50_secs, {sql.percentile_sql("secs", 95)} AS p95_secs,
        max(secs) AS max_secs
    FROM (
        SELECT *, (epoch_us(posted_at) - epoch_us({sql.PUBLISHED_UTC})) / 1e6 AS secs
        FROM {sql.STORED_FACTS})
    WHERE secs IS NOT NULL GROUP BY 1, 2
"""


def overdue_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each feed's typical publication interval and whether the feed is overdue."""
    return publications.overdue_feeds(*read_tables(spark, data_dir, *_FACTS), as_of)


OVERDUE_FEEDS_SQL = f"""
    WITH times AS (
        SELECT DISTINCT report_name, market_run_id, publication_date AS time
        FROM report_xref LEFT JOIN publications USING (xref_id)),
    gaps AS (
        SELECT *, (epoch_us(time) - epoch_us(lag(time) OVER feed)) / 1e6 AS gap
        FROM times WINDOW feed AS (PARTITION BY report_name, market_run_id ORDER BY time))
    SELECT report_name, market_run_id, count(time) AS n_times, max(time) AS last_published,
        {sql.percentile_sql("gap", 50)} AS median_gap_secs, {sql.percentile_sql("gap", 95)} AS p95_gap_secs,
        (epoch_us(TIMESTAMP '2024-01-30 16:00') - epoch_us(last_published)) / 1e6 AS silent_secs,
        coalesce(silent_secs > p95_gap_secs, false) AS overdue
    FROM gaps GROUP BY 1, 2
"""


def missing_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's ranges of missing hours on operating days that have publications."""
    return publications.missing_operating_hours(*read_tables(spark, data_dir, *_FACTS))


MISSING_OPERATING_HOURS_SQL = f"""
    WITH present AS (
        SELECT report_name, market_run_id, opr_dt, opr_hr,
            24 + {sql.hours_behind_utc("(opr_dt + 1)")} - {sql.hours_behind_utc("opr_dt")}
                AS hours_in_day
        FROM {sql.STORED_FACTS} WHERE opr_dt IS NOT NULL AND opr_hr BETWEEN 1 AND hours_in_day),
    absent AS (
        SELECT * REPLACE (unnest(generate_series(1, hours_in_day))::INT AS opr_hr) FROM present
        EXCEPT FROM present),
    runs AS (
        SELECT *, opr_hr - row_number() OVER day AS run
        FROM absent WINDOW day AS (PARTITION BY report_name, market_run_id, opr_dt ORDER BY opr_hr))
    SELECT report_name, market_run_id, opr_dt, min(opr_hr) AS first_hr, max(opr_hr) AS last_hr,
        hours_in_day
    FROM runs GROUP BY report_name, market_run_id, opr_dt, hours_in_day, run
"""


def latest_publication_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest publication for each operating slot."""
    return publications.latest_publication_per_slot(
        *read_tables(spark, data_dir, *_FACTS)
    )


LATEST_PUBLICATION_PER_SLOT_SQL = f"""
    SELECT publication_id, report_name, market_run_id, opr_dt, opr_hr, opr_interval,
        publication_date, status, pubversion,
        count(*) OVER slot AS n_publications, count(DISTINCT pubversion) OVER slot AS n_versions
    FROM {sql.STORED_FACTS} WHERE opr_dt IS NOT NULL
    WINDOW slot AS (PARTITION BY report_name, market_run_id, opr_dt, opr_hr, opr_interval)
    QUALIFY row_number()
        OVER (slot ORDER BY publication_date DESC NULLS LAST, publication_id DESC) = 1
"""


def publication_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications by section, market and month, with subtotals."""
    return publications.publication_volume_rollup(
        *read_tables(spark, data_dir, *_FACTS)
    )


PUBLICATION_VOLUME_ROLLUP_SQL = f"""
    SELECT depth, if(depth > 0, feed_section, '*') AS feed_section,
        if(depth > 1, market_run_id, '*') AS market_run_id,
        if(depth > 2, coalesce(strftime(publication_date, '%Y-%m'), 'undated'), '*') AS pub_month,
        count(*) AS n_publications, count(DISTINCT report_name) AS n_reports,
        count(DISTINCT xref_id) AS n_members
    FROM {sql.STORED_FACTS}, unnest([0, 1, 2, 3]) depths(depth) GROUP BY 1, 2, 3, 4
"""


def publication_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the stored publication IDs and how many IDs in each appear in the feed."""
    return publications.publication_id_gaps(
        *read_tables(spark, data_dir, PUBLICATIONS, FEED_ROWS)
    )


PUBLICATION_ID_GAPS_SQL = """
    WITH gaps AS (
        SELECT lag(publication_id) OVER (ORDER BY publication_id) + 1 AS first_id,
            publication_id - 1 AS last_id
        FROM publications QUALIFY first_id <= last_id)
    SELECT first_id, last_id, last_id - first_id + 1 AS n_missing,
        count(DISTINCT publication_id) AS n_in_feed
    FROM gaps LEFT JOIN feed_rows ON publication_id BETWEEN first_id AND last_id GROUP BY ALL
"""


def check_member_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually set templates and priorities that drop tasks; count affected publications."""
    return quality.check_member_settings(
        *read_tables(spark, data_dir, REPORT_XREF, PUBLICATIONS)
    )


CHECK_MEMBER_SETTINGS_SQL = """
    WITH checked AS (
        SELECT xref_id, report_name, market_run_id,
            (SELECT count(*) FROM publications WHERE xref_id = m.xref_id) AS n_publications,
            priority NOT BETWEEN 1 AND 3 AS bad_priority,
            trim(sys_string, ' ') = '' AS blank_template,
            sys_string IS NULL AND (priority IS NOT NULL OR EXISTS (
                FROM report_xref WHERE sys_string IS NOT NULL
                    AND report_name = m.report_name AND market_run_id = m.market_run_id))
                AS no_template,
            EXISTS (
                FROM report_xref WHERE report_name <> m.report_name AND sys_string = m.sys_string
                    AND market_run_id = m.market_run_id AND pubversion = m.pubversion)
                AS shared_command
        FROM report_xref m)
    SELECT * EXCLUDE (broken) FROM checked
        UNPIVOT (broken FOR rule IN (bad_priority, blank_template, no_template, shared_command))
    WHERE broken
"""


def task_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's publications with a completed task, and break down the rest by reason."""
    return lineage.task_coverage(*read_tables(spark, data_dir, *_FACTS, TASK_LEDGER))


TASK_COVERAGE_SQL = f"""
    WITH sorted AS (
        SELECT report_name, market_run_id, CASE
            WHEN template IS NULL THEN 1
            WHEN '' || opr_dt || opr_hr || opr_interval || posted_at IS NULL THEN 2
            WHEN priority NOT BETWEEN 1 AND 3 THEN 3
            WHEN states IS NULL THEN 4
            WHEN list_contains(states, 'done') THEN 5
            WHEN list_has_any(states, ['pending', 'running']) THEN 6 ELSE 7 END AS verdict
        FROM {sql.with_commands(sql.STORED_FACTS)} LEFT JOIN (
            SELECT sys_string, source_posted_at, list(status) AS states
            FROM task_ledger GROUP BY ALL)
            USING (sys_string, source_posted_at))
    SELECT report_name, market_run_id, count(*) AS n_publications,
        count(*) FILTER (verdict = 1) AS no_template, count(*) FILTER (verdict = 2) AS incomplete,
        count(*) FILTER (verdict = 3) AS bad_priority,
        count(*) FILTER (verdict = 4) AS never_queued,
        count(*) FILTER (verdict = 5) AS done, count(*) FILTER (verdict = 6) AS active,
        count(*) FILTER (verdict = 7) AS failed
    FROM sorted GROUP BY ALL
"""


def task_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each task back to its source publications."""
    return lineage.task_lineage(*read_tables(spark, data_dir, *_FACTS, TASK_LEDGER))


TASK_LINEAGE_SQL = f"""
    SELECT DISTINCT ON (queue_id) queue_id, t.status,
        count(publication_id) OVER (PARTITION BY queue_id) AS n_sources,
        publication_id, xref_id, publication_date
    FROM task_ledger t
        LEFT JOIN {sql.with_commands(sql.STORED_FACTS)} USING (sys_string, source_posted_at)
    ORDER BY publication_id
"""


def publication_to_done_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency from publication to task completion, split into load and queue time."""
    return lineage.publication_to_done_latency(
        *read_tables(spark, data_dir, *_FACTS, TASK_LEDGER)
    )


PUBLICATION_TO_DONE_LATENCY_SQL = f"""
    WITH paired AS (
        SELECT DISTINCT ON (publication_id) t.market_run_id, t.priority,
            (epoch_us(posted_at) - epoch_us({sql.PUBLISHED_UTC})) / 1e6 AS loading,
            (epoch_us(completed_at) - epoch_us(posted_at)) / 1e6 AS queueing,
            (epoch_us(completed_at) - epoch_us({sql.PUBLISHED_UTC})) / 1e6 AS total
        FROM {sql.with_commands(sql.STORED_FACTS)} JOIN task_ledger t USING (sys_string, source_posted_at)
        WHERE t.status = 'done' AND total IS NOT NULL ORDER BY completed_at, queue_id)
    SELECT market_run_id, priority, count(*) AS n,
        avg(loading) AS avg_load_secs, avg(queueing) AS avg_queue_secs,
        {sql.percentile_sql("total", 50)} AS p50_total_secs, {sql.percentile_sql("total", 95)} AS p95_total_secs
    FROM paired GROUP BY 1, 2
"""
