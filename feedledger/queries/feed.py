"""Queries that clean, validate and profile the source feed."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators import deliveries, linking, normalize, quality, staging
from feedledger.queries import shared_sql as sql
from feedledger.queries.export import read, read_tables
from feedledger.schemas import FEED_RECORDS, FEED_ROWS, PUBLICATIONS, REPORT_XREF


def canonicalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map records with varying headers to the ten canonical string columns."""
    records_df = normalize.canonicalize_columns(read(spark, data_dir, FEED_RECORDS))
    return records_df.select("seq", *normalize.FEED_COLUMNS)


CANONICALIZE_COLUMNS_SQL = f"""
    SELECT seq, {sql.KEY}, publication_id, {sql.VALUES} FROM {sql.TEXT_RECORDS}
"""


def normalize_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string records to typed rows, setting invalid values to null."""
    records_df = normalize.normalize_publications(read(spark, data_dir, FEED_RECORDS))
    return records_df.select(*FEED_ROWS.columns)


NORMALIZE_PUBLICATIONS_SQL = (
    f"SELECT * EXCLUDE (header, cells) FROM {sql.TYPED_RECORDS}"
)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source header variant, its canonical column and when it was first and last seen."""
    return quality.header_drift(read(spark, data_dir, FEED_RECORDS))


HEADER_DRIFT_SQL = f"""
    WITH names AS (SELECT *, unnest(list_distinct(header)) AS name FROM feed_records),
    known AS (SELECT unnest(split('{sql.KEY}, publication_id, {sql.VALUES}', ', ')) AS maps_to)
    SELECT name, maps_to, count(*) AS n_records, count(DISTINCT posted_at) AS n_batches,
        min(posted_at) AS first_seen, max(posted_at) AS last_seen,
        count(*) FILTER (len([h FOR h IN header IF lower(h) = lower(name)]) > 1) AS n_colliding
    FROM names LEFT JOIN known ON lower(name) IN (maps_to, replace(maps_to, '_', ''))
    GROUP BY name, maps_to
"""


def coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values that lenient casts coerce to null, per day and typed column."""
    return quality.coercion_profile(read(spark, data_dir, FEED_RECORDS))


COERCION_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT posted_at::DATE AS load_day, '{name}' AS column_name,
        count(*) FILTER (missing) AS n_missing, count(typed) AS n_parsed,
        count(*) FILTER (NOT missing AND typed IS NULL) AS n_unparsed,
        min({name}) FILTER (NOT missing AND typed IS NULL) AS example
    FROM (
        SELECT *, coalesce({name}, '') IN ('', 'NULL') AS missing, {cast_expr} AS typed
        FROM {sql.TEXT_RECORDS})
    GROUP BY load_day
    """ for name, cast_expr in sql.CAST_EXPRESSIONS.items())


def check_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a null required column or a duplicate key within their batch."""
    return quality.check_feed_constraints(read(spark, data_dir, FEED_ROWS))


CHECK_FEED_CONSTRAINTS_SQL = f"""
    SELECT seq, 'null_' || name AS rule, posted_at
    FROM (SELECT seq, posted_at, {sql.KEY}, publication_id::TEXT AS publication_id FROM feed_rows)
        UNPIVOT INCLUDE NULLS (value FOR name IN ({sql.KEY}, publication_id))
    WHERE value IS NULL
    UNION ALL
    SELECT seq, 'repeated_key', posted_at FROM {sql.VALID_ROWS}
    QUALIFY seq > min(seq) OVER (PARTITION BY posted_at, publication_id, {sql.KEY})
    UNION ALL
    SELECT seq, 'id_under_second_key', posted_at FROM {sql.VALID_ROWS}
    QUALIFY [{sql.KEY}] <> first([{sql.KEY}])
        OVER (PARTITION BY posted_at, publication_id ORDER BY seq)
"""


def dedup_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch, keeping the first row per natural key and publication id."""
    return staging.dedup_staging(read(spark, data_dir, FEED_ROWS))


DEDUP_STAGING_SQL = f"""
    SELECT DISTINCT ON (posted_at, {sql.KEY}, publication_id) * FROM {sql.VALID_ROWS} ORDER BY seq
"""


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered natural keys missing from the dimension, which need manual configuration."""
    return staging.new_dimension_members(
        *read_tables(spark, data_dir, FEED_ROWS, REPORT_XREF)
    )


NEW_DIMENSION_MEMBERS_SQL = f"""
    SELECT {sql.KEY}, min(posted_at) AS first_posted_at,
        count(DISTINCT publication_id) AS n_publications
    FROM {sql.VALID_ROWS} ANTI JOIN report_xref USING ({sql.KEY}) GROUP BY ALL
"""


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that match a dimension member, in the fact table schema."""
    feed_df, dimension_df = read_tables(spark, data_dir, FEED_ROWS, REPORT_XREF)
    return staging.staged_facts(feed_df, dimension_df).select(
        "seq", *PUBLICATIONS.columns
    )


RESOLVE_DIMENSION_KEYS_SQL = f"""
    SELECT seq, publication_id, xref_id, {sql.VALUES}, posted_at
    FROM ({DEDUP_STAGING_SQL}) JOIN report_xref USING ({sql.KEY})
"""


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redeliveries that modify a publication and are therefore dropped on load."""
    return deliveries.ignored_revisions(read(spark, data_dir, FEED_ROWS))


_CHANGED = ", ".join(
    f"if(later.{name} IS DISTINCT FROM original.{name}, '{name}', NULL)"
    for name in f"{sql.KEY}, {sql.VALUES}".split(", ")
)

IGNORED_REVISIONS_SQL = f"""
    SELECT later.seq, publication_id, original.seq AS first_seq, later.posted_at,
        concat_ws(',', {_CHANGED}) AS changed_columns
    FROM {sql.VALID_ROWS} later JOIN {sql.FIRST_DELIVERIES} original USING (publication_id)
    WHERE changed_columns <> ''
"""


def late_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publications that first arrived more than two hours behind the newest one seen."""
    return deliveries.late_publications(read(spark, data_dir, FEED_ROWS))


LATE_PUBLICATIONS_SQL = f"""
    WITH firsts AS {sql.FIRST_DELIVERIES},
    marked AS (
        SELECT publication_id, report_name, market_run_id, posted_at, publication_date,
            (SELECT max(publication_date) FROM firsts WHERE posted_at < f.posted_at)
                AS newest_before
        FROM firsts f)
    SELECT *, (epoch_us(newest_before) - epoch_us(publication_date)) / 6e7 AS minutes_behind
    FROM marked WHERE minutes_behind > 120
"""


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed publications and refetched duplicates for several lookback windows."""
    return deliveries.lookback_tradeoff(read(spark, data_dir, FEED_ROWS))


LOOKBACK_TRADEOFF_SQL = f"""
    WITH dated AS (
        SELECT *, row_number()
            OVER (PARTITION BY publication_id ORDER BY posted_at, seq) = 1 AS is_first
        FROM {sql.VALID_ROWS} WHERE publication_date IS NOT NULL),
    marked AS (
        SELECT *,
            (SELECT max(publication_date) FROM dated WHERE is_first AND posted_at < d.posted_at)
                AS newest
        FROM dated d),
    tried AS (
        SELECT *, coalesce(publication_date >= newest - to_minutes(lookback_minutes), true)
            AS inside
        FROM unnest([0, 30, 60, 120, 240, 720, 1440]) choices(lookback_minutes)
            LEFT JOIN marked ON true)
    SELECT lookback_minutes, count(*) FILTER (is_first AND inside) AS caught,
        count(*) FILTER (is_first AND NOT inside) AS missed,
        count(*) FILTER (NOT is_first AND inside) AS repeats_fetched
    FROM tried GROUP BY ALL
"""


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered publications against stored publications, per feed."""
    feed_df, facts_df, dimension_df = read_tables(
        spark, data_dir, FEED_ROWS, PUBLICATIONS, REPORT_XREF
    )
    return deliveries.reconcile_feed_with_store(feed_df, facts_df, dimension_df)


RECONCILE_FEED_WITH_STORE_SQL = f"""
    WITH sent AS (
        SELECT *, [{sql.KEY}] AS key, row({sql.VALUES}) AS content FROM {sql.FIRST_DELIVERIES}),
    kept AS (
        SELECT publication_id, xref_id, [{sql.KEY}] AS key, row({sql.VALUES}) AS content
        FROM publications LEFT JOIN report_xref USING (xref_id)),
    compared AS (
        SELECT report_name, market_run_id,
            CASE WHEN xref_id IS NULL THEN 1 WHEN sent.key IS DISTINCT FROM kept.key THEN 2
                WHEN sent.content IS DISTINCT FROM kept.content THEN 3 ELSE 4 END AS verdict
        FROM sent LEFT JOIN kept USING (publication_id))
    SELECT report_name, market_run_id, count(*) AS delivered,
        count(*) FILTER (verdict = 1) AS missing, count(*) FILTER (verdict = 2) AS other_key,
        count(*) FILTER (verdict = 3) AS other_values, count(*) FILTER (verdict = 4) AS matching
    FROM compared GROUP BY ALL
"""


def linked_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group natural keys that share publications, to find reports that lost their template."""
    return linking.linked_natural_keys(
        *read_tables(spark, data_dir, FEED_ROWS, REPORT_XREF)
    )


LINKED_NATURAL_KEYS_SQL = f"""
    WITH RECURSIVE keys AS (SELECT {sql.KEY}, min(seq) AS node FROM {sql.VALID_ROWS} GROUP BY ALL),
    uses AS (
        SELECT DISTINCT publication_id, node FROM {sql.VALID_ROWS} JOIN keys USING ({sql.KEY})),
    links AS (
        SELECT DISTINCT a.node AS reached, b.node AS next
        FROM uses a JOIN uses b USING (publication_id)),
    reach AS (
        SELECT node, node AS reached FROM keys
        UNION SELECT node, next FROM reach JOIN links USING (reached))
    SELECT {sql.KEY}, group_seq, count(*) OVER linked AS group_size,
        sys_string IS NOT NULL AS has_template,
        count(sys_string) OVER linked > 0 AS group_has_template
    FROM keys JOIN (SELECT node, min(reached) AS group_seq FROM reach GROUP BY node) USING (node)
        LEFT JOIN report_xref USING ({sql.KEY})
    WINDOW linked AS (PARTITION BY group_seq)
"""
