"""Stage incoming rows as dimension members and facts, with first-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.rules import all_not_null, broken_rules, null_rules
from feedledger.plans.joins import lookup_dimension, filter_to_batch_range
from feedledger.plans.keys import aggregate_per_key, first_per_key, with_sequential_ids
from feedledger.schemas import ARRIVAL_ORDER, NATURAL_KEY, REPORT_XREF, STAGING_KEY


def is_valid() -> Column:
    """Return a predicate for rows with a complete natural key and a publication id."""
    return all_not_null(STAGING_KEY)


def valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass validation."""
    return df.filter(is_valid())


def invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their violations in `broken_rules`."""
    return df.filter(~is_valid()).withColumn(
        "broken_rules", broken_rules(null_rules(STAGING_KEY))
    )


def dedup_staging(df: DataFrame) -> DataFrame:
    """Keep the first valid row per natural key and publication id within each batch."""
    return _first_per_batch(valid_rows(df), NATURAL_KEY)


def _first_per_batch(df: DataFrame, member_key: Sequence[str]) -> DataFrame:
    """Keep the first row per publication id and `member_key` within each batch.

    The non-key columns are fixed-width, so this runs as a hash aggregation with no sort.
    """
    dedup_key = ["publication_id", "posted_at", *member_key]
    first_values = [
        F.min_by(name, "seq").alias(name)
        for name in df.columns
        if name not in dedup_key
    ]
    return aggregate_per_key(df, dedup_key, *first_values).select(*df.columns)


def dedup_by_publication_id(
    df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per publication id, ordered by `order_cols`."""
    return first_per_key(df, ["publication_id"], order_cols)


def get_unmatched_rows(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return valid rows whose natural key is not in the dimension."""
    existing_keys = dimension.select(*NATURAL_KEY)
    return lookup_dimension(valid_rows(df), existing_keys, NATURAL_KEY, "left_anti")


def new_dimension_members(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return natural keys not in the dimension, with first-seen time and publication count."""
    return (
        get_unmatched_rows(df, dimension)
        .groupBy(*NATURAL_KEY)
        .agg(
            F.min("posted_at").alias("first_posted_at"),
            F.count_distinct("publication_id").alias("n_publications"),
        )
    )


def find_missing_dimension_keys(
    df: DataFrame, dimension: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each natural key not in the dimension, with the `order_cols` of its first row."""
    unmatched_df = get_unmatched_rows(df, dimension).select(*NATURAL_KEY, *order_cols)
    return first_per_key(unmatched_df, NATURAL_KEY, order_cols)


def get_invalid_and_new_key_rows(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return all invalid rows, plus the first valid row per natural key not in the dimension."""
    members = dimension.select(*NATURAL_KEY, "xref_id")
    invalid_or_new_df = (
        lookup_dimension(df, members, NATURAL_KEY, "left")
        .filter(F.isnull("xref_id") | ~is_valid())
        .withColumn("_kept_apart", F.when(~is_valid(), F.struct(*ARRIVAL_ORDER)))
    )
    deduped_df = first_per_key(
        invalid_or_new_df, [*NATURAL_KEY, "_kept_apart"], ARRIVAL_ORDER
    )
    return deduped_df.selectExpr(*df.columns)


def build_dimension_members(
    keys: DataFrame, last_id: Column, max_rows: int | None = None
) -> DataFrame:
    """Build unconfigured members from distinct keys, with surrogate ids above `last_id`."""
    setting_types = REPORT_XREF.pick("sys_string", "priority")
    null_settings = {
        name: F.lit(None).cast(data_type) for name, data_type in setting_types.items()
    }
    return with_sequential_ids(
        keys, NATURAL_KEY, "xref_id", last_id, max_rows
    ).withColumns(null_settings)


def resolve_dimension_keys(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace the natural key with the surrogate key `xref_id`, dropping unmatched rows."""
    members = dimension.select(*NATURAL_KEY, "xref_id")
    return lookup_dimension(df, members, NATURAL_KEY).drop(*NATURAL_KEY)


def staged_facts(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Deduplicate like `dedup_staging`, but resolve keys first to avoid shuffling strings."""
    return _first_per_batch(
        resolve_dimension_keys(valid_rows(df), dimension), ["xref_id"]
    )


def get_new_publications(
    df: DataFrame, existing_df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per publication id not in `existing_df`, with no lookback limit."""
    deduped_df = dedup_by_publication_id(df, order_cols)
    return deduped_df.join(
        _stored_ids_in_range(existing_df, df), "publication_id", "left_anti"
    )


def new_facts(
    df: DataFrame,
    dimension: DataFrame,
    facts: DataFrame,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the fact rows to insert. Keys are resolved first to avoid shuffling strings."""
    deduped_df = dedup_by_publication_id(
        resolve_dimension_keys(valid_rows(df), dimension), order_cols
    )
    return deduped_df.join(
        _stored_ids_in_range(facts, df), "publication_id", "left_anti"
    )


def _stored_ids_in_range(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return filter_to_batch_range(
        existing_df.select("publication_id"), batch_df, "publication_id"
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *columns: str | Column
) -> DataFrame:
    """Enrich facts with dimension `columns`, dropping facts that have no matching member."""
    return lookup_dimension(facts, dimension.select("xref_id", *columns), ["xref_id"])
