"""Many-to-one joins that handle key skew on the many side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.plans import skew

# Maximum on-disk size for broadcasting a dimension or feed table.
DIMENSION_BROADCAST_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is based on its file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key.

    Supports inner, left, left_semi and left_anti joins. The lookup table is broadcast if it is
    within the session's threshold. Otherwise both sides are shuffled and hot keys are salted.
    The salt is a row hash, so it is deterministic across task retries. Exact duplicates get the
    same salt, so `df` should not contain large numbers of them.

    Pass `like` to sample it for hot keys instead of `df` when `df` is expensive to compute.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    if estimate_size_bytes(lookup_df) <= sql_conf.autoBroadcastJoinThreshold():
        return df.join(F.broadcast(lookup_df), list(on), how)

    min_rows = skew.min_skewed_rows(df.sparkSession)
    sample = skew.draw_sample(
        df if like is None else like, skew.key_hash(on), min_rows=min_rows
    )
    hot_hashes = skew.find_hot_key_hashes(value for (value,) in sample)
    if not hot_hashes:
        return df.join(lookup_df, list(on), how)
    n_salts = F.when(
        skew.has_hash_in(on, hot_hashes), max(hot_hashes.values())
    ).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), n_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_dimension(
    df: DataFrame, dimension_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` with a higher broadcast threshold, for tables that don't grow with `df`."""
    if estimate_size_bytes(dimension_df) <= DIMENSION_BROADCAST_BYTES:
        return df.join(F.broadcast(dimension_df), list(on), how)
    return lookup_join(df, dimension_df, on, how)


def filter_to_batch_range(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter `stored_df` to rows where `column` is within the batch's min/max range.

    The bounds are pushed down to the Parquet scan, so a small batch skips most historical data.
    """
    min_value, max_value = (
        batch_df.agg(agg_fn(column)).scalar() for agg_fn in (F.min, F.max)
    )
    return stored_df.filter(F.col(column).between(min_value, max_value))
