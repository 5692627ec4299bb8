"""Per-key aggregation, deduplication and surrogate id assignment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.plans.ordered import count_before, scan
from feedledger.plans.skew import (
    MIN_ROWS_PER_TASK,
    draw_sample,
    has_hash_in,
    find_hot_key_hashes,
    key_hash,
)

# Approximate maximum number of keys in each task's hash table in `aggregate_per_key`.
KEYS_PER_TASK = 250_000


def aggregate_per_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by a high-cardinality key while keeping task sizes bounded.

    Spark's map-side partial aggregation would build a hash table as large as the uncompressed
    input partition, which only benefits hot keys. All other keys are repartitioned first, with
    the partition count scaled to the row count. This eagerly counts and samples `df` unless it
    is streaming.
    """
    if df.isStreaming or (n_rows := df.count()) <= KEYS_PER_TASK:
        return df.groupBy(*key).agg(*aggregates)
    n_tasks = max(
        -(-n_rows // KEYS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )

    def repartition_and_aggregate(input_df: DataFrame) -> DataFrame:
        # Repartitioning by the key itself would cause a second shuffle if a key column is constant.
        assigned_df = input_df.withColumn(
            "_task", F.pmod(key_hash(key), n_tasks).cast("int")
        )
        grouped = assigned_df.repartitionById(n_tasks, "_task").groupBy("_task", *key)
        return grouped.agg(*aggregates).drop("_task")

    sample = draw_sample(df, key_hash(key), min_rows=KEYS_PER_TASK, n_rows=n_rows)
    hot_hashes = find_hot_key_hashes(value for (value,) in sample)
    if not hot_hashes:
        return repartition_and_aggregate(df)
    is_hot = has_hash_in(key, hot_hashes)
    return repartition_and_aggregate(df.filter(~is_hot)).union(
        df.filter(is_hot).groupBy(*key).agg(*aggregates)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus `aggregates` over all rows for that key.

    Hot keys are reduced to one row per input partition before the shuffle.
    """
    if aggregates:
        return _aggregate_with_row(df, key, F.min_by, order_by, aggregates)
    return _top_row(df, key, [F.asc(name) for name in order_by])


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row. Nulls in `order_by` sort lowest."""
    if aggregates:
        return _aggregate_with_row(df, key, F.max_by, order_by, aggregates)
    return _top_row(df, key, [F.desc(name) for name in order_by])


def _top_row(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the top row per key. Spark plans a `WindowGroupLimit` before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _aggregate_with_row(
    df: DataFrame,
    key: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in key])
    aggregated_df = df.groupBy(*key).agg(
        select_row(values, F.struct(*order_by)).alias("_row"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    columns = [name if name in key else f"_row.{name}" for name in df.columns]
    return aggregated_df.select(*columns, *aggregates)


def with_sequential_ids(
    df: DataFrame,
    key: Sequence[str],
    id_column: str,
    offset: Column,
    max_rows: int | None = None,
) -> DataFrame:
    """Add `id_column` with consecutive ids in key order, starting at `max(offset, 0) + 1`.

    Ids are deterministic for a given set of keys, regardless of input size or partitioning.
    `max_rows` is any upper bound on the row count; if it is small, `df` is read only once.
    """
    if is_small(max_rows):
        coalesced_df = df.coalesce(1).withColumn("_task", F.spark_partition_id())
        row_number = F.row_number().over(Window.partitionBy("_task").orderBy(*key))
        ranked_df = coalesced_df.withColumn("_earlier", row_number - 1).drop("_task")
    else:
        ranked_df = scan(df, [], key, _earlier=count_before())
    new_id = F.greatest(offset, F.lit(0)).cast("bigint") + F.col("_earlier") + 1
    return ranked_df.withColumn(id_column, new_id).drop("_earlier")


def is_small(max_rows: int | None) -> bool:
    """Return whether the row count is known to be small enough for a single task."""
    return max_rows is not None and max_rows <= MIN_ROWS_PER_TASK
