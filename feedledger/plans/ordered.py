"""Running totals, neighbouring values and exact ranks over ordered groups of any size.

A standard window sorts each group in a single task. This module range-partitions oversized
groups, or a whole table, into slices. Each slice evaluates its own window and merges in a
carry-over: one row per slice that aggregates the other slices of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedledger.plans import skew

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_SAMPLES_PER_SHARED_SLICE = 2


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate of `value`. `merge` combines a slice's result with its carry-over."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    scope: Literal["before", "after", "all"]

    def frame(self, group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window spec for this aggregate's scope."""
        # Spark computes growing frames in one pass, so "after" is "before" in reverse order.
        direction = F.desc if self.scope == "after" else F.asc
        end = Window.unboundedFollowing if self.scope == "all" else -1
        window = Window.partitionBy(*group_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, end)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> WindowAggregate:
    """Sum `value` over the preceding rows in the group, defaulting to 0."""
    return WindowAggregate(value, F.sum, _null_safe_add, "before")


def count_before(condition: Column | None = None) -> WindowAggregate:
    """Count the preceding rows in the group, optionally only those matching `condition`."""
    return sum_before(F.lit(1) if condition is None else condition.cast("int"))


def group_sum(value: Column) -> WindowAggregate:
    """Sum `value` over the whole group. A slice's carry-over already includes its own rows."""
    return WindowAggregate(
        value, F.sum, lambda local, carry: F.coalesce(carry, local), "all"
    )


def group_min(value: Column) -> WindowAggregate:
    """Compute the minimum of `value` over the whole group."""
    return WindowAggregate(value, F.min, F.least, "all")


def max_before(value: Column) -> WindowAggregate:
    """Compute the maximum of `value` over the preceding rows in the group."""
    return WindowAggregate(value, F.max, F.greatest, "before")


def min_after(value: Column) -> WindowAggregate:
    """Compute the minimum of `value` over the following rows in the group."""
    return WindowAggregate(value, F.min, F.least, "after")


class OrderedGroups:
    """Groups defined by `group_by` (the whole table if empty), sorted ascending by `order_by`.

    `like` is sampled to choose slice boundaries. It can be any DataFrame with the same
    distribution as the rows to scan, such as their source before an expensive transformation.
    Rows that tie on `order_by` stay in one slice, so `order_by` should end with an id column.
    """

    def __init__(
        self, like: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ):
        self.by = list(group_by)
        self.order = list(order_by)
        position = F.struct(skew.key_hash(group_by).alias("_group"), *order_by)
        ((_, position_type),) = like.select(position).dtypes
        self._position = position.cast(position_type)
        self._cuts_type = f"array<{position_type}>"

        min_rows = skew.min_skewed_rows(like.sparkSession) if group_by else 1
        position_json = F.to_json(position, _JSON_OPTIONS)
        positions = skew.draw_sample(like, position, position_json, min_rows=min_rows)
        sample = [(pos["_group"], pos_json) for pos, pos_json in positions]
        self.is_even = not skew.find_hot_key_hashes(group for group, _ in sample)
        distinct_sample = list(dict.fromkeys(sample))
        self._hot = skew.find_hot_key_hashes(group for group, _ in distinct_sample)
        # Slices of hot groups share tasks with other groups, so they are kept smaller.
        step = _SAMPLES_PER_SHARED_SLICE if group_by else skew.SAMPLES_PER_TASK
        self._cuts = [bound for group, bound in distinct_sample if group in self._hot][
            step::step
        ]
        self.any_cut = bool(self._cuts)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Drop duplicate rows, sharing the scan's shuffle unless a group is skewed."""
        return (
            rows.repartition(*self.by) if self.by and self.is_even else rows
        ).distinct()

    def with_slice(self, rows: DataFrame, column: str) -> DataFrame:
        """Add `column` with each row's ordered slice index, or null if its group is not split."""
        if self.by and not self.any_cut:
            return rows.withColumn(column, F.expr("int(NULL)"))
        # Binary search over the slice boundaries, unrolled so that it stays in generated code.
        # Each step handles one level of the search tree and appends one bit to the slice index.
        search_df = rows.withColumns({"_position": self._position, column: F.lit(0)})
        next_index = F.expr(
            f"{column} * 2 + if(get(_level, {column}) <= _position, 1, 0)"
        )
        for bit in reversed(range(max(len(self._cuts), 1).bit_length())):
            bounds = ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            level = F.from_json(F.lit(f"[{bounds}]"), self._cuts_type, _JSON_OPTIONS)
            search_df = search_df.withColumn("_level", level).withColumn(
                column, next_index
            )
        return search_df.select(
            *rows.columns, F.when(self.is_cut(), F.col(column)).alias(column)
        )

    def scan(self, rows: DataFrame, **measures: WindowAggregate) -> DataFrame:
        """Add one column per measure. Rows in split groups are read twice.

        Without grouping columns, the output has one slice per partition, so it is written in order.
        """
        sliced_df = self.with_slice(rows, "_slice")
        df = (
            sliced_df
            if self.by
            else sliced_df.repartitionById(len(self._cuts) + 1, "_slice")
        )
        carries = dict.fromkeys(measures, F.lit(None))
        if self.any_cut:
            join_condition = F.struct(*self.by, "_slice") == F.col("_carried_to")
            # Safe to broadcast: at most two rows per sampled boundary, regardless of input size.
            df = df.join(
                F.broadcast(self._carries(sliced_df, measures)), join_condition, "left"
            )
            carries = {name: F.col(f"_carried_{name}") for name in measures}

        def build_total(name: str, measure: WindowAggregate) -> Column:
            window = measure.frame([*self.by, "_slice"], self.order)
            return measure.merge(
                measure.aggregate(measure.value).over(window), carries[name]
            )

        totals = [
            build_total(name, measure).alias(name) for name, measure in measures.items()
        ]
        return df.select(*rows.columns, *totals)

    def is_cut(self) -> Column:
        """Return a predicate matching rows in split groups, assuming there is at least one."""
        return skew.has_hash_in(self.by, self._hot) if self.by else F.lit(True)

    def _carries(
        self, sliced_df: DataFrame, measures: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices in its group, per measure."""
        # Treat an ungrouped table as one explicit group to avoid Spark's unpartitioned window
        # warning. The window here has only one row per slice.
        group = F.min(skew.key_hash(self.by)).alias("_group")
        totals = [
            agg.aggregate(agg.value).alias(name) for name, agg in measures.items()
        ]
        totals_df = (
            sliced_df.filter(self.is_cut())
            .groupBy(*self.by, "_slice")
            .agg(group, *totals)
        )

        def build_carry(name: str, measure: WindowAggregate) -> Column:
            window = measure.frame([*self.by, "_group"], ["_slice"])
            return measure.aggregate(F.col(name)).over(window).alias(f"_carried_{name}")

        slice_key = F.struct(*self.by, "_slice").alias("_carried_to")
        return totals_df.select(slice_key, *starmap(build_carry, measures.items()))


def scan(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowAggregate,
) -> DataFrame:
    """Run `OrderedGroups.scan`, sampling `rows` directly. Use when `rows` is cheap to read."""
    return OrderedGroups(rows, group_by, order_by).scan(rows, **measures)


def with_ranks(
    rows: DataFrame, group_by: Sequence[str], column: str, tiebreaker: str
) -> DataFrame:
    """Add the per-group rank and count of `column` for `exact_percentile`, ignoring nulls."""
    non_null = F.isnotnull(column).cast("int")
    return scan(
        rows,
        group_by,
        [column, tiebreaker],
        _smaller=sum_before(non_null),
        _size=group_sum(non_null),
    )


def exact_percentile(column: str, percent: int) -> Column:
    """Aggregate `with_ranks` output to the value at ascending rank ceil(percent / 100 * n)."""
    return F.min(
        F.when(F.expr(f"(_smaller + 1) * 100 >= _size * {percent}"), F.col(column))
    )
