"""Row count aggregations for logs and audit tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_value(column: str, *values: str) -> dict[str, Column]:
    """Map each of `values` to an aggregate that counts the rows where `column` equals it."""
    return {value: F.count(F.when(F.col(column) == value, 1)) for value in values}


def sum_counts(group_key: str, *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum all other columns by `group_key`. Columns with no values sum to 0."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name != group_key
    ]
    return combined.groupBy(group_key).agg(*sums)


def to_count_part(df: DataFrame, group_key: str, count_column: str) -> DataFrame:
    """Build an input for `sum_counts` that counts the rows of `df` as `count_column`."""
    return df.selectExpr(group_key, f"1 AS {count_column}")
