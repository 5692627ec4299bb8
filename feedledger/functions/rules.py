"""Row-level validation rules, defined as a mapping from rule name to violation condition."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = dict[str, Column]


def all_not_null(columns: Sequence[str]) -> Column:
    """True if none of `columns` is null. Supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def null_rules(columns: Sequence[str]) -> Rules:
    """Build a not-null rule named `null_<column>` for each required column."""
    return {f"null_{name}": F.isnull(name) for name in columns}


def broken_rules(rules: Rules) -> Column:
    """Return the names of the rules that a row violates, in the order given."""
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *[
            F.when(is_violated, F.array(F.lit(name))).otherwise(empty_array)
            for name, is_violated in rules.items()
        ]
    )
