"""Normalize CSV records into typed rows, handling schema drift in the headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.parsing import parse
from feedledger.functions.rules import broken_rules, null_rules
from feedledger.schemas import FEED_ROWS, PUBLISHED_VALUES, STAGING_KEY

FEED_COLUMNS = (*STAGING_KEY, *PUBLISHED_VALUES)
TYPED_COLUMNS = FEED_ROWS.pick("publication_id", *PUBLISHED_VALUES)

# Fallback header name for each column: the column name without underscores.
COMPACT_COLUMN_NAMES = {
    name: name.replace("_", "") for name in FEED_COLUMNS if "_" in name
}

# Maps canonical column names to source-specific header names.
Aliases = Mapping[str, Sequence[str]]
NO_ALIASES: Aliases = MappingProxyType({})


def canonicalize_columns(
    records: DataFrame, aliases: Aliases = NO_ALIASES
) -> DataFrame:
    """Add the ten feed columns as strings, extracted from each record's `header` and `cells`.

    Header matching is case-insensitive and uses the last occurrence of a duplicate name. A column
    whose cell is missing or empty falls back to its name without underscores. If it is still null,
    it takes the first non-null cell among its `aliases`.
    """
    # A comma-separated string is much faster to search than an array. Reversing the header makes
    # the search find the last occurrence, and a miss indexes just past the named cells (null).
    searchable = records.selectExpr(
        "*",
        "lower(concat_ws(',', reverse(transform(header, n -> replace(n, ',', '%2c'))))) AS _names",
        "slice(cells, 1, size(header)) AS _named_cells",
        "size(header) AS _width",
    )

    def build_cell_expr(header_name: str) -> str:
        search_key = header_name.lower().replace(",", "%2c")
        return f"get(_named_cells, _width - find_in_set({_sql_string_literal(search_key)}, _names))"

    def build_column_expr(name: str) -> str:
        primary = build_cell_expr(name)
        candidates = (
            [f"nullif({primary}, '')", build_cell_expr(COMPACT_COLUMN_NAMES[name])]
            if name in COMPACT_COLUMN_NAMES
            else [primary]
        )
        alias_names = aliases.get(name, [])
        alias_names = [alias_names] if isinstance(alias_names, str) else alias_names
        return f"coalesce({', '.join([*candidates, *map(build_cell_expr, alias_names)])}) AS {name}"

    return searchable.selectExpr(
        *records.columns, *map(build_column_expr, FEED_COLUMNS)
    )


def normalize_publications(
    records: DataFrame, aliases: Aliases = NO_ALIASES
) -> DataFrame:
    """Add the ten feed columns, parsed to their data types. Unparseable values become null."""
    typed_cols = {
        name: parse(F.col(name), data_type) for name, data_type in TYPED_COLUMNS.items()
    }
    return canonicalize_columns(records, aliases).withColumns(typed_cols)


def validate_records(records: DataFrame, aliases: Aliases = NO_ALIASES) -> DataFrame:
    """Normalize records and add `broken_rules`, which is empty if the record can be loaded."""
    rules = {
        "surplus_cells": F.size("cells") > F.size("header"),
        **null_rules(STAGING_KEY),
    }
    return normalize_publications(records, aliases).withColumn(
        "broken_rules", broken_rules(rules)
    )


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
