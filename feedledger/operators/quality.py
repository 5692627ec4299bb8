"""Data quality checks on incoming and stored data, in place of database constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import lifecycle
from feedledger.functions.parsing import parse
from feedledger.functions.rules import all_not_null, broken_rules, null_rules
from feedledger.operators.normalize import (
    FEED_COLUMNS,
    COMPACT_COLUMN_NAMES,
    TYPED_COLUMNS,
    canonicalize_columns,
)
from feedledger.operators.staging import invalid_rows, valid_rows
from feedledger.plans.joins import lookup_join, lookup_dimension
from feedledger.plans.ordered import group_min, max_before, scan
from feedledger.plans.scratch import materialize
from feedledger.policy import STATUSES
from feedledger.schemas import FEED, NATURAL_KEY, TASK_LEDGER, TASK_DEDUP_KEY


def check_feed_constraints(df: DataFrame) -> DataFrame:
    """Return one row per input row and violated rule.

    In addition to the null checks, `repeated_key` flags duplicates within a batch, and
    `id_under_second_key` flags rows whose id first appeared in that batch under a different
    natural key.
    """
    batch_key = ["publication_id", "posted_at"]
    key = F.col("key")
    # Duplicate ids are rare within a batch. Finding them first avoids shuffling most string data.
    id_counts = df.dropna(subset="publication_id").groupBy(*batch_key).count()
    duplicate_ids = materialize(id_counts.filter("count > 1").drop("count"))
    valid_df = valid_rows(df).select(
        "seq", *batch_key, F.struct(*NATURAL_KEY).alias("key")
    )
    duplicates = materialize(
        lookup_join(valid_df, duplicate_ids, batch_key, "left_semi", like=df)
    )

    scan_aggs = {
        "previous_key": max_before(key),
        "first": group_min(F.struct("seq", key)),
    }
    rules = {
        "repeated_key": key == F.col("previous_key"),
        "id_under_second_key": key != F.col("first.key"),
    }
    scanned_df = scan(duplicates, batch_key, ["key", "seq"], **scan_aggs)
    return (
        scanned_df.withColumn("broken_rules", broken_rules(rules))
        .unionByName(invalid_rows(df), allowMissingColumns=True)
        .select("seq", F.explode("broken_rules").alias("rule"), "posted_at")
    )


def check_ledger_constraints(ledger: DataFrame) -> DataFrame:
    """Count violating rows per task id and rule. Supports ledgers with or without `priority`."""
    rules = {
        **null_rules(TASK_LEDGER.required),
        "bad_status": ~lifecycle.has_status(*STATUSES),
    }
    if "priority" in ledger.columns:
        priority = F.col("priority")
        rules["bad_priority"] = priority.isNull() | ~lifecycle.is_known_priority(
            priority
        )
    # Every row counts towards `repeated_id`, which is only a violation if the count exceeds one.
    flagged_rules = broken_rules({**rules, "repeated_id": F.lit(True)})
    violations_by_id = (
        ledger.select("queue_id", F.explode(flagged_rules).alias("rule"))
        .groupBy("queue_id", "rule")
        .agg(F.count("*").alias("n_rows"))
        .filter("rule <> 'repeated_id' OR n_rows > 1")
    )

    active_tasks = ledger.filter(lifecycle.is_active() & all_not_null(TASK_DEDUP_KEY))
    key_counts = active_tasks.groupBy(*TASK_DEDUP_KEY, "queue_id").agg(
        F.count("*").alias("n_rows")
    )
    duplicate_keys = (
        key_counts.groupBy(*TASK_DEDUP_KEY)
        .agg(F.sum("n_rows").alias("total"))
        .filter("total > 1")
    )
    active_duplicates = (
        lookup_join(
            key_counts, duplicate_keys, TASK_DEDUP_KEY, "left_semi", like=active_tasks
        )
        .groupBy("queue_id")
        .agg(F.lit("active_twin").alias("rule"), F.sum("n_rows").alias("n_rows"))
    )
    return violations_by_id.unionByName(active_duplicates)


def check_member_settings(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per member and suspect setting, with the number of affected publications.

    `bad_priority` causes a load to reject the member's tasks. `blank_template` produces commands
    with no executable. `no_template` flags a member that queues no tasks even though it has a
    priority or its feed has templates. `shared_command` means another report renders the same
    commands, so either report's tasks can be dropped as duplicates of the other's.
    """
    command_key = ["sys_string", "market_run_id", "pubversion"]
    configured_df = dimension.filter(F.isnotnull("sys_string"))
    template_counts = configured_df.groupBy(*FEED).agg(
        F.count("*").alias("n_templates")
    )
    report_counts = configured_df.groupBy(*command_key).agg(
        F.count_distinct("report_name").alias("n_reports")
    )
    expects_template = F.isnotnull("priority") | F.isnotnull("n_templates")
    rules = {
        "bad_priority": ~lifecycle.is_known_priority(F.col("priority")),
        "blank_template": F.trim("sys_string") == "",
        "no_template": F.isnull("sys_string") & expects_template,
        "shared_command": F.col("n_reports") > 1,
    }
    enriched_df = lookup_dimension(dimension, template_counts, FEED, "left")
    return (
        lookup_dimension(enriched_df, report_counts, command_key, "left")
        .select("xref_id", *FEED, F.explode(broken_rules(rules)).alias("rule"))
        .join(
            facts.groupBy("xref_id").agg(F.count("*").alias("n_publications")),
            "xref_id",
            "left",
        )
        .fillna({"n_publications": 0})
    )


def header_drift(records: DataFrame) -> DataFrame:
    """Report each observed header spelling, its canonical column and its collision count."""
    lower_name = F.lower("name")
    name_pairs = [(name, name) for name in FEED_COLUMNS]
    name_pairs += [
        (compact_name, name) for name, compact_name in COMPACT_COLUMN_NAMES.items()
    ]
    column_map = F.create_map(
        *[F.lit(text) for pair in sorted(name_pairs) for text in pair]
    )
    has_collision = (
        F.size("all_lowered") - F.size(F.array_remove("all_lowered", lower_name)) > 1
    )
    return (
        records.groupBy("header", "posted_at")
        .count()
        .withColumn("all_lowered", F.expr("transform(header, name -> lower(name))"))
        .withColumn("name", F.explode(F.array_distinct("header")))
        .groupBy("name")
        .agg(
            F.try_element_at(column_map, lower_name).alias("maps_to"),
            F.sum("count").alias("n_records"),
            F.count_distinct("posted_at").alias("n_batches"),
            F.min("posted_at").alias("first_seen"),
            F.max("posted_at").alias("last_seen"),
            F.sum(F.when(has_collision, F.col("count")).otherwise(0)).alias(
                "n_colliding"
            ),
        )
    )


def coercion_profile(records: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per load day and typed column."""

    def classify_value(name: str, data_type: str) -> Column:
        raw_value = F.col(name)
        is_missing = raw_value.isNull() | raw_value.isin("", "NULL")
        unparsed_value = F.when(
            ~is_missing & parse(raw_value, data_type).isNull(), raw_value
        )
        return F.struct(
            is_missing.alias("missing"), unparsed_value.alias("lost")
        ).alias(name)

    def count_records(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_missing = F.col("verdict.missing")
    unparsed_value = F.col("verdict.lost")
    # Aggregate before unpivoting, since nearly all of a day's records share the same parse results.
    return (
        canonicalize_columns(records)
        .select(
            F.col("posted_at").cast("date").alias("load_day"),
            *[
                classify_value(name, data_type)
                for name, data_type in TYPED_COLUMNS.items()
            ],
        )
        .groupBy("load_day", *TYPED_COLUMNS)
        .count()
        .unpivot(["load_day", "count"], list(TYPED_COLUMNS), "column_name", "verdict")
        .groupBy("load_day", "column_name")
        .agg(
            count_records(is_missing).alias("n_missing"),
            count_records(~is_missing & unparsed_value.isNull()).alias("n_parsed"),
            count_records(unparsed_value.isNotNull()).alias("n_unparsed"),
            F.min(unparsed_value).alias("example"),
        )
    )
