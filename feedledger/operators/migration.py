"""Migrate a dump of the legacy task table into the current one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import lifecycle
from feedledger.functions.rules import broken_rules, null_rules
from feedledger.plans.joins import lookup_join
from feedledger.policy import STATUSES
from feedledger.schemas import TASK_LEDGER, TASK_DEDUP_KEY


def upgrade_ledger(ledger: DataFrame) -> DataFrame:
    """Conform a legacy or current task table to the current schema and recompute retry budgets."""
    conformed = TASK_LEDGER.empty(ledger.sparkSession).unionByName(
        ledger, allowMissingColumns=True
    )
    return conformed.withColumns(lifecycle.reprioritize(lifecycle.effective_priority()))


def get_unmigrated_rows(legacy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct legacy rows whose upgraded form is not already in the ledger."""
    priority = lifecycle.effective_priority().alias("priority")
    unchanged_cols = [
        name for name in TASK_LEDGER.columns if name not in ("priority", "max_attempts")
    ]
    return _null_safe_anti_join(
        legacy.distinct(), ledger, F.struct(*unchanged_cols, priority)
    )


def exclude_matching_tasks(tasks: DataFrame, excluded_tasks: DataFrame) -> DataFrame:
    """Drop tasks that match a row of `excluded_tasks` on every task table column."""
    return _null_safe_anti_join(tasks, excluded_tasks, F.struct(*TASK_LEDGER.columns))


def _null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_key: Column
) -> DataFrame:
    """Anti-join on a struct key. This is null-safe because null struct fields compare equal."""
    right_keys = right.select(join_key.alias("identity"))
    return (
        left.withColumn("identity", join_key)
        .join(right_keys, "identity", "anti")
        .drop("identity")
    )


def validate_legacy_rows(legacy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate legacy rows and set `refusal` on those that are invalid or have a conflicting id.

    Invalid rows do not cause id conflicts. A null `max_attempts` is allowed, as it is recomputed.
    """
    required_cols = [name for name in TASK_LEDGER.required if name != "max_attempts"]
    rules = {
        **null_rules(required_cols),
        "bad_status": ~lifecycle.has_status(*STATUSES),
    }
    validated = legacy.distinct().withColumn("refusal", F.get(broken_rules(rules), 0))
    all_ids = (
        validated.filter(F.isnull("refusal"))
        .select("queue_id")
        .union(ledger.select("queue_id"))
    )
    duplicate_ids = all_ids.groupBy("queue_id").count().filter("count > 1")
    reason = F.coalesce("refusal", F.when(F.isnotnull("count"), "repeated_id"))
    joined = lookup_join(validated, duplicate_ids, ["queue_id"], "left", like=legacy)
    return joined.select(*legacy.columns, reason.alias("refusal"))


def flag_active_duplicates(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set `refusal` on active rows that have an active duplicate in the ledger or with a lower id."""
    is_candidate = F.isnull("refusal") & lifecycle.is_active()
    legacy_keys = validated.filter(is_candidate).select(*TASK_DEDUP_KEY, "queue_id")
    ledger_keys = ledger.filter(lifecycle.is_active()).select(*TASK_DEDUP_KEY)
    accepted_ids = (
        legacy_keys.unionByName(ledger_keys, allowMissingColumns=True)
        .groupBy(*TASK_DEDUP_KEY)
        .agg(
            F.min("queue_id").alias("queue_id"),
            F.bool_and(F.isnotnull("queue_id")).alias("wins"),
        )
        .filter("wins")
        .drop(*TASK_DEDUP_KEY)
    )
    reason = F.when(is_candidate & F.isnull("wins"), "active_twin").otherwise(
        F.col("refusal")
    )
    joined = lookup_join(validated, accepted_ids, ["queue_id"], "left")
    return joined.withColumn("refusal", reason).drop("wins")
