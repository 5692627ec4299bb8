"""Derive follow-up tasks from publications. Commands are built as strings, never executed here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions import lifecycle
from feedledger.operators.staging import join_dimension
from feedledger.plans.keys import first_per_key, with_sequential_ids
from feedledger.schemas import FEED, SLOT, TASK_DEDUP_KEY

TASK_COLUMNS = (
    "publication_id",
    "sys_string",
    *FEED,
    *SLOT,
    "source_posted_at",
    "priority",
)

# Command-line flags appended to the member's template, mapped to their source columns.
COMMAND_OPTIONS = {
    "-m": "market_run_id",
    "-d": "opr_dt",
    "-r": "opr_hr",
    "-i": "opr_interval",
    "-v": "pubversion",
}


def with_commands(
    facts: DataFrame, dimension: DataFrame, timestamp_col: str = "posted_at"
) -> DataFrame:
    """Add each fact's feed, `template`, `priority` and task deduplication key.

    The command, `sys_string`, is null if any of its parts is null. `source_posted_at` is copied
    from `timestamp_col`.
    """
    template = F.col("sys_string").alias("template")
    priority = lifecycle.effective_priority().alias("priority")
    options = [
        part
        for flag, name in COMMAND_OPTIONS.items()
        for part in (F.lit(f" {flag} "), F.col(name).cast("string"))
    ]
    return join_dimension(
        facts, dimension, *FEED, "pubversion", template, priority
    ).withColumns(
        {
            "sys_string": F.concat("template", *options),
            "source_posted_at": F.col(timestamp_col),
        }
    )


def build_candidate_tasks(
    facts: DataFrame,
    dimension: DataFrame,
    timestamp_col: str = "posted_at",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a task for each fact with a command. `refusal` holds the rejection reason, if any."""
    rejection_reason = F.when(
        F.isnull("source_posted_at"), f"null_{timestamp_col}"
    ).when(~lifecycle.is_known_priority(F.col("priority")), "bad_priority")
    complete_facts = facts.dropna(subset=list(SLOT))
    commands = with_commands(
        complete_facts, dimension.filter(F.isnotnull("sys_string")), timestamp_col
    )
    return commands.select(
        *dict.fromkeys([*TASK_COLUMNS, *keep]), rejection_reason.alias("refusal")
    )


def filter_accepted_tasks(candidates: DataFrame) -> DataFrame:
    """Return the tasks from `build_candidate_tasks` that can be queued."""
    return candidates.filter(F.isnull("refusal")).drop("refusal")


def filter_rejected_tasks(candidates: DataFrame) -> DataFrame:
    """Return the tasks from `build_candidate_tasks` that cannot be queued, with their `refusal`."""
    return candidates.filter(F.isnotnull("refusal")).select(*TASK_COLUMNS, "refusal")


def derive_tasks(
    facts: DataFrame, dimension: DataFrame, timestamp_col: str = "posted_at"
) -> DataFrame:
    """Derive queueable tasks from facts using each dimension member's current configuration."""
    return filter_accepted_tasks(build_candidate_tasks(facts, dimension, timestamp_col))


def dedup_against_active_tasks(
    tasks: DataFrame, ledger: DataFrame, order_cols: Sequence[str] = ("publication_id",)
) -> DataFrame:
    """Keep the first task per deduplication key, excluding keys already active in the ledger."""
    active_keys = (
        ledger.filter(lifecycle.is_active()).select(*TASK_DEDUP_KEY).distinct()
    )
    return first_per_key(tasks, TASK_DEDUP_KEY, order_cols).join(
        active_keys, list(TASK_DEDUP_KEY), "left_anti"
    )


def never_queued_commands(tasks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first task for each command that is not in the ledger under any status."""
    deduped_df = first_per_key(
        tasks, ["sys_string"], ["publication_id"], n_publications=F.count("*")
    )
    return deduped_df.join(
        ledger.select("sys_string").distinct(), "sys_string", "left_anti"
    )


def build_pending_tasks(
    tasks: DataFrame, last_id: Column, queued_at: Column, max_rows: int | None = None
) -> DataFrame:
    """Convert tasks with distinct publication ids into ledger rows, with ids above `last_id`."""
    tasks_with_ids = with_sequential_ids(
        tasks, ["publication_id"], "queue_id", last_id, max_rows
    )
    return tasks_with_ids.withColumns(lifecycle.enqueue(queued_at))
