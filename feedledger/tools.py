"""Commands that query a warehouse or an export without modifying it."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedledger import views
from feedledger.models import errors
from feedledger.operators import (
    backlog,
    estimates,
    lineage,
    publications,
    quality,
    reports,
    windows,
)
from feedledger.queries.catalog import QUERIES
from feedledger.schemas import STORED_TABLES
from feedledger.sources.tables import table_path
from feedledger.sources.warehouse import Warehouse

# Operators whose only required inputs are the stored tables and the `as_of` timestamp.
REPORTS = {
    function.__name__: function
    for function in (
        reports.queue_health,
        reports.status_counts,
        reports.stuck_report,
        reports.failed_report,
        reports.error_signatures,
        reports.report_reliability,
        reports.repeated_commands,
        backlog.eligible_tasks,
        backlog.next_tasks,
        backlog.next_tasks_market_first,
        backlog.backlog_positions,
        backlog.backlog_aging,
        backlog.stranded_tasks,
        backlog.priority_inversions,
        windows.high_water_mark,
        windows.request_windows,
        windows.backfill_windows,
        publications.ingest_lag,
        publications.overdue_feeds,
        publications.missing_operating_hours,
        publications.latest_publication_per_slot,
        publications.publication_volume_rollup,
        publications.stored_per_day,
        lineage.task_coverage,
        lineage.task_lineage,
        lineage.publication_to_done_latency,
        quality.check_ledger_constraints,
        quality.check_member_settings,
        estimates.approx_distinct_commands,
        estimates.approx_runtime_quantiles,
        errors.cluster_task_errors,
    )
}


def report(
    warehouse: Warehouse, kind: str, as_of: datetime, out: str | None = None
) -> None:
    """Run a report on the warehouse's tables."""
    dimension_df, facts_df, ledger_df = map(warehouse.snapshot().read, STORED_TABLES)
    inputs = {
        "dimension": dimension_df,
        "facts": facts_df,
        "ledger": ledger_df,
        "as_of": as_of,
    }
    _write_or_show(_call_with_accepted_args(REPORTS[kind], inputs), out)


def sql(
    warehouse: Warehouse, statement: str, as_of: datetime, out: str | None = None
) -> None:
    """Run SQL with the warehouse tables, monitoring views and `retry_budget` registered."""
    views.register_warehouse(warehouse, as_of)
    _write_or_show(warehouse.spark.sql(statement), out)


def query(name: str, export: str, as_of: datetime, out: str | None = None) -> None:
    """Run a named query on an export of the tables."""
    inputs = {"spark": SparkSession.active(), "data_dir": export, "as_of": as_of}
    _write_or_show(_call_with_accepted_args(QUERIES[name], inputs), out)


def write_export(warehouse: Warehouse, export: str) -> None:
    """Export the dimension, fact and task tables to a new location as plain Parquet."""
    snapshot = warehouse.snapshot()
    for table in STORED_TABLES:
        snapshot.read(table).write.parquet(table_path(export, table))


def superseded_folders(warehouse: Warehouse) -> None:
    """Print the run folders that no table references. Call only while no job is running."""
    for path in warehouse.superseded_folders():
        print(path)


def _call_with_accepted_args(function: Callable, inputs: dict[str, Any]) -> DataFrame:
    accepted_params = inspect.signature(function).parameters
    return function(
        **{
            name: inputs[name]
            for name in accepted_params
            if inputs.get(name) is not None
        }
    )


def _write_or_show(result_df: DataFrame, out: str | None) -> None:
    if out:
        result_df.write.parquet(out)
    else:
        result_df.show(truncate=False)
