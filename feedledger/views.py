"""Expose the monitoring reports and the retry budget function to Spark SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions import clock
from feedledger.operators import reports
from feedledger.policy import DEFAULT_PRIORITY, RETRY_BUDGETS
from feedledger.schemas import TASK_LEDGER
from feedledger.sources.warehouse import Warehouse


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_warehouse(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Register a view for every table, plus the report views and the retry budget function.

    The views are refreshed after each commit made by this process.
    """

    def refresh_views() -> None:
        snapshot = warehouse.snapshot()
        for name, table in snapshot.tables.items():
            register_temp_view(snapshot.read(table), name)
        register_views(snapshot.read(TASK_LEDGER), as_of)

    warehouse.follow(refresh_views)
    register_functions(warehouse.spark)


def register_views(ledger_df: DataFrame, as_of: datetime | None = None) -> None:
    """Register `queue_health`, `stuck_report` and `failed_report` in the ledger's session.

    Without `as_of`, stuck tasks are evaluated against the current timestamp at query time.
    """
    now = as_of or clock.instant_to_utc(F.current_timestamp())
    register_temp_view(reports.queue_health(ledger_df), "queue_health")
    register_temp_view(reports.stuck_report(ledger_df, now), "stuck_report")
    register_temp_view(reports.failed_report(ledger_df), "failed_report")


def register_functions(spark: SparkSession) -> None:
    """Register `retry_budget(priority)` as a SQL UDF, which the optimizer inlines."""
    cases = " ".join(
        f"WHEN {priority} THEN {budget}" for priority, budget in RETRY_BUDGETS.items()
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION retry_budget(priority INT) RETURNS INT "
        f"RETURN CASE priority {cases} ELSE {RETRY_BUDGETS[DEFAULT_PRIORITY]} END"
    )
