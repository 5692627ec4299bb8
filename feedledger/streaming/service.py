"""Run a warehouse job on each micro-batch with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedledger.plans.joins import filter_to_batch_range
from feedledger.schemas import Table
from feedledger.sources.warehouse import Run, Warehouse


def start_service(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: Callable[[Run, DataFrame], object],
    trigger_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `job` every `trigger_seconds`, or process the available data and stop if that is None.

    Each micro-batch is one run, with an id derived from the batch id. If the service stops before
    the run commits, the batch is reprocessed on restart. If it stops after, the replay is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_id = f"{name}-{query_id}-{batch_id}"
        if warehouse.find(run_id):
            # Force evaluation: Spark only checkpoints aggregation state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            warehouse.run(job, batch_df, run_id=run_id)

    trigger = (
        {"availableNow": True}
        if trigger_seconds is None
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def define_journal_table(table: Table, service_name: str, *columns: str) -> Table:
    """Define the table for a service's deduplicated input, optionally limited to `columns`."""
    return Table(
        f"{service_name}_journal", table.pick(*columns) or table.types, table.key
    )


def append_to_journal(
    run: Run, journal: Table, batch_df: DataFrame, time_column: str, **metrics: Column
) -> DataFrame:
    """Deduplicate the batch against `journal`, then append and return the new rows.

    A redelivered row keeps its `time_column` value, so only the batch's time range is scanned.
    """
    existing_df = filter_to_batch_range(run.read(journal), batch_df, time_column)
    new_rows_df = (
        batch_df.select(*journal.columns)
        .distinct()
        .join(existing_df, list(journal.key), "left_anti")
    )
    return run.append(journal, new_rows_df, **metrics)
