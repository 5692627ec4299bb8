"""DataFrame helpers for repartitioning documents, staging results and joining them back."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.columns import text_or_empty
from feedledger.plans.scratch import scratch_path, write_with_metrics
from feedledger.session import overridden

ROW_KEY = ["id_hash", "text_hash"]

_STAGING_CONF = {
    # A staged result's shuffle files are never reread, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: the transfer to Python holds several copies of each batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def row_key() -> list[Column]:
    """Return two hash columns that identify a document even if its id is null or duplicated.

    Duplicate texts with different ids get different keys, which avoids hot keys in joins.
    """
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs`, nested in a `doc` struct, to `results`, which has one row per `ROW_KEY`."""
    return docs.select(F.struct("*").alias("doc"), *row_key()).join(
        results, ROW_KEY, how
    )


def flatten_doc(rows: DataFrame, **added: Column) -> DataFrame:
    """Flatten the `doc` struct, then append the `added` columns or overwrite by name."""
    doc = F.col("doc")
    names = rows.schema["doc"].dataType.names
    doc_cols = [added.pop(name.lower(), doc[name]).alias(name) for name in names]
    return rows.select(*doc_cols, *[value.alias(name) for name, value in added.items()])


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, shuffling only if `rows` has fewer partitions."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to the shared checkpoint directory. Return a scan and the aggregate metrics."""
    with overridden(rows.sparkSession, _STAGING_CONF):
        return write_with_metrics(
            rows, scratch_path(rows.sparkSession, "corpus"), metrics
        )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` once, into a table that survives executor loss."""
    return stage_with_metrics(rows)[0]


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` like `stage`, and also return the row count."""
    staged, metrics = stage_with_metrics(rows, n_rows=F.count("*"))
    return staged, metrics["n_rows"]
