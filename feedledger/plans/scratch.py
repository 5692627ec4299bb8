"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedledger-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/feedledger-{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    )


def write_with_metrics(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column] | None = None,
    partitions: Mapping[str, str] | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `df` to a new directory and return a scan of it with the observed `metrics`.

    Metrics are collected during the write. `partitions` maps partition columns to SQL expressions.
    """
    schema = df.schema
    observation = Observation() if metrics else None
    if observation:
        df = df.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        )
    if partitions:
        output_df = df.withColumns(
            {name: F.expr(expr) for name, expr in partitions.items()}
        )
        output_df.write.partitionBy(*partitions).parquet(path)
        written_df = (
            df.sparkSession.read.schema(schema).parquet(path).selectExpr(*schema.names)
        )
    else:
        df.write.parquet(path)
        written_df = df.sparkSession.read.schema(schema).parquet(path)
    return written_df, observation.get if observation else {}


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once to Parquet, so later reads get column pruning and size statistics."""
    return write_with_metrics(df, scratch_path(df.sparkSession, "stage"))[0]
