"""Batch and streaming Parquet readers that use a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedledger.schemas import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path within an export. It may be a single file or a folder."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a Parquet table. Missing columns are null, so older schema versions stay readable."""
    return spark.read.schema(table.ddl).parquet(str(path))


def stream_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a Parquet folder or a single file as a stream."""
    # The file source accepts folders and globs but not a single file. This glob matches either.
    parent, _, name = str(path).rstrip("/").rpartition("/")
    pattern = f"{parent or '.'}/{{{name}}}"
    return file_stream(spark).schema(table.ddl).parquet(pattern)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes all new files on every trigger.

    With a per-trigger limit, Spark would batch files by modification time, not arrival order.
    """
    # By default Spark ignores new files that are over a week older than the latest one.
    return spark.readStream.option("maxFileAge", "36500d")
