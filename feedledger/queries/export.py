"""Helpers for accessing a table export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedledger.plans.scratch import scratch_path
from feedledger.schemas import FEED_ARCHIVES, Table
from feedledger.sources.archives import land_archives
from feedledger.sources.tables import read_table, stream_table, table_path
from feedledger.sources.warehouse import Run, Warehouse

# Default `as_of` time for queries, in UTC.
EXPORT_TIME = datetime(2024, 1, 31)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema."""
    return read_table(spark, table, table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several exported tables, in the order given."""
    return [read(spark, data_dir, table) for table in tables]


def read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table as a file stream."""
    return stream_table(spark, table, table_path(data_dir, table))


def create_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with the exported `tables`."""

    def adopt_tables(run: Run) -> None:
        for table in tables:
            run.adopt(table, table_path(data_dir, table))

    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.run(adopt_tables)
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the exported feed archives as files in a new landing folder and return its path."""
    landing_dir = scratch_path(spark, "landing")
    land_archives(read(spark, data_dir, FEED_ARCHIVES), landing_dir)
    return landing_dir
