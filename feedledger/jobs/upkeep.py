"""Manual maintenance jobs: warehouse bootstrapping, member configuration and table compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.lifecycle import effective_priority, is_known_priority
from feedledger.schemas import (
    LEGACY_LEDGER,
    NATURAL_KEY,
    REPORT_XREF,
    STORED_TABLES,
    SchemaError,
    Table,
)
from feedledger.sources.files import Folder
from feedledger.sources.tables import table_path
from feedledger.sources.warehouse import Run

MEMBER_SETTINGS = Table(
    "member_settings", REPORT_XREF.pick("xref_id", "sys_string", "priority")
)


def adopt_export(run: Run, export: str) -> None:
    """Register an export's tables without copying them. Existing tables are left unchanged."""
    folder = Folder(run.spark, export)
    for table in (*STORED_TABLES, LEGACY_LEDGER):
        if table.name not in run.tables and folder.exists(f"{table.name}.parquet"):
            run.adopt(table, table_path(folder.url, table))


def adopt_tables(run: Run, dimension: str, facts: str, ledger: str) -> None:
    """Register the Parquet tables at the three given paths without copying them."""
    for table, path in zip(STORED_TABLES, (dimension, facts, ledger), strict=True):
        if table.name in run.tables:
            raise ValueError(f"the warehouse already has the table {table.name}")
        table.conform(run.spark.read.parquet(path))
        run.adopt(table, Folder(run.spark, path).url)


def configure_members(run: Run, settings: DataFrame) -> None:
    """Set the command template and priority of dimension members. Affects only later loads.

    Nothing is committed unless every row has a distinct, existing member and a valid priority.
    """
    members = run.read(REPORT_XREF)
    configured = (
        MEMBER_SETTINGS.conform(settings)
        .filter(is_known_priority(effective_priority()))
        .dropDuplicates(["xref_id"])
        .join(members.select("xref_id", *NATURAL_KEY), "xref_id")
        .withColumn("configured", F.lit(True))
    )
    unchanged = members.join(settings, "xref_id", "left_anti")
    dimension = configured.unionByName(unchanged, allowMissingColumns=True)
    run.replace(
        REPORT_XREF, dimension, ["configured"], configured=F.count("configured")
    )
    if n_invalid := settings.count() - run.metrics["configured"]:
        raise SchemaError(
            f"{n_invalid} settings repeat a member, name none, or have a bad priority"
        )


def compact(run: Run, table: str) -> None:
    """Compact a table into a few files, replacing the directories written by earlier runs."""
    table_def = run.tables[table]
    df = run.read(table_def)
    if not table_def.partitions:
        df = df.orderBy(*table_def.key) if table_def.key else df.hint("rebalance")
    run.replace(table_def, df)
