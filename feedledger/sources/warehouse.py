"""Parquet tables with atomic commits, so jobs can be retried safely.

A run only writes new folders, then publishes one versioned commit file that lists the current
folders of every table. Readers use the latest commit and never see the uncommitted output of an
interrupted run. Only one writer at a time is supported.

    <root>/<table>/run=<unique name>/[<partitions>/]   rows written by one run
    <root>/_commits/<n>.json                           commit file for version n
    <root>/_runs/<run id>/<n>                          index from run id to commit version
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from threading import RLock
from typing import Any
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedledger.functions.clock import to_naive_utc
from feedledger.plans.scratch import write_with_metrics
from feedledger.schemas import SchemaError, Table
from feedledger.sources.files import Folder, TempFolder

log = logging.getLogger(__name__)

_RUN_FOLDER_PATTERN = r".*/(run=[0-9a-f]{32}.*)/[^/]+$"
# Maps each session to the warehouse root it listens to and its post-commit callback.
_commit_listeners: dict[SparkSession, tuple[str, Callable[[], None]]] = {}


class CommitConflict(RuntimeError):
    """Raised when another writer committed while this run was in progress."""


@dataclass
class Commit:
    """Commit metadata. A table consists of its external `adopted` path, if any, and `folders`."""

    version: int = 0
    run_id: str | None = None
    tables: dict[str, dict] = field(default_factory=dict)
    adopted: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    maxima: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    outputs: dict[str, dict] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """The tables as of one run's commit, with that run's `metrics` and outputs."""

    def __init__(self, spark: SparkSession, root: str, commit: Commit):
        self.spark = spark
        self.root = root
        self.commit = commit
        self.metrics = commit.metrics

    @property
    def tables(self) -> dict[str, Table]:
        """The definitions of all tables written so far, keyed by name."""
        return {
            name: Table(**definition) for name, definition in self.commit.tables.items()
        }

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self._scan(table, *self._sources(table))

    def written(self, table: Table) -> DataFrame:
        """Return the rows this run last wrote to `table`, including any extra columns."""
        if not (output := self.commit.outputs.get(table.name)):
            return table.empty(self.spark)
        schema = StructType.fromJson(output["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(output["path"])
            .selectExpr(*schema.names)
        )

    def _sources(self, table: Table) -> tuple[str | None, list[str]]:
        return self.commit.adopted.get(table.name), self.commit.folders.get(
            table.name, []
        )

    def _scan(
        self,
        table: Table,
        external_path: str | None,
        folders: list[str],
        *extra_exprs: str,
    ) -> DataFrame:
        def read_parquet(*paths: str, **options: str) -> DataFrame:
            df = self.spark.read.schema(table.ddl).options(**options).parquet(*paths)
            return df.selectExpr(*table.columns, *extra_exprs)

        if not folders:
            return (
                read_parquet(external_path)
                if external_path
                else table.empty(self.spark)
            )
        base_path = f"{self.root}/{table.name}"
        managed_df = read_parquet(
            *[f"{base_path}/{folder}" for folder in folders], basePath=base_path
        )
        return (
            read_parquet(external_path).union(managed_df)
            if external_path
            else managed_df
        )


class Run(Snapshot):
    """A job's warehouse transaction. It reads its own writes; others see them on commit.

    The write methods validate rows against the table schema and return a DataFrame over the
    written files. `extra_columns` are stored for `written` but are not part of the table.
    Additional keyword arguments are aggregates observed during the write. Their values are stored
    in `observed`, and also in `metrics` unless the name begins with an underscore.
    """

    def __init__(self, spark: SparkSession, root: str, commit: Commit):
        super().__init__(spark, root, commit)
        self.observed: dict[str, Any] = {}
        self._changed = False
        self._stages = ExitStack()
        self._uncommitted = ExitStack()
        self._helper = ThreadPoolExecutor(max_workers=1)
        self._side_work: list[Future] = []

    def mark(self, name: str) -> datetime | None:
        """Return the named high-water mark, or None if `advance` has never set it."""
        iso_timestamp = self.commit.marks.get(name)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def advance(self, name: str, timestamp: datetime | None) -> datetime | None:
        """Advance a high-water mark to `timestamp` if that is later, and return its value."""
        if timestamp is not None:
            high_water_mark = max(
                to_naive_utc(timestamp), self.mark(name) or datetime.min
            )
            self.commit.marks[name] = high_water_mark.isoformat()
        return self.mark(name)

    def greatest(self, table: Table, column: str) -> Column:
        """Return a tracked column's maximum as a literal. After one scan, writes maintain it."""
        if table.name not in self.commit.maxima:
            max_exprs = [f"string(max({name})) AS {name}" for name in table.tracked]
            self.commit.maxima[table.name] = (
                self.read(table).selectExpr(*max_exprs).first().asDict()
            )
        return F.lit(self.commit.maxima[table.name][column]).cast(table.types[column])

    def stage(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Materialize `rows` in a staging folder that is deleted when the run ends."""
        folder = TempFolder(self.spark, f"{self.root}/_stages")
        self._stages.callback(folder.discard)
        staged_df, observed = write_with_metrics(rows, folder.url, metrics)
        self._note(observed)
        return staged_df

    def append(
        self,
        table: Table,
        rows: DataFrame,
        extra_columns: Sequence[str] = (),
        **metrics: Column,
    ) -> DataFrame:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        written_df, path = self._write(table, rows, extra_columns, metrics)
        self.commit.outputs[table.name] = {
            "path": path,
            "schema": written_df.schema.jsonValue(),
        }
        return written_df

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        extra_columns: Sequence[str] = (),
        **metrics: Column,
    ) -> DataFrame:
        """Upsert rows, one per key. Only folders that contain matching keys are rewritten."""
        external_path, folders = self._sources(table)
        key_columns = list(table.key)
        range_metric = f"_span_of_{table.name}"
        bounds = F.expr(
            f"array(string(min({key_columns[0]})), string(max({key_columns[0]})))"
        )
        updates_df = self.append(
            table,
            table.clustered(rows),
            extra_columns,
            **metrics,
            **{range_metric: bounds},
        )
        if None in self.observed[range_metric] or not (external_path or folders):
            return updates_df

        stale = self._holders(
            table, external_path, folders, updates_df, self.observed[range_metric]
        )
        if stale:
            stale_managed = [folder for folder in folders if folder in stale]
            stale_external = (
                self.commit.adopted.pop(table.name)
                if stale != set(stale_managed)
                else None
            )
            current = self.commit.folders[table.name]
            self.commit.folders[table.name] = [
                folder for folder in current if folder not in stale
            ]
            unchanged_df = self._scan(table, stale_external, stale_managed).join(
                updates_df, key_columns, "left_anti"
            )
            self._write(table, unchanged_df, (), {})
        return updates_df

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        extra_columns: Sequence[str] = (),
        **metrics: Column,
    ) -> DataFrame:
        """Overwrite the entire table with `rows`."""
        self._start_over(table)
        return self.append(table, table.clustered(rows), extra_columns, **metrics)

    def adopt(self, table: Table, path: str) -> None:
        """Point the table at external Parquet data, which is read in place and never modified."""
        self._start_over(table)
        self.commit.adopted[table.name] = path

    def set_aside(self, table: Table, rows: DataFrame, **metrics: Column) -> None:
        """Upsert in the background into a table that this job does not read."""
        self.meanwhile(lambda: self.upsert(table, rows, **metrics))

    def meanwhile(self, func: Callable[[], Any]) -> None:
        """Call `func` in a background thread. The run waits for it and fails if it raises."""
        self._side_work.append(
            self._helper.submit(inheritable_thread_target(self.spark)(func))
        )

    def perform(
        self, job: Callable[[Run], Any], publish: Callable[[Commit], None]
    ) -> None:
        """Execute the job and commit its writes, or roll them back if the job fails."""
        with self._stages, self._uncommitted, self._helper:
            job(self)
            for future in self._side_work:
                future.result()
            self._uncommitted.pop_all()
        if self._changed:
            publish(self.commit)

    def _holders(
        self,
        table: Table,
        external_path: str | None,
        folders: list[str],
        keys_df: DataFrame,
        key_range: list,
    ) -> set[str]:
        """Return the `folders` with a key in `keys_df`. Other values denote the external path."""
        if not folders:
            return {external_path}
        leading_key = table.key[0]
        bounds = [F.lit(bound).cast(table.types[leading_key]) for bound in key_range]
        folder_expr = (
            f"regexp_extract(_metadata.file_path, '{_RUN_FOLDER_PATTERN}') AS _folder"
        )
        in_range_df = self._scan(table, external_path, folders, folder_expr).filter(
            F.col(leading_key).between(*bounds)
        )
        matched_folders_df = (
            in_range_df.join(keys_df, list(table.key), "left_semi")
            .select("_folder")
            .distinct()
        )
        return {unquote(folder) for (folder,) in matched_folders_df.collect()}

    def _start_over(self, table: Table) -> None:
        for metadata in (self.commit.adopted, self.commit.folders, self.commit.maxima):
            metadata.pop(table.name, None)
        self.commit.tables[table.name], self._changed = asdict(table), True

    def _note(self, observed: dict[str, Any]) -> None:
        self.observed.update(observed)
        self.metrics.update(
            {name: n for name, n in observed.items() if not name.startswith("_")}
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        extra_columns: Sequence[str],
        metrics: dict[str, Column],
    ) -> tuple[DataFrame, str]:
        required = [*table.key, *table.required]
        max_values = self.commit.maxima.get(table.name, {})
        internal_metrics = {
            "_rows": F.count("*"),
            "_complete": F.expr(f"count({', '.join(required) or 1})"),
        }
        for name in max_values:
            internal_metrics[name] = F.greatest(
                F.max(name), self.greatest(table, name)
            ).cast("string")
        folder = TempFolder(self.spark, f"{self.root}/{table.name}", prefix="run=")
        self._uncommitted.callback(folder.discard)
        written_df, observed = write_with_metrics(
            table.conform(rows, extra_columns),
            folder.url,
            {**internal_metrics, **metrics},
            table.partitions,
        )
        n_rows = observed.pop("_rows")
        if n_invalid := n_rows - observed.pop("_complete"):
            raise SchemaError(
                f"{n_invalid} rows for {table.name} have a null in one of {required}"
            )
        max_values.update({name: observed.pop(name) for name in max_values})
        self._note(observed)
        self.commit.tables[table.name], self._changed = asdict(table), True
        if not n_rows:
            return written_df.limit(0), folder.url
        new_folders = {
            unquote(re.match(_RUN_FOLDER_PATTERN, file)[1])
            for file in written_df.inputFiles()
        }
        self.commit.folders[table.name] = [
            *self._sources(table)[1],
            *sorted(new_folders),
        ]
        return written_df, folder.url


class Warehouse:
    """The tables stored under `root`. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.url
        self._turn = RLock()

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table with its declared schema."""
        return self.snapshot().read(table)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        version = self._newest_version()
        return (
            self._marked(version)
            if version
            else Snapshot(self.spark, self.root, Commit())
        )

    def run(
        self, job: Callable, *args: Any, run_id: str | None = None, **kwargs: Any
    ) -> Snapshot:
        """Call `job(run, *args, **kwargs)` and commit all its writes atomically.

        A `run_id` makes the call idempotent: repeating it returns the original result. Runs from
        services that share this instance are serialized by a lock.
        """
        with self._turn:
            if run_id and (existing_snapshot := self.find(run_id)):
                log.info("run %s was already committed", run_id)
                return existing_snapshot
            base = self.snapshot().commit
            commit = replace(
                base, version=base.version + 1, run_id=run_id, outputs={}, metrics={}
            )
            run = Run(self.spark, self.root, commit)
            run.perform(lambda run: job(run, *args, **kwargs), self._publish)
        log.info("%s: %s", job.__name__, commit.metrics)
        return Snapshot(self.spark, self.root, commit)

    def follow(self, callback: Callable[[], None]) -> None:
        """Call `callback` now and after each commit that this process makes to the warehouse.

        A session listens to one warehouse at a time.
        """
        _commit_listeners[self.spark] = self.root, callback
        callback()

    def find(self, run_id: str) -> Snapshot | None:
        """Return the snapshot committed by `run_id`, or None if it has not committed."""
        versions = map(int, self._folder.children(_run_folder(run_id)))
        snapshots = (
            self._marked(n) for n in versions if self._folder.exists(_commit_file(n))
        )
        return next(
            (snapshot for snapshot in snapshots if snapshot.commit.run_id == run_id),
            None,
        )

    def superseded_folders(self) -> list[str]:
        """List the run folders that no table references. Call only while no job is running."""
        commit = self.snapshot().commit
        referenced = {
            path.split("/")[0] for paths in commit.folders.values() for path in paths
        }
        existing = [
            (table, name)
            for table in commit.tables
            for name in self._folder.children(table)
        ]
        return sorted(
            f"{self.root}/{table}/{name}"
            for table, name in existing
            if name not in referenced
        )

    def _marked(self, version: int) -> Snapshot:
        content = json.loads(self._folder.read_text(_commit_file(version)))
        return Snapshot(self.spark, self.root, Commit(**content))

    def _publish(self, commit: Commit) -> None:
        if commit.run_id:
            self._folder.make(f"{_run_folder(commit.run_id)}/{commit.version}")
        if not self._folder.publish(
            _commit_file(commit.version), json.dumps(asdict(commit))
        ):
            raise CommitConflict(
                f"another writer has changed {self.root}; run the job again"
            )
        for root, callback in list(_commit_listeners.values()):
            if root == self.root:
                callback()

    def _newest_version(self) -> int:
        """Find the latest version. Versions have no gaps, so exponential search avoids listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _run_folder(run_id: str) -> str:
    return f"_runs/run-{quote(run_id, safe='')}"
