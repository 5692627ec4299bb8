"""Helpers for building small test tables and comparing results."""

import io
import zipfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedledger import schemas
from feedledger.plans.skew import MIN_SKEWED_ROWS
from feedledger.session import build_session, overridden
from feedledger.sources.warehouse import Run

NOW = datetime(2024, 1, 31)
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

EXPORTED_TABLES = (
    *schemas.STORED_TABLES,
    schemas.FEED_ARCHIVES,
    schemas.BACKFILL_ARCHIVES,
    schemas.FEED_RECORDS,
    schemas.FEED_ROWS,
    schemas.LEGACY_LEDGER,
    schemas.RUN_OUTCOMES,
    schemas.TASK_REQUESTS,
    schemas.TASK_EVENTS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
KEY = dict(
    zip(schemas.NATURAL_KEY, ["PRICES", "Published", "ENERGY", "DAM", "1"], strict=True)
)
HEADER = [*schemas.STAGING_KEY, *schemas.PUBLISHED_VALUES]


def start_spark():
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            # Split hot keys even in small test tables, as they would be split in large ones.
            MIN_SKEWED_ROWS: "1",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def override_conf(spark, name, value):
    return overridden(spark, {name: value})


def run_cases_concurrently(request, run_case, *param_names):
    """Submit `run_case` for each selected test and yield the futures, keyed by case.

    Use as a fixture body. Small Spark jobs leave most cores idle, so cases run concurrently.
    """
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def to_arrow(table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table, *rows):
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return (
        spark.createDataFrame(to_arrow(table, rows), table.ddl)
        if rows
        else table.empty(spark)
    )


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), path)
    return str(path)


def write_export(export_dir, rows_by_table):
    for table in EXPORTED_TABLES:
        write_rows(
            Path(export_dir) / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(export_dir)


def read_exported_rows(export_dir, table):
    return pq.read_table(f"{export_dir}/{table.name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the rows as sorted tuples, or as scalars if a single column is given."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_rows(df)]
    return [row[0] if len(columns) == 1 else row for row in sorted(rows, key=_sort_key)]


def run_sql(export_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _sort_key(row):
    return [
        (value is not None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order, with a small tolerance for floats."""
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key([row[name] for name in sorted(row)]))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        approx_floats = {
            name: pytest.approx(v, rel=1e-9, abs=1e-9)
            for name, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == {**expected_row, **approx_floats}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_table(warehouse, table, *rows):
    warehouse.run(lambda run: run.replace(table, frame(warehouse.spark, table, *rows)))


def make_task(queue_id, **overrides):
    return {
        "queue_id": queue_id,
        "sys_string": f"job {queue_id}",
        "report_name": "PRICES",
        "market_run_id": "DAM",
        "source_posted_at": NOW - 90 * MINUTE,
        "status": "pending",
        "attempt_count": 0,
        "max_attempts": 3,
        "queued_at": NOW - 60 * MINUTE,
        "priority": 3,
        **overrides,
    }


def make_outcome(outcome_id, queue_id, exit_code, **overrides):
    fields = {"outcome_id": outcome_id, "queue_id": queue_id, "exit_code": exit_code}
    return {**fields, "finished_at": NOW, "timed_out": False, **overrides}


def make_dimension_row(xref_id, **overrides):
    return {"xref_id": xref_id, **KEY, "sys_string": "job", **overrides}


def make_delivery(seq, publication_id, **overrides):
    return {
        "seq": seq,
        "posted_at": NOW - 30 * MINUTE,
        **KEY,
        "publication_id": publication_id,
        "publication_date": datetime(2024, 1, 30, 12),
        "opr_dt": date(2024, 1, 5),
        "opr_hr": 7,
        "opr_interval": 0,
        **overrides,
    }


def make_event(event_seq, kind, minute, queue_id=1, **overrides):
    fields = {
        "event_seq": event_seq,
        "queue_id": queue_id,
        "kind": kind,
        "event_time": NOW + minute * MINUTE,
    }
    return {**fields, "report_name": "PRICES", "market_run_id": "DAM", **overrides}


def make_record(seq, publication_id, **overrides):
    row = make_delivery(seq, publication_id, **overrides)
    return {**row, "header": HEADER, "cells": [str(row[name]) for name in HEADER]}


def make_csv(*records):
    return "\n".join(
        ",".join(line) for line in [HEADER, *[record["cells"] for record in records]]
    )


def make_zip(*entries):
    """Return the bytes of an uncompressed ZIP built from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def make_archive(archive_id, content, **overrides):
    window = {
        "startdatetime": f"20240130T{archive_id:02d}:00-0800",
        "enddatetime": "20240131T00:00-0800",
    }
    return {
        "archive_id": archive_id,
        "posted_at": NOW,
        **window,
        "http_status": 200,
        "content": content,
        **overrides,
    }


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_before(table):
    """Simulate a crash in any run just before it appends to `table`."""
    original_append = Run.append

    def append_or_raise(run, target, *args, **kwargs):
        if target == table:
            raise Stopped(table.name)
        return original_append(run, target, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Run, "append", append_or_raise)
        yield
