"""Test typical command-line workflows."""

import inspect
import json
import re
from pathlib import Path

import pytest

from feedledger import tools
from feedledger.cli import OPTIONS, main
from feedledger.queries.catalog import QUERIES
from feedledger.schemas import RUN_OUTCOMES, TASK_LEDGER
from tests.support import (
    NOW,
    make_csv,
    read_exported_rows,
    make_dimension_row,
    make_outcome,
    make_record,
    collect_rows,
    write_table,
    make_task,
    values,
    write_export,
    write_rows,
    make_zip,
)


def test_load_start_report_and_requeue(spark, tmp_path, capsys):
    def run_cli(command, *options):
        main([command, "--warehouse", str(tmp_path / "warehouse"), *map(str, options)])
        return capsys.readouterr().out

    export_dir = write_export(
        tmp_path / "export",
        {
            "report_xref": [make_dimension_row(1)],
            "task_ledger": [make_task(1, status="failed")],
        },
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.zip").write_bytes(
        make_zip(("a.csv", make_csv(make_record(1, 10))))
    )
    write_rows(
        tmp_path / "results" / "a.parquet", RUN_OUTCOMES, [make_outcome(1, 2, 0)]
    )

    run_cli("adopt-export", "--export", export_dir)
    ingest_output = run_cli("ingest-archives", "--folder", tmp_path / "landing")
    assert json.loads(ingest_output)["enqueued"] == 1
    mark_output = run_cli(
        "mark-running", "--ids", 1, 2, "--as-of", "2024-01-30T15:00-08:00"
    )
    assert json.loads(mark_output)["started"] == 1
    stuck_output = run_cli(
        "sql", "--statement", "SELECT running_minutes FROM stuck_report", "--as-of", NOW
    )
    assert "|60.0 " in stuck_output
    run_cli(
        "stream-apply-outcomes", "--outcomes", tmp_path / "results", "--every", "once"
    )
    assert json.loads(run_cli("requeue-tasks", "--ids", 1, 7))["not_found"] == 1
    run_cli(
        "sql",
        "--statement",
        "SELECT queue_id, status FROM task_ledger",
        "--out",
        tmp_path / "out",
    )
    assert values(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "pending"),
        (2, "done"),
    ]


def test_named_query_runs_on_export(spark, exports, capsys):
    main(["query", "--name", "status_counts", "--export", exports["ordinary"]])
    assert "pending" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--name", "no_such_query", "--export", exports["ordinary"]])


def test_report_and_write_export_run_on_warehouse(warehouse, tmp_path, capsys):
    write_table(warehouse, TASK_LEDGER, make_task(1))
    main(
        [
            "report",
            "--warehouse",
            warehouse.root,
            "--kind",
            "backlog_aging",
            "--as-of",
            str(NOW),
        ]
    )
    assert "under_1d" in capsys.readouterr().out
    main(
        [
            "write-export",
            "--warehouse",
            warehouse.root,
            "--export",
            str(tmp_path / "copy"),
        ]
    )
    assert read_exported_rows(tmp_path / "copy", TASK_LEDGER) == collect_rows(
        warehouse.read(TASK_LEDGER)
    )


@pytest.mark.parametrize("kind", tools.REPORTS)
def test_report_requires_only_stored_tables_and_as_of_time(kind):
    parameters = inspect.signature(tools.REPORTS[kind]).parameters.values()
    required = {param.name for param in parameters if param.default is param.empty}
    assert required <= {"dimension", "facts", "ledger", "as_of"}


def test_invalid_options_exit_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["recover-stuck", "--warehouse", str(tmp_path), "--minutes", "ten"])
    assert "--minutes: invalid" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["report", "--warehouse", str(tmp_path), "--kind", "queue_health"])


def test_options_support_dropping_default_parameters_and_multiple_column_aliases():
    overrides = ["version=2", "section=ALL", "feed_section", "status"]
    params = OPTIONS["parameters"].convert(None, overrides)
    assert params == {
        "resultformat": "6",
        "version": "2",
        "pubversion": "ALL",
        "section": "ALL",
    }
    pairs = [OPTIONS["aliases"].parse(text) for text in ("opr_hr=hour", "opr_hr=he")]
    assert OPTIONS["aliases"].convert(None, pairs) == {"opr_hr": ["hour", "he"]}


def test_docs_list_all_queries():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        QUERIES
    )
