"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from feedledger.queries.catalog import QUERIES, get_reference_sql
from feedledger.schemas import LEGACY_LEDGER, REPORT_XREF, TASK_LEDGER
from tests.support import (
    assert_same_rows,
    read_exported_rows,
    run_cases_concurrently,
    collect_rows,
    run_sql,
)

# Query name -> (id column, target table), for generated ids the reference SQL does not specify.
GENERATED_IDS = {
    "upsert_dimension": ("xref_id", REPORT_XREF),
    "enqueue_tasks": ("queue_id", TASK_LEDGER),
    "legacy_ingest": ("queue_id", LEGACY_LEDGER),
}


@pytest.fixture(scope="module")
def results(request, spark, exports):
    def run_query(kind, name):
        return collect_rows(QUERIES[name](spark, exports[kind]))

    yield from run_cases_concurrently(request, run_query, "kind", "name")


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("kind", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(results, exports, kind, name):
    rows = results[kind, name].result()
    if name in GENERATED_IDS:
        id_column, table = GENERATED_IDS[name]
        max_existing_id = max(
            (row[id_column] for row in read_exported_rows(exports[kind], table)),
            default=0,
        )
        assert len({row[id_column] for row in rows}) == len(rows)
        for row in rows:
            assigned_id = row.pop(id_column)
            existing_id = row.get("existing_id")
            assert (
                assigned_id > max_existing_id
                if existing_id is None
                else assigned_id == existing_id
            )
    assert_same_rows(rows, run_sql(exports[kind], get_reference_sql(name)))
    assert rows or kind == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
@pytest.mark.parametrize("kind", ["empty"])
def test_queries_without_reference_sql_accept_empty_tables(results, kind, name):
    totals = [
        {"period": "all", "n_tasks": 0, "approx_commands": 0, "approx_task_keys": 0}
    ]
    assert results[kind, name].result() == (
        totals if name == "approx_distinct_commands" else []
    )
