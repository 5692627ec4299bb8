"""Tests for the data that load jobs write to warehouse tables."""

from datetime import datetime

import pytest

from feedledger.jobs import ingest, upkeep
from feedledger.queries.export import read
from feedledger.schemas import (
    FEED_RECORDS,
    FEED_ROWS,
    LEGACY_LEDGER,
    PUBLICATIONS,
    REPORT_XREF,
    STORED_TABLES,
    TASK_LEDGER,
    SchemaError,
)
from tests.support import (
    MINUTE,
    NOW,
    make_delivery,
    frame,
    make_dimension_row,
    make_record,
    write_table,
    make_task,
    values,
    write_rows,
)

COMMAND = "job -m DAM -d 2024-01-05 -r 7 -i 0 -v 1"
POSTED_AT = NOW - 30 * MINUTE
ALL_TABLES = (*STORED_TABLES, LEGACY_LEDGER)


def load_rows(warehouse, *rows):
    return warehouse.run(ingest.ingest_rows, frame(warehouse.spark, FEED_ROWS, *rows))


def read_tables(warehouse, tables=ALL_TABLES):
    return [values(warehouse.read(table)) for table in tables]


def test_duplicate_id_with_different_keys_inserts_two_dimension_rows_and_one_fact(
    warehouse,
):
    result = load_rows(
        warehouse,
        make_delivery(2, 10, status="Corrected", opr_hr=2),
        make_delivery(1, 10, opr_hr=1),
    )
    xref_id_by_status = dict(values(warehouse.read(REPORT_XREF), "status", "xref_id"))
    assert sorted(xref_id_by_status.values()) == [1, 2]
    assert values(warehouse.read(PUBLICATIONS), "xref_id", "opr_hr") == [
        (xref_id_by_status["Published"], 1)
    ]
    assert (
        result.metrics["new_members"],
        result.metrics["new_facts"],
        result.metrics["enqueued"],
    ) == (
        2,
        1,
        0,
    )


def test_new_dimension_row_does_not_reuse_surrogate_key_of_orphaned_facts(warehouse):
    write_table(warehouse, REPORT_XREF, make_dimension_row(1))
    write_table(warehouse, PUBLICATIONS, {"publication_id": 1, "xref_id": 2})
    load_rows(warehouse, make_delivery(1, 10, status="Corrected"))
    assert values(warehouse.read(REPORT_XREF), "xref_id") == [1, 3]


def test_strict_ingest_rejects_batch_with_one_invalid_record(spark, warehouse):
    with pytest.raises(ingest.RejectedBatchError, match="1 of 2"):
        warehouse.run(
            ingest.ingest_batch,
            frame(spark, FEED_RECORDS, make_record(1, 10), make_record(2, "7.0")),
            NOW,
        )
    assert not warehouse.snapshot().tables
    warehouse.run(
        ingest.ingest_batch, frame(spark, FEED_RECORDS, make_record(1, 10)), NOW
    )
    assert values(warehouse.read(PUBLICATIONS), "publication_id", "posted_at") == [
        (10, NOW)
    ]


def test_quarantine_stores_raw_cells_and_violated_rules_without_duplicates(
    spark, warehouse
):
    invalid_record = make_record(2, "x")
    invalid_record["cells"].append("surplus")
    for _ in range(2):
        warehouse.run(
            ingest.ingest_with_quarantine,
            frame(spark, FEED_RECORDS, make_record(1, 10), invalid_record),
        )
    assert values(
        warehouse.read(ingest.QUARANTINED_RECORDS), "cells", "broken_rules"
    ) == [(invalid_record["cells"], ["surplus_cells", "null_publication_id"])]
    assert values(warehouse.read(ingest.RECORD_RECEIPTS), "disposition") == [
        "already_stored",
        "quarantined",
    ]


def test_empty_window_writes_nothing(spark, warehouse, tmp_path):
    out_of_window_df = frame(
        spark,
        FEED_ROWS,
        make_delivery(1, 10, publication_date=datetime(2024, 1, 29, 22, 59, 59)),
    )
    assert set(
        warehouse.run(ingest.ingest_cycle, out_of_window_df, NOW).metrics.values()
    ) == {0}
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


@pytest.mark.parametrize(
    "settings",
    [
        [{"xref_id": 2}],
        [{"xref_id": 1, "priority": 4}],
        [{"xref_id": 1}, {"xref_id": 1}],
    ],
)
def test_invalid_member_settings_leave_dimension_unchanged(spark, warehouse, settings):
    write_table(warehouse, REPORT_XREF, make_dimension_row(1))
    with pytest.raises(SchemaError):
        warehouse.run(
            upkeep.configure_members, frame(spark, upkeep.MEMBER_SETTINGS, *settings)
        )
    assert values(warehouse.read(REPORT_XREF), "sys_string") == ["job"]


def test_external_tables_are_imported_only_if_schemas_match(warehouse, tmp_path):
    dimension_path = write_rows(
        tmp_path / "members" / "a.parquet", REPORT_XREF, [make_dimension_row(1)]
    )
    facts_path = write_rows(tmp_path / "facts" / "a.parquet", PUBLICATIONS, [])
    ledger_path = write_rows(
        tmp_path / "tasks" / "a.parquet", TASK_LEDGER, [make_task(7)]
    )
    with pytest.raises(SchemaError):
        warehouse.run(upkeep.adopt_tables, dimension_path, ledger_path, facts_path)
    warehouse.run(upkeep.adopt_tables, dimension_path, facts_path, ledger_path)
    load_rows(warehouse, make_delivery(1, 10))
    with pytest.raises(ValueError, match="already has"):
        warehouse.run(upkeep.adopt_tables, dimension_path, facts_path, ledger_path)
    assert values(warehouse.read(TASK_LEDGER), "queue_id") == [7, 8]


def test_publications_in_rejected_batch_can_load_from_later_batch(spark, warehouse):
    records = frame(
        spark,
        FEED_RECORDS,
        make_record(1, 10),
        make_record(2, "x"),
        make_record(3, 10, posted_at=NOW),
    )
    warehouse.run(ingest.ingest_whole_batches, records)
    assert values(warehouse.read(PUBLICATIONS), "publication_id", "posted_at") == [
        (10, NOW)
    ]
    assert values(
        warehouse.read(ingest.BATCH_LOG), "posted_at", "outcome", "reason"
    ) == [
        (POSTED_AT, "rejected", "record 2: null_publication_id"),
        (NOW, "loaded", None),
    ]
