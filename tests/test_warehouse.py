"""Tests for atomic warehouse runs."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from feedledger.jobs.upkeep import compact
from feedledger.schemas import SchemaError, Table
from feedledger.sources.files import Folder
from feedledger.sources.warehouse import CommitConflict
from tests.support import Stopped, frame, write_table, values, write_rows

NOTES = Table("notes", {"id": "int", "text": "string"}, key=("id",), tracked=("id",))


def add(run, *ids):
    run.append(
        NOTES,
        frame(run.spark, NOTES, *[{"id": n, "text": "new"} for n in ids]),
        added=F.count("*"),
    )


def test_run_with_same_run_id_is_idempotent(warehouse):
    first_result = warehouse.run(add, 1, run_id="load 2024/01")
    warehouse.run(add, 2)
    rerun_result = warehouse.run(add, 1, run_id="load 2024/01")
    assert rerun_result.metrics == first_result.metrics == {"added": 1}
    assert values(rerun_result.written(NOTES), "id") == [1]
    assert values(warehouse.read(NOTES), "id") == [1, 2]


def test_failed_run_leaves_no_rows_or_files(warehouse, tmp_path):
    def fail_after_write(run):
        add(run, 1)
        assert values(run.stage(run.read(NOTES)), "id") == [1]
        assert warehouse.read(NOTES).isEmpty()
        raise Stopped

    with pytest.raises(Stopped):
        warehouse.run(fail_after_write)
    assert not list(tmp_path.rglob("*.parquet"))


def test_run_interrupted_during_commit_can_be_retried(warehouse, monkeypatch):
    def fail_publish(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", fail_publish)
        warehouse.run(add, 1, run_id="a")
    warehouse.run(add, 2, run_id="b")
    warehouse.run(add, 1, run_id="a")
    assert values(warehouse.read(NOTES), "id") == [1, 2]


def test_commit_conflict_rolls_back_run(warehouse):
    def add_after_concurrent_commit(run):
        warehouse.run(add, 1)
        add(run, 2)

    with pytest.raises(CommitConflict):
        warehouse.run(add_after_concurrent_commit)
    assert values(warehouse.read(NOTES), "id") == [1]


@pytest.mark.parametrize(
    "row",
    [
        "1 AS id",
        "1L AS id, 'a' AS text",
        "1 AS id, 'a' AS text, 2 AS more",
        "int(NULL) AS id, 'a' AS text",
    ],
)
def test_append_rejects_schema_violations(spark, warehouse, row):
    with pytest.raises(SchemaError):
        warehouse.run(lambda run: run.append(NOTES, spark.sql(f"SELECT {row}")))


def test_upsert_rewrites_only_folders_with_matching_keys(spark, warehouse, tmp_path):
    def upsert_notes(run, *ids):
        run.upsert(
            NOTES, frame(spark, NOTES, *[{"id": n, "text": "edit"} for n in ids])
        )

    external_path = write_rows(
        tmp_path / "given.parquet", NOTES, [{"id": 1}, {"id": 2}]
    )
    warehouse.run(lambda run: run.adopt(NOTES, external_path))
    untouched_files = warehouse.run(add, 3).written(NOTES).inputFiles()
    warehouse.run(add, 4, 5)
    upserted_df = warehouse.run(upsert_notes, 2, 4, 6).read(NOTES)
    expected = [
        (1, None),
        (2, "edit"),
        (3, "new"),
        (4, "edit"),
        (5, "new"),
        (6, "edit"),
    ]
    assert values(upserted_df) == expected
    assert set(untouched_files) <= set(upserted_df.inputFiles())

    compaction_result = warehouse.run(compact, "notes")
    assert values(compaction_result.read(NOTES)) == expected
    assert len(compaction_result.commit.folders["notes"]) == 1


def test_quarantined_rows_commit_atomically_with_their_run(spark, warehouse, tmp_path):
    rejects_table = Table("rejects", NOTES.types, NOTES.key)

    def add_and_reject(run, accepted_id, rejected_id):
        run.set_aside(
            rejects_table,
            frame(spark, rejects_table, {"id": rejected_id}),
            rejected=F.count("*"),
        )
        add(run, accepted_id)

    for ids in [(1, None), (None, 2)]:
        with pytest.raises(SchemaError):
            warehouse.run(add_and_reject, *ids)
    assert not list(tmp_path.rglob("*.parquet"))
    assert warehouse.run(add_and_reject, 1, 2).metrics == {"added": 1, "rejected": 1}
    assert values(warehouse.read(rejects_table), "id") == [2]


def test_concurrent_runs_on_shared_warehouse_are_serialized(warehouse):
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda note_id: warehouse.run(add, note_id), range(3)))
    assert values(warehouse.read(NOTES), "id") == [0, 1, 2]


def test_tracked_maximum_reflects_appends_and_overwrites(spark, warehouse):
    max_ids = []

    def record_max_and_add(run, note_id):
        max_ids.extend(
            values(spark.range(1).select(run.greatest(NOTES, "id").alias("id")), "id")
        )
        add(run, note_id)

    for note_id in (9, 10, 3):
        warehouse.run(record_max_and_add, note_id)
    write_table(warehouse, NOTES, {"id": 2})
    warehouse.run(record_max_and_add, 1)
    assert max_ids == [None, 9, 10, 2]


def test_only_replaced_managed_folders_are_superseded(warehouse, tmp_path):
    external_path = write_rows(tmp_path / "given.parquet", NOTES, [{"id": 1}])
    warehouse.run(lambda run: run.adopt(NOTES, external_path))
    appended_path = warehouse.run(add, 2).commit.outputs["notes"]["path"]
    assert warehouse.superseded_folders() == []
    warehouse.run(compact, "notes")
    assert warehouse.superseded_folders() == [appended_path]
