"""Streaming services produce the same tables regardless of batching, failures and restarts."""

from collections import namedtuple
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedledger.jobs.ingest import ARCHIVE_LOG
from feedledger.jobs.upkeep import adopt_export
from feedledger.operators.replay import TASK_STATES
from feedledger.queries.catalog import get_reference_sql
from feedledger.queries.streams import stream_dedup
from feedledger.schemas import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    FEED_ARCHIVES,
    FEED_ROWS,
    RUN_OUTCOMES,
    STAGING_KEY,
    TASK_EVENTS,
    TASK_LEDGER,
)
from feedledger.sources.archives import land_archives
from feedledger.sources.tables import stream_table
from feedledger.sources.warehouse import Warehouse
from feedledger.streaming import feed, monitors, tasks
from tests.support import (
    MINUTE,
    NOW,
    Stopped,
    assert_same_rows,
    make_event,
    read_exported_rows,
    frame,
    run_cases_concurrently,
    collect_rows,
    run_sql,
    write_table,
    values,
    write_rows,
)

Service = namedtuple("Service", "start source output order")


def make_table_reader(table):
    return lambda warehouse: warehouse.read(table)


def start_marks(rows, warehouse, every):
    return feed.stream_high_water_marks(rows, warehouse, NOW, every)


SERVICES = {
    "stream_first_deliveries": Service(
        feed.stream_first_deliveries,
        FEED_ROWS,
        make_table_reader(feed.FIRST_DELIVERIES),
        ARRIVAL_ORDER,
    ),
    "stream_high_water_marks": Service(
        start_marks, FEED_ROWS, make_table_reader(feed.FEED_MARKS), None
    ),
    "stream_apply_outcomes": Service(
        tasks.stream_apply_outcomes, RUN_OUTCOMES, make_table_reader(TASK_LEDGER), None
    ),
    "stream_task_state": Service(
        tasks.stream_task_state,
        TASK_EVENTS,
        make_table_reader(TASK_STATES),
        EVENT_ORDER,
    ),
    "stream_stuck_alerts": Service(
        monitors.stream_stuck_alerts, TASK_EVENTS, monitors.standing_alerts, EVENT_ORDER
    ),
    "stream_queue_throughput": Service(
        monitors.stream_queue_throughput,
        TASK_EVENTS,
        make_table_reader(monitors.QUEUE_THROUGHPUT),
        EVENT_ORDER,
    ),
    "stream_failure_bursts": Service(
        monitors.stream_failure_bursts, TASK_EVENTS, monitors.incidents, EVENT_ORDER
    ),
}


def split_into_batches(rows, num_batches):
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def run_with_restarts(start_query, source, batches, warehouse, input_dir):
    """Restart the service for each batch, crashing once between the warehouse and Spark commits."""
    original_run = warehouse.run

    def commit_then_crash(*args, run_id=None, **kwargs):
        original_run(*args, run_id=run_id, **kwargs)
        if run_id:
            raise Stopped

    for batch_index, batch in enumerate(batches):
        write_rows(Path(input_dir) / f"{batch_index}.parquet", source, batch)
        stream_df = stream_table(warehouse.spark, source, input_dir)
        if batch_index == 1:
            with (
                pytest.MonkeyPatch.context() as patch,
                pytest.raises(StreamingQueryException, match="Stopped"),
            ):
                patch.setattr(warehouse, "run", commit_then_crash)
                start_query(stream_df, warehouse, every=None).awaitTermination()
        start_query(stream_df, warehouse, every=None).awaitTermination()


@pytest.fixture(scope="module")
def outputs(request, spark, exports, tmp_path_factory):
    """Yield each service's output for the batched "awkward" export, with some task events late."""
    root = tmp_path_factory.mktemp("services")
    export = exports["awkward"]

    def run_service(name):
        service = SERVICES[name]
        warehouse = Warehouse(spark, str(root / name / "ware house"))
        rows = read_exported_rows(export, service.source)
        late_batches = []
        if service.source == TASK_EVENTS:
            rows, late_batches = rows[200:], [rows[:200]]
        if service.order:
            rows.sort(key=itemgetter(*service.order))
        first_batch, middle_batch, last_batch = split_into_batches(rows, 3)
        warehouse.run(adopt_export, export)
        batches = [first_batch, middle_batch, *late_batches, last_batch]
        run_with_restarts(
            service.start, service.source, batches, warehouse, root / name / "in"
        )
        return service.output(warehouse)

    yield from run_cases_concurrently(request, run_service, "name")


@pytest.mark.parametrize("name", SERVICES)
def test_output_matches_reference_despite_batching_late_data_and_restarts(
    outputs, exports, name
):
    result_df = outputs[(name,)].result()
    expected = run_sql(exports["awkward"], get_reference_sql(name))
    common_columns = [column for column in result_df.columns if column in expected[0]]
    assert_same_rows(
        collect_rows(result_df.select(*common_columns)),
        [{column: row[column] for column in common_columns} for row in expected],
    )


def test_stale_task_is_recovered_when_event_time_passes_its_deadline(spark, warehouse):
    batches = [
        [make_event(1, "enqueue", 0), make_event(2, "start", 0)],
        [make_event(3, "enqueue", 10, queue_id=2)],
        [make_event(4, "enqueue", 11, queue_id=3)],
    ]
    statuses = []
    for batch in batches:
        result = warehouse.run(
            tasks.update_task_states, frame(spark, TASK_EVENTS, *batch)
        )
        statuses += values(result.read(TASK_STATES).filter("queue_id = 1"), "status")
    assert statuses == ["running", "running", "pending"]


def test_only_late_events_trigger_full_task_replay(spark, warehouse):
    def apply_events(*events):
        result = warehouse.run(
            tasks.update_task_states, frame(spark, TASK_EVENTS, *events)
        )
        return values(result.read(TASK_STATES), "status", "attempt_count", "last_error")

    apply_events(make_event(1, "enqueue", 0), make_event(3, "start", 2))
    # A replay cannot produce this sentinel error, so it shows whether the stored state was reused.
    (state,) = collect_rows(warehouse.read(TASK_STATES))
    write_table(warehouse, TASK_STATES, {**state, "last_error": "stored"})
    assert apply_events(make_event(4, "succeed", 3)) == [("done", 1, "stored")]
    assert apply_events(make_event(2, "fail", 1, error="late")) == [("done", 0, "late")]


def assert_deduplicated(output_rows, input_rows):
    """Assert that exactly the first row per ID is emitted, unless that row is behind the watermark."""
    output_by_seq = {row["seq"]: row for row in output_rows}
    assert len(output_by_seq) == len(output_rows)
    first_row_by_id, max_event_time = {}, None
    for row in sorted(input_rows, key=itemgetter(*ARRIVAL_ORDER)):
        if any(row[column] is None for column in (*STAGING_KEY, "publication_date")):
            continue
        first_row = first_row_by_id.setdefault(row["publication_id"], row)
        if (
            max_event_time is None
            or first_row["publication_date"] >= max_event_time - 120 * MINUTE
        ):
            assert (row["seq"] in output_by_seq) == (row is first_row)
        assert output_by_seq.pop(row["seq"], row) == row
        max_event_time = max(
            max_event_time or row["publication_date"], row["publication_date"]
        )
    assert not output_by_seq


@pytest.mark.parametrize("kind", ["ordinary", "awkward"])
def test_dedup_removes_duplicates_within_watermark_and_evicts_old_ids(
    spark, warehouse, exports, tmp_path, kind
):
    rows = sorted(
        read_exported_rows(exports[kind], FEED_ROWS), key=itemgetter(*ARRIVAL_ORDER)
    )
    assert_deduplicated(collect_rows(stream_dedup(spark, exports[kind])), rows)

    run_with_restarts(
        feed.stream_dedup,
        FEED_ROWS,
        split_into_batches(rows, 4),
        warehouse,
        tmp_path / "in",
    )
    assert_deduplicated(collect_rows(warehouse.read(feed.DEDUPED_ROWS)), rows)
    retained_event_times = values(warehouse.read(feed.RECENT_IDS), "publication_date")
    assert retained_event_times[-1] - retained_event_times[0] <= 120 * MINUTE
