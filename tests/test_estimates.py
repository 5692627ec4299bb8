"""Test sketches against exact results and evaluate models on held-out data."""

from collections import defaultdict
from itertools import product
from math import ceil, floor, isfinite
from statistics import mean

import pytest

from feedledger.models.errors import cluster_task_errors
from feedledger.queries import estimates
from feedledger.queries import shared_sql as sql
from feedledger.schemas import TASK_LEDGER
from tests.support import frame, collect_rows, run_sql, override_conf, make_task, values


def query_exact_rows(export_dir, statement):
    return sorted(tuple(row.values()) for row in run_sql(export_dir, statement))


@pytest.fixture(params=["large", "awkward"])
def export(request, exports, data_dir):
    return exports.get(request.param, str(data_dir / "sf0.1"))


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


def test_distinct_publications_are_within_five_percent(spark, export):
    exact_rows = query_exact_rows(
        export,
        f"""SELECT market_run_id, coalesce(day, 'all'), count(*), count(DISTINCT publication_id)
        FROM (
            SELECT *, posted_at::DATE::TEXT AS day FROM {sql.VALID_ROWS})
            GROUP BY market_run_id, ROLLUP(day)""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert values(estimates.approx_distinct_publications(spark, export)) == expected


def test_distinct_commands_are_within_two_percent(spark, export):
    exact_rows = query_exact_rows(
        export,
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT sys_string),
            count(DISTINCT (sys_string, source_posted_at))
        FROM (
            SELECT *, strftime(queued_at, '%Y-%m') AS month FROM task_ledger)
            GROUP BY ROLLUP(month)""",
    )
    rows = values(estimates.approx_distinct_commands(spark, export))
    assert rows == [
        (*row[:2], *[pytest.approx(n, rel=0.02, abs=2) for n in row[2:]])
        for row in exact_rows
    ]
    assert all(max(row[2:]) <= row[1] for row in rows)


def test_runtime_quantile_rank_error_is_within_half_a_percent(spark, export):
    exact_rows = query_exact_rows(
        export,
        f"""SELECT report_name, market_run_id, list(secs ORDER BY secs)
        FROM (
            SELECT *, {sql.KNOWN_RUNTIME} AS secs FROM task_ledger)
            WHERE secs IS NOT NULL GROUP BY ALL""",
    )
    rows = values(estimates.approx_runtime_quantiles(spark, export))
    for row, (*feed_key, secs) in zip(rows, exact_rows, strict=True):
        n = len(secs)
        assert (*row[:3], row[-1]) == (*feed_key, n, secs[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6], strict=True):
            min_rank = max(floor((quantile - 0.005) * n), 1)
            max_rank = ceil((quantile + 0.005) * n)
            assert secs[min_rank - 1] <= estimate <= secs[max_rank - 1]


def test_failure_risk_beats_training_mean_baseline(spark, large):
    ((baseline,),) = query_exact_rows(
        large,
        """SELECT avg((status = 'failed' OR attempt_count > 1)::INT) FROM task_ledger
        WHERE status IN ('done', 'failed') AND queued_at < DATE '2023-12-01'""",
    )
    scored = values(
        estimates.predict_task_failure(spark, large).dropna(), "label", "risk"
    )
    brier_score = mean((y - risk) ** 2 for y, risk in scored)
    assert brier_score <= 0.97 * mean((y - baseline) ** 2 for y, _ in scored)


def test_predicted_runtime_beats_training_median_baseline(spark, large):
    ((baseline,),) = query_exact_rows(
        large,
        f"SELECT median({sql.KNOWN_RUNTIME}) FROM task_ledger WHERE queued_at < DATE '2023-12-01'",
    )
    scored = values(
        estimates.predict_task_runtime(spark, large).dropna(),
        "runtime_secs",
        "predicted_secs",
    )
    mae = mean(abs(y - prediction) for y, prediction in scored)
    assert mae <= 0.9 * mean(abs(y - baseline) for y, _ in scored)


def test_forecast_error_is_comparable_to_four_week_mean_baseline(spark, large):
    daily_counts = query_exact_rows(
        large,
        f"""SELECT market_run_id, publication_date::DATE::TEXT, count(*) FROM {sql.STORED_FACTS}
        WHERE publication_date IS NOT NULL GROUP BY ALL""",
    )
    actual = {(market, day): n for market, day, n in daily_counts}
    baseline = defaultdict(float)
    for market, day, n in daily_counts:
        baseline[market] += n / 28 * ("2023-12-04" <= day <= "2023-12-31")
    rows = values(estimates.forecast_publication_volume(spark, large))
    assert len(rows) == 28 * len(
        {market for market, day, _ in daily_counts if day < "2024"}
    )
    assert all(n == actual.get((market, str(day)), 0) for market, day, n, _ in rows)
    mae = mean(abs(n - forecast) for *_, n, forecast in rows)
    assert mae <= 1.1 * mean(abs(n - baseline[market]) for market, _, n, _ in rows)


@pytest.mark.parametrize(
    ("query", "column", "ceiling"),
    [
        (estimates.predict_task_failure, "risk", 1),
        (estimates.predict_task_runtime, "predicted_secs", float("inf")),
        (estimates.forecast_publication_volume, "forecast", float("inf")),
    ],
)
def test_predictions_are_in_range_and_deterministic_on_edge_cases(
    spark, exports, query, column, ceiling
):
    first_run_df = query(spark, exports["awkward"])
    predictions = values(first_run_df, column)
    assert predictions and all(
        isfinite(value) and 0 <= value <= ceiling for value in predictions
    )
    expected = values(first_run_df)
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        assert values(query(spark, exports["awkward"])) == expected


def test_errors_are_clustered_by_cause_not_wrapper(spark):
    # Synthetic error messages.
    causes = [
        "connection to host-{} reset by peer",
        "disk quota exceeded: {} MB",
        "接続失敗 node {}",
        "bad column {} in header",
    ]
    wrappers = [
        *["exit=1 | stderr={}"] * 6,
        "OSError('{}')",
        "watchdog restarted the worker; it last said: {}",
        "exit=2 | stderr={}" + "\n  still retrying" * 300,
        "Recovered by stuck-job sweep at 2024-01-31 00:00:00 after 10 min threshold "
        "(was running since 2024-01-30 23:00:00, attempt 1/3). Prior error: {}",
    ]
    tasks = [
        make_task(100 * cause_index + n, last_error=wrapper.format(cause.format(7 * n)))
        for cause_index, cause in enumerate(causes)
        for n, wrapper in enumerate(wrappers)
    ]
    extra_tasks = [
        make_task(900, last_error=""),
        make_task(901, last_error="exit=1 | stderr="),
        make_task(999),
    ]
    clustered = collect_rows(
        cluster_task_errors(frame(spark, TASK_LEDGER, *tasks, *extra_tasks))
    )
    assert len(clustered) == len(tasks) + 2
    assert all(row["cause_id"] == row["queue_id"] // 100 * 100 for row in clustered)
    assert {row["cause_size"] for row in clustered} == {len(wrappers), 2}


def test_long_error_with_many_causes_is_assigned_only_to_most_frequent(spark):
    # Synthetic error messages.
    causes = ["".join(letters) for letters in product("ghijklmnop", repeat=3)]
    tasks = [
        make_task(2 * cause_index + n, last_error=cause)
        for cause_index, cause in enumerate(causes)
        for n in range(2)
    ]
    extra_tasks = [
        make_task(5000, last_error=causes[7]),
        make_task(5001, last_error=" ".join(causes)),
    ]
    clustered_df = cluster_task_errors(frame(spark, TASK_LEDGER, *tasks, *extra_tasks))
    expected = {**{n: n // 2 * 2 for n in range(len(tasks))}, 5000: 14, 5001: 14}
    assert dict(values(clustered_df, "queue_id", "cause_id")) == expected
