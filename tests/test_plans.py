"""Tests that compare skew-tolerant operators with plain Python and check key physical plans."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedledger.operators import staging
from feedledger.plans import ordered
from feedledger.plans.components import connected_components
from feedledger.plans.joins import lookup_join
from feedledger.plans.keys import first_per_key, with_sequential_ids
from feedledger.plans.scratch import materialize
from feedledger.plans.skew import DEFAULT_MIN_SKEWED_ROWS, MIN_SKEWED_ROWS
from feedledger.queries.catalog import QUERIES
from feedledger.schemas import FEED_ROWS, REPORT_XREF
from tests.support import (
    KEY,
    NOW,
    frame,
    make_dimension_row,
    get_physical_plan,
    override_conf,
    values,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build (key, time, id, amount) rows with tied times. Hot and null keys are a third each."""
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{n % 300}"]),
            rng.choice([5, rng.randrange(99)]),
            n,
            rng.choice([None, n % 17]),
        )
        for n in range(6000)
    ]
    return rows, materialize(
        spark.createDataFrame(rows, "key string, time int, id int, amount int")
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_scan_matches_python_reference(skewed, by):
    rows, df = skewed
    amount = F.col("amount")
    measures = {
        "place": ordered.count_before(),
        "total": ordered.sum_before(amount),
        "most": ordered.max_before(F.col("id")),
        "least": ordered.min_after(F.col("id")),
        "whole": ordered.group_sum(F.col("id")),
    }
    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0] if by else None].append(row)
    for group in groups.values():
        ids, amounts = [row[2] for row in group], [row[3] or 0 for row in group]
        expected += [
            (
                ids[n],
                n,
                sum(amounts[:n]),
                max(ids[:n], default=None),
                min(ids[n + 1 :], default=None),
                sum(ids),
            )
            for n in range(len(group))
        ]
    result_df = ordered.scan(df, by, ["time", "id"], **measures)
    assert values(result_df, "id", *measures) == sorted(expected)


def test_skewed_groups_are_split_into_small_slices(skewed):
    rows, df = skewed
    groups = ordered.OrderedGroups(df, ["key"], ["time", "id"])
    slice_sizes = Counter(values(groups.with_slice(df, "slice"), "key", "slice"))
    assert max(slice_sizes.values()) < len(rows) / 12
    assert {key for key, slice_id in slice_sizes if slice_id is not None} == {
        "hot",
        None,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    _, df = skewed
    lookup_df = df.filter("key NOT LIKE 'k1%'").groupBy("key").count()
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted_df = lookup_join(df, lookup_df, ["key"], how)
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert values(salted_df) == values(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    _, df = skewed
    with (
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_conf(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        partition_ids_df = joined_df.withColumn("task", F.spark_partition_id())
        rows_per_partition = Counter(
            values(partition_ids_df.filter("key = 'hot'"), "task")
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(spark, skewed):
    _, df = skewed
    max_existing_id = spark.sql("SELECT 41L").scalar()
    single_partition_ids, multi_partition_ids = (
        values(
            with_sequential_ids(df.repartition(n), ["id"], "number", max_existing_id),
            "number",
            "id",
        )
        for n in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids
    assert [generated_id for generated_id, _ in single_partition_ids] == list(
        range(42, 6042)
    )


@pytest.mark.parametrize("n_rows, max_rows", [(50, 50), (50, 10**9), (200_000, None)])
def test_sequential_ids_follow_key_order_for_any_input_size(spark, n_rows, max_rows):
    numbered_df = with_sequential_ids(
        spark.range(n_rows), ["id"], "number", F.lit(41), max_rows
    )
    assert numbered_df.filter("number = id + 42").count() == n_rows


@pytest.mark.parametrize("by", [["key"], []])
def test_only_global_scan_is_sliced_below_skew_threshold(spark, skewed, by):
    _, df = skewed
    measures = {
        "total": ordered.sum_before(F.col("amount")),
        "first": ordered.group_min(F.col("id")),
    }
    expected = values(ordered.scan(df, by, ["time", "id"], **measures))
    with override_conf(spark, MIN_SKEWED_ROWS, str(DEFAULT_MIN_SKEWED_ROWS)):
        groups = ordered.OrderedGroups(df, by, ["time", "id"])
    assert groups.any_cut == (not by)
    assert values(groups.scan(df, **measures)) == expected


def test_numbered_rows_are_written_in_order_by_multiple_tasks(skewed, tmp_path):
    rows, df = skewed
    numbered_df = ordered.scan(df, [], ["time", "id"], place=ordered.count_before())
    numbered_df.write.parquet(str(tmp_path / "out"))
    files = [pq.read_table(path) for path in sorted(tmp_path.glob("out/*.parquet"))]
    assert [index for file in files for index in file["place"].to_pylist()] == [
        *range(len(rows))
    ]
    assert max(map(len, files)) < len(rows) / 4


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *[(1999, n) for n in range(1000, 1300)],
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (7000, 7000),
    ]
    expected = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([1999, *range(1000, 1300)], 1000),
        -1: -3,
        -2: -3,
        -3: -3,
    }
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert dict(values(components)) == expected


def test_next_tasks_avoids_global_sort(spark, exports):
    plan = get_physical_plan(QUERIES["next_tasks"](spark, exports["ordinary"]))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["normalize_publications", "eligible_tasks", "derive_tasks"]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, exports, name):
    plan = get_physical_plan(QUERIES[name](spark, exports["ordinary"]))
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, exports):
    plan = get_physical_plan(QUERIES["status_counts"](spark, exports["ordinary"]))
    assert (
        "PushedFilters: [In(status" in plan
        and "ReadSchema: struct<status:string>" in plan
    )


def test_duplicate_keys_are_dropped_before_shuffle(skewed):
    _, df = skewed
    pre_shuffle_plan = get_physical_plan(
        first_per_key(df, ["key"], ["time", "id"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def make_large_batch(spark, n_unique, n_duplicates, duplicate_id):
    """Build a single-partition batch. Only the duplicates, which arrive last, have an `opr_hr`."""
    seq = F.col("id")
    return spark.range(n_unique + n_duplicates - 1, -1, -1, 1).select(
        seq.alias("seq"),
        *[
            F.lit(value).alias(name)
            for name, value in {**KEY, "posted_at": NOW}.items()
        ],
        F.when(seq < n_unique, seq).otherwise(duplicate_id).alias("publication_id"),
        F.when(seq >= n_unique, 1).alias("opr_hr"),
    )


def summarize_staged(staged_df):
    return values(staged_df.selectExpr("count(*)", "max(seq)", "count(opr_hr)"))


@pytest.mark.parametrize("resolved", [False, True])
def test_large_batch_deduplication_is_distributed_across_tasks(spark, resolved):
    batch_df = make_large_batch(spark, 600_000, 100_000, F.col("id") % 600_000)
    dimension_df = frame(spark, REPORT_XREF, make_dimension_row(1))
    with override_conf(spark, "spark.sql.shuffle.partitions", "1"):
        staged_df = (
            staging.staged_facts(batch_df, dimension_df)
            if resolved
            else staging.dedup_staging(batch_df)
        )
        assert (
            max(values(staged_df.groupBy(F.spark_partition_id()).count(), "count"))
            <= 250_000
        )
        _, pre_shuffle_plan = get_physical_plan(staged_df).split(" Exchange ")
        assert "Aggregate" not in pre_shuffle_plan
        assert summarize_staged(staged_df) == [(600_000, 599_999, 0)]


def test_hot_key_in_large_batch_is_partially_aggregated_before_shuffle(spark):
    staged_df = staging.dedup_staging(
        make_large_batch(spark, 100_000, 200_000, F.lit(7))
    )
    *_, hot_key_pre_shuffle_plan = get_physical_plan(staged_df).split(" Exchange ")
    assert "partial_min_by" in hot_key_pre_shuffle_plan
    assert summarize_staged(staged_df) == [(100_000, 99_999, 0)]


def test_streaming_input_is_staged_without_counting_rows(spark, tmp_path):
    stream_df = spark.readStream.schema(FEED_ROWS.ddl).parquet(str(tmp_path))
    assert staging.dedup_staging(stream_df).isStreaming


@pytest.mark.parametrize("name", ["normalize_publications", "coercion_profile"])
def test_type_coercion_codegen_stays_below_jit_method_size_limit(
    spark, exports, capsys, name
):
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        QUERIES[name](spark, exports["ordinary"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
