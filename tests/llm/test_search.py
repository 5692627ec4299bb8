import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from feedledger.llm import queries
from feedledger.llm.search import BallTreeNode, BranchAndBound, top_inner_products
from tests.llm.corpus import write_table
from tests.support import values

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def brute_force_top_k(vectors, query_vectors, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def search(spark, vectors, query_vectors, k, element_type="long", **options):
    dfs = [
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
        for rows in (vectors, query_vectors)
    ]
    return values(top_inner_products(*dfs, k, **options))


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'")
    expected = sorted(conn.sql(queries.NEAREST_VECTORS_SQL).fetchall())
    assert values(queries.nearest_vectors(spark, str(corpus_dir))) == expected


def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(spark):
    points = np.random.default_rng(0).integers(-2, 3, (300, 4))
    points[::3] = [2, 2, 1, 0]
    vectors = list(enumerate(points.tolist()))
    actual = search(
        spark, vectors, vectors[::7], 5, shard_rows=40, block_rows=10, leaf_rows=4
    )
    assert actual == brute_force_top_k(vectors, vectors[::7], 5)


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors = [(n, [2**30, n]) for n in range(9)]
    assert search(spark, vectors, vectors[1:2], 3, shard_rows=4, leaf_rows=1) == [
        (1, 1, 8, 2**60 + 8),
        (1, 2, 7, 2**60 + 7),
        (1, 3, 6, 2**60 + 6),
    ]


def test_float_vectors_return_float_scores(spark):
    vectors = [(1, [0.5, 0.25]), (2, [math.nan, 1.0]), (3, [-1.0, 0.5])]
    assert search(spark, vectors, vectors[:1], 2, "double") == [(1, 1, 3, -0.375)]


def test_handles_edge_case_vectors(spark, tmp_path):
    unit = 1 / 256
    rows = [
        (0, [unit, 2 * unit]),
        (0, [unit, 2 * unit]),
        (1, [3 * unit]),
        (1, [3 * unit]),
        (2, []),
        (3, [-unit / 2, 0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.inf, 1.0]),
        (50, [math.nan, 1.0]),
        (None, [1.0, 1.0]),
    ]
    records = [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows]
    result_df = queries.nearest_vectors(
        spark, write_table(tmp_path, "embeddings", records, EMBEDDING_SCHEMA)
    )
    assert values(result_df) == [
        (0, 1, 1, 3),
        (0, 2, 1, 3),
        (0, 3, 2, 0),
        (0, 4, 3, -1),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = queries.nearest_vectors(
        spark, write_table(tmp_path, "embeddings", [], EMBEDDING_SCHEMA)
    )
    assert result_df.isEmpty()
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


@pytest.mark.parametrize("shared_floor, most_scored", [(-np.inf, 0.2), (1e9, 0.0)])
def test_bounds_prune_clustered_vectors(shared_floor, most_scored):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 16)), 100, 0) + rng.normal(
        0, 0.02, (4000, 16)
    )
    searcher = BranchAndBound(
        np.full(40, -1), points[::100], np.full(40, shared_floor), 5
    )
    searcher.visit(BallTreeNode(np.arange(4000), points, 32), np.arange(40))
    assert searcher.n_scored <= most_scored * 40 * 4000
