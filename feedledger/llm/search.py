"""Exact top-k maximum inner product search, using one ball tree per shard.

The score of any vector in a node is at most `dot(query, centre) + radius * norm(query)`. The search
visits the child with the higher upper bound first and prunes any node whose bound is below the
query's current kth score. See Ram and Gray, "Maximum inner-product search using cone trees" (2012).

The search runs in two passes. Each query first searches a single shard, then uses the kth score
from that shard as the initial pruning threshold for all the others. Each task holds one shard and
one block of queries regardless of the size of either table, and nothing is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedledger.llm.frames import stage, stage_with_count

# Relative tolerance added to bounds so that floating-point error cannot prune a true match.
_MARGIN = 1e-9
_NO_ID = np.iinfo(np.int64).max


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches a row with its own id,
    and ties are broken by the smaller id. Integer vectors produce exact BIGINT scores, which must
    fit in 64 bits; all other types produce DOUBLE scores.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter
    vectors are zero-padded. Duplicate rows in `vectors` count as separate matches, while queries
    are deduplicated by id, keeping the lexicographically smallest vector. A query with fewer than
    `k` candidates returns all of them, so an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    candidates, n_candidates = stage_with_count(
        _filter_valid_vectors(vectors, score_type)
    )
    unique_queries, n_queries = stage_with_count(
        _filter_valid_vectors(queries, score_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_shards = max(1, math.ceil(n_candidates / shard_rows))
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    # The staged file name and row index distinguish duplicate rows and are stable across retries.
    sharded = candidates.withColumn(
        "shard",
        _hash_partition_id(n_shards, "_metadata.file_name", "_metadata.row_index"),
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, leaf_rows)

    def run_search_pass(routed_queries: DataFrame, n_query_blocks: int) -> DataFrame:
        shards = sharded.withColumn(
            "block", _explode_partition_ids(n_query_blocks)
        ).groupBy("shard", "block")
        blocks = routed_queries.withColumn(
            "block", _hash_partition_id(n_query_blocks, F.lit("block"), "vec_id")
        )
        cogrouped = shards.cogroup(blocks.groupBy("shard", "block"))
        return cogrouped.applyInArrow(
            search_shard, f"query_id long, vec_id long, score {score_type}"
        )

    assigned_queries = unique_queries.withColumn(
        "home", _hash_partition_id(n_shards, "vec_id")
    )
    first_pass_queries = assigned_queries.withColumns(
        {"shard": F.col("home"), "floor": F.lit(None).cast(score_type)}
    )
    first_pass_matches = stage(
        run_search_pass(first_pass_queries, math.ceil(n_blocks / n_shards))
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    thresholds = first_pass_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score
    )
    second_pass_queries = assigned_queries.join(
        thresholds, "vec_id", "left"
    ).withColumn("shard", _explode_partition_ids(n_shards))
    matches = first_pass_matches.union(
        run_search_pass(second_pass_queries.filter("shard <> home"), n_blocks)
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class BallTreeNode:
    """A ball tree node. Only leaf nodes store `ids` and `points`."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        self.centre = points.mean(axis=0)
        centred = points - self.centre
        distances = np.linalg.norm(centred, axis=1)
        self.radius = distances.max() + _MARGIN * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.children: list[BallTreeNode] = []
        if len(ids) <= leaf_rows:
            self.ids, self.points = ids, points
            return
        pivot_a = centred[distances.argmax()]
        pivot_b = centred[np.linalg.norm(centred - pivot_a, axis=1).argmax()]
        for child_idx in np.array_split(np.argsort(centred @ (pivot_a - pivot_b)), 2):
            self.children.append(
                BallTreeNode(ids[child_idx], points[child_idx], leaf_rows)
            )


class BranchAndBound:
    """Batched ball tree search that tracks the running top-k matches for a block of queries."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.ids = ids
        self.points = points
        self.floors = thresholds.copy()
        self.lengths = np.linalg.norm(points, axis=1)
        self.scores = np.full((len(ids), k), _min_score(points.dtype), points.dtype)
        self.matches = np.full((len(ids), k), _NO_ID)
        self.n_scored = 0

    def visit(self, node: BallTreeNode, query_indices: np.ndarray) -> None:
        """Search a subtree, visiting the child with the higher upper bound first for each query."""
        if not len(query_indices):
            return
        if not node.children:
            self._score_leaf(node, query_indices)
            return
        left, right = node.children
        left_bound = self._bound(left, query_indices)
        right_bound = self._bound(right, query_indices)
        left_first = left_bound >= right_bound
        self.visit(
            left, query_indices[left_first & (left_bound >= self.floors[query_indices])]
        )
        self.visit(right, query_indices[right_bound >= self.floors[query_indices]])
        self.visit(
            left,
            query_indices[~left_first & (left_bound >= self.floors[query_indices])],
        )

    def _bound(self, node: BallTreeNode, query_indices: np.ndarray) -> np.ndarray:
        return (
            self.points[query_indices] @ node.centre
            + self.lengths[query_indices] * node.radius
        )

    def _score_leaf(self, leaf: BallTreeNode, query_indices: np.ndarray) -> None:
        scores = self.points[query_indices] @ leaf.points.T
        self.n_scored += scores.size
        row, column = np.nonzero(scores >= self.floors[query_indices, None])
        query = query_indices[row]
        score = scores[row, column]
        match_id = leaf.ids[column]
        is_candidate = (score > self.scores[query, -1]) | (
            match_id < self.matches[query, -1]
        )
        is_candidate &= match_id != self.ids[query]
        if not is_candidate.any():
            return
        to_update = np.unique(query[is_candidate])
        k = self.scores.shape[1]
        query = np.concatenate([np.repeat(to_update, k), query[is_candidate]])
        score = np.concatenate([self.scores[to_update].ravel(), score[is_candidate]])
        match_id = np.concatenate(
            [self.matches[to_update].ravel(), match_id[is_candidate]]
        )
        order = np.lexsort((match_id, -score, query))
        top_k = order[np.searchsorted(query[order], to_update)[:, None] + np.arange(k)]
        self.scores[to_update], self.matches[to_update] = score[top_k], match_id[top_k]
        self.floors[to_update] = np.maximum(
            self.floors[to_update], self.scores[to_update, -1]
        )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return typed.filter(F.isnotnull("vec_id") & is_finite)


def _hash_partition_id(n_partitions: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _min_score(dtype: np.dtype) -> float | int:
    return -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert embeddings to zero-padded matrices of equal width, using the fastest exact dtype."""
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    lengths = [array.value_lengths().to_numpy() for array in embeddings]
    values = [array.flatten().to_numpy() for array in embeddings]
    width = max(array.max() for array in lengths)
    max_product = math.prod(
        np.abs(array.astype(float)).max(initial=1) for array in values
    )
    dtype = np.float64 if max_product * width < 2**53 else values[0].dtype
    matrices = [np.zeros((len(array), width), dtype) for array in embeddings]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    return matrices


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, leaf_rows: int
) -> pa.Table:
    output_types = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": query_block["floor"].type,
    }
    if not len(shard) or not len(query_block):
        return pa.schema(output_types).empty_table()
    points, query_points = _to_matrices(shard, query_block)
    min_score = _min_score(points.dtype)
    thresholds = (
        query_block["floor"]
        .cast(pa.from_numpy_dtype(points.dtype), safe=False)
        .fill_null(min_score)
    )
    search = BranchAndBound(
        query_block["vec_id"].to_numpy(), query_points, thresholds.to_numpy(), k
    )
    search.visit(
        BallTreeNode(shard["vec_id"].to_numpy(), points, leaf_rows),
        np.arange(len(query_block)),
    )
    query_idx, rank_idx = np.nonzero(search.scores > min_score)
    columns = [
        search.ids[query_idx],
        search.matches[query_idx, rank_idx],
        search.scores[query_idx, rank_idx],
    ]
    return pa.table(columns, names=list(output_types)).cast(pa.schema(output_types))
