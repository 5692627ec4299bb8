"""Training sequence packing using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are packed longest first. Among the sequences where a piece fits all three
limits, it is assigned to the one that minimizes the weighted norm of the remaining capacity.

Full-length pieces skip the search and are never shuffled. Shorter pieces are hash-partitioned into
shards of a fixed target size and packed independently. Each shard is a representative sample of
the length distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm import batches, subwords
from feedledger.llm.frames import spread, stage_with_metrics, flatten_doc

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_ENCODE_CHUNK_BYTES = 12 << 20


@dataclass(frozen=True)
class SequenceCapacity:
    """The three capacity limits of a sequence and their `weights` in the best-fit norm.

    `attention` is a fraction of the attention cost of one full-length piece. A piece that exceeds
    this limit on its own is placed in a separate sequence.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention cost limits as a vector."""
        return np.array(
            [self.tokens, self.documents, self.attention * self.tokens**2], float
        )


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `max_tokens`.

    The first piece holds the remainder, and all later pieces are full-length. Returns `doc_id`,
    `piece` (zero-based index), `start` (token offset in the document), `length` and `token_ids`
    (little-endian uint32).

    Null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are included.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        subwords.read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches.chunks(batch_iter, "text", _ENCODE_CHUNK_BYTES):
            encoder = encoder or subwords.Encoder(tokenizer_bc.value)
            for rows, ids, offsets in encoder.encode_texts(batch["text"], end_id):
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, offsets, max_tokens
                )

    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. `length` must be 1 to `capacity.tokens`.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Best-fit ties go to the earliest created sequence. Duplicate rows are packed separately and
    distributed across shards like any other rows. Empty input produces empty output.
    """
    is_full = F.col("length") == capacity.tokens
    is_valid = F.coalesce(F.col("length").between(1, capacity.tokens), F.lit(False))
    # Materialize the generated ids before using them so a task retry cannot change them.
    with_ids = pieces.select(
        F.struct("*").alias("doc"),
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    staged, metrics = stage_with_metrics(
        with_ids, short=F.count_if(~is_full), bad=F.count_if(~is_valid)
    )
    if metrics["bad"]:
        raise ValueError(
            f"{metrics['bad']} pieces are not 1 to {capacity.tokens} tokens long"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        first_piece_indices, offsets = best_fit(shard["length"].to_numpy(), capacity)
        assignments = {
            "sequence_id": shard["sequence_id"].take(first_piece_indices),
            "offset": offsets,
        }
        return pa.table({"doc": shard["doc"], "length": shard["length"], **assignments})

    n_shards = max(1, math.ceil(metrics["short"] / shard_pieces))
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards)).cast("int")
    # Assign shards to partitions round-robin; hash partitioning would heavily skew a few tasks.
    short_pieces = (
        staged.filter(~is_full)
        .withColumn("shard", shard_id)
        .repartitionById(n_partitions, "shard")
    )
    packed = (
        short_pieces.groupBy("shard")
        .applyInArrow(pack_shard, staged.schema)
        .union(staged.filter(is_full))
    )
    return flatten_doc(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order using best-fit.

    For each piece, returns the index of the first piece in its sequence and its own token offset.
    """
    limits = capacity.limits
    norm_weights = np.array(capacity.weights) / limits**2
    costs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(float)
    free_capacity = np.tile(limits[:, None], len(lengths))
    first_piece_indices: list[int] = []
    assignments = np.empty((2, len(lengths)), np.int64)
    for piece_idx, cost in enumerate(costs):
        candidates = np.flatnonzero(
            free_capacity[0, : len(first_piece_indices)] >= cost[0]
        )
        residual = free_capacity[:, candidates] - cost[:, None]
        fits = (residual[1] >= 0) & (residual[2] >= 0)
        if fits.any():
            sequence_idx = candidates[
                np.where(fits, norm_weights @ residual**2, np.inf).argmin()
            ]
        else:
            sequence_idx = len(first_piece_indices)
            first_piece_indices.append(piece_idx)
        assignments[:, piece_idx] = (
            first_piece_indices[sequence_idx],
            limits[0] - free_capacity[0, sequence_idx],
        )
        free_capacity[:, sequence_idx] -= cost
    return assignments[0], assignments[1]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_extra_pieces, remainder = np.divmod(np.diff(offsets) - 1, max_tokens)
    piece_indices = batches.concat_ranges(0, n_extra_pieces + 1)
    doc_indices = batches.parent_indices(batches.lengths_to_offsets(n_extra_pieces + 1))
    lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, max_tokens)
    piece_offsets = batches.lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - offsets[doc_indices],
            "length": lengths,
            "token_ids": batches.to_binary(
                ids.astype("<u4", copy=False), piece_offsets
            ),
        }
    )
