"""Near-duplicate detection using SimHash and a range join over per-segment bit counts.

Each 64-bit fingerprint is split into segments and mapped to a *point* whose coordinates are the
number of set bits in each segment. Flipping one bit changes one coordinate by one, so the Manhattan
distance between points is a lower bound on the Hamming distance between fingerprints.

Points within distance d differ on at most d axes. The axes are therefore assigned round-robin to
bands, and each choice of d bands defines a grid whose cells ignore those bands and require equal
counts on all others. Any two points within range share a cell in at least one grid. Within a cell,
pairs that pass the Manhattan bound are verified by exact Hamming distance.

Fingerprints are deduplicated before the join, skewed cells are split into tiles, and each task
emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm import batches
from feedledger.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    spread,
    stage,
    flatten_doc,
)
from feedledger.plans.components import connected_components
from feedledger.plans.joins import lookup_join
from feedledger.plans.keys import first_per_key

_HASH_CHUNK_BYTES = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and the range join.

    Only `shingle_words`, `seed` and `max_distance` affect the result; the rest tune partitioning.
    Shorter segments and more `closed_bands` both reduce cell sizes, the latter at the cost of more
    grids. Cells with more than `tile_size` fingerprints are split into tiles.
    """

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 2
    segment_bits: int = 2
    closed_bands: int = 3
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("a segment has 2, 4, 8 or 16 bits")

    @property
    def segment_starts(self) -> range:
        """The offset of each segment's least significant bit."""
        return range(0, 64, self.segment_bits)

    @property
    def grids(self) -> list[int]:
        """One signed bitmask per grid, selecting the segments whose counts form the cell key."""
        n_bands = self.max_distance + self.closed_bands
        segment_mask = 2**self.segment_bits - 1
        band_masks = [
            sum(segment_mask << start for start in self.segment_starts[band::n_bands])
            for band in range(n_bands)
        ]
        grid_masks = {
            sum(selected) for selected in combinations(band_masks, self.closed_bands)
        }
        return np.array(sorted(grid_masks), np.uint64).view(np.int64).tolist()


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each input row.

    `component_id` is the minimum id in the row's connected component, where edges join fingerprints
    at most `max_distance` bits apart. A text shorter than `shingle_words` is treated as one
    shingle. Null texts and texts without words get fingerprint 0 and are matched like any other.
    A bit set in exactly half of the shingles resolves to 0. Duplicate rows are preserved. A row
    with a null id belongs to its group but never determines the `component_id`.
    """
    return _assign_components(docs, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the document with the smallest id."""
    members = _assign_components(docs, config).withColumn("unnamed", F.isnull("doc_id"))
    representatives = first_per_key(
        members, ["component"], ["unnamed", "doc_id", "text_hash"]
    )
    retained_docs = join_on_row_key(docs, representatives.select(*ROW_KEY), "left_semi")
    return flatten_doc(retained_docs.dropDuplicates(ROW_KEY))


def fingerprint(text: Column, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the SimHash of a text's word shingles as a BIGINT."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            texts[rows] for rows in batches.slice_by_bytes(texts, _HASH_CHUNK_BYTES)
        ]
        return pa.array(
            np.concatenate([_compute_fingerprints(chunk, config) for chunk in chunks])
        )

    return simhash(text)


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges that connect all fingerprints within `max_distance`, directly or transitively.

    The input `fingerprint` values must be distinct.
    """
    cells = fingerprints.select(
        "fingerprint",
        _encode_segment_counts(F.col("fingerprint"), config).alias("point"),
    ).select("*", F.explode(F.lit(config.grids).cast("array<long>")).alias("grid"))
    cell_key = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    tiles = _tile_skewed_cells(
        cells.select("fingerprint", "point", cell_key.alias("cell")), config.tile_size
    )

    def find_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_group(record_batches, "tile"):
            yield _spanning_links(batch, config.max_distance)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(find_edges, "one long, other long")


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    texts = spread(docs.select("doc_id", "text"))
    fingerprint_col = fingerprint(F.col("text"), config).alias("fingerprint")
    doc_fingerprints = stage(texts.select("doc_id", *row_key(), fingerprint_col))
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(link_fingerprints(distinct_fingerprints, config))
    assignments = distinct_fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint",
        "least_id",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    assignments = stage(assignments)
    component_ids = assignments.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = lookup_join(
        assignments.drop("least_id"), component_ids, ["component"]
    )
    return lookup_join(doc_fingerprints, component_lookup, ["fingerprint"])


def _encode_segment_counts(value: Column, config: SimHashConfig) -> Column:
    """Replace each segment with its bit count, encoded in unary.

    The Manhattan distance between two points then equals the Hamming distance of their encodings.
    """
    point = F.lit(0).cast("long")
    for start in config.segment_starts:
        segment = F.shiftrightunsigned(value, start).bitwiseAND(
            2**config.segment_bits - 1
        )
        unary = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.bit_count(segment))
            - 1
        )
        point = point.bitwiseOR(F.shiftleft(unary, start))
    return point


def _tile_skewed_cells(cells: DataFrame, tile_size: int) -> DataFrame:
    """Split each skewed cell into hash buckets and create one `tile` per pair of buckets.

    Within a tile, side 0 is compared with itself and side -1 with side 1. A cell that is not skewed
    forms a single tile.
    """
    bucket_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("n_parts")
    )
    skewed_cells = stage(bucket_counts.filter("n_parts > 1"))
    n_buckets = F.coalesce("n_parts", F.lit(1))
    replicated = lookup_join(cells, skewed_cells, ["cell"], "left").select(
        *cells.columns,
        F.pmod(F.xxhash64("fingerprint"), n_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("met"),
    )
    tile = F.xxhash64("cell", F.least("own", "met"), F.greatest("own", "met"))
    side = F.signum(F.col("own") - F.col("met")).cast("byte")
    return replicated.select(
        "fingerprint", "point", tile.alias("tile"), side.alias("side")
    )


def _spanning_links(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matching fingerprint pairs in `tiles`.

    Each row is compared with the row `gap` positions later in the same tile, for every gap.
    """
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    points = tiles["point"].to_numpy().view(np.uint64)
    fingerprints = tiles["fingerprint"].to_numpy()
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    edges = [np.empty((2, 0), np.int64)]
    rows = np.flatnonzero(tile[:-1] == tile[1:])
    gap = 1
    while len(rows):
        matches = rows[
            np.bitwise_count(points[rows] ^ points[rows + gap]) <= max_distance
        ]
        matches = matches[side[matches] * side[matches + gap] <= 0]
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + gap]) <= max_distance
        ]
        edges.append(row_to_node[np.stack([matches, matches + gap])])
        gap += 1
        rows = rows[rows + gap < len(tile)]
        rows = rows[tile[rows] == tile[rows + gap]]
    roots = _connected_components(len(nodes), np.concatenate(edges, axis=1))
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _compute_fingerprints(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    words, offsets = batches.split_words(texts)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - config.shingle_words + 1, n_words > 0)
    text_idx = batches.parent_indices(batches.lengths_to_offsets(n_shingles))
    starts = batches.concat_ranges(offsets[:-1], n_shingles)
    ends = np.minimum(starts + config.shingle_words, offsets[1:][text_idx])

    data, byte_offsets = batches.to_bytes(pc.binary_join_element_wise(words, "", " "))
    joined_words = data.tobytes()
    shingles = [
        joined_words[a:b]
        for a, b in zip(
            byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
        )
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(config.seed)), "<u8"
    )

    # Histogram each byte position and convert to bit counts, which takes 8 passes instead of 64.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
