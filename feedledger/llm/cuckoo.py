"""A table of cuckoo filters, one row per shard, that Spark updates in tasks and probes in SQL.

Each key is stored as a 15-bit fingerprint (`tag`) in one of two buckets. A filter has no false
negatives, has a false positive rate of about 1 in 5,000, and supports deletion. See Fan et al.,
"Cuckoo filter: practically better than Bloom" (2014). Keys are BIGINT hashes.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.frames import stage
from feedledger.plans.joins import lookup_dimension

SCHEMA = "shard int, slots array<short>, stash array<short>"

BUCKETS = 1024
BUCKET_SLOTS = 4

_TAGS = 2**15 - 1
_TAG_HASH_MULTIPLIER = 40_503
_MAX_EVICTIONS = 200
_INITIAL_LOAD, _MAX_LOAD = 0.45, 0.9


class CuckooFilter:
    """A single filter shard. Empty slots hold 0, and tags that do not fit overflow to `stash`."""

    def __init__(self, slots: list[int] | None = None, stash: list[int] | None = None):
        self.slots = slots or [0] * (BUCKETS * BUCKET_SLOTS)
        self.stash = stash or []
        self._random = random.Random(0)

    def insert(self, bucket: int, tag: int) -> None:
        """Insert a key. If both buckets are full, evict other tags to their alternate buckets."""
        for _ in range(_MAX_EVICTIONS):
            if (slot := self._find(bucket, tag, 0)) is not None:
                self.slots[slot] = tag
                return
            slot = bucket * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            tag, self.slots[slot] = self.slots[slot], tag
            bucket = _alternate_bucket(bucket, tag)
        self.stash.append(tag)

    def delete(self, bucket: int, tag: int) -> None:
        """Delete a previously inserted key."""
        if (slot := self._find(bucket, tag, tag)) is not None:
            self.slots[slot] = 0
        else:
            self.stash.remove(tag)

    def _find(self, bucket: int, tag: int, value: int) -> int | None:
        return next(
            (i for i in _candidate_slots(bucket, tag) if self.slots[i] == value), None
        )


@dataclass(frozen=True)
class ShardedFilter:
    """A sharded cuckoo filter. `shards` has one `SCHEMA` row per shard that has ever held a key."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_keys: int = 0) -> ShardedFilter:
        """Create an empty filter with capacity for about twice `n_keys`."""
        n_shards = max(1, math.ceil(n_keys / (BUCKETS * BUCKET_SLOTS * _INITIAL_LOAD)))
        return cls(spark.createDataFrame([], SCHEMA).limit(0), n_shards)

    def has_room_for(self, n_keys: int) -> bool:
        """Check if a total of `n_keys` stays within the load factor that keeps inserts fast."""
        return n_keys <= self.n_shards * BUCKETS * BUCKET_SLOTS * _MAX_LOAD

    def updated(self, changes: DataFrame) -> ShardedFilter:
        """Insert each `key` flagged `is_added` and delete the rest, which must be in the filter."""

        def update_shard(
            group_key: tuple[pa.Scalar], stored: pa.Table, keys: pa.Table
        ) -> pa.Table:
            if not len(keys):
                return stored
            shard = CuckooFilter(
                *stored["slots"].to_pylist(), *stored["stash"].to_pylist()
            )
            operations = zip(
                *[keys[name].to_pylist() for name in ("is_added", "bucket", "tag")]
            )
            for is_added, bucket, tag in sorted(operations):
                (shard.insert if is_added else shard.delete)(bucket, tag)
            row = {
                "shard": group_key[0].as_py(),
                "slots": shard.slots,
                "stash": shard.stash,
            }
            return pa.Table.from_pylist([row], stored.schema)

        updates = changes.select(*self._address(F.col("key")), "is_added").groupBy(
            "shard"
        )
        shards = (
            self.shards.groupBy("shard")
            .cogroup(updates)
            .applyInArrow(update_shard, SCHEMA)
        )
        return ShardedFilter(stage(shards), self.n_shards)

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose `key_col` may be in the filter. Small filters are broadcast."""
        addressed = df.select(
            F.struct("*").alias("row"), *self._address(F.col(key_col))
        )
        tag = F.col("tag")
        stored_tags = [
            F.col("slots")[i] for i in _candidate_slots(F.col("bucket"), tag)
        ]
        joined = lookup_dimension(addressed, self.shards, ["shard"])
        return joined.filter(
            tag.isin(stored_tags) | F.array_contains("stash", tag)
        ).select("row.*")

    def _address(self, key: Column) -> list[Column]:
        return [
            (F.shiftrightunsigned(key, 32) % self.n_shards).cast("int").alias("shard"),
            (F.shiftrightunsigned(key, 16) % BUCKETS).cast("int").alias("bucket"),
            (key.bitwiseAND(0xFFFF) % _TAGS + 1).cast("short").alias("tag"),
        ]


def _alternate_bucket(bucket: int | Column, tag: int | Column) -> int | Column:
    """Compute a key's other bucket from either of its buckets, using only the tag."""
    return (tag * _TAG_HASH_MULTIPLIER + BUCKETS - bucket) % BUCKETS


def _candidate_slots(bucket: int | Column, tag: int | Column) -> list[int | Column]:
    buckets = (bucket, _alternate_bucket(bucket, tag))
    return [b * BUCKET_SLOTS + slot for b in buckets for slot in range(BUCKET_SLOTS)]
