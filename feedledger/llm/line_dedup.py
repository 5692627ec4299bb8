"""Cross-document line deduplication backed by an incrementally updated index.

The index tracks the exact document frequency of each line and stores lines that reach the threshold
in sharded cuckoo filters. The filters reject nearly all infrequent lines, and the exact counts
eliminate false positives. Documents can be inserted and deleted at any time. The index then behaves
as if rebuilt from its current documents, so a line that falls below the threshold is kept again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.binding import let
from feedledger.llm import batches, cuckoo
from feedledger.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    spread,
    stage,
    stage_with_metrics,
    flatten_doc,
)
from feedledger.plans.joins import lookup_join

# A line is identified by the two 64-bit halves of a 128-bit hash of its normalized text.
_LINE_KEY = ["key", "key_check"]
_LINE_DOCS_SCHEMA = "key long, key_check long, doc_id long"
_COUNTS_SCHEMA = "key long, key_check long, n_docs long, owner long"
_LINES_SCHEMA = (
    "doc_id long, id_hash long, text_hash long, line int, key long, key_check long"
)
_SPLIT_CHUNK_BYTES = 4 << 20


def dedup_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, report: bool = True
) -> DataFrame:
    """Index the documents and deduplicate their common lines. See `LineIndex.clean`."""
    return (
        LineIndex.empty(docs.sparkSession, min_docs, min_chars)
        .insert(docs)
        .clean(docs, report)
    )


@dataclass(frozen=True)
class LineIndex:
    """Immutable inverted index from lines to documents. Updates return a new index.

    A line's *key* is its text with ASCII whitespace trimmed and A-Z lowercased. Only keys of at
    least `min_chars` code points are indexed. A key is *common* if it appears in at least
    `min_docs` documents, and its `owner` is the document with the highest id that contains it.
    """

    min_docs: int
    min_chars: int
    holders: DataFrame
    counts: DataFrame
    common: cuckoo.ShardedFilter
    n_common: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 5, min_chars: int = 40
    ) -> LineIndex:
        """Create an empty index."""
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        line_docs, counts = (
            spark.createDataFrame([], ddl).limit(0)
            for ddl in (_LINE_DOCS_SCHEMA, _COUNTS_SCHEMA)
        )
        return cls(
            min_docs, min_chars, line_docs, counts, cuckoo.ShardedFilter.empty(spark), 0
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. Each id counts once per key, and null ids are ignored."""
        lines = _extract_line_keys(docs, self.min_chars)
        line_docs = (
            lines.filter("doc_id IS NOT NULL").select(*self.holders.columns).distinct()
        )
        inserted = stage(
            line_docs.join(self.holders, self.holders.columns, "left_anti")
        )
        agg_exprs = [F.count("*").alias("change"), F.max("doc_id").alias("heir")]
        deltas = inserted.groupBy(*_LINE_KEY).agg(*agg_exprs)
        return self._changed(
            self.holders.union(inserted), deltas, F.greatest("owner", "heir")
        )

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents from the index by `doc_id`. Unknown ids are ignored."""
        doc_ids = stage(docs.select("doc_id").distinct())
        deleted = self.holders.join(doc_ids, "doc_id", "left_semi")
        remaining = self.holders.join(doc_ids, "doc_id", "left_anti").select(
            *self.holders.columns
        )
        decrements = stage(
            deleted.groupBy(*_LINE_KEY).agg((-F.count("*")).alias("change"))
        )
        owner_candidates = lookup_join(
            remaining, decrements, _LINE_KEY, "left_semi"
        ).groupBy(*_LINE_KEY)
        deltas = decrements.join(
            owner_candidates.agg(F.max("doc_id").alias("heir")), _LINE_KEY, "left"
        )
        return self._changed(remaining, deltas, F.col("heir"))

    def clean(self, docs: DataFrame, report: bool = True) -> DataFrame:
        """Remove lines with a common key from `text`, except in the document that owns the key.

        If `report` is true, add `n_lines` (the original line count) and `dropped_lines` (the
        positions of removed lines). Text is split on line feeds. Null or empty text counts as one
        empty line and is returned as an empty string. Duplicate rows get identical results, and a
        row with a null id never owns a line.
        """
        candidates = stage(
            self.common.probe(_extract_line_keys(docs, self.min_chars), "key")
        )
        owners = self.counts.filter(F.col("n_docs") >= self.min_docs).drop("n_docs")
        duplicates = lookup_join(candidates, owners, _LINE_KEY).filter(
            "NOT doc_id <=> owner"
        )
        lines_to_drop = duplicates.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_set("line")).alias("dropped")
        )

        text = F.coalesce("doc.text", F.lit(""))
        drop_indices = F.coalesce("dropped", F.array().cast("array<int>"))
        new_columns = {"text": _remove_lines(text, drop_indices)}
        if report:
            new_columns |= {
                "n_lines": F.size(F.split(text, "\n")).cast("long"),
                "dropped_lines": drop_indices,
            }
        return flatten_doc(
            join_on_row_key(docs, stage(lines_to_drop), "left"), **new_columns
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, compacting any accumulated updates."""
        tables = {
            "holders": self.holders,
            "counts": self.counts,
            "filters": self.common.shards,
        }
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        metadata = [self.min_docs, self.min_chars, self.common.n_shards, self.n_common]
        settings = self.counts.sparkSession.range(1).select(
            F.lit(metadata).alias("numbers")
        )
        settings.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by `save`. Fails on an incomplete save, which has no settings."""
        min_docs, min_chars, n_shards, n_common = spark.read.parquet(
            f"{path}/settings"
        ).first()[0]
        line_docs, counts, shards = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("holders", "counts", "filters")
        )
        common_filter = cuckoo.ShardedFilter(shards, n_shards)
        return cls(min_docs, min_chars, line_docs, counts, common_filter, n_common)

    def _changed(
        self, line_docs: DataFrame, deltas: DataFrame, owner: Column
    ) -> LineIndex:
        """Return a new index with the count deltas applied. Only affected rows are written."""
        old_count = F.coalesce("n_docs", F.lit(0))
        new_count = old_count + F.col("change")
        threshold_crossing = (new_count >= self.min_docs).cast("int") - (
            old_count >= self.min_docs
        ).cast("int")
        updated_counts, metrics = stage_with_metrics(
            deltas.join(self.counts, _LINE_KEY, "left").select(
                *_LINE_KEY,
                new_count.alias("n_docs"),
                owner.alias("owner"),
                threshold_crossing.alias("crossing"),
            ),
            growth=F.sum("crossing"),
        )
        counts = self.counts.join(updated_counts, _LINE_KEY, "left_anti").unionByName(
            updated_counts.filter("n_docs > 0").drop("crossing")
        )

        n_common = self.n_common + (metrics["growth"] or 0)
        if self.common.has_room_for(n_common):
            filter_updates = updated_counts.filter("crossing <> 0").selectExpr(
                "key", "crossing > 0 AS is_added"
            )
            common_filter = self.common.updated(filter_updates)
        else:
            common_keys = counts.filter(F.col("n_docs") >= self.min_docs)
            resized_filter = cuckoo.ShardedFilter.empty(counts.sparkSession, n_common)
            common_filter = resized_filter.updated(
                common_keys.selectExpr("key", "true AS is_added")
            )
        return replace(
            self,
            holders=line_docs,
            counts=counts,
            common=common_filter,
            n_common=n_common,
        )


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    return F.when(F.size(drop_indices) == 0, text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document, position and hashed key of each line that meets `min_chars`."""

    def hash_lines(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.chunks(batch_iter, "text", _SPLIT_CHUNK_BYTES):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_chars
            )
            key_bytes = (
                keys.take(eligible_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            hash_halves = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8"
            )
            offsets = lines.offsets.to_numpy()
            row_indices = batches.parent_indices(offsets)[eligible_indices]
            doc_keys = batch.drop_columns("text").take(row_indices)
            line_columns = [
                (eligible_indices - offsets[row_indices]).astype(np.int32),
                hash_halves[0::2],
                hash_halves[1::2],
            ]
            names = [*doc_keys.column_names, "line", *_LINE_KEY]
            yield pa.record_batch([*doc_keys.columns, *line_columns], names=names)

    texts = spread(docs.select("doc_id", "text"))
    return texts.select(F.col("doc_id").cast("long"), *row_key(), "text").mapInArrow(
        hash_lines, _LINES_SCHEMA
    )
