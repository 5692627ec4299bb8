"""An exact unigram model with add-one smoothing, for a vocabulary of any size.

The most frequent words, up to a fixed limit, are broadcast for map-side lookup. The remaining
words are rare by construction, and get their counts through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm import batches
from feedledger.llm.batches import EncodedWords
from feedledger.llm.frames import stage_with_metrics

# The columns that `compute_partial_scores` returns for each text.
PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)
COUNT_CHUNK_BYTES = 8 << 20

_MAX_COMMON_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """Word counts from a training set, including one end token per text."""

    common: pa.Table
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, texts: DataFrame, max_common: int = 400_000) -> UnigramModel:
        """Count ASCII-lowercased words in `text`, collecting up to `max_common` to the driver."""
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word string, n long"
        )
        counts, metrics = stage_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
            n_texts=F.sum(F.when(F.col("word") == "", F.col("n"))),
            n_tokens=F.sum("n"),
            n_distinct=F.count("*"),
        )
        # Bucket counts into at most 256 log-scale tiers, and take whole tiers up to `max_common`.
        tier = F.floor(4 * F.log2("n")).alias("tier")
        is_short = F.octet_length("word") <= _MAX_COMMON_BYTES
        min_tier, n_common = math.inf, 0
        for tier_id, n_words in sorted(
            counts.filter(is_short).groupBy(tier).count().collect(), reverse=True
        ):
            n_common += n_words
            min_tier = tier_id if n_common <= max_common else min_tier
        is_common = is_short & (tier >= min_tier)
        common_vocab = counts.filter(is_common).toArrow().combine_chunks()
        return cls(
            common_vocab,
            counts.filter(~is_common),
            **{k: v or 0 for k, v in metrics.items()},
        )

    def complete(self, partial_scores: DataFrame, key: str) -> DataFrame:
        """Finalize partial scores into `n_tokens`, `n_known`, `train_tokens` and `base_score`.

        The input needs the `PARTIAL_SCORE_SCHEMA` columns and a unique `key`. It is read twice.
        """
        rare_words = partial_scores.select(key, F.explode("rare_words").alias("word"))
        matches_by_key = rare_words.join(self.rare, "word").groupBy(key)
        rare_scores = matches_by_key.agg(
            F.count("*").alias("n_rare"), F.expr("sum(log10(n + 1)) AS log_rare")
        )
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        log_counts = F.expr("log_counts + coalesce(log_rare, 0)") + math.log10(
            self.n_texts + 1
        )
        columns = {
            "n_known": F.expr("n_known + coalesce(n_rare, 0)") + int(self.n_texts > 0),
            "train_tokens": F.lit(self.n_tokens).cast("long"),
            "base_score": log_counts - F.col("n_tokens") * log_total,
        }
        scored = partial_scores.join(rare_scores, key, "left").withColumns(columns)
        return scored.drop("log_counts", "rare_words", "n_rare", "log_rare")


def find_vocab_indices(common_vocab: pa.Table, words: EncodedWords) -> np.ndarray:
    """Return each distinct word's index in `common_vocab`, or -1 if absent. Runs on executors."""
    return (
        pc.index_in(words.distinct, value_set=common_vocab["word"])
        .fill_null(-1)
        .to_numpy()
    )


def compute_partial_scores(
    words: EncodedWords, common_vocab: pa.Table, vocab_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Compute each text's `PARTIAL_SCORE_SCHEMA` columns from common words. Runs on executors."""
    counts = np.append(common_vocab["n"].to_numpy(), 0)[vocab_indices]
    rare_words = words.only(counts == 0)
    n_words = np.diff(words.offsets)
    return {
        "n_tokens": pa.array(n_words + 1),
        "n_known": pa.array(n_words - np.diff(rare_words.offsets)),
        "log_counts": pa.array(
            batches.segment_sums(np.log10(counts + 1)[words.codes], words.offsets)
        ),
        "rare_words": batches.to_lists(
            rare_words.distinct.take(rare_words.codes), rare_words.offsets
        ),
    }


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each chunk of texts. The empty string represents the end token."""
    for batch in batches.chunks(rows, "text", COUNT_CHUNK_BYTES):
        word_counts = pc.value_counts(batches.split_words(batch["text"])[0])
        yield pa.record_batch(
            {"word": word_counts.field("values"), "n": word_counts.field("counts")}
        )
        yield pa.record_batch({"word": [""], "n": [len(batch)]})
