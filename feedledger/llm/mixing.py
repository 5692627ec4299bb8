"""Weighted source mixing using Pareto order sampling.

Each source's target is first filled with full copies of the source. The remainder is distributed
over its documents as inclusion probabilities that increase with size, and a document whose
probability reaches 1 always gets one extra copy. The other documents are ranked by their random
odds divided by their inclusion odds, and those with the lowest ratios are sampled. See Rosén,
"On sampling with probability proportional to size" (1997).

A *sampling plan* holds a few parameters per source, from which each document's copy count can be
computed independently. Building a plan therefore shuffles only ids and sizes, and applying it is a
lookup join on source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.columns import WORD, text_or_empty, hash_uniform
from feedledger.llm.frames import stage, stage_with_metrics, flatten_doc
from feedledger.plans.joins import lookup_dimension
from feedledger.plans.ordered import count_before, group_sum, scan, sum_before


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The output targets `share` times the corpus word count, with at most `max_copies` copies of any
    document. Inclusion probabilities are proportional to `size ** size_bias`; 0 makes them uniform.

    `sample_in` is the unit in which the sample size is fixed. With "words", each source ends up
    within half a document of its target. With "documents", the number of sampled documents matches
    the sum of the inclusion probabilities, and the target is met in expectation.
    """

    share: float = 1.0
    max_copies: int = 3
    size_bias: float = 0.5
    sample_in: Literal["words", "documents"] = "words"
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (the word count). Null text has size 0."""
    return stage(docs.select("doc_id", "source", _word_count().alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = stage(
        sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    ranked = scan(sources, [], ["unnamed", "source"], place=count_before())
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[F.col("place") % len(weight_cycle)].alias("weight")
    )


def count_copies(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `source_size`, the source's `target` in words, and each document's `copies`.

    `sizes` is the output of `compute_document_sizes`, and `weights` has `source` and `weight`
    columns. Null is treated as a regular source. A source without a positive weight has target 0,
    and a document with no words gets no copies. Rows with the same id share one random value, and
    rows tied in the ranking are included or excluded together. The result depends on the seed but
    not on the partitioning.
    """
    with_copies = _with_copies(
        sizes, F.col("size"), _build_sampling_plan(sizes, weights, config), config
    )
    return flatten_doc(
        with_copies,
        **{name: F.col(name) for name in ("source_size", "target", "copies")},
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Replicate documents according to `count_copies`. Pass `sizes` to avoid recomputing them."""
    plan = _build_sampling_plan(
        compute_document_sizes(docs) if sizes is None else sizes, weights, config
    )
    with_copies = _with_copies(docs, _word_count(), plan, config)
    return flatten_doc(
        with_copies.select("doc", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    keyed_docs = sizes.select(
        _source_key(), "doc_id", F.coalesce("size", F.lit(0)).alias("size")
    )
    # A source with n words has at most sqrt(2n) distinct sizes, so window partitions stay small.
    size_histogram = stage(
        keyed_docs.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = stage(
        _with_scale(
            _allocate_targets(size_histogram, weights, config), size_histogram, config
        )
    )
    return stage(
        sources.join(_compute_cutoffs(keyed_docs, sources, config), "key", "left")
    )


def _allocate_targets(
    size_histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming the first k
    are saturated gives a lower bound on the fill level of the rest, so the true level is the
    maximum over all k.
    """
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, metrics = stage_with_metrics(
        size_histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("room", F.col("source_size") * config.max_copies)
        .withColumn("full_at", F.try_divide("room", "weight")),
        words=F.sum("source_size"),
    )
    word_budget = config.share * (metrics["words"] or 0)
    cumulative = scan(
        sources.filter("weight > 0"),
        [],
        ["full_at", "key"],
        filled=sum_before(F.col("room")),
        spent=sum_before(F.col("weight")),
        all_weight=group_sum(F.col("weight")),
    )
    candidate_level = F.try_divide(
        word_budget - F.col("filled"), F.col("all_weight") - F.col("spent")
    )
    fill_level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(F.col("room").cast("double"), fill_level * F.col("weight"))
    full_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return (
        sources.select("key", "source_size", target.alias("target"))
        .withColumn("whole", full_copies)
        .withColumn("missing", F.expr("target - whole * source_size"))
    )


def _with_scale(
    sources: DataFrame, size_histogram: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the probability `scale` at which the expected sampled word count equals `missing`.

    Inclusion probabilities are capped at 1. As in `_allocate_targets`, each candidate set of capped
    sizes gives a lower bound on the scale, so the true scale is the maximum.
    """
    size_window = Window.partitionBy("key").orderBy("size")
    candidates = size_histogram.filter("size > 0").select(
        "key",
        F.sum("words").over(size_window).alias("uncertain_words"),
        F.sum(F.col("words") * F.pow("size", config.size_bias))
        .over(size_window)
        .alias("pull"),
    )
    scale = F.max(F.expr("(missing - (source_size - uncertain_words)) / pull"))
    return (
        sources.join(candidates, "key", "left")
        .groupBy(*sources.columns)
        .agg(scale.alias("scale"))
    )


def _with_sampling_odds(
    keyed_docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Join the source parameters and add `chance` (the inclusion probability) and `odds_ratio`.

    `odds_ratio` is null unless the probability is strictly between 0 and 1.
    """
    random_value = hash_uniform("doc_id", seed=config.seed)
    probability = F.col("chance")
    odds_ratio = (random_value / (1 - random_value)) / (probability / (1 - probability))
    capped_probability = F.least(
        F.col("scale") * F.pow("size", config.size_bias), F.lit(1.0)
    )
    return (
        lookup_dimension(keyed_docs, sources, ["key"])
        .withColumn(
            "chance", F.when(F.col("size") > 0, capped_probability).otherwise(0.0)
        )
        .withColumn(
            "odds_ratio", F.when((probability > 0) & (probability < 1), odds_ratio)
        )
    )


def _compute_cutoffs(
    keyed_docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's `cutoff`, the maximum odds ratio in its sample."""
    cost = F.col("size") if config.sample_in == "words" else F.lit(1)
    # Cast to decimal so the sum is order-independent.
    expected_cost = (cost * F.col("chance")).cast("decimal(28, 9)")
    candidates = _with_sampling_odds(keyed_docs, sources, config).filter(
        "odds_ratio IS NOT NULL"
    )
    cumulative = scan(
        candidates.select(
            "key", "odds_ratio", cost.alias("cost"), expected_cost.alias("expected")
        ),
        ["key"],
        ["odds_ratio", "cost"],
        before=sum_before(F.col("cost")),
        sample_size=group_sum(F.col("expected")),
    )
    sampled = cumulative.filter("before + cost / 2 <= sample_size")
    return sampled.groupBy("key").agg(F.max("odds_ratio").alias("cutoff"))


def _with_copies(
    docs: DataFrame, size: Column, plan: DataFrame, config: MixConfig
) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), _source_key(), "doc_id", size.alias("size")
    )
    copies = F.expr(
        "if(size > 0, whole + if(chance = 1 OR odds_ratio <= cutoff, 1, 0), 0)"
    )
    return _with_sampling_odds(keyed_docs, plan, config).withColumn(
        "copies", copies.cast("int")
    )
