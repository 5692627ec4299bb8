"""Document scoring with a language model trained on the corpus itself.

Text is tokenized into subword ids once. Training runs for one epoch, split into a few phases: each
task trains a model replica on its own partition, and Spark averages the replicas' weights before
the next phase. Scoring is then a single pass with no shuffle. An exact word unigram model provides
a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm import batches, subwords, unigrams
from feedledger.llm.attention import ModelConfig, AttentionModel, Trainer
from feedledger.llm.batches import EncodedWords
from feedledger.llm.columns import hash_uniform
from feedledger.llm.frames import spread, stage

# (fraction of training documents, learning rate) for each phase. Early phases are short so the
# replicas converge on a shared representation before their weights diverge too far.
TRAINING_PHASES = ((1 / 16, 0.02), (3 / 16, 0.01), (12 / 16, 0.004))

_TOKEN_ID_DTYPE = np.dtype("<u2")
_MODEL_CHUNK_BYTES = 1 << 20
# Weights are quantized to integer multiples of this step so their sum is order-independent.
_WEIGHT_UNIT = 2.0**-16


def score_documents(
    docs: DataFrame,
    is_held_out: Column,
    config: ModelConfig = ModelConfig(),
    tokenizer_path: str | None = None,
    max_common_words: int = 400_000,
) -> DataFrame:
    """Train on the documents that are not held out, then score every document without truncation.

    Each text is split into words, with A-Z lowercased, followed by an end token. Null or empty
    text has only the end token. Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, and two log10 probabilities of the text: `base_score` from the
    unigram model with add-one smoothing, and `score` from the attention model.

    Rows with null or duplicate ids are included in both training and scoring. With no training
    rows, the subword distribution is uniform. The trained weights, and therefore `score`, vary
    slightly with the input partitioning; the other columns do not.
    """
    held_out = F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    texts = spread(docs.select(F.col("doc_id").cast("long"), held_out, "text"))
    unigram_model = unigrams.UnigramModel.fit(
        texts.filter("NOT held_out"), max_common_words
    )
    tokenizer_definition = subwords.read_tokenizer_definition(tokenizer_path)
    encoded = _encode_texts(texts, unigram_model, tokenizer_definition)
    model = train_model(
        encoded.filter("NOT held_out"),
        subwords.token_bytes(tokenizer_definition),
        config,
    )
    scored = encoded.withColumn("score", _log10_probability(model)).drop("ids")
    return unigram_model.complete(scored, "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def train_model(
    encoded: DataFrame,
    token_bytes: Sequence[bytes],
    config: ModelConfig = ModelConfig(),
) -> AttentionModel:
    """Train on each row's `ids`: little-endian uint16 token ids terminated by the end token."""
    vocab_size = len(token_bytes) + 1

    def count_tokens(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                np.bincount(ids, minlength=vocab_size)
                for ids, _ in _iter_id_chunks(batch_iter)
            ),
            0,
        )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": np.take(counts, seen_ids)})

    token_counts = (
        encoded.select("ids")
        .mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ids, totals = (column.to_numpy() for column in token_counts.toArrow().columns)
    model = AttentionModel.from_counts(
        np.bincount(ids, totals, vocab_size), [*token_bytes, b""], config
    )

    random_value = hash_uniform("doc_id", F.length("ids"), seed=0)
    upper_bounds = accumulate(fraction for fraction, _ in TRAINING_PHASES)
    for phase, (upper, (fraction, learning_rate)) in enumerate(
        zip(upper_bounds, TRAINING_PHASES, strict=True)
    ):
        phase_docs = encoded.filter(
            (random_value > upper - fraction) & (random_value <= upper)
        ).select("ids")
        model = _train_and_average(phase_docs, model, learning_rate, seed=phase)
    return model


def _encode_texts(
    texts: DataFrame, unigram_model: unigrams.UnigramModel, tokenizer_definition: str
) -> DataFrame:
    """Materialize each text's subword `ids` and partial common-word scores, keyed by `row`."""
    tokenizer = subwords.Encoder(tokenizer_definition)
    if tokenizer.n_ids > np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError("the tokenizer's ids must fit 16 bits")
    # Encode the common words once up front to avoid re-encoding them in every batch.
    common_ids = _encode_subwords(
        unigram_model.common["word"].combine_chunks(), tokenizer
    )
    broadcast = texts.sparkSession.sparkContext.broadcast
    tokenizer_bc = broadcast(tokenizer_definition)
    vocab_bc = broadcast(unigram_model.common.append_column("ids", common_ids))

    def encode_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches.chunks(batch_iter, "text", unigrams.COUNT_CHUNK_BYTES):
            encoder = encoder or subwords.Encoder(tokenizer_bc.value)
            yield _encode_batch(batch, encoder, vocab_bc.value)

    schema = (
        f"doc_id long, held_out boolean, ids binary, {unigrams.PARTIAL_SCORE_SCHEMA}"
    )
    encoded = texts.mapInArrow(encode_partition, schema)
    return stage(encoded.withColumn("row", F.monotonically_increasing_id()))


def _encode_batch(
    batch: pa.RecordBatch, encoder: subwords.Encoder, vocab: pa.Table
) -> pa.RecordBatch:
    words = EncodedWords.of(batch["text"])
    vocab_indices = unigrams.find_vocab_indices(vocab, words)
    partial_scores = unigrams.compute_partial_scores(words, vocab, vocab_indices)
    is_rare = vocab_indices < 0
    rare_ids = _encode_subwords(words.distinct.filter(is_rare), encoder)
    vocab_indices = np.where(
        is_rare, len(vocab) + np.cumsum(is_rare) - 1, vocab_indices
    )
    ids_by_word = pa.concat_arrays([*vocab["ids"].chunks, rare_ids]).take(vocab_indices)
    chunks = subwords.expand_encoded_chunks(
        batch["text"], ids_by_word, words.codes, words.offsets, encoder.n_ids
    )
    ids = pa.concat_arrays(
        [
            batches.to_binary(ids.astype(_TOKEN_ID_DTYPE), offsets)
            for _, ids, offsets in chunks
        ]
    )
    passthrough_columns = {name: batch[name] for name in ("doc_id", "held_out")}
    return pa.record_batch({**passthrough_columns, "ids": ids, **partial_scores})


def _encode_subwords(words: pa.Array, encoder: subwords.Encoder) -> pa.Array:
    return encoder.encode_chunks(pc.binary_join_element_wise("", words, " "))


def _train_and_average(
    encoded: DataFrame, model: AttentionModel, learning_rate: float, seed: int
) -> AttentionModel:
    """Train one model replica per partition and average the replicas, weighted by token count."""

    def train_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model, learning_rate, seed)
        for ids, offsets in _iter_id_chunks(batch_iter):
            trainer.learn(ids, offsets)
        if trainer.n_ids:
            quantized_weights = np.rint(trainer.model.weights / _WEIGHT_UNIT).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "units": [quantized_weights],
                    "votes": [math.ceil(trainer.n_ids / 4096)],
                }
            )

    replicas = encoded.mapInArrow(train_partition, "units array<long>, votes long")
    exploded = replicas.select(F.posexplode("units").alias("place", "units"), "votes")
    means = exploded.groupBy("place").agg(
        F.expr("sum(units * votes) / sum(votes) AS mean")
    )
    weights = means.toArrow().sort_by("place")["mean"].to_numpy() * _WEIGHT_UNIT
    return replace(model, weights=weights.astype(np.float32)) if len(weights) else model


def _log10_probability(model: AttentionModel) -> Column:
    @F.arrow_udf("double")
    def log10_probability(packed_ids: pa.Array) -> pa.Array:
        chunks = (
            _unpack_ids(packed_ids[rows])
            for rows in batches.slice_by_bytes(packed_ids, _MODEL_CHUNK_BYTES)
        )
        totals = [
            batches.segment_sums(model.log_probabilities(*chunk), chunk[1])
            for chunk in chunks
        ]
        return pa.array(np.concatenate(totals) * math.log10(2))

    return log10_probability("ids")


def _iter_id_chunks(
    batch_iter: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _unpack_ids(batch["ids"])
        for batch in batches.chunks(batch_iter, "ids", _MODEL_CHUNK_BYTES)
    )


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.to_bytes(packed_ids)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize
