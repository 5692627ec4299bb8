import math
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedledger.llm import queries
from feedledger.llm.attention import ModelConfig, AttentionModel, Trainer
from feedledger.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    lower,
    make_docs,
    generate_text,
    read_table,
    split_words,
)
from tests.support import collect_rows

TINY_ARCHITECTURE = ModelConfig(width=8, context=6, stride=4, classes=8, embeddings=16)
END_TOKEN = 9


def random_model():
    model = AttentionModel.from_counts(
        np.arange(10.0) + 5, [bytes([n]) for n in range(10)], TINY_ARCHITECTURE
    )
    model.weights = np.random.default_rng(0).normal(0, 0.4, len(model.weights))
    return model


def score_texts(model, *texts):
    offsets = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return model.log_probabilities(
        np.concatenate([[*text, END_TOKEN] for text in texts]), offsets
    )


def assert_base_scores(scored_rows, input_rows, is_held_out):
    tokenized_docs = [
        (row["doc_id"], [*split_words(lower(row["text"])), None]) for row in input_rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            (
                str(doc_id),
                is_held_out(doc_id),
                len(tokens),
                sum(t in counts for t in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    columns = ("held_out", "n_tokens", "n_known", "train_tokens")
    actual = [
        ((str(row["doc_id"]), *map(row.get, columns)), row["base_score"])
        for row in scored_rows
    ]
    assert sorted(actual) == [
        (fields, pytest.approx(score)) for fields, score in sorted(expected)
    ]


def test_query_matches_brute_force(spark, corpus):
    scored_rows = collect_rows(queries.language_model_scores(spark, corpus))
    assert_base_scores(
        scored_rows,
        read_table(corpus),
        lambda doc_id: doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
    )
    assert all(-math.inf < row["score"] < 0 for row in scored_rows)


def test_held_out_text_outscores_reversed_text_and_rare_word_counts_are_exact(spark):
    held_out_text = generate_text(300, seed=1000)
    # Reverse the characters to create a synthetic negative example.
    rows = make_docs(
        held_out_text,
        held_out_text[::-1],
        *[generate_text(500, seed) for seed in range(60)],
    )
    scores_df = score_documents(
        documents(spark, rows), F.col("doc_id") < 2, max_common_words=20
    )
    scored_rows = collect_rows(scores_df.orderBy("doc_id"))
    assert_base_scores(scored_rows, rows, lambda doc_id: doc_id < 2)
    assert scored_rows[0]["score"] > scored_rows[1]["score"] / 2


def test_empty_training_set_gives_uniform_scores(spark):
    (row,) = collect_rows(
        score_documents(documents(spark, make_docs("a b")), F.lit(True))
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert row["score"] == pytest.approx(-3 * math.log10(50_257))


@pytest.mark.parametrize("length", [0, 3, 5, 6, 9, 10, 23])
def test_next_token_probabilities_sum_to_one(length):
    model = random_model()
    prefix = [n * n % 9 for n in range(length)]
    total = sum(
        math.exp2(score_texts(model, [*prefix, token])[length]) for token in range(10)
    )
    assert total == pytest.approx(1)


def test_attention_is_causal_and_respects_document_boundaries():
    model = random_model()
    text = [n * 5 % 9 for n in range(20)]
    baseline = score_texts(model, text)
    assert len(baseline) == 21
    assert score_texts(model, [1, 2], text, [])[3:-1] == pytest.approx(baseline)
    perturbed = score_texts(model, [*text[:9], 8, *text[10:]])
    assert perturbed[:9] == pytest.approx(baseline[:9])
    # Position 10 is the first one scored in its window; the overlap gives it position 9 as context.
    assert perturbed[10] != pytest.approx(baseline[10])


def test_gradient_matches_finite_differences():
    model = random_model()
    text = [n * 7 % 9 for n in range(15)]
    (windows,) = model.windows(
        np.array([*text, END_TOKEN]), np.array([0, 16]), TINY_ARCHITECTURE.stride
    )
    gradient = model.gradient(windows)
    baseline = score_texts(model, text).sum()
    for i, derivative in enumerate(gradient):
        model.weights[i] += 1e-6
        assert (baseline - score_texts(model, text).sum()) / 1e-6 == pytest.approx(
            derivative, abs=1e-3
        )
        model.weights[i] -= 1e-6


def test_attention_learns_dependencies_beyond_previous_token():
    def generate_sequences(n):
        return [
            [a, b, a]
            for a, b in np.random.default_rng(n).integers(0, 8, (n, 2)).tolist()
        ]

    token_ids = np.ravel([[*text, END_TOKEN] for text in generate_sequences(300_000)])
    config = ModelConfig(width=8, context=4, stride=4, classes=32, embeddings=16)
    model = AttentionModel.from_counts(
        np.bincount(token_ids), [bytes([n]) for n in range(10)], config
    )
    trainer = Trainer(model, learning_rate=0.03, seed=0)
    trainer.learn(token_ids, np.arange(0, len(token_ids) + 1, 4))
    assert (
        mean(
            math.exp2(score_texts(trainer.model, text)[2])
            for text in generate_sequences(20)
        )
        > 0.8
    )
