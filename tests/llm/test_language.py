import math
import zlib
from collections import Counter
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pytest

from feedledger.llm import queries
from feedledger.llm.crf import forward_backward
from feedledger.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_doc,
    documents,
    make_docs,
    generate_text,
    read_table,
)
from tests.support import collect_rows, values


@pytest.fixture(scope="module")
def training(spark):
    langs = enumerate([*SYLLABLES] * 30)
    return documents(
        spark, [make_doc(n, generate_text(80, n, lang), lang) for n, lang in langs]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_rows=60)


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    docs = read_table(corpus)
    rows = collect_rows(queries.predicted_languages(spark, corpus))
    expected = Counter(
        (
            row["doc_id"],
            row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1,
            not any(map(str.isalpha, row["text"] or "")),
        )
        for row in docs
    )
    assert (
        Counter((r["doc_id"], r["held_out"], r["lang_pred"] == "und") for r in rows)
        == expected
    )
    assert {row["lang_pred"] for row in rows} <= {row["lang"] for row in docs} | {"und"}
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_accuracy(spark, corpora):
    labels = {row["doc_id"]: row["lang"] for row in read_table(corpora["ordinary"])}
    rows = collect_rows(
        queries.predicted_languages(spark, corpora["ordinary"]).filter("held_out")
    )
    assert mean(row["lang_pred"] == labels[row["doc_id"]] for row in rows) >= 0.97


def test_segments_mixed_text_at_language_boundaries(spark, model):
    text = f"{generate_text(20, 500, 'bb')} 123 {generate_text(70, 501, 'aa')} {generate_text(10, 502, 'cc')}"
    (row,) = collect_rows(identify_languages(documents(spark, make_docs(text)), model))
    assert [tuple(span.values()) for span in row["spans"]] == [
        ("bb", 20),
        ("aa", 70),
        ("cc", 10),
    ]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.7, abs=0.02))


def test_filter_drops_unselected_languages_and_mixed_or_non_alphabetic_texts(
    spark, model
):
    texts = [generate_text(30, 600, lang) for lang in SYLLABLES]
    docs_df = documents(spark, make_docs(*texts, " ".join(texts), "12 34", None))
    assert values(keep_languages(docs_df, model), "doc_id") == [0, 1, 2]
    assert values(keep_languages(docs_df, model, ["bb"]), "doc_id") == [1]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_language_model(training.repartition(5), max_rows=60)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [make_doc(1, "some words", lang=None)])
    result_df = identify_languages(docs_df, train_language_model(docs_df))
    assert values(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((5, 3))
    transitions = rng.random((3, 3))
    offsets = np.array([0, 2, 2, 7, 8, 11])
    codes = rng.integers(5, size=11)
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        weights = {
            path: math.prod(
                potentials[code, label] for code, label in zip(codes[start:end], path)
            )
            * math.prod(transitions[step] for step in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        for path, prob in zip(
            weights, np.divide([*weights.values()], sum(weights.values()))
        ):
            marginals[list(range(start, end)), list(path)] += prob
            for step in pairwise(path):
                transition_counts[step] += prob
    actual = forward_backward(potentials, codes, offsets, transitions, count_moves=True)
    assert actual == (pytest.approx(marginals), pytest.approx(transition_counts))
