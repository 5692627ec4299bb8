from collections import Counter

import pytest

from feedledger.llm import queries
from feedledger.llm.quality import QualityRule, evaluate_quality
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_docs,
    generate_text,
    read_table,
    split_words,
)
from tests.support import collect_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_query_matches_brute_force(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus)
    expected = [
        (row["doc_id"], *base_counts(row["text"] or "")) for row in read_table(corpus)
    ]
    assert to_multiset(result_df, "doc_id", *BASE_COLUMNS) == Counter(expected)
    assert (True, True) not in to_multiset(result_df, "base_failed", "kept")


def test_each_rule_flags_only_its_own_violation(spark):
    # Each text is built to violate the rule named by its key; None marks the clean text.
    words = split_words(generate_text(300).replace(" ka", " the ka"))
    lines = [" ".join(words[i : i + 10]) for i in range(0, 300, 10)]
    texts_by_rule = {
        None: "\n".join(lines),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words * 2),
        "word_length": " ".join([*words, "x" * 4000]),
        "symbols": " ".join([*words, "#" * 200]),
        "capitals": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if word not in ("the", "lo")),
        "repeated_lines": "\nmenu\n".join(lines),
        "short_lines": "\n".join(f"{a} {b}" for a, b in zip(words[::2], words[1::2])),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    result_df = evaluate_quality(
        documents(spark, make_docs(*texts_by_rule.values()))
    ).orderBy("doc_id")
    assert [(row["failed_rules"], row["kept"]) for row in collect_rows(result_df)] == [
        ([name], False) if name else ([], True) for name in texts_by_rule
    ]


def test_quality_filter_agrees_with_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    result_df = queries.quality_verdicts(spark, corpus_dir).join(labels_df, "doc_id")
    counts = to_multiset(result_df, "base_failed", "quality", "kept")
    assert counts[False, 1, False] <= 0.01 * counts[False, 1, True]
    assert counts[False, 0, True] <= 0.1 * counts[False, 0, False]


def test_custom_rules_use_inclusive_bounds_without_shuffles_or_python_udfs(
    spark, corpora
):
    docs_df = spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    result_df = evaluate_quality(
        docs_df, [QualityRule("one_word", "n_words", least=1, most=1)]
    )
    assert sorted(row["doc_id"] for row in collect_rows(result_df) if row["kept"]) == [
        4,
        8,
    ]
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    with pytest.raises(ValueError, match="n_vowels"):
        evaluate_quality(docs_df, [QualityRule("vowels", "n_vowels")])
