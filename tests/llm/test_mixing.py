from collections import Counter
from itertools import cycle

import pytest

from feedledger.llm import queries
from feedledger.llm.mixing import MixConfig, count_copies, mix_documents
from tests.llm.corpus import to_multiset, make_doc, documents, read_table, split_words
from tests.support import collect_rows, values


def compute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(scale * weights.pop(source), 3 * sizes[source])
    return targets


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_each_source_is_within_half_a_document_of_target_size(spark, corpus):
    doc_sizes = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in read_table(corpus)
    ]
    totals = {
        source: sum(n for _, doc_source, n in doc_sizes if doc_source == source)
        for _, source, _ in doc_sizes
    }
    rows = collect_rows(queries.source_mix(spark, corpus))
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in rows
    ) == Counter(doc_sizes)
    assert all(row["taken"] in [n * row["size"] for n in range(4)] for row in rows)
    for source, target in compute_targets(totals).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {totals[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        abs_error = abs(sum(row["taken"] for row in source_rows) - target)
        assert abs_error <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_fixed_count_sample_is_size_weighted_and_independent_of_partitioning(spark):
    # Sample half the words with probability proportional to size: 1,000 rows at 0.2, 1,000 at 0.6.
    sizes_df = spark.range(2000).selectExpr(
        "id doc_id", "'web' source", "1 + id % 2 * 2 size"
    )
    config = MixConfig(share=0.5, size_bias=1, sample_in="documents")
    baseline, repartitioned = (
        values(
            count_copies(df, make_weights_df(spark, web=1), config),
            "doc_id",
            "size",
            "copies",
        )
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert baseline == repartitioned
    counts_by_size = Counter(size for _, size, copies in baseline if copies)
    assert counts_by_size.total() == 800
    assert counts_by_size[1] == pytest.approx(200, abs=35)


def test_handles_upsampling_guaranteed_inclusion_and_missing_source_weight(spark):
    rows = [
        make_doc(1, "a " * 10, source="small"),
        make_doc(2, "b " * 90, source="large"),
    ]
    rows += [
        make_doc(3, "c", source="large"),
        make_doc(4, "d " * 19, source="unlisted"),
        make_doc(5, ""),
    ]
    weights_df = make_weights_df(spark, small=100, large=1, web=1)
    mixed_df = mix_documents(documents(spark, rows), weights_df)
    assert mixed_df.columns == list(rows[0])
    assert to_multiset(mixed_df, "doc_id") == {(1,): 3, (2,): 1}
