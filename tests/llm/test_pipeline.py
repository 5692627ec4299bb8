from collections import Counter

import corpus_pipeline
from feedledger.llm.frames import stage
from tests.llm.corpus import make_doc, documents, generate_text
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    footer = generate_text(15, seed=99)
    long_text = generate_text(20_000, seed=98)
    rows = [
        make_doc(n, f"{generate_text(100, n)}\n{footer}", source="abc"[n % 3])
        for n in range(30)
    ]
    rows += [
        make_doc(30, "1 2 3"),
        make_doc(31, None),
        make_doc(32, long_text, source="c"),
        make_doc(33, f"{long_text} more"),
    ]
    docs_df = documents(spark, rows)
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == list(rows[0])
        docs_df = stage(transform(spark, docs_df, ""))
        stage_outputs.append(collect_rows(docs_df))
    language_filtered, line_deduped, doc_deduped, mixed, packed = stage_outputs

    assert {row["doc_id"] for row in language_filtered} == {*range(30), 32, 33}
    assert [row["doc_id"] for row in line_deduped if footer in row["text"]] == [29]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert sorted(row["doc_id"] for row in doc_deduped) == [*range(30), 32]
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert all(copy_counts[n] == 3 for n in range(30) if n % 3 < 2)
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == copy_counts


def test_pipeline_handles_edge_case_and_empty_corpora(spark, corpora):
    pieces = collect_rows(corpus_pipeline.run(spark, corpora["odd"]))
    assert pieces and all(len(row["token_ids"]) == 4 * row["length"] for row in pieces)
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()
