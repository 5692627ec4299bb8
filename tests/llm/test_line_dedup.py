import random
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb

from feedledger.llm import queries
from feedledger.llm.cuckoo import CuckooFilter, ShardedFilter
from feedledger.llm.line_dedup import LineIndex
from tests.llm.corpus import to_multiset, make_doc, documents, lower, read_table
from tests.support import override_conf, values


def reference_line_dedup(rows, indexed_rows, min_docs=5, min_chars=40):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for row in indexed_rows:
        for line in (row["text"] or "").split("\n"):
            if len(normalize(line)) >= min_chars and row["doc_id"] is not None:
                doc_ids_by_line[normalize(line)].add(row["doc_id"])
    owners = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    for row in rows:
        lines = (row["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owners.get(normalize(line), row["doc_id"]) == row["doc_id"]
        ]
        yield row["doc_id"], len(lines), len(lines) - len(kept_lines), "\n".join(
            kept_lines
        )


def test_query_matches_brute_force(spark, corpus):
    rows = read_table(corpus)
    expected = Counter(
        (*counts, sha256(text.encode()).hexdigest())
        for *counts, text in reference_line_dedup(rows, rows)
    )
    result_df = queries.deduplicated_lines(spark, corpus)
    assert (
        to_multiset(result_df, "doc_id", "n_lines", "n_dropped", "kept_sha256")
        == expected
    )


def test_query_matches_reference_sql_without_broadcast_joins(spark, corpora):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{corpora['ordinary']}/documents.parquet'")
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = values(queries.deduplicated_lines(spark, corpora["ordinary"]))
    assert actual == sorted(conn.sql(queries.DEDUPLICATED_LINES_SQL).fetchall())


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(0)
    lines = [f"line {n}" for n in range(7000)]
    rows = [make_doc(n, "\n".join(rng.choices(lines, k=1500))) for n in range(18)]
    docs_df = documents(spark, rows)

    def assert_matches_reference(index, indexed_rows):
        expected = [
            (n, text)
            for n, _, _, text in reference_line_dedup(
                rows, indexed_rows, min_docs=3, min_chars=1
            )
        ]
        assert values(index.clean(docs_df), "doc_id", "text") == expected

    initial_index = LineIndex.empty(spark, min_docs=3, min_chars=1).insert(
        docs_df.filter("doc_id < 6")
    )
    full_index = initial_index.insert(docs_df.filter("doc_id >= 4"))
    assert full_index.common.n_shards > initial_index.common.n_shards
    assert_matches_reference(full_index, rows)

    full_index.save(str(tmp_path / "index"))
    loaded_index = LineIndex.load(spark, str(tmp_path / "index"))
    reverted_index = loaded_index.delete(spark.range(6, 30).toDF("doc_id"))
    assert_matches_reference(reverted_index, rows[:6])
    assert values(reverted_index.counts) == values(initial_index.counts)
    assert reverted_index.n_common == initial_index.n_common


def test_sharded_filter_supports_insert_and_delete_with_few_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS key")
    inserts_df = keys_df.filter("id < 6000").selectExpr("key", "true AS is_added")
    deletes_df = keys_df.filter("id BETWEEN 3000 AND 5999").selectExpr(
        "key", "false AS is_added"
    )
    sharded_filter = (
        ShardedFilter.empty(spark, 3000).updated(inserts_df).updated(deletes_df)
    )
    matched_ids = values(sharded_filter.probe(keys_df, "key"), "id")
    assert matched_ids[:3000] == list(range(3000))
    assert len(matched_ids) < 3030


def test_overflow_fingerprints_are_stashed_and_can_be_deleted():
    cuckoo_filter = CuckooFilter()
    for _ in range(11):
        cuckoo_filter.insert(5, 77)
    assert (cuckoo_filter.slots.count(77), cuckoo_filter.stash) == (8, [77] * 3)
    for _ in range(11):
        cuckoo_filter.delete(5, 77)
    assert not any(cuckoo_filter.slots) and not cuckoo_filter.stash
