"""Corpus operators with their production settings, each exposed as a `(spark, data_dir)` query.

`data_dir` contains `documents.parquet`, `embeddings.parquet` and `pages.parquet`. Each query covers
its whole input table and returns digests instead of long texts. Where DuckDB can express the same
result, the equivalent SQL is defined next to the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import (
    language,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    quality,
    search,
    simhash,
    substring_dedup,
    urls,
)
from feedledger.llm.columns import in_fold, text_or_empty
from feedledger.llm.frames import spread

SIMHASH = simhash.SimHashConfig(shingle_words=3, seed=42, max_distance=2)
MIX = mixing.MixConfig(share=1.0, max_copies=3)
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=1024)
END_ID = 2
LINE_DEDUP_OPTIONS = {"min_docs": 5, "min_chars": 40}
URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)

_SQL_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector, ranked by quantized inner product."""

    def quantize(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(value.cast("double") * 256))

    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return search.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_table(spark, data_dir), SIMHASH)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 5, 2, 1."""
    sizes = mixing.compute_document_sizes(_read_table(spark, data_dir))
    copies = mixing.count_copies(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 6/7 of the corpus."""
    return lm_scoring.score_documents(_read_table(spark, data_dir), in_fold(7, 2))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics, with flags for failing a base rule and passing all rules."""
    base_rule_names = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(
        spread(_read_table(spark, data_dir).select("doc_id", "text"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    pieces = packing.tokenize_and_split(
        _read_table(spark, data_dir), END_ID, SEQUENCE_CAPACITY.tokens
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(digests, SEQUENCE_CAPACITY)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    docs = _read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the junk rate of its URL template."""
    pages = _read_table(spark, data_dir, "pages")
    return urls.filter_urls(pages, urls.looks_like_junk(F.col("html")), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped per document and a digest of the remaining text."""
    return line_dedup.dedup_lines(
        _read_table(spark, data_dir), **LINE_DEDUP_OPTIONS
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH parts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM parts
), keyed AS (
    SELECT *, regexp_replace({_SQL_LOWER.format("line")},
        '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS owner FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> owner, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return per-document counts and an output digest."""
    cleaned = substring_dedup.remove_repeats(
        _read_table(spark, data_dir), min_bytes=400
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
