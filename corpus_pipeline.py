"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)` and consumes the previous stage's full output.
All but the last preserve the document columns. Results are written as Parquet to the shared
checkpoint directory, so losing an executor never triggers recomputation of an earlier stage.

Every stage processes untruncated text, returns empty output for empty input, and accepts extra
columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import language, line_dedup, mixing, packing, simhash
from feedledger.llm.frames import stage
from feedledger.llm.queries import (
    LINE_DEDUP_OPTIONS,
    END_ID,
    MIX,
    SEQUENCE_CAPACITY,
    SIMHASH,
    SOURCE_WEIGHTS,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or where no trained language covers half the words.

    Null and empty texts are dropped, as are all rows if none has a `lang` label to train on.
    Otherwise a row's id and `lang` may be null, and duplicate rows are kept or dropped together.
    """
    return language.keep_languages(docs, language.train_language_model(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents and recompute `n_chars`.

    Each such line is kept only in the document with the highest id. No rows are dropped, and null
    text becomes empty. Rows with the same id count as one document; null ids are not counted.
    """
    deduped = line_dedup.dedup_lines(docs, **LINE_DEDUP_OPTIONS, report=False)
    return deduped.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Texts with no words form one group. Duplicate rows are reduced to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    Upsampled copies keep their id. Null is treated as its own source, texts with no words are
    dropped, and duplicate rows get the same sampling outcome.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX, sizes
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Every row is packed, so each copy has its own pieces. Null or empty text yields one end token.
    """
    packed = packing.pack_pieces(
        packing.tokenize_and_split(docs, END_ID, SEQUENCE_CAPACITY.tokens),
        SEQUENCE_CAPACITY,
    )
    return packed.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in the directory `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
