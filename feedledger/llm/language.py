"""Word-level language identification that supports mixed-language text.

The model is trained on a bounded sample and has a fixed size. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm import batches
from feedledger.llm.columns import hash_uniform
from feedledger.llm.crf import LanguageCrf, extract_alpha_words
from feedledger.llm.frames import spread, flatten_doc

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, spans array<struct<lang: string, n_words: int>>"
)
_RUNS_PER_ROW = 6
_MAX_RUN_WORDS = 24
_MAX_RUN_CHARS = 512
# Divided by the number of languages to get the bytes of text a task labels per chunk.
_PREDICT_CHUNK_BYTES = 16 << 20


def train_language_model(
    docs: DataFrame, max_rows: int = 2000, max_languages: int = 64, seed: int = 0
) -> LanguageCrf:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Samples at most `max_rows` rows, stratified evenly over the `max_languages` most frequent
    languages. Each row contributes a few short word sequences from random positions. The model is
    independent of the input partitioning.
    """
    valid_docs = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    lang_counts = valid_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    rows_per_lang = dict(lang_counts.limit(min(max_languages, max_rows)).collect())
    if not rows_per_lang:
        return LanguageCrf.fit(pa.array([], pa.string()), pa.array([], pa.string()))

    # Downsample first so each window partition stays within a few times the quota despite skew.
    quota = max_rows // len(rows_per_lang)
    fractions = F.map_from_arrays(
        F.lit(list(rows_per_lang)),
        F.lit([(1.5 * quota + 20) / n for n in rows_per_lang.values()]),
    )
    hashed = valid_docs.select(
        "lang", "text", hash_uniform("doc_id", "text", seed=seed).alias("draw")
    )
    downsampled = hashed.filter(
        F.col("draw") < fractions[F.col("lang")]
    ).dropDuplicates(["lang", "draw"])
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = downsampled.withColumn("place", row_num).filter(F.col("place") <= quota)

    runs = sample.mapInArrow(_sample_word_runs, "lang string, run string").toArrow()
    runs = runs.sort_by([("lang", "ascending"), ("run", "ascending")])
    return LanguageCrf.fit(
        runs["run"].combine_chunks(), runs["lang"].combine_chunks(), seed
    )


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, computed only from each document's full text.

    `lang_pred` is the language with the highest expected word count, with ties broken by name, and
    `score` is its expected fraction of the words. `spans` lists the runs of consecutive words in
    the same language, in order. Words with no letters are skipped.

    The result is `und` with score 0 if the text is null or has no letters, or if the model is
    untrained. Duplicate rows get identical results.
    """
    new_columns = {
        name: F.col("verdict")[name] for name in ("lang_pred", "score", "spans")
    }
    return flatten_doc(_with_predictions(docs, model), **new_columns)


def keep_languages(
    docs: DataFrame,
    model: LanguageCrf,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents in `languages` (default: all model languages) scoring at least `min_score`."""
    predictions = _with_predictions(docs, model)
    is_allowed = predictions.verdict["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return flatten_doc(
        predictions.filter(is_allowed & (predictions.verdict["score"] >= min_score))
    )


def _with_predictions(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    return spread(docs).select(
        F.struct("*").alias("doc"), _prediction_column(model).alias("verdict")
    )


def _prediction_column(model: LanguageCrf) -> Column:
    max_bytes = _PREDICT_CHUNK_BYTES // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def label_languages(texts: pa.Array) -> pa.Array:
        slices = batches.slice_by_bytes(texts, max_bytes)
        return pa.concat_arrays([_predict_batch(texts[rows], model) for rows in slices])

    return label_languages("text")


def _predict_batch(texts: pa.Array, model: LanguageCrf) -> pa.StructArray:
    words = extract_alpha_words(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    posteriors = model.posteriors(words) if len(words.codes) else np.zeros((0, 1))
    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    n_words = np.diff(words.offsets)
    mean_posteriors = (
        batches.segment_sums(posteriors, words.offsets)
        / np.maximum(n_words, 1)[:, None]
    )
    doc_labels = np.where(
        n_words > 0, mean_posteriors.argmax(axis=1), len(model.languages)
    )

    word_labels = posteriors.argmax(axis=1)
    span_bounds = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, words.offsets)
    span_fields = [
        lang_names.take(word_labels[span_bounds[:-1]]),
        np.diff(span_bounds).astype(np.int32),
    ]
    spans = batches.to_lists(
        pa.StructArray.from_arrays(span_fields, ["lang", "n_words"]),
        np.searchsorted(span_bounds, words.offsets),
    )
    score = mean_posteriors.max(axis=1).clip(0, 1).round(4)
    return pa.StructArray.from_arrays(
        [lang_names.take(doc_labels), score, spans], ["lang_pred", "score", "spans"]
    )


def _sample_word_runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.chunks(rows, "text", _PREDICT_CHUNK_BYTES // 4):
        words = extract_alpha_words(batch["text"])
        seeds = (batch["draw"].to_numpy() * 2**53).astype(np.int64)
        random_values = np.hstack(
            [np.random.default_rng(seed).random((2, _RUNS_PER_ROW)) for seed in seeds]
        )
        row_indices = np.repeat(np.arange(len(batch)), _RUNS_PER_ROW)
        n_words = np.diff(words.offsets)[row_indices]
        lengths = np.minimum(
            1 + (random_values[0] * _MAX_RUN_WORDS).astype(int), n_words
        )
        starts = words.offsets[row_indices] + (
            random_values[1] * (n_words - lengths + 1)
        ).astype(int)
        sampled_words = words.distinct.take(
            words.codes[batches.concat_ranges(starts, lengths)]
        )
        runs = pc.binary_join(
            batches.to_lists(sampled_words, batches.lengths_to_offsets(lengths)), " "
        )
        runs = pc.utf8_slice_codeunits(runs, 0, _MAX_RUN_CHARS)
        yield pa.record_batch({"lang": batch["lang"].take(row_indices), "run": runs})
