"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a byte string of the minimum match length. Its *anchor* is its minimizer, the smallest
hash among the shorter n-grams it contains, so identical windows have the same anchor regardless of
position. Consecutive windows with the same anchor form a *passage*. Partitioning passages by anchor
therefore colocates all identical windows, and a suffix array per shard finds them as adjacent
suffixes whose common prefix covers a full window.

Three optimizations keep shards small. Passages whose anchor occurs only once are filtered out.
Identical passages are counted first and shuffled as a single *variant*. Finally, passages whose
anchor is still skewed, such as the boundaries of a widely quoted text, are split recursively using
longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.binding import let
from feedledger.llm import batches
from feedledger.llm.columns import text_or_empty
from feedledger.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    spread,
    stage,
    stage_with_count,
    flatten_doc,
)
from feedledger.llm.suffix_array import compute_lcp_array, sort_suffixes
from feedledger.plans.joins import lookup_join

_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGES = (
    "id_hash long, text_hash long, start int, n_windows int, anchor long, digest long, "
    "recurs boolean"
)
_REPEATS = "anchor long, digest long, start int, end int"

_HASHED_BYTES = 1 << 16
_SORTED_BYTES = 1 << 16
_MAX_PASSAGE_WINDOWS = 1024
_MAX_PASSAGE_REACHES = 4
_SLACK_DIVISOR = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_variants: int = 1024
) -> DataFrame:
    """Add each text's maximal repeated `spans`, and the remaining bytes as `kept`.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also
    occurs at another position, in the same row or a different one. All occurrences are removed,
    including overlapping ones, and matches never cross text boundaries. Each span is a struct of
    `start` and exclusive `end`. `kept` is binary because a span may split a multi-byte character.

    Null texts are treated as empty. Each row is a separate occurrence regardless of its id, so
    duplicate rows match each other. `max_variants` limits how many distinct passages with the same
    anchor are sorted together and does not affect the result.
    """
    if not 1 <= min_bytes <= _HASHED_BYTES:
        raise ValueError(f"min_bytes must be 1 to {_HASHED_BYTES}")
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("bytes"))
    repeats = _repeated_windows(texts, min_bytes, min_bytes * 2 // 3, max_variants)
    doc_spans = _maximal_spans(repeats, ROW_KEY)

    spans = F.coalesce("spans", F.array().cast(doc_spans.schema["spans"].dataType))
    text_bytes = F.coalesce("doc.text", F.lit("")).cast("binary")
    return flatten_doc(
        join_on_row_key(docs, doc_spans, "left"),
        spans=spans,
        kept=_remove_spans(text_bytes, spans),
    )


def _repeated_windows(
    texts: DataFrame, length: int, slack: int, max_variants: int
) -> DataFrame:
    """Return the spans covered by repeated windows, per passage, as `ROW_KEY`, `start` and `end`.

    Each anchor hashes `length - slack` bytes. With zero slack it covers the whole window and has
    too few variants to need further splitting.
    """
    passages = stage(_filter_shared_anchors(_cut_passages(texts, length, slack)))
    location = F.min(F.struct(*ROW_KEY, "start", "n_windows")).alias("place")
    variant_counts = passages.groupBy(*_PASSAGE_KEY).agg(
        F.count("*").alias("copies"), location
    )
    variants = stage(_fetch_variant_bytes(variant_counts, texts, length))
    is_skewed = (F.col("count") > max_variants) & F.lit(slack > 0)
    skewed_anchors, n_skewed = stage_with_count(
        variants.groupBy("anchor").count().filter(is_skewed)
    )
    repeats = _sort_shards(
        lookup_join(variants, skewed_anchors, ["anchor"], "left_anti"), length
    )
    if n_skewed:
        skewed_variants = lookup_join(
            variants, skewed_anchors, ["anchor"], "left_semi"
        ).dropDuplicates(_PASSAGE_KEY)
        # Two copies of a passage are enough to detect it as a duplicate.
        capped_copies = F.explode(
            F.array_repeat("bytes", F.least("copies", F.lit(2)).cast("int"))
        )
        skewed_texts = stage(
            skewed_variants.select(*_PASSAGE_KEY, capped_copies).toDF(*texts.columns)
        )
        skewed_repeats = _repeated_windows(
            skewed_texts, length, slack // _SLACK_DIVISOR, max_variants
        )
        repeats = repeats.union(skewed_repeats)

    # Recursive splitting fragments a passage's spans, so merge them before joining to every copy.
    passage_spans = _maximal_spans(repeats, _PASSAGE_KEY)
    absolute_bounds = [
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return (
        lookup_join(passages, passage_spans, _PASSAGE_KEY)
        .select(*ROW_KEY, F.col("start").alias("offset"), F.inline("spans"))
        .select(*ROW_KEY, *absolute_bounds)
    )


def _maximal_spans(repeats: DataFrame, key: list[str]) -> DataFrame:
    """Return one row per `key`, with adjacent and overlapping `spans` merged."""
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return stage(
        repeats.groupBy(*key).agg(let(sorted_spans, _merge_spans).alias("spans"))
    )


def _cut_passages(texts: DataFrame, length: int, slack: int) -> DataFrame:
    def split_into_passages(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            data, offsets = batches.to_bytes(batch["bytes"])
            chunks = [
                _extract_passages(data, offsets, window_range, length, slack)
                for window_range in _iter_window_ranges(offsets, length)
            ]
            row_idx, *fields = map(np.concatenate, zip(*chunks, strict=True))
            keys = batch.select(ROW_KEY).take(row_idx)
            names = [*ROW_KEY, "start", "n_windows", *_PASSAGE_KEY, "recurs"]
            yield pa.record_batch([*keys.columns, *fields], names=names)

    return stage(
        spread(texts.filter(F.length("bytes") >= length)).mapInArrow(
            split_into_passages, _PASSAGES
        )
    )


def _filter_shared_anchors(passages: DataFrame) -> DataFrame:
    """Keep passages whose anchor occurs more than once, even if only within a single passage."""
    n_occurrences = F.sum(F.col("recurs").cast("int") + 1).alias("n_places")
    shared_anchors = stage(
        passages.groupBy("anchor")
        .agg(n_occurrences)
        .filter("n_places > 1")
        .select("anchor")
    )
    return lookup_join(passages.drop("recurs"), shared_anchors, ["anchor"], "left_semi")


def _fetch_variant_bytes(
    variants: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Fetch each variant's bytes from the representative occurrence recorded in `place`."""
    variant_cols = [name for name in variants.columns if name != "place"]
    request_struct = F.struct(*variant_cols, "place.start", "place.n_windows")
    requests_by_doc = variants.groupBy(
        *[F.col(f"place.{name}").alias(name) for name in ROW_KEY]
    ).agg(F.collect_list(request_struct).alias("wishes"))

    def extract_variant(data: Column, request: Column) -> Column:
        variant_bytes = F.substring(
            data, request["start"] + 1, request["n_windows"] + (length - 1)
        )
        return F.struct(
            *[request[name].alias(name) for name in variant_cols],
            variant_bytes.alias("bytes"),
        )

    extracted = let(
        F.col("bytes"),
        lambda data: F.transform(
            "wishes", lambda request: extract_variant(data, request)
        ),
    )
    return texts.join(requests_by_doc, ROW_KEY).select(F.inline(extracted))


def _sort_shards(variants: DataFrame, length: int) -> DataFrame:
    def find_repeats(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_group(
            map(_deduplicate_passages, record_batches), "anchor"
        ):
            anchors = batch["anchor"].to_numpy()
            chunk_ends = [
                chunk.stop
                for chunk in batches.slice_by_bytes(batch["bytes"], _SORTED_BYTES)
            ]
            start = 0
            for end in np.unique(
                np.searchsorted(anchors, anchors[np.array(chunk_ends) - 1], "right")
            ):
                yield _find_repeated_spans(batch[start:end], length)
                start = end

    shards = variants.select(*_PASSAGE_KEY, "copies", "bytes").repartition("anchor")
    return shards.sortWithinPartitions(*_PASSAGE_KEY).mapInArrow(find_repeats, _REPEATS)


def _deduplicate_passages(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Drop the extra passages produced by duplicate input rows, which `copies` already counts."""
    digests = passages["digest"].to_numpy()
    return passages.filter(np.append(True, digests[1:] != digests[:-1]))


def _find_repeated_spans(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Build a suffix array over `passages` and return the spans covered by repeated windows."""
    terminator = pa.scalar(b"\xff")
    separator = pa.scalar(b"")
    text, offsets = batches.to_bytes(
        pc.binary_join_element_wise(passages["bytes"], terminator, separator)
    )
    passage_idx = batches.parent_indices(offsets)
    is_window = np.arange(len(text)) + length < offsets[1:][passage_idx]
    weights = np.where(is_window, passages["copies"].to_numpy()[passage_idx], 0)

    suffix_array = sort_suffixes(text, length)
    window_group = np.cumsum(compute_lcp_array(text, suffix_array, length) < length)
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffix_array] = (np.bincount(window_group, weights[suffix_array]) > 1)[
        window_group
    ]

    starts, ends = (
        np.flatnonzero(np.diff(is_repeated & is_window, prepend=False)).reshape(-1, 2).T
    )
    keys = passages.select(_PASSAGE_KEY).take(passage_idx[starts])
    bounds = [
        (pos - offsets[passage_idx[starts]]).astype(np.int32)
        for pos in (starts, ends + length - 1)
    ]
    return pa.record_batch(
        [*keys.columns, *bounds], names=[*_PASSAGE_KEY, "start", "end"]
    )


def _iter_window_ranges(offsets: np.ndarray, length: int) -> Iterator[range]:
    """Yield cache-sized ranges of window start positions.

    Ranges end at a text boundary unless the text is very long.
    """
    start, total_bytes = 0, int(offsets[-1])
    while start <= total_bytes - length:
        target_end = start + _HASHED_BYTES
        end = min(
            int(offsets[np.searchsorted(offsets, min(target_end, total_bytes))]),
            target_end + _HASHED_BYTES,
        )
        yield range(start, min(end, total_bytes - length + 1))
        start = end


def _extract_passages(
    data: np.ndarray, offsets: np.ndarray, window_range: range, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Group the windows that start in `window_range` into passages.

    Returns arrays of row index, `start`, `n_windows`, `anchor`, `digest` and `recurs`.
    """
    chunk = data[window_range.start : window_range.stop + length - 1]
    hashes = _window_hashes(chunk, length - slack)
    # Pack each hash's position into its low bits so that the minimum also gives the argmin.
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_hashes, slack + 1)

    def get_anchors(windows: np.ndarray) -> np.ndarray:
        return hashes[minimizers[windows] & _POSITION_MASK].view(np.int64)

    minimizer_changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    anchor_changes = minimizer_changes[
        get_anchors(minimizer_changes) != get_anchors(minimizer_changes - 1)
    ]

    offset_bounds = np.searchsorted(
        offsets, [window_range.start, window_range.stop + length]
    )
    text_ends = offsets[offset_bounds[0] : offset_bounds[1]] - window_range.start
    boundaries = np.concatenate(
        [[0, len(window_range)], anchor_changes, text_ends, text_ends - length + 1]
    )
    boundaries = np.unique(boundaries.clip(0, len(window_range)))
    # One anchor occurrence covers up to `slack + 1` windows, but recurs throughout periodic text.
    # Lower the passage size limit with the slack so that the interior passages of such text are
    # identical and get deduplicated before the shuffle.
    max_windows = min(_MAX_PASSAGE_WINDOWS, _MAX_PASSAGE_REACHES * (slack + 1))
    n_passages = -(-np.diff(boundaries) // max_windows)
    starts = (
        np.repeat(boundaries[:-1], n_passages)
        + batches.concat_ranges(0, n_passages) * max_windows
    )
    ends = np.append(starts[1:], len(window_range))

    row_idx = np.searchsorted(offsets, starts + window_range.start, side="right") - 1
    in_bounds = starts + window_range.start + length <= offsets[row_idx + 1]
    row_idx = row_idx[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    chunk_bytes = chunk.tobytes()
    spans = zip(starts.tolist(), (ends + length - 1).tolist(), strict=True)
    digests = np.array(
        [xxhash.xxh3_64_intdigest(chunk_bytes[a:b]) for a, b in spans], np.uint64
    )
    return (
        row_idx,
        (starts + window_range.start - offsets[row_idx]).astype(np.int32),
        (ends - starts).astype(np.int32),
        get_anchors(starts),
        digests.view(np.int64),
        minimizers[starts] != minimizers[ends - 1],
    )


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes at each position by repeatedly combining pairs of shorter windows."""
    current_size = min(size, 8)
    hashes = batches.sliding_uint64(data) << np.uint64(64 - 8 * current_size)
    while True:
        hashes *= _ODD_MULTIPLIER
        if current_size == size:
            return hashes[: len(data) - size + 1]
        step = min(current_size, size - current_size)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        hashes, current_size = mixed, current_size + step


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        opening_spans,
        closing_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.getField("end"), 0)
        ends = F.array_append(spans.getField("start"), F.length(text_bytes))
        return F.zip_with(
            starts, ends, lambda a, b: F.substring(text_bytes, a + 1, b - a)
        )

    # `array_join` only accepts strings. Casting to string and back preserves every byte.
    return F.array_join(let(data, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )
