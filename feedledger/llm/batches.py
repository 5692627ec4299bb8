"""Array helpers for the Arrow batches that Spark passes to a task.

Ragged arrays use flat values and *offsets*: segment i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each segment."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def slice_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    """Return slices of about `max_bytes` each. A longer string is never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `max_bytes` of `column` to bound task memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `column` so that no group spans two batches."""
    buffered = None
    for batch in batches:
        combined = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = combined[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        buffered = combined[last_group_start:]
    if buffered is not None:
        yield buffered


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to flat bytes and offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per segment, without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words and per-text offsets. Nulls yield no words."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.fill_null("").cast(pa.string()))
    )
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: `codes` index into `distinct`, so each word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize `texts` with `split_words` and dictionary-encode the result."""
        words, offsets = split_words(texts)
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def only(self, vocab_mask: np.ndarray) -> EncodedWords:
        """Keep only occurrences of the distinct words selected by `vocab_mask`."""
        mask = vocab_mask[self.codes]
        return self._replace(
            codes=self.codes[mask], offsets=lengths_to_offsets(mask)[self.offsets]
        )
