"""Two-stage suffix array construction and longest common prefix (LCP) array for one text shard.

See Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (1999).
Suffixes are compared on their first `depth` bytes only, zero-padded past the end of the text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedledger.llm import batches


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a non-empty text: start offsets in ascending suffix order.

    A suffix is *S-type* if it is smaller than its successor, and *L-type* otherwise. S-type
    suffixes come last in each first-byte bucket and are sorted directly. A left-to-right scan of
    the buckets then induces the order of the L-type suffixes from their successors.
    """
    is_s_type = _s_type_mask(text)
    bounds = batches.lengths_to_offsets(np.bincount(text, minlength=256))
    suffix_array = np.empty(len(text), np.int64)

    prefixes = sliding_window_view(
        np.concatenate([text, np.zeros(depth, np.uint8)]), depth
    )
    s_starts = np.flatnonzero(is_s_type)
    s_starts = s_starts[np.argsort(text[s_starts], kind="stable")]
    s_counts = np.bincount(text[s_starts], minlength=256)
    for byte, (begin, end) in enumerate(
        pairwise(batches.lengths_to_offsets(s_counts).tolist())
    ):
        if begin < end:
            starts = s_starts[begin:end]
            sorted_starts = starts[
                np.argsort(prefixes[starts].view(f"V{depth}").ravel())
            ]
            suffix_array[bounds[byte + 1] - len(sorted_starts) : bounds[byte + 1]] = (
                sorted_starts
            )

    follows_l_type = np.concatenate([[False], ~is_s_type])
    next_free = bounds[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        starts = successors[follows_l_type[successors]] - 1
        if len(starts):
            first_bytes = text[starts]
            counts = np.bincount(first_bytes, minlength=256)
            suffix_array[batches.concat_ranges(next_free, counts)] = starts[
                np.argsort(first_bytes, kind="stable")
            ]
            next_free[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bounds)):
        cursor = bounds[byte]
        while cursor < next_free[byte]:
            induced = suffix_array[cursor : next_free[byte]]
            cursor = next_free[byte]
            induce(induced)
        induce(suffix_array[cursor : bounds[byte + 1]])
    return suffix_array


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with the previous one in `suffix_array`, capped at `depth`.

    An LCP is reducible when the two suffixes are the successors of another adjacent pair: it is
    that pair's LCP minus one. Only irreducible pairs are compared, so a long repeat is read once.
    """
    size = len(text)
    positions = np.arange(size)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffix_array] = np.concatenate([[size], suffix_array[:-1]])
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(prev_suffix) == 1) & (
        text[:-1] == text[prev_suffix[1:] - 1]
    )

    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, prev_suffix[irreducible]
    )
    last_irreducible = np.maximum.accumulate(np.where(is_reducible, 0, positions))
    return np.minimum(match_ends[last_irreducible] - positions, depth)[suffix_array]


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. Within a run of equal bytes, all take the type of the last suffix."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    words = batches.sliding_uint64(text)
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.flatnonzero(max_lengths), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
