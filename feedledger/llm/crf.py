"""A linear-chain conditional random field that labels each word of a text with a language.

A word's features are its byte n-grams, its prefixes and suffixes, and its entry in a lexicon of
common words. Transition weights model dependencies between adjacent labels. See Lafferty, McCallum
and Pereira, "Conditional random fields" (2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedledger.llm import batches
from feedledger.llm.batches import EncodedWords

_SLOT_BITS = 17
_GRAM_BYTES = (2, 3, 4)
_AFFIX_BYTES = (2, 4, 6)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"

_MIN_LEXICON_COUNT = 3
_EPOCHS = 3
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 256
_MIN_STEPS = 30
_LEARNING_RATE = 0.1
# Cap the emission score gap so that no single word can rule out a language.
_MAX_WORD_EVIDENCE = 20.0


def extract_alpha_words(texts: pa.Array) -> EncodedWords:
    """Extract words that contain a letter, lowercased and trimmed of surrounding punctuation."""
    words = EncodedWords.of(texts)
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    return words.only(has_letter)._replace(distinct=normalized)


@dataclass
class LanguageCrf:
    """A language tagger. `weights` has a row per language: hashed features, then the `lexicon`."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, spans: pa.Array, languages: pa.Array, seed: int = 0) -> LanguageCrf:
        """Train on short monolingual `spans` of words, labeled by `languages`.

        Spans are randomly concatenated into mixed-language sequences to train the transitions.
        AdaGrad then maximizes the conditional likelihood of the sequence labels.
        """
        names, labels = np.unique(
            languages.to_numpy(zero_copy_only=False), return_inverse=True
        )
        words = extract_alpha_words(spans)
        counts = pc.value_counts(words.distinct.take(words.codes))
        lexicon = counts.filter(
            counts.field("counts").to_numpy() >= _MIN_LEXICON_COUNT
        ).field("values")
        weights = np.zeros((len(names), 2**_SLOT_BITS + len(lexicon) + 1), np.float32)
        model = cls(
            list(names), lexicon, weights, np.eye(len(names), dtype=np.float32) * 2
        )

        rng = np.random.default_rng(seed)
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 1e-2) for param in parameters]
        n_steps = (
            max(_MIN_STEPS, _EPOCHS * len(spans) // _RUNS_PER_STEP) if len(spans) else 0
        )
        for _ in range(n_steps):
            indices = rng.integers(len(spans), size=_RUNS_PER_STEP)
            gradients = model.gradients(
                extract_alpha_words(spans.take(indices)), labels[indices]
            )
            for param, gradient, sum_sq in zip(
                parameters, gradients, accumulators, strict=True
            ):
                sum_sq += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(sum_sq)
        return model

    def posteriors(self, words: EncodedWords) -> np.ndarray:
        """Return each word's language probabilities, conditioned on its entire text."""
        potentials = self._potentials(_WordFeatures(words.distinct, self.lexicon))
        return forward_backward(
            potentials, words.codes, words.offsets, np.exp(self.transitions)
        )[0]

    def gradients(
        self, spans: EncodedWords, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts over concatenated spans."""
        features = _WordFeatures(spans.distinct, self.lexicon)
        one_hot = np.eye(len(self.languages), dtype=np.float32)[
            labels[batches.parent_indices(spans.offsets)]
        ]
        sequence_offsets = np.append(
            spans.offsets[:-1:_RUNS_PER_CHAIN], spans.offsets[-1]
        )
        posteriors, expected_transitions = forward_backward(
            self._potentials(features),
            spans.codes,
            sequence_offsets,
            np.exp(self.transitions),
            True,
        )
        errors = [
            np.bincount(spans.codes, e, len(spans.distinct))
            for e in (one_hot - posteriors).T
        ]
        is_transition = np.diff(batches.parent_indices(sequence_offsets)) == 0
        observed_transitions = (
            one_hot[:-1][is_transition].T @ one_hot[1:][is_transition]
        )
        n_slots = self.weights.shape[1]
        return (
            np.stack([features.spread(e, n_slots) for e in errors]),
            observed_transitions - expected_transitions,
        )

    def _potentials(self, features: _WordFeatures) -> np.ndarray:
        scores = np.stack([features.score(row) for row in self.weights])
        return np.exp(
            np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE)
        ).T.copy()


def forward_backward(
    potentials: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts (0 unless `count_moves`).

    Position i has emission potentials `potentials[codes[i]]`, and `transitions[a, b]` is the
    potential for label b after a. Sequences are packed time-major, longest first, so one matrix
    product advances them all.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = batches.lengths_to_offsets(batch_sizes)
    pack_indices = offsets[longest_first][
        batches.concat_ranges(0, batch_sizes)
    ] + batches.parent_indices(step_offsets)
    factors = potentials.take(codes[pack_indices], axis=0)
    steps = list(zip(step_offsets[:-1].tolist(), batch_sizes.tolist(), strict=True))
    ones = np.ones_like(transitions)

    beliefs = factors.copy()
    for (prev_start, _), (start, n) in zip(steps, steps[1:]):
        forward_msg = beliefs[prev_start : prev_start + n] @ transitions
        forward_msg /= forward_msg @ ones
        beliefs[start : start + n] *= forward_msg

    # Backward pass: multiply the backward messages into `factors` in place.
    expected_counts = np.zeros_like(transitions)
    for (prev_start, _), (start, n) in zip(steps[-2::-1], steps[::-1]):
        beta = factors[start : start + n] @ transitions.T
        alpha = beliefs[prev_start : prev_start + n]
        if count_moves:
            expected_counts += (alpha / ((alpha * beta) @ ones)).T @ factors[
                start : start + n
            ]
        beta /= beta @ ones
        alpha *= beta
        factors[prev_start : prev_start + n] *= beta

    beliefs /= beliefs @ ones
    unpack_indices = np.empty_like(pack_indices)
    unpack_indices[pack_indices] = np.arange(len(pack_indices))
    return beliefs.take(unpack_indices, axis=0), expected_counts * transitions


class _WordFeatures:
    """Feature indices for distinct words: n-grams per byte, affixes and lexicon entry per word."""

    def __init__(self, words: pa.Array, lexicon: pa.Array):
        data, self.offsets = batches.to_bytes(
            pc.binary_join_element_wise("", words, "", " ")
        )
        windows = batches.sliding_uint64(data)
        starts, ends = self.offsets[:-1], self.offsets[1:]
        remaining_bytes = np.repeat(ends, ends - starts) - np.arange(len(data))
        windows &= ~np.uint64(0) >> (64 - 8 * np.minimum(remaining_bytes, 8)).astype(
            np.uint64
        )

        self.per_byte = [_hash_to_slots(windows, size, kind=0) for size in _GRAM_BYTES]
        lexicon_idx = (
            pc.index_in(words, value_set=lexicon).fill_null(len(lexicon)).to_numpy()
        )
        self.per_word = [
            2**_SLOT_BITS + lexicon_idx,
            *[
                _hash_to_slots(windows[starts + 1], size, kind=1)
                for size in _AFFIX_BYTES
            ],
            *[
                _hash_to_slots(
                    windows[np.maximum(ends - 1 - size, starts)], size, kind=2
                )
                for size in _AFFIX_BYTES
            ],
        ]

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each word."""
        ngram_scores = sum(weights.take(slots) for slots in self.per_byte)
        return batches.segment_sums(ngram_scores, self.offsets, np.float32) + sum(
            map(weights.take, self.per_word)
        )

    def spread(self, values: np.ndarray, n_slots: int) -> np.ndarray:
        """Scatter-add each word's value into its feature slots."""
        byte_values = np.repeat(values, np.diff(self.offsets))
        updates = [byte_values] * len(self.per_byte) + [values] * len(self.per_word)
        slots = np.concatenate([*self.per_byte, *self.per_word])
        return np.bincount(slots, np.concatenate(updates), n_slots).astype(np.float32)


def _hash_to_slots(windows: np.ndarray, n_bytes: int, kind: int) -> np.ndarray:
    """Hash the first `n_bytes` of each window to a feature slot."""
    hashes = windows << np.uint64(64 - 8 * n_bytes)
    hashes >>= np.uint64(56 - 8 * n_bytes)
    hashes |= np.uint64(8 * kind + n_bytes)
    hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint64(64 - _SLOT_BITS)
    return hashes.view(np.int64)
