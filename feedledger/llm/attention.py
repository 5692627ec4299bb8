"""A small causal self-attention language model over subword token ids, in numpy.

A single attention layer processes a window of tokens. Tokens are grouped into classes, and the
layer's output reweights the classes of the corpus-wide unigram distribution. This keeps the softmax
small while token probabilities still sum to 1. An untrained model equals the unigram model.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedledger.llm import batches

_BATCH_TOKENS = 8192
_BLOCK_ROWS = 512
_MAX_LOGIT = 50.0


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters.

    Scoring windows hold `context` tokens and advance by `stride`, so each token is predicted from
    more than `context - stride` preceding tokens when available. The most frequent tokens have
    dedicated embeddings, and the rest share a quarter of the `embeddings`.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 32
    embeddings: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("the stride must be 1 to the length of the context")
        if self.width % 2:
            raise ValueError("the width must be even")

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each matrix in `LayerWeights`."""
        row_counts = (self.embeddings, self.context, self.width, self.width)
        return [*[(n, self.width) for n in row_counts], (self.width, self.classes)]


class LayerWeights(NamedTuple):
    """Views into a flat weight vector. With one head, the query and key matrices are fused."""

    embedding: np.ndarray
    position: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    output: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray, config: ModelConfig) -> LayerWeights:
        """Split the flat `weights` vector into the shapes defined by `config`."""
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in config.shapes])[:-1]
        )
        return cls(
            *[
                part.reshape(shape)
                for part, shape in zip(parts, config.shapes, strict=True)
            ]
        )


class WindowBatch(NamedTuple):
    """A batch of windows: input embedding indices, target classes and the loss mask."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


@dataclass
class AttentionModel:
    """Model weights, plus each token's embedding index, class and unigram log2 probability."""

    size: ModelConfig
    weights: np.ndarray
    row_of: np.ndarray
    class_of: np.ndarray
    log_unigram: np.ndarray
    class_mass: np.ndarray

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        vocab: Sequence[bytes],
        config: ModelConfig,
        seed: int = 0,
    ) -> AttentionModel:
        """Build an untrained model. Classes are lexicographic token ranges of about equal mass."""
        unigram = (counts + 0.1) / (counts + 0.1).sum()
        sorted_ids = np.array(sorted(range(len(counts)), key=vocab.__getitem__))
        cdf_midpoints = np.cumsum(unigram[sorted_ids]) - unigram[sorted_ids] / 2
        class_of = np.empty(len(counts), np.int16)
        class_of[sorted_ids] = cdf_midpoints * config.classes

        rank = np.argsort(np.argsort(-counts, kind="stable"))
        n_shared = max(1, config.embeddings // 4)
        n_dedicated = config.embeddings - n_shared
        row_of = np.where(
            rank < n_dedicated, rank, n_dedicated + rank % n_shared
        ).astype(np.int32)

        n_weights = sum(map(math.prod, config.shapes))
        weights = (
            np.random.default_rng(seed).normal(0, 0.2, n_weights).astype(np.float32)
        )
        LayerWeights.of(weights, config).output[:] = 0
        class_mass = np.bincount(class_of, unigram, config.classes).astype(np.float32)
        return cls(config, weights, row_of, class_of, np.log2(unigram), class_mass)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log2 probability of each token given the preceding tokens in its text.

        Every text must end with the same EOS token, which also serves as its BOS token.
        """
        layers = LayerWeights.of(self.weights, self.size)
        log_ratios = [
            self._forward(layers, batch)[0][batch.counted.ravel()]
            for batch in self.windows(ids, offsets, self.size.stride)
        ]
        return self.log_unigram.take(ids) + np.concatenate(log_ratios)

    def windows(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        stride: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[WindowBatch]:
        """Yield batches that score each token exactly once, in order or shuffled by `rng`."""
        context = self.size.context
        overlap = context - stride
        n_windows = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
        window_idx = batches.concat_ranges(0, n_windows)
        starts = np.repeat(offsets[:-1], n_windows) + window_idx * stride
        lo = np.where(window_idx > 0, overlap, 0)
        hi = np.repeat(offsets[1:], n_windows) - starts

        def to_windows(values: np.ndarray) -> np.ndarray:
            return sliding_window_view(np.pad(values, (0, context)), context)

        inputs = to_windows(self.row_of.take(np.roll(ids, 1)))
        targets = to_windows(self.class_of.take(ids))
        order = rng.permutation(len(starts)) if rng else np.arange(len(starts))
        positions = np.arange(context)
        batch_size = math.ceil(_BATCH_TOKENS / context)
        for indices in np.split(order, range(batch_size, len(order), batch_size)):
            loss_mask = (positions >= lo[indices, None]) & (
                positions < hi[indices, None]
            )
            yield WindowBatch(
                inputs[starts[indices]], targets[starts[indices]], loss_mask
            )

    def gradient(self, batch: WindowBatch) -> np.ndarray:
        """Return the gradient of the cross-entropy loss, in bits, over the scored positions."""
        layers = LayerWeights.of(self.weights, self.size)
        x, keys, queries, attention, attended, hidden, exp_logits, normalizer = (
            self._forward(layers, batch)[1]
        )
        width = self.size.width
        targets = batch.targets.ravel()

        # The logit gradient is exp_logits * class_mass / normalizer, minus 1 at the target. Both
        # scale factors are applied to the smaller side of each matrix product.
        exp_logits.ravel()[self._at_targets(targets)] -= (
            normalizer / self.class_mass[targets]
        )
        scale = np.repeat(batch.counted.ravel() / normalizer, width).reshape(-1, width)
        hidden *= scale
        d_output = _sum_outer_products(hidden, exp_logits) * self.class_mass
        d_hidden = _blocked_matmul(exp_logits, (layers.output * self.class_mass).T)
        d_hidden *= scale

        d_attended = _blocked_matmul(d_hidden, layers.value.T).reshape(x.shape)
        d_x = attention.mT @ d_attended
        d_scores = d_attended @ keys
        d_scores *= attention
        attention *= _row_sums(d_scores)
        d_scores -= attention
        d_scores *= math.log(2)
        d_queries = (d_scores @ x).reshape(-1, width)
        d_x += d_scores.mT @ queries
        d_x_flat = d_x.reshape(-1, width)
        d_x_flat += d_hidden
        d_x_flat += _blocked_matmul(d_queries, layers.query_key.T / width)

        d_embedding = _sum_by_group(
            batch.inputs.ravel(), d_x_flat, self.size.embeddings
        )
        d_query_key = _sum_outer_products(x, d_queries) / width
        grads = (
            d_embedding,
            d_x.sum(axis=0),
            d_query_key,
            _sum_outer_products(attended, d_hidden),
            d_output,
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32)

    def _forward(
        self, layers: LayerWeights, batch: WindowBatch
    ) -> tuple[np.ndarray, tuple]:
        """Return each target's log2 probability ratio to the unigram model, and the activations."""
        x = layers.embedding.take(batch.inputs, axis=0)
        x += layers.position
        x_flat = x.reshape(-1, self.size.width)
        keys = np.ascontiguousarray(x.mT)
        queries = _blocked_matmul(x, layers.query_key / self.size.width)
        attention = _clip_logits(queries @ keys)
        np.exp2(attention, out=attention)
        attention *= np.tri(self.size.context, dtype=np.float32)
        attention /= _row_sums(attention)

        attended = (attention @ x).reshape(x_flat.shape)
        hidden = _blocked_matmul(attended, layers.value)
        hidden += x_flat
        logits = _clip_logits(_blocked_matmul(hidden, layers.output))
        target_logits = logits.ravel()[self._at_targets(batch.targets.ravel())]
        normalizer = np.exp2(logits, out=logits) @ self.class_mass
        return target_logits - np.log2(normalizer), (
            x,
            keys,
            queries,
            attention,
            attended,
            hidden,
            logits,
            normalizer,
        )

    def _at_targets(self, targets: np.ndarray) -> np.ndarray:
        return (
            np.arange(0, len(targets) * self.size.classes, self.size.classes) + targets
        )


class Trainer:
    """Trains a task-local copy of a model with the Adam optimizer."""

    def __init__(self, model: AttentionModel, learning_rate: float, seed: int):
        self.model = copy.copy(model)
        self.model.weights = model.weights.copy()
        self.n_ids = self._n_steps = 0
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._mean = np.zeros_like(model.weights)
        self._square = np.zeros_like(model.weights)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch on the given texts, with one optimizer step per batch of windows."""
        self.n_ids += len(ids)
        for batch in self.model.windows(
            ids, offsets, self.model.size.context, self._random
        ):
            gradient = self.model.gradient(batch)
            self._n_steps += 1
            self._mean += (gradient - self._mean) * max(1 / self._n_steps, 0.1)
            self._square += (gradient**2 + 1e-4 - self._square) * max(
                1 / self._n_steps, 0.01
            )
            self.model.weights -= self._rate * self._mean / np.sqrt(self._square)
            # Keep an unused weight's first moment from decaying to subnormals, which are very slow.
            self._mean += 1e-20


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    """Clip `logits` so `exp2` stays finite. Checking first is faster than always clipping."""
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        return logits.clip(-_MAX_LOGIT, _MAX_LOGIT)
    return logits


def _split_row_blocks(rows: np.ndarray) -> np.ndarray:
    """Split `rows` into blocks, which makes multiplying narrow matrices about twice as fast."""
    width = rows.shape[-1]
    return rows.reshape(-1, math.gcd(rows.size // width, _BLOCK_ROWS), width)


def _blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        *rows.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding rows."""
    return (_split_row_blocks(left).mT @ _split_row_blocks(right)).sum(axis=0)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Return row sums broadcast to the input shape. Much faster than `sum` along a short axis."""
    return _blocked_matmul(rows, np.ones((rows.shape[-1],) * 2, rows.dtype))


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum rows by group, viewing them as complex numbers to add two columns at once."""
    pairs = rows.astype(np.float32, copy=False).view(np.complex64)
    groups = groups.astype(np.intp)
    totals = np.zeros((n_groups, pairs.shape[1]), np.complex64)
    for total, column in zip(totals.T, pairs.T, strict=True):
        np.add.at(total, groups, column)
    return totals.view(np.float32)
