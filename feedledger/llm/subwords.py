"""Batched byte-level BPE tokenization.

Token ids match the `tokenizers` library exactly, with special token strings treated as ordinary
text. Texts are split into chunks at boundaries where the pre-tokenizer always splits, and each
distinct chunk in a batch is encoded only once. Short chunks of one- and two-byte characters are
encoded by `tiktoken` with the same vocabulary, which is several times faster.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from feedledger.llm import batches

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level BPE.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of control characters and all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_MAX_SIMPLE_BYTES = 128
_EXPAND_CHUNK_BYTES = 1 << 20


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read and validate a tokenizer file (default: `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`)."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if config["normalizer"] or not expected.items() <= pre_tokenizer.items():
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return definition


def token_bytes(definition: str) -> list[bytes]:
    """Return the raw bytes of each token, ordered by token id."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    byte_decoder = dict(enumerate(non_printable, start=0x100))
    vocab = json.loads(definition)["model"]["vocab"]
    return [
        token.translate(byte_decoder).encode("latin-1")
        for token in sorted(vocab, key=vocab.get)
    ]


class Encoder:
    """Byte-level BPE encoder, instantiated once per task."""

    def __init__(self, definition: str):
        self._general = Tokenizer.from_str(definition)
        self._general.encode_special_tokens = True
        tokens = token_bytes(definition)
        self.n_ids = len(tokens)
        self._token_sizes = np.array([len(token) for token in tokens])
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._simple = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode_texts(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield batches of (row slice, flat token ids, offsets), ending each text with `end_id`."""
        data, offsets = batches.to_bytes(texts.fill_null(""))
        is_boundary = _word_starts(data)
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(batches.to_binary(data, boundaries))
        chunk_indices = chunks.indices.to_numpy()
        chunk_offsets = np.searchsorted(boundaries, offsets)
        del is_boundary, boundaries
        return expand_encoded_chunks(
            texts,
            self.encode_chunks(chunks.dictionary),
            chunk_indices,
            chunk_offsets,
            end_id,
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each non-empty chunk independently into a list of token ids."""
        chunks = chunks.cast(pa.binary())
        data, offsets = batches.to_bytes(chunks)
        sizes = np.diff(offsets)
        is_simple = (
            _word_starts(data)[offsets[:-1]]
            & (sizes > 1)
            & (sizes <= _MAX_SIMPLE_BYTES)
        )
        is_simple[
            np.searchsorted(offsets, np.flatnonzero(data >= 0xE0), side="right") - 1
        ] = False
        try:
            simple_text = (
                batches.to_bytes(chunks.filter(is_simple))[0].tobytes().decode()
            )
        except UnicodeDecodeError:
            simple_text, is_simple[:] = "", False

        # Every simple chunk starts at a pre-tokenizer boundary, so one call can encode them all.
        simple_ids = self._simple.encode_to_numpy(simple_text, disallowed_special=())
        simple_offsets = np.searchsorted(
            batches.lengths_to_offsets(self._token_sizes[simple_ids]),
            batches.lengths_to_offsets(sizes[is_simple]),
        )
        fallback_ids = [
            self._general.encode(
                chunk.decode(errors="replace"), add_special_tokens=False
            ).ids
            for chunk in chunks.filter(~is_simple).to_pylist()
        ]
        flat_ids = np.concatenate(
            [simple_ids, np.fromiter(chain.from_iterable(fallback_ids), np.uint32)]
        )
        lengths = np.concatenate(
            [np.diff(simple_offsets), np.fromiter(map(len, fallback_ids), np.int64)]
        )
        positions = np.where(
            is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
        )
        return batches.to_lists(
            pa.array(flat_ids), batches.lengths_to_offsets(lengths)
        ).take(positions - 1)


def expand_encoded_chunks(
    texts: pa.Array,
    encoded_chunks: pa.Array,
    chunk_indices: np.ndarray,
    offsets: np.ndarray,
    end_id: int,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Like `Encoder.encode_texts`, but for texts given as `chunk_indices` into `encoded_chunks`."""
    for rows in batches.slice_by_bytes(texts, _EXPAND_CHUNK_BYTES):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        token_lists = encoded_chunks.take(
            chunk_indices[batch_offsets[0] : batch_offsets[-1]]
        )
        token_offsets = token_lists.offsets.to_numpy()[batch_offsets - batch_offsets[0]]
        token_ids = np.insert(
            token_lists.flatten().to_numpy(), token_offsets[1:], end_id
        )
        yield rows, token_ids, token_offsets + np.arange(len(token_offsets))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that are followed by a visible character.

    The mask has one extra trailing element for the end offset.
    """
    mask = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _EXPAND_CHUNK_BYTES):
        block = data[start : start + _EXPAND_CHUNK_BYTES + 1]
        is_separator = (block[:-1] == ord(" ")) | (block[:-1] == ord("\n"))
        mask[start : start + len(is_separator)] = (
            is_separator & ~_IS_WHITESPACE_LEAD_BYTE.take(block[1:])
        )
    return mask
