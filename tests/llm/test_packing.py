import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedledger.llm import queries, subwords
from feedledger.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import documents, make_docs, generate_text, read_table
from tests.support import collect_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(subwords.read_tokenizer_definition())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def checked_piece_lengths(rows):
    """Assert that each sequence's pieces are contiguous and return their lengths."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    return list(sequences.values())


def test_query_packs_every_token_exactly_once(spark, corpus, encode):
    expected = Counter()
    for row in read_table(corpus):
        token_ids = np.array(encode(row["text"]), "<u4")
        start = 0
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            expected[
                row["doc_id"],
                piece,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
            start = end
    rows = collect_rows(queries.packed_pieces(spark, corpus))
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert Counter(tuple(map(row.get, columns)) for row in rows) == expected
    sequence_lengths = [sum(lengths) for lengths in checked_piece_lengths(rows)]
    assert max(sequence_lengths, default=0) <= 1024
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 1024 + 2


def test_chunked_encoding_matches_tokenizer_on_edge_cases(encode):
    rng = random.Random(0)
    fragments = [*"  \n\n\t\r\x0b\x00\x1c\x85\xa0\u2003\u3000'aZ9.é¿字😀"]
    fragments += ["'s", "'ll", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [f" a{chr(n)}a 1{chr(n)}1 .{chr(n)}'s" for n in range(0x900)] + [
        None,
        " " * 5000,
    ]
    encoder = subwords.Encoder(subwords.read_tokenizer_definition())
    ((_, token_ids, offsets),) = encoder.encode_texts(pa.array(texts), end_id=2)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_respects_all_capacity_limits_across_shards(spark):
    capacity = SequenceCapacity(tokens=100, documents=4, attention=0.3)
    pieces_df = spark.range(1500).selectExpr(
        "1 + pmod(hash(id), if(id % 2 = 0, 100, 8)) AS length"
    )
    sequences = checked_piece_lengths(
        collect_rows(pack_pieces(pieces_df, capacity, shard_pieces=200))
    )
    assert sum(map(len, sequences)) == 1500
    for lengths in sequences:
        assert sum(lengths) <= 100 and len(lengths) <= 4
        assert len(lengths) == 1 or sum(n * n for n in lengths) <= 3000


def test_weights_determine_best_fit_sequence():
    # The last piece fits in both [70], which has less attention budget left, and [45, 40].
    lengths = np.array([70, 45, 40, 10])
    for weights, expected_first_piece, expected_offset in [
        ((1, 0, 0), 1, 85),
        ((0, 0, 1), 0, 70),
    ]:
        first_pieces, offsets = best_fit(
            lengths, SequenceCapacity(tokens=100, weights=weights)
        )
        assert (first_pieces[-1], offsets[-1]) == (
            expected_first_piece,
            expected_offset,
        )


def test_documents_round_trip_through_assembled_sequences(spark, encode):
    texts = [generate_text(n, seed=n) for n in range(20)]
    pieces_df = tokenize_and_split(
        documents(spark, make_docs(*texts)), end_id=2, max_tokens=128
    )
    actual = {}
    for row in collect_rows(
        assemble_sequences(pack_pieces(pieces_df, SequenceCapacity(tokens=128)))
    ):
        parts = np.split(
            np.frombuffer(row["token_ids"], "<u4"), np.cumsum(row["lengths"])[:-1]
        )
        actual |= {doc_id: part.tolist() for doc_id, part in zip(row["doc_ids"], parts)}
    assert actual == dict(enumerate(map(encode, texts)))


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(1).selectExpr("2000 AS length"))
