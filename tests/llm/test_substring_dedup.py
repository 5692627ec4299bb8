import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from feedledger.llm import queries, substring_dedup
from feedledger.llm.substring_dedup import remove_repeats
from feedledger.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_docs,
    generate_text,
    read_table,
)
from tests.support import collect_rows


def brute_force_dedup(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""

    def hash_windows(data):
        return [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]

    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(window for data in encoded for window in hash_windows(data))
    for data in encoded:
        spans = []
        for pos, window in enumerate(hash_windows(data)):
            if window_counts[window] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + length,
                    )
                )
        gaps = pairwise([(0, 0), *spans, (len(data), len(data))])
        yield spans, b"".join(data[before[1] : after[0]] for before, after in gaps)


def run_substring_dedup(spark, texts, *settings):
    rows = collect_rows(
        remove_repeats(documents(spark, make_docs(*texts)), *settings).orderBy("doc_id")
    )
    return [
        ([tuple(span.values()) for span in row["spans"]], row["kept"]) for row in rows
    ]


def test_query_matches_brute_force(spark, corpus):
    rows, expected = read_table(corpus), Counter()
    for row, (spans, kept) in zip(
        rows, brute_force_dedup([row["text"] for row in rows], 400)
    ):
        size = len((row["text"] or "").encode())
        expected[
            row["doc_id"], size, size - len(kept), len(spans), sha256(kept).hexdigest()
        ] += 1
    result_df = queries.removed_repeats(spark, corpus)
    assert (
        to_multiset(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_boundaries(spark):
    texts = ["abcd", "xabcdy", "abc", "d123", "zzzzz", "qqqq", "ééè", "éé!"]
    assert run_substring_dedup(spark, texts, 4) == [
        ([(0, 4)], b""),
        ([(1, 5)], b"xy"),
        ([], b"abc"),
        ([], b"d123"),
        ([(0, 5)], b""),
        ([], b"qqqq"),
        ([(0, 4)], "è".encode()),
        ([(0, 4)], b"!"),
    ]


def test_splitting_skewed_anchors_does_not_change_result(spark):
    shared_text = generate_text(30, seed=99)
    texts = [
        f"{generate_text(8, n)} {shared_text[n % 5 : 60 + n]} {generate_text(8, -n - 1)}"
        for n in range(120)
    ]
    texts += [*texts[:9], "ha" * 90_000]
    assert run_substring_dedup(spark, texts, 64, 3) == list(
        brute_force_dedup(texts, 64)
    )


def test_repeated_phrase_does_not_produce_one_row_per_window(spark, monkeypatch):
    row_counts = Counter()

    def track_row_count(name):
        step = getattr(substring_dedup, name)

        def wrapper(*args):
            df = step(*args)
            row_counts[name] += df.count()
            return df

        monkeypatch.setattr(substring_dedup, name, wrapper)

    track_row_count("_cut_passages")
    track_row_count("_repeated_windows")
    # Synthetic data: distinct texts surrounding the same long run of a two-word phrase.
    texts = [
        f"{generate_text(20, n)} {n}{' tra lala' * 300}{n} {generate_text(20, -n - 1)}"
        for n in range(60)
    ]
    assert run_substring_dedup(spark, texts, 400, 8) == list(
        brute_force_dedup(texts, 400)
    )
    assert max(row_counts.values()) < sum(map(len, texts)) / 10


def test_min_length_is_measured_in_bytes_not_words(spark):
    # Synthetic data: two passages of over 50 words, one of them a byte below the minimum length.
    short = generate_text(200, 1)[:399]
    long = generate_text(200, 2)[:400]
    assert min(len(short.split()), len(long.split())) > 50
    assert run_substring_dedup(
        spark, [f"({short})", f"[{short}]", f"({long})", f"[{long}]"]
    ) == [
        ([], f"({short})".encode()),
        ([], f"[{short}]".encode()),
        ([(1, 401)], b"()"),
        ([(1, 401)], b"[]"),
    ]


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\xfe", bytes(range(255))], ids=len
)
@pytest.mark.parametrize("depth", [3, 500])
def test_suffix_and_lcp_arrays_match_brute_force(alphabet, depth):
    rng = random.Random(depth)
    for size in [1, 2, 3, 9, 40, 150]:
        data = bytes(rng.choices(alphabet, k=size)) * rng.randint(1, 3) + b"\xff"
        text = np.frombuffer(data, np.uint8)
        suffix_array = sort_suffixes(text, depth)
        prefixes = [data[pos : pos + depth] for pos in suffix_array]
        assert sorted(suffix_array) == list(range(len(data)))
        assert prefixes == sorted(prefixes)
        expected_lcp = [0, *[len(commonprefix(pair)) for pair in pairwise(prefixes)]]
        assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp
