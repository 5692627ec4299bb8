import random
from collections import Counter

import pytest
import xxhash

from feedledger.llm import queries
from feedledger.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    to_multiset,
    make_doc,
    documents,
    lower,
    generate_text,
    read_table,
    split_words,
)
from tests.support import override_conf, values


def simhash(text):
    words = split_words(lower(text))
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], simhash(row["text"])) for row in read_table(corpus)]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_components(
        fingerprints, pairs_within_distance(fingerprints, 2)
    )
    expected = Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    n
                    for n, other in rows
                    if other in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    )
    result_df = queries.near_duplicates(spark, corpus)
    assert to_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(tile_size=7),
        SimHashConfig(max_distance=3, segment_bits=8, closed_bands=1, tile_size=30),
        SimHashConfig(max_distance=1, segment_bits=4),
    ],
)
def test_range_join_matches_brute_force_connected_components(spark, settings):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = values(link_fingerprints(fingerprints_df, settings))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, settings.max_distance)
    )


def test_keeps_one_document_per_component_without_broadcast_joins(spark):
    long_text = generate_text(20_000)
    short_text = generate_text(50, seed=1)
    rows = [make_doc(n, long_text + " more" * (n % 3)) for n in range(5, 40)]
    rows += [
        make_doc(None, long_text),
        make_doc(2, short_text),
        make_doc(2, short_text),
        make_doc(3, None),
        make_doc(4, ""),
    ]
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = drop_near_duplicates(documents(spark, rows))
        assert values(deduped_df, "doc_id") == [2, 3, 5]
