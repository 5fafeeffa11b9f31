"""Test weighted SimHash against exact angular distance, and near-pair search against brute-force comparison."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelflens.llm.fingerprints import (
    compute_document_fingerprints,
    find_near_pairs,
    with_neighbour_stats,
)
from shelflens.llm.hamming import signed
from tests.llm.corpora import collect_by_id, documents, words
from tests.llm.test_near_dedup import generate_random_walk_fingerprints


def compute_term_weights(text):
    weights = {
        word: min(len(word.encode()), 7) * count.bit_length()
        for word, count in Counter(text).items()
    }
    return weights | {
        bigram: 4 * count.bit_length()
        for bigram, count in Counter(zip(text, text[1:])).items()
    }


def angular_distance(left, right):
    dot_product = sum(weight * right.get(term, 0) for term, weight in left.items())
    return (
        math.acos(
            dot_product / math.hypot(*left.values()) / math.hypot(*right.values())
        )
        / math.pi
    )


@pytest.mark.parametrize("replaced", [3, 30, 100])
def test_normalized_hamming_distance_estimates_angular_distance(spark, replaced):
    rng = random.Random(13)
    originals = [words(rng, 100) for _ in range(150)]
    edits = [text[replaced:] + words(rng, replaced) for text in originals]

    actual = collect_by_id(
        compute_document_fingerprints(
            documents(spark, [" ".join(text) for text in originals + edits])
        )
    )

    distances = [
        ((actual[n].fingerprint ^ actual[n + 150].fingerprint) % 2**64).bit_count() / 64
        for n in range(150)
    ]
    angles = [
        angular_distance(compute_term_weights(text), compute_term_weights(edit))
        for text, edit in zip(originals, edits)
    ]
    assert np.mean(distances) == pytest.approx(np.mean(angles), abs=0.02)


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer to ``value``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value %= 2**64
        value = (value ^ value >> shift) * factor
    return value


def reference_hash(term):
    golden_gamma = 0x9E3779B97F4A7C15
    if isinstance(term, tuple):
        return splitmix64_finalize(
            reference_hash(term[0]) * golden_gamma + reference_hash(term[1])
        )
    suffixes = [term.encode()[start:] for start in range(0, len(term.encode()), 8)]
    return sum(
        splitmix64_finalize(
            int.from_bytes(suffix[:8], "little") + len(suffix) * golden_gamma
        )
        for suffix in suffixes
    )


def plain_simhash(text):
    bit_sums = [0] * 64
    for term, weight in compute_term_weights(text).items():
        term_key = reference_hash(term) * 8 + (
            4 if isinstance(term, tuple) else min(len(term.encode()), 7)
        )
        term_hash = splitmix64_finalize((term_key + 2**39) % 2**40 - 2**39)
        bit_sums = [
            total + (weight if term_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return signed(sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(15)
    texts = [rng.choices(words(rng, 12), k=length) for length in range(60)]
    actual = collect_by_id(
        compute_document_fingerprints(documents(spark, list(map(" ".join, texts))))
    )
    assert [actual[doc_id].fingerprint for doc_id in range(60)] == list(
        map(plain_simhash, texts)
    )


def test_fingerprint_ignores_case_punctuation_and_whitespace(spark):
    texts = ["Équal terms, here!", None, "équal\tterms here", "?!", "x"]
    actual = collect_by_id(compute_document_fingerprints(documents(spark, texts)))
    assert actual[0].fingerprint == actual[2].fingerprint != actual[4].fingerprint
    assert actual[1].fingerprint == actual[3].fingerprint == 0


@pytest.mark.parametrize(
    ("radius", "rows_per_tile"), [(3, 1024), (3, 6), (7, 1024), (0, 1024)]
)
def test_block_tables_find_each_near_pair_exactly_once(spark, radius, rows_per_tile):
    unsigned = generate_random_walk_fingerprints(random.Random(14), 500)
    values = list(map(signed, unsigned))
    distances = np.bitwise_count(
        np.array(unsigned, np.uint64)[:, None] ^ np.array(unsigned, np.uint64)
    )
    df = spark.createDataFrame(
        list(enumerate(values)), "doc_id bigint, fingerprint bigint"
    )

    pairs = find_near_pairs(df, radius, rows_per_tile).collect()
    neighbour_stats = collect_by_id(with_neighbour_stats(df, radius, rows_per_tile))

    within_radius = distances <= radius
    expected = {
        (values[a], values[b], distances[a, b])
        for a, b in np.argwhere(within_radius)
        if values[a] < values[b]
    }
    assert sorted(map(tuple, pairs)) == sorted(expected)
    assert [neighbour_stats[n][2:] for n in range(500)] == [
        (row.sum() - 1, row.argmax()) for row in within_radius
    ]
