"""Test SimHash near-duplicate clustering against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelflens.llm.hamming import assign_pairwise_tiles, signed, choose_table_key_bits
from shelflens.llm.near_dedup import (
    drop_near_duplicates,
    with_component_ids,
    run_near_dedup,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_text,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_random_walk_fingerprints(rng, count):
    """Generate dense clusters and long chains of fingerprints, with steps both within and beyond the Hamming radius."""
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        origin = rng.choice(
            [values[-1]] * 12
            + [values[0]] * 3
            + [rng.choice(values)] * 4
            + [rng.getrandbits(64)]
        )
        values.append(
            origin
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4, 4, 4, 5]))
            )
        )
    return rng.sample(values, count)


def test_fingerprints_and_components_match_reference(spark, tmp_path):
    rng = random.Random(9)
    originals = [generate_text(rng, 150) for _ in range(10)]
    texts = [
        *make_edge_case_texts(),
        *originals,
        *originals[:3],
        *(f"{text} more" for text in originals),
    ]
    texts += ["a b c d e", "A B C D E"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(plain_fingerprint, texts))

    actual = sorted(map(tuple, run_near_dedup(spark, str(tmp_path)).collect()))

    components = reference_connected_components(fingerprints, 4)
    assert actual == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in range(len(texts))
    ]
    assert len(set(components)) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("radius", "rows_per_tile"), [(4, 1024), (4, 5), (2, 1024), (0, 1024)]
)
def test_pivots_and_tiling_preserve_connected_components(spark, radius, rows_per_tile):
    values = generate_random_walk_fingerprints(random.Random(10), 700)
    df = spark.createDataFrame(
        list(enumerate(map(signed, values))), "doc_id bigint, fingerprint bigint"
    )
    actual = collect_by_id(with_component_ids(df, radius, rows_per_tile))
    assert [
        actual[n].component_id for n in range(700)
    ] == reference_connected_components(values, radius)


def test_dense_near_duplicate_cluster_preserves_boundary_edges(spark):
    rng = random.Random(25)
    flip_probs = [0.5] * 6 + [0.15] * 12 + [0.02] * 46
    values = [
        sum(1 << bit for bit, prob in enumerate(flip_probs) if rng.random() < prob)
        for _ in range(2500)
    ]
    df = spark.createDataFrame(
        list(enumerate(map(signed, values))), "doc_id bigint, fingerprint bigint"
    )
    actual = collect_by_id(with_component_ids(df, 4, rows_per_tile=16))
    expected = reference_connected_components(values, 4)
    assert [actual[n].component_id for n in range(len(values))] == expected
    assert 1 < len(set(expected)) < 250


@pytest.mark.parametrize(
    ("unsettled", "tiled"), [(0, 0), (3, 997 + 3 * 101), (1000, 100 * 1000)]
)
def test_tiling_skips_pairs_of_resolved_entries_in_skewed_bucket(
    spark, unsettled, tiled
):
    entries_df = spark.range(1000).selectExpr("id AS fingerprint", "0L AS cell")
    assert (
        assign_pairwise_tiles(entries_df, 10, f"fingerprint >= {unsettled}").count()
        == tiled
    )


@pytest.mark.parametrize("fingerprints", [10, 10**5, 10**7, 10**11])
def test_some_table_key_is_unaffected_by_any_four_bit_flips(fingerprints):
    rng = random.Random(11)
    keys = choose_table_key_bits(32, 45, 4, fingerprints)
    for flipped_bits in (set(rng.sample(range(32), 4)) for _ in range(2000)):
        assert any(flipped_bits.isdisjoint(key) for key in keys)


def test_keeps_one_row_per_component(spark):
    rng = random.Random(12)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    docs = documents(spark, {5: first, 3: f"{first} more", 8: second, 9: None, 7: ""})
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs.union(docs)).collect()
    ) == [3, 7, 8]
