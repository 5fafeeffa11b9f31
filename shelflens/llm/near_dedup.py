"""Cluster near-duplicate documents using SimHash and pivot-based similarity search.

Each distinct fingerprint is described by its Hamming distances to 64 fixed fingerprints, the pivots. By the triangle
inequality, two fingerprints' distances to a pivot cannot differ by more than their distance to each other. Pairs
whose largest difference exceeds the radius are pruned, and the exact Hamming distance is computed only for the rest.

Pivot distances also provide the bucketing keys, which avoids a cross join. One pivot is zero, and 32 others have two
bits set each. The distance to such a pivot minus the distance to zero depends only on those two bits, so a pair within
the radius differs in at most ``radius`` of these 32 offsets. Hash tables keyed by groups of offsets therefore produce
no false negatives; see ``hamming``.

Identical fingerprints are deduplicated before the search, and each task emits only a spanning forest of its matches
instead of all pairs. A very large cluster of near-duplicates skews its buckets (the ``cell`` column) with many distinct
fingerprints. Skewed buckets are first searched one tile at a time, at linear cost, which connects most of the cluster.
Only fingerprints outside a bucket's largest component are then compared with the whole bucket, so the connected
components are still exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from shelflens.functions.columns import named_columns
from shelflens.llm.corpus import read_corpus, select_texts, exclude_ids
from shelflens.llm.hamming import (
    FINGERPRINT_BITS,
    ROWS_PER_TILE,
    to_hex,
    find_skewed_buckets,
    iter_candidate_pairs,
    assign_pairwise_tiles,
    map_tiles,
    signed,
    assign_single_tiles,
    choose_table_key_bits,
)
from shelflens.llm.tasks import map_text_slices
from shelflens.llm.words import mix64
from shelflens.operators.graphs import component_roots
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.ranking import top_n_rows
from shelflens.sources.workspace import materialize

HASH_SEED = 42
PAIR_PIVOTS = [0b11 << shift for shift in range(0, FINGERPRINT_BITS, 2)]
PIVOTS = np.concatenate(
    [np.array([0, *PAIR_PIVOTS], np.uint64), mix64(np.arange(1, 32)).view(np.uint64)]
)

_OFFSET_ENTROPY = np.log2(
    8 / 3
)  # Two random bit pairs have the same popcount with probability 3/8


def compute_shingle_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each row's SimHash ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = b"".join(
            map(simhash, batch["text"].cast(pa.binary()).to_pylist())
        )
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": np.frombuffer(fingerprints, np.int64),
        }

    return map_text_slices(
        select_texts(docs), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def with_component_ids(
    fingerprints: DataFrame, radius: int = 4, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each document's connected component.

    Two documents share an edge if their fingerprints are within Hamming distance ``radius``. Returns one row per
    ``doc_id``, using the minimum fingerprint for duplicate IDs.
    """
    docs = materialize(
        fingerprints.groupBy("doc_id").agg(
            *named_columns(fingerprint="min(fingerprint)")
        )
    )
    nodes = materialize(
        docs.groupBy("fingerprint").agg(*named_columns(node="min(doc_id)"))
    )
    roots = _find_component_roots(
        _build_table_entries(nodes, radius), radius, rows_per_tile
    )
    labels = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return docs.join(prepare_for_skew_join(labels), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each ``doc_id``. All texts with no words share one group."""
    return with_component_ids(compute_shingle_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, breaking ties by text.

    Rows are filtered by ID, so texts only need to be sorted for duplicate IDs.
    """
    fingerprints = materialize(compute_shingle_fingerprints(docs, shingle_words))
    deduped = exclude_ids(
        docs, with_component_ids(fingerprints, radius).filter("doc_id <> component_id")
    )
    duplicate_ids = fingerprints.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return deduped
    tied_rows = deduped.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    return exclude_ids(deduped, duplicate_ids).union(
        top_n_rows(tied_rows, ["doc_id"], "row.text", 1).select("row.*")
    )


def _build_table_entries(nodes: DataFrame, radius: int) -> DataFrame:
    """Explode each ``node`` and ``fingerprint`` into one row per hash table, with its bucket key in ``cell``."""
    offsets = {
        f"offset_{i}": f"bit_count(fingerprint ^ {signed(pivot)}L) - bit_count(fingerprint)"
        for i, pivot in enumerate(PAIR_PIVOTS)
    }
    keys = choose_table_key_bits(
        len(offsets), len(offsets) * _OFFSET_ENTROPY, radius, nodes.count()
    )
    buckets = array(
        [
            xxhash64(lit(table), *(f"offset_{i}" for i in key))
            for table, key in enumerate(keys)
        ]
    )
    return nodes.select("*", *named_columns(**offsets)).select(
        "node", "fingerprint", explode(buckets).alias("cell")
    )


def _find_component_roots(
    entries: DataFrame, radius: int, rows_per_tile: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node in its connected component."""
    skewed_buckets = materialize(find_skewed_buckets(entries, rows_per_tile))
    roots = component_roots(
        _spanning_forest_edges(assign_single_tiles(entries, skewed_buckets), radius)
    )
    if skewed_buckets.isEmpty():
        return roots
    skewed_entries = entries.join(
        prepare_for_skew_join(skewed_buckets), "cell", "left_semi"
    ).join(roots, "node", "left")
    skewed_entries = materialize(
        skewed_entries.selectExpr(
            "coalesce(component, node) AS node", "fingerprint", "cell"
        )
    )
    component_sizes = skewed_entries.groupBy("cell", "node").agg(
        *named_columns(members="count(*)")
    )
    largest = component_sizes.groupBy("cell").agg(
        *named_columns(largest="max(struct(members, node)).node")
    )
    tiles = assign_pairwise_tiles(
        materialize(skewed_entries.join(prepare_for_skew_join(largest), "cell")),
        rows_per_tile,
        "node = largest",
    )
    first_pass_edges = roots.selectExpr("node AS source", "component AS target")
    return component_roots(
        first_pass_edges.unionByName(
            _spanning_forest_edges(tiles.drop("largest"), radius)
        )
    )


def _spanning_forest_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as the tiles' pairs within ``radius``."""

    def find_edges(batch: pa.RecordBatch) -> Iterator[dict]:
        node_ids, node_indices = np.unique(
            batch["node"].to_numpy(), return_inverse=True
        )
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(node_ids))
        pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)
        for pairs in map(np.array, iter_candidate_pairs(batch)):
            pairs = pairs[:, np.not_equal(*roots[node_indices[pairs]])]
            pairs = pairs[
                :,
                np.abs(np.subtract(*pivot_distances.take(pairs, axis=0))).max(axis=1)
                <= radius,
            ]
            pairs = pairs[
                :, np.bitwise_count(np.bitwise_xor(*fingerprints[pairs])) <= radius
            ]
            roots = _union_pairs(roots, *node_indices[pairs])
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield {"source": node_ids[non_roots], "target": node_ids[roots[non_roots]]}

    return materialize(
        map_tiles(tiles, find_edges, "source bigint, target bigint").distinct()
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair using vectorized union-find with path compression, keeping the smaller root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group at Hamming radius 4."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", expr(to_hex("fingerprint")))
