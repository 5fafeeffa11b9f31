"""Weighted SimHash document fingerprints, and a search for all fingerprints within a Hamming radius.

Each term's hash contributes to 64 per-bit sums: the term's weight is added for a 1 bit and subtracted for a 0 bit. The
signs of the sums form the fingerprint (Charikar, 2002), and the fraction of matching bits reflects the angle between
two term vectors. Terms are lower-cased words and word bigrams. Weights do not depend on the corpus, so fingerprints
from different runs are comparable.

The search uses permuted block tables (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each
table is keyed on a subset of the bit blocks, and fingerprints with the same key are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, coalesce, expr, lit, posexplode

from shelflens.functions.columns import named_columns
from shelflens.llm.corpus import select_texts
from shelflens.llm.hamming import (
    FINGERPRINT_BITS,
    ROWS_PER_TILE,
    iter_candidate_pairs,
    assign_pairwise_tiles,
    map_tiles,
    signed,
    choose_table_key_bits,
)
from shelflens.llm.tasks import make_text_udf
from shelflens.llm.words import WordBatch, hash_ngrams, mix64, term_counts
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.sources.workspace import materialize

MAX_WORD_WEIGHT = 7
PAIR_WEIGHT = 4

_WEIGHT_BITS = MAX_WORD_WEIGHT.bit_length()
_BIT_VOTES_BY_BYTE = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8) - 1
)

_MatchIterator = Iterator[tuple[np.ndarray, np.ndarray]]


def simhash(text: Column | str) -> Column:
    """Compute the SimHash of a text as a ``bigint``. A zero sum gives a 0 bit, so a text without terms hashes to 0.

    A word is weighted by its length in bytes, capped at ``MAX_WORD_WEIGHT``, since short words are less informative.
    A bigram has weight ``PAIR_WEIGHT``. A term's weight grows with the logarithm of its count.
    """
    return make_text_udf(_simhash_batch, "bigint")(coalesce(text, lit("")))


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def compute_document_fingerprints(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row."""
    return select_texts(docs).select("doc_id", simhash("text").alias("fingerprint"))


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Find all pairs of distinct fingerprints within ``radius`` bits of each other.

    Each pair appears once, with ``fingerprint`` < ``other`` and their Hamming ``distance``. Fingerprints are
    deduplicated first; join on ``fingerprint`` to get the documents.
    """

    def emit_pairs(batch: pa.RecordBatch, matches: _MatchIterator) -> Iterator[dict]:
        values = batch["fingerprint"].to_numpy()
        for pair_indices in matches:
            smaller, larger = np.sort(values[np.array(pair_indices)], axis=0)
            yield {"fingerprint": smaller, "other": larger}

    distinct = materialize(fingerprints.select("fingerprint").distinct())
    pairs = _search_near_pairs(
        distinct, radius, rows_per_tile, emit_pairs, "fingerprint bigint, other bigint"
    )
    return pairs.withColumn("distance", expr("bit_count(fingerprint ^ other)"))


def with_neighbour_stats(
    fingerprints: DataFrame, radius: int = 3, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the smallest ``doc_id`` within the radius, including the row's own. Pairs are pre-aggregated
    in the tasks that find them, so the output size is linear in the input. ``fingerprints`` is read twice.
    """

    def aggregate_neighbours(
        batch: pa.RecordBatch, matches: _MatchIterator
    ) -> Iterator[dict]:
        doc_counts = batch["copies"].to_numpy()
        first_ids = batch["first_id"].to_numpy()
        near_counts = np.zeros_like(doc_counts)
        min_ids = first_ids.copy()
        for left, right in matches:
            for rows, neighbours in (left, right), (right, left):
                near_counts[rows] += doc_counts[neighbours]
                min_ids[rows] = np.minimum(min_ids[rows], first_ids[neighbours])
        matched = np.flatnonzero(near_counts)
        yield {
            "fingerprint": batch["fingerprint"].take(matched),
            "copies": near_counts[matched],
            "first_id": min_ids[matched],
        }

    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *named_columns(copies="count(*)", first_id="min(doc_id)")
        )
    )
    partial_stats = _search_near_pairs(
        distinct,
        radius,
        rows_per_tile,
        aggregate_neighbours,
        "fingerprint bigint, copies bigint, first_id bigint",
    )
    aggregations = named_columns(
        n_near="sum(copies) - 1", first_near_id="min(first_id)"
    )
    totals = (
        distinct.unionByName(partial_stats).groupBy("fingerprint").agg(*aggregations)
    )
    return fingerprints.drop("n_near", "first_near_id").join(
        prepare_for_skew_join(totals), "fingerprint"
    )


def _simhash_batch(texts: pa.Array) -> pa.Array:
    words = WordBatch.terms(texts)
    hashes = words.hashes()
    bigram_starts = words.gram_starts(2)
    # Pack each term's weight into its low bits.
    word_terms = hashes << _WEIGHT_BITS | np.minimum(words.lengths, MAX_WORD_WEIGHT)
    bigram_terms = hash_ngrams(hashes, 2)[bigram_starts] << _WEIGHT_BITS | PAIR_WEIGHT
    terms, rows, counts = term_counts(
        np.append(word_terms, bigram_terms),
        np.append(words.rows, words.rows[bigram_starts]),
    )
    weights = ((terms & MAX_WORD_WEIGHT) * np.frexp(counts)[1]).astype(float)
    bin_offsets = 256 * rows
    # Summing the weights per byte value first takes eight passes over the terms instead of 64.
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _BIT_VOTES_BY_BYTE
        for byte in mix64(terms).view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(np.packbits(np.hstack(bit_sums) > 0).view(np.int64))


def _search_near_pairs(
    distinct: DataFrame,
    radius: int,
    rows_per_tile: int,
    process_matches: Callable[[pa.RecordBatch, _MatchIterator], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Pass each pair within ``radius`` to ``process_matches`` once, from the first table in which their keys match."""
    key_masks = [
        sum(1 << bit for bit in key)
        for key in choose_table_key_bits(
            FINGERPRINT_BITS, FINGERPRINT_BITS, radius, distinct.count()
        )
    ]
    entries = distinct.select(
        "*",
        posexplode(lit([signed(mask) for mask in key_masks])).alias("table", "front"),
    )
    entries = entries.withColumn(
        "cell", expr("xxhash64(`table`, fingerprint & front)")
    ).drop("front")

    def iter_matches(batch: pa.RecordBatch) -> _MatchIterator:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        tables = batch["table"].to_numpy()
        for left, right in iter_candidate_pairs(batch):
            diff_bits = values[left] ^ values[right]
            matched = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
            first_table = (
                diff_bits[matched, None] & np.array(key_masks, np.uint64) == 0
            ).argmax(axis=1)
            if len(matched := matched[first_table == tables[left[matched]]]):
                yield left[matched], right[matched]

    return map_tiles(
        assign_pairwise_tiles(entries, rows_per_tile),
        lambda batch: process_matches(batch, iter_matches(batch)),
        schema,
    )
