"""Measure how term distributions differ between the sources of a corpus, per language.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lower-cased. Each source in a language gets a
smoothed distribution over the terms that meet a minimum document frequency in that language. Sources are compared with
each other by the L1 distance between these distributions, and with their language by their overrepresented terms.
Probabilities are fixed-point integers (billionths), so results do not depend on summation order.

1. Each task counts terms with Arrow compute kernels and hash-partitions the counts into shards by term. A shard's
   counts are shuffled as a single row of arrays rather than one row per term.
2. Each shard merges its partial counts and drops rare terms.
3. Once the per-source totals are known, the remaining terms are resharded according to the vocabulary size. Each
   shard computes its partial sum of every distance, and its top terms.

Sharding by term avoids skew: a language or source that dominates the corpus is spread across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import (
    lengths_to_offsets,
    cut_lists,
    first_n_per_group_mask,
    to_byte_buffer,
    run_offsets,
)
from shelflens.llm.corpus import read_corpus, select_texts
from shelflens.llm.shards import get_shuffle_partitions, sum_by_key
from shelflens.llm.tasks import map_text_slices
from shelflens.llm.words import hash_spans
from shelflens.sources.workspace import materialize, materialize_as_parquet

TERM_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_PARTIAL_COUNTS_SCHEMA = "lang string, shard int, source array<string>, term array<string>, count array<int>, docs array<int>"
_SHARD_COUNTS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "term": pa.string(),
        "count": pa.int64(),
        "docs": pa.int64(),
    }
)
_COUNTS_SCHEMA = "lang string, source string, term string, count bigint"
_RESULTS_SCHEMA = "lang string, source string, part string, item string, value bigint"
_SLICE_BYTES = 8 << 20


def term_counts_by_source(
    docs: DataFrame, min_documents: int = 30, shards: int | None = None
) -> DataFrame:
    """Return the ``count`` of each ``term`` per ``lang`` and ``source``. Rows with a null source hold language totals.

    Only terms that occur in at least ``min_documents`` documents of their language are kept. Counts are merged in
    ``shards`` shards, which defaults to the session's number of shuffle partitions.
    """

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _merge_shard_counts(batches, min_documents)
        yield from counts.add_column(
            0, "lang", pa.repeat(key[0], len(counts))
        ).to_batches()

    count_terms = partial(
        _count_slice_terms, shards=shards or get_shuffle_partitions(docs)
    )
    partial_counts = map_text_slices(
        _select_texts_with_source(docs),
        count_terms,
        _PARTIAL_COUNTS_SCHEMA,
        _SLICE_BYTES,
    )
    return partial_counts.groupBy("lang", "shard").applyInArrow(
        merge_shard, _COUNTS_SCHEMA
    )


def source_divergences(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    terms_per_shard: int = 2048,
    pairs_per_task: int = 1 << 20,
) -> DataFrame:
    """Return two ranked lists per ``lang`` and ``source``, distinguished by ``part``; ``value`` is in billionths.

    Where ``part`` is ``pair``, ``item`` is another source in the language and ``value`` is the L1 distance to it. Where
    ``part`` is ``term``, ``item`` is one of the source's ``top_terms`` most overrepresented terms and ``value`` is its
    probability in the source minus that in the language. ``smoothing`` is added to the count of every vocabulary term.
    Ties in ``rank`` are broken by ``item`` in ascending UTF-8 order.

    A null language or source is treated as the empty string. A source without terms has a uniform distribution, and
    all distances are 0 in a language with an empty vocabulary. Duplicate rows count as separate documents.
    """
    counts = materialize_as_parquet(
        term_counts_by_source(docs, min_documents), "term-counts"
    )
    sources = materialize(_compute_denominators(docs, counts, smoothing))
    languages = sources.groupBy("lang", "terms").count()
    max_terms, max_sources = languages.selectExpr(
        "greatest(max(terms), 1)", "greatest(max(count), 1)"
    ).first()
    # With many sources, compute the distances one block of sources at a time to limit the pairs per task.
    shards = math.ceil(max_terms / terms_per_shard)
    num_blocks = math.ceil(max_sources**2 / pairs_per_task)
    block_expr = f"explode(sequence(0, {num_blocks - 1})) AS block"
    sources = sources.selectExpr(
        "*", f"explode(sequence(0L, {shards - 1})) AS shard"
    ).selectExpr("*", block_expr)
    counts = counts.filter("source IS NOT NULL").selectExpr(
        "*", f"pmod(xxhash64(term), {shards}) AS shard", block_expr
    )

    def compare_sources(
        key: tuple[pa.Scalar, ...], counts: pa.Table, sources: pa.Table
    ) -> pa.Table:
        (lang, _, block), distributions = key, _ShardDistributions(
            counts, sources, smoothing
        )
        source_ids = np.arange(block.as_py(), len(sources), num_blocks)
        results = pa.concat_tables(
            [
                distributions.distances(source_ids),
                distributions.overused_terms(source_ids, top_terms),
            ]
        )
        return results.add_column(0, "lang", pa.repeat(lang, len(results)))

    group_keys = ["lang", "shard", "block"]
    window_spec = "PARTITION BY lang, source, part ORDER BY value DESC, item"
    return (
        counts.groupBy(group_keys)
        .cogroup(sources.groupBy(group_keys))
        .applyInArrow(compare_sources, _RESULTS_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(*named_columns(value="sum(value)"))
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS rank")
        .filter(
            f"rank <= {max(top_terms, max_sources)}"
        )  # Spark pushes this limit down before the shuffle
        .filter(f"part = 'pair' OR rank <= {top_terms}")
    )


class _ShardDistributions:
    """Per-source term distributions for one shard of a language's vocabulary. Sources are indexed in name order.

    Storage is sparse: a source assigns the same baseline probability, ``floor``, to every term that it never uses.
    """

    def __init__(self, counts: pa.Table, sources: pa.Table, smoothing: int) -> None:
        counts = counts.sort_by([("source", "ascending"), ("term", "ascending")])
        sources = sources.sort_by("source")
        terms = pc.dictionary_encode(counts["term"].combine_chunks())
        self.names = sources["source"].combine_chunks()
        self.terms = terms.dictionary
        self.source = pc.index_in(counts["source"], self.names).to_numpy()
        self.term = terms.indices.to_numpy()
        self.bounds = np.searchsorted(self.source, np.arange(len(sources) + 1))
        source_counts = counts["count"].to_numpy()
        denominators = sources["denominator"].to_numpy()
        lang_counts = np.zeros(len(self.terms), np.int64)
        np.add.at(lang_counts, self.term, source_counts)
        self.floor = _fixed_point_divide(smoothing, denominators)
        self.probability = _fixed_point_divide(
            source_counts + smoothing, denominators[self.source]
        )
        self.in_language = _fixed_point_divide(
            lang_counts + smoothing, sources["lang_denominator"][0].as_py()
        )

    def distances(self, source_ids: np.ndarray) -> pa.Table:
        """Return this shard's partial L1 distance from each source in ``source_ids`` to every other source."""
        values = np.array(
            [self._distances_from(source) for source in source_ids], np.int64
        ).ravel()
        source = np.repeat(source_ids, len(self.names))
        other = np.tile(np.arange(len(self.names)), len(source_ids))
        return self._findings("pair", source, self.names.take(other), values).filter(
            source != other
        )

    def overused_terms(self, source_ids: np.ndarray, top_k: int) -> pa.Table:
        """Return this shard's ``top_k`` most overrepresented terms for each source in ``source_ids``."""
        excess = self.probability - self.in_language[self.term]
        indices = np.flatnonzero((excess > 0) & np.isin(self.source, source_ids))
        indices = indices[np.lexsort((-excess[indices], self.source[indices]))]
        indices = indices[first_n_per_group_mask(self.source[indices], top_k)]
        return self._findings(
            "term",
            self.source[indices],
            self.terms.take(self.term[indices]),
            excess[indices],
        )

    def _distances_from(self, source: int) -> np.ndarray:
        """Compute the L1 distance to each source's ``floor``, then correct it for the terms that source uses."""
        probs = np.full(len(self.terms), self.floor[source])
        source_slice = slice(*self.bounds[source : source + 2])
        probs[self.term[source_slice]] = self.probability[source_slice]
        sorted_probs = np.sort(probs)
        prefix_sums = lengths_to_offsets(sorted_probs)
        num_below = np.searchsorted(sorted_probs, self.floor)
        floor_distances = (
            self.floor * (2 * num_below - len(probs))
            + prefix_sums[-1]
            - 2 * prefix_sums[num_below]
        )
        corrections = abs(probs[self.term] - self.probability) - abs(
            probs[self.term] - self.floor[self.source]
        )
        return floor_distances + np.diff(lengths_to_offsets(corrections)[self.bounds])

    def _findings(
        self, part: str, source: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        parts = pa.repeat(part, len(source))
        return pa.table(
            {
                "source": self.names.take(source),
                "part": parts,
                "item": items,
                "value": values,
            }
        )


def _select_texts_with_source(docs: DataFrame) -> DataFrame:
    key_columns = named_columns(
        **{
            column: f"coalesce(CAST({column} AS STRING), '')"
            for column in ("lang", "source")
        }
    )
    return select_texts(docs, *key_columns).drop("doc_id")


def _count_slice_terms(part: pa.RecordBatch, shards: int) -> dict:
    """Compute a slice's per-source term counts and document frequencies (``docs``), grouped by language and shard."""
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(part["text"]).cast(pa.binary()), TERM_SEPARATOR_PATTERN
    )
    rows = pc.list_parent_indices(tokens)
    encoded = {
        name: pc.dictionary_encode(part[name]).take(rows) for name in ("lang", "source")
    }
    encoded["term"] = pc.dictionary_encode(tokens.flatten().view(pa.string()))
    occurrences = pa.table(
        {name: column.indices for name, column in encoded.items()} | {"row": rows}
    )
    counts = occurrences.group_by(list(encoded), use_threads=False).aggregate(
        [("row", "count"), ("row", "count_distinct")]
    )

    data, offsets = to_byte_buffer(encoded["term"].dictionary)
    counts = counts.filter(np.diff(offsets)[counts["term"].to_numpy()] > 0)
    lang = counts["lang"].to_numpy()
    term = counts["term"].to_numpy()
    shard_key = (
        lang.astype(np.int64) * shards
        + (hash_spans(data, offsets[:-1], np.diff(offsets)) % shards)[term]
    )
    order = np.argsort(
        shard_key * len(offsets) + term
    )  # sort by term within each shard for better compression
    counts, shard_key = counts.take(order), shard_key[order]
    columns = {
        name: column.dictionary.take(counts[name].to_numpy())
        for name, column in encoded.items()
    }
    columns |= {
        "count": np.int32(counts["row_count"]),
        "docs": np.int32(counts["row_count_distinct"]),
    }
    shard_offsets = run_offsets(shard_key)
    keys = {
        "lang": columns.pop("lang").take(shard_offsets[:-1]),
        "shard": np.int32(shard_key[shard_offsets[:-1]] % shards),
    }
    return keys | {
        name: cut_lists(column, shard_offsets) for name, column in columns.items()
    }


def _merge_shard_counts(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> pa.Table:
    """Merge a shard's partial counts per source, drop rare terms, and append per-term totals with a null source."""
    tables = (
        pa.table(
            [batch[name].flatten() for name in _SHARD_COUNTS_SCHEMA.names],
            schema=_SHARD_COUNTS_SCHEMA,
        )
        for batch in batches
    )
    counts = sum_by_key(tables, "source", "term")
    frequent_terms = sum_by_key([counts.drop_columns("source")], "term").filter(
        pc.field("docs") >= min_documents
    )
    counts = counts.filter(pc.is_in(counts["term"], frequent_terms["term"]))
    return pa.concat_tables(
        [counts, frequent_terms], promote_options="default"
    ).drop_columns("docs")


def _compute_denominators(
    docs: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return, per language and source, the vocabulary size (``terms``) and the smoothed source and language totals."""
    totals = counts.groupBy("lang", "source").agg(
        *named_columns(uses="sum(count)", terms="count(*)")
    )
    languages = totals.filter("source IS NULL").selectExpr(
        "lang", "uses AS lang_uses", "terms"
    )
    sources = _select_texts_with_source(docs).select("lang", "source").distinct()
    sources = (
        sources.join(totals.drop("terms"), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .fillna(0)
    )
    denominators = {
        f"{prefix}denominator": f"greatest({prefix}uses + {smoothing} * terms, 1)"
        for prefix in ("", "lang_")
    }
    return sources.select("lang", "source", "terms", *named_columns(**denominators))


def _fixed_point_divide(
    numerators: np.ndarray | int, denominators: np.ndarray | int
) -> np.ndarray:
    """Compute ``1 + floor(10**9 * numerators / denominators)``, using long division to avoid integer overflow."""
    quotients, remainders = 0, numerators
    for _ in range(3):
        digits, remainders = np.divmod(remainders * 1000, denominators)
        quotients = quotients * 1000 + digits
    return 1 + quotients


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's distance to the other sources in its language, and its 50 most overrepresented terms."""
    return source_divergences(read_corpus(spark, data_dir))
