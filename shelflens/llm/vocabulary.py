"""Build a corpus vocabulary as a Spark table and collect a bounded set of its most frequent entries for use in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import value_counts
from shelflens.llm.shards import partition_records, get_shuffle_partitions, sum_by_key
from shelflens.llm.tasks import slice_batches
from shelflens.sources.workspace import materialize_and_release_shuffles

_KEYS_PER_PARTIAL_COUNT = 1 << 22
_COUNT_BUCKET_EXPR = "floor(16 * log2(count))"  # at most about a thousand buckets


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return a materialized table of each distinct 64-bit ``key`` from ``extract_keys`` and its exact ``count``.

    Partial counts from the tasks are merged in one shard per shuffle partition of the session.
    """
    num_shards = get_shuffle_partitions(texts)

    def count_and_partition(keys: list[np.ndarray]) -> pa.RecordBatch:
        return partition_records(
            dict(zip(("key", "count"), value_counts(np.concatenate(keys)))),
            "key",
            num_shards,
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        for batch in slice_batches(batches):
            keys.append(extract_keys(batch["text"]))
            if sum(map(len, keys)) >= _KEYS_PER_PARTIAL_COUNT:
                yield count_and_partition(keys)
                keys = []
        if keys:
            yield count_and_partition(keys)

    partial_counts = texts.select("text").mapInArrow(
        compute_partial_counts, "shard bigint, key array<bigint>, count array<bigint>"
    )
    return materialize_and_release_shuffles(
        partial_counts.groupBy("shard").applyInArrow(
            _merge_partial_counts, "key bigint, count bigint"
        )
    )


def get_most_frequent(
    vocabulary: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their counts for at most ``limit`` entries, each more frequent than any omitted one.

    The cutoff comes from a histogram of the counts, so tasks send only the entries above it to the driver.
    """
    histogram = sorted(
        vocabulary.groupBy(*named_columns(level=_COUNT_BUCKET_EXPR)).count().collect(),
        reverse=True,
    )
    cumulative_counts = accumulate(num_entries for _, num_entries in histogram)
    cutoff_bucket = max(
        (
            bucket
            for (bucket, _), total in zip(histogram, cumulative_counts)
            if total > limit
        ),
        default=-1,
    )
    top_entries = (
        vocabulary.filter(f"{_COUNT_BUCKET_EXPR} > {cutoff_bucket}")
        .toArrow()
        .sort_by("key")
    )
    return top_entries["key"].to_numpy(), top_entries["count"].to_numpy()


def lookup_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each of ``query_keys`` in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    unique_keys, inverse = np.unique(query_keys, return_inverse=True)
    indices = np.searchsorted(keys, unique_keys)
    if len(keys):
        indices[keys.take(indices, mode="clip") != unique_keys] = len(keys)
    return indices.take(inverse)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_counts = (
        pa.table({name: batch[name].flatten() for name in ("key", "count")})
        for batch in batches
    )
    yield from sum_by_key(partial_counts, "key").to_batches()
