"""Helpers for running NumPy code over text in Spark tasks, in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelflens.llm.arrays import run_offsets

SLICE_BYTES = 1 << 20
ROW_BITS = 12  # enough bits to index the rows of a SLICE_BYTES slice, however short the texts are


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text``. A single longer text is never split."""
    for batch in batches:
        yield from slice_by_weight(
            batch,
            pc.binary_length(batch["text"]).to_numpy() + (SLICE_BYTES >> ROW_BITS),
            target_bytes,
        )


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row weights sum to about ``target_weight``. A single row may exceed it."""
    for start, stop in pairwise(
        run_offsets(np.cumsum(weights, dtype=np.int64) // target_weight)
    ):
        yield batch[start:stop]


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the resulting columns as a DataFrame."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch))
            for batch in slice_batches(batches, target_bytes)
        ),
        schema,
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its arguments. The first must be a non-null text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=["text", *map(str, range(1, len(columns)))]
        )
        return pa.concat_arrays(
            [func(*batch_slice.columns) for batch_slice in slice_batches([batch])]
        )

    return arrow_udf(apply, return_type)


def sum_vectors(
    df: DataFrame,
    reduce_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition's slices to one vector with ``reduce_fn``, then sum the vectors in a shuffle.

    At most ``size`` values are collected to the driver, regardless of the number of rows and tasks.
    """

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = reduce_fn(slice_batches(batches))
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "slot": indices.astype(np.int32),
                "value": vector[indices].astype(np.float64),
            }
        )

    sums = (
        df.mapInArrow(emit_nonzero_entries, "slot int, value double")
        .groupBy("slot")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
