"""Co-locate candidate fingerprints for Hamming search, splitting skewed buckets across tasks.

Two fingerprints within ``radius`` bits differ in at most ``radius`` of any disjoint blocks of bits. They therefore
match on the remaining blocks and share a bucket (the ``cell`` column) in the table keyed on those blocks. With one
table per combination of blocks, no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import run_offsets
from shelflens.operators.joins import prepare_for_skew_join

FINGERPRINT_BITS = 64
ROWS_PER_TILE = 1024

_ROWS_PER_BUCKET = 16
_MAX_KEY_BLOCKS = 5


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed ``bigint``."""
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def to_hex(column: str) -> str:
    """Return a SQL expression that formats a fingerprint as 16 lower-case hexadecimal digits."""
    return f"lower(lpad(hex({column}), 16, '0'))"


def choose_table_key_bits(
    num_positions: int, entropy: float, radius: int, num_fingerprints: int
) -> list[list[int]]:
    """Return the positions that form each table's key. ``entropy`` is the total over all positions, in bits.

    Longer keys give smaller buckets but need more tables. Keys are made just long enough to keep chance collisions
    per bucket low for ``num_fingerprints`` fingerprints. This choice affects the cost of a search, never its result.
    """
    if not 0 <= radius < num_positions:
        raise ValueError(f"the radius must be from 0 to {num_positions - 1}")
    for num_key_blocks in range(1, min(_MAX_KEY_BLOCKS, num_positions - radius) + 1):
        if num_fingerprints <= _ROWS_PER_BUCKET * 2 ** (
            entropy * num_key_blocks / (num_key_blocks + radius)
        ):
            break
    blocks = np.array_split(np.arange(num_positions), num_key_blocks + radius)
    return [
        np.concatenate(key_blocks).tolist()
        for key_blocks in combinations(blocks, num_key_blocks)
    ]


def find_skewed_buckets(
    entries: DataFrame, rows_per_tile: int, resolved_expr: str = "false"
) -> DataFrame:
    """Return the buckets (``cell``) that must be split into several ``parts`` of about ``rows_per_tile`` entries.

    The first ``open_parts`` parts hold the unresolved entries, for which the SQL predicate ``resolved_expr`` is false.
    """
    open_parts, resolved_parts = (
        f"ceil(count_if({predicate}) / {rows_per_tile})"
        for predicate in (f"NOT ({resolved_expr})", resolved_expr)
    )
    part_counts = named_columns(
        open_parts=open_parts, parts=f"{open_parts} + {resolved_parts}"
    )
    return entries.groupBy("cell").agg(*part_counts).filter("parts > 1")


def assign_single_tiles(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Assign each entry to one tile: its bucket, or its salted part of a skewed one. Parts are not cross-compared."""
    return _with_tile_columns(
        _salt_entries(entries, skewed_buckets, "false").withColumn(
            "facing", col("part")
        )
    )


def assign_pairwise_tiles(
    entries: DataFrame, rows_per_tile: int, resolved_expr: str = "false"
) -> DataFrame:
    """Assign every pair of entries in a bucket to exactly one tile, unless both satisfy ``resolved_expr``.

    Most buckets are a single tile. In a skewed bucket, each unresolved part forms a tile with itself and with every
    other part, and these tiles can run on different executors. ``entries`` is read twice.
    """
    salted = _salt_entries(
        entries,
        find_skewed_buckets(entries, rows_per_tile, resolved_expr),
        resolved_expr,
    ).filter("open_parts > 0")
    return _with_tile_columns(
        salted.withColumn(
            "facing",
            expr(f"explode(sequence(0, IF({resolved_expr}, open_parts, parts) - 1))"),
        )
    )


def map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles; see ``iter_candidate_pairs``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns)
            for batch in _rebatch_by_tile(batches)
            for columns in func(batch)
        )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs to compare as ``(left, right)`` index arrays, each no longer than the batch."""
    offsets = run_offsets(batch["tile"].to_numpy())
    side = batch["side"].to_numpy()
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(batch))
    for gap in count(1):
        rows = rows[rows + gap < tile_end[rows]]
        if not len(rows):
            return
        left = rows[side[rows] == -side[rows + gap]]
        yield left, left + gap


def _salt_entries(
    entries: DataFrame, skewed_buckets: DataFrame, resolved_expr: str
) -> DataFrame:
    salt_hash = "xxhash64(fingerprint, cell)"
    part = f"IF({resolved_expr}, open_parts + pmod({salt_hash}, parts - open_parts), pmod({salt_hash}, open_parts))"
    salted = entries.join(
        prepare_for_skew_join(skewed_buckets), "cell", "left"
    ).withColumn("part", expr(part))
    return salted.fillna({"part": 0, "open_parts": 1, "parts": 1})


def _with_tile_columns(salted: DataFrame) -> DataFrame:
    """Add the ``tile`` id of each unordered (``part``, ``facing``) pair and the entry's ``side`` within that tile."""
    tile = "xxhash64(cell, least(part, facing), greatest(part, facing))"
    side = "TINYINT(sign(part - facing))"
    return salted.select("*", *named_columns(tile=tile, side=side)).drop(
        "cell", "open_parts", "parts", "part", "facing"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(rows["tile"].to_numpy())[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending
