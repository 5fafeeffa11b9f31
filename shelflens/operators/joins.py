"""Join helpers for nullable or skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from shelflens.functions.columns import named_columns

_MAX_PARTITIONS = 2**31 - 1


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare one side of a join so that Spark can split a hot key across multiple tasks.

    Adaptive query execution (AQE) handles skew only if both sides come directly from a shuffle. A side
    just grouped or joined by the same key needs no shuffle, which leaves the hot key in a single task.
    Coalescing to a higher partition count merges nothing, but discards the known output partitioning.
    """
    return df.coalesce(_MAX_PARTITIONS)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_bucket: int = 256
) -> DataFrame:
    """Inner equi-join on keys that may have many rows on both sides. ``right`` is read twice.

    AQE detects skew from input size and misses the many-to-many growth of the output. A hot key's rows in ``right``
    are therefore salted into buckets, and its rows in ``left`` are replicated to each bucket, on any executor.
    """
    hot_keys = (
        right.groupBy(*on)
        .agg(*named_columns(parts=f"ceil(count(*) / {rows_per_bucket})"))
        .filter("parts > 1")
    )
    salted, replicated = (
        side.join(prepare_for_skew_join(hot_keys), list(on), "left").fillna(
            {"parts": 1}
        )
        for side in (right, left)
    )
    salted = salted.withColumn("part", pmod(xxhash64(*right.columns), "parts")).drop(
        "parts"
    )
    replicated = replicated.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    ).drop("parts")
    return replicated.join(salted, [*on, "part"]).drop("part")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left equi-join with null-safe equality, for keys where null is a valid group."""
    right_aliases = {key: f"right_{key}" for key in on}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def with_group_aggregates(
    rows: DataFrame, group_keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add each group's aggregates to its rows. ``rows`` is read twice.

    A window would move a whole group to one task. A grouped aggregate is partially computed before
    the shuffle, and Spark splits a large group in the join. ``group_keys`` columns must not be null.
    """
    aggregated = rows.groupBy(*group_keys).agg(*named_columns(**aggregates))
    return prepare_for_skew_join(rows).join(
        prepare_for_skew_join(aggregated), list(group_keys)
    )
