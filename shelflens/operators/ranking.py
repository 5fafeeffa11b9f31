"""Per-group ranking that scales to large or skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, dense_rank, expr, spark_partition_id

from shelflens.functions.columns import named_columns
from shelflens.sources.workspace import materialize

MAX_ROWS_PER_TASK = 1_000_000


def top_n_with_ties(
    rows: DataFrame, group: Sequence[str], order: str, n: int
) -> DataFrame:
    """Return the rows with the first ``n`` distinct values of ``order`` in each group, keeping ties.

    Adds the dense rank as ``level``. Spark applies the limit in each map task before the shuffle,
    so a large group is never shuffled in full to a single task.
    """
    window = f"PARTITION BY {', '.join(group)} ORDER BY {order}"
    return rows.selectExpr("*", f"dense_rank() OVER ({window}) AS level").filter(
        f"level <= {n}"
    )


def top_n_rows(rows: DataFrame, group: Sequence[str], order: str, n: int) -> DataFrame:
    """Return the first ``n`` rows per group, with the row number as ``place``. The limit is applied before the shuffle."""
    window = f"PARTITION BY {', '.join(group)} ORDER BY {order}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {n}"
    )


def latest_batch_per_key(batches: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest ``batch`` containing that key, including null keys."""
    return top_n_with_ties(batches, key_cols, "batch DESC", 1).drop("level", "batch")


def with_dense_ranks(
    rows: DataFrame,
    group: Sequence[str],
    orderings: Mapping[str, Sequence[Column]],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
    largest_group: int | None = None,
) -> DataFrame:
    """Add each row's dense rank within its group, as one ``bigint`` column per entry in ``orderings``.

    An ordering without ties is equivalent to ``row_number``. A window sorts each group in a single
    task, so it is used only if no group exceeds ``max_rows_per_task``; otherwise the groups are
    range-partitioned. Checking group sizes costs an extra scan of ``rows`` unless the caller passes
    an upper bound as ``largest_group``. Group columns must not be null.
    """
    if largest_group is None:
        (largest_group,) = (
            rows.groupBy(*group).count().selectExpr("coalesce(max(count), 0)").first()
        )
    rank_fn = (
        _rank_in_window
        if largest_group <= max_rows_per_task
        else _rank_by_range_partition
    )
    for name, order in orderings.items():
        rows = rank_fn(rows, group, order, name)
    return rows


def _rank_in_window(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    return rows.withColumn(
        name, dense_rank().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
    )


def _rank_by_range_partition(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Rank within each range partition, then offset by the group's number of ranks in preceding partitions."""
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "range_id", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    ranked = materialize(
        _rank_in_window(partitioned, [*group, "range_id"], order, name)
    )
    offset_expr = (
        f"sum(used) OVER (PARTITION BY {', '.join(group)} ORDER BY range_id) - used"
    )
    offsets = (
        ranked.groupBy(*group, "range_id")
        .agg(*named_columns(used=f"max({name})"))
        .select(*group, "range_id", *named_columns(earlier=offset_expr))
        .filter("earlier > 0")
    )
    # Safe to broadcast: only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    return (
        ranked.join(broadcast(offsets), [*group, "range_id"], "left")
        .withColumn(name, expr(f"{name} + coalesce(earlier, 0)"))
        .select(*rows.columns, name)
    )
