"""Helpers for sizing partitions, splitting a DataFrame by range and replicating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000

_COPIES_PER_BLOCK = 100_000


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Return a partition count that gives each task about ``ROWS_PER_TASK`` rows. Triggers a count of each input.

    Adaptive query execution sizes tasks by compressed bytes, far less than the rows occupy in a sort or hash table, and
    never exceeds the session's shuffle partition count. It does not override an explicit count passed to ``repartition``.
    """
    total_rows = sum(table.count() for table in tables)
    return max(
        -(-total_rows // ROWS_PER_TASK),
        tables[0].sparkSession.sparkContext.defaultParallelism,
    )


def split_by_range(rows: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Split into at most ``parts`` similarly sized ranges of a numeric or temporal column, ascending with nulls first.

    Each row belongs to exactly one part. The bounds are literals, so the filters can be pushed down to the scan.
    """
    if parts < 2:
        return [rows]
    fractions = ", ".join(f"{part / parts}D" for part in range(1, parts))
    (quantiles,) = rows.selectExpr(
        f"CAST(percentile_approx({column}, array({fractions})) AS ARRAY<STRING>)"
    ).first()
    if not quantiles:
        return [rows]
    bounds = [
        f"CAST('{bound}' AS {dict(rows.dtypes)[column]})"
        for bound in dict.fromkeys(quantiles)
    ]
    return [
        rows.filter(f"{column} IS NULL OR {column} <= {bounds[0]}"),
        *(
            rows.filter(f"{column} > {low} AND {column} <= {high}")
            for low, high in zip(bounds, bounds[1:])
        ),
        rows.filter(f"{column} > {bounds[-1]}"),
    ]


def repeat_rows(rows: DataFrame, count_expr: str) -> DataFrame:
    """Replicate each row the number of times given by the SQL expression ``count_expr``.

    Copies are generated in blocks that are repartitioned across tasks, so a row with billions of
    copies causes neither a huge array nor a straggler task.
    """
    blocks = rows.filter(f"{count_expr} > 0").selectExpr(
        "*",
        f"explode(sequence(CAST({count_expr} AS BIGINT), 1, -{_COPIES_PER_BLOCK})) AS remaining",
    )
    return (
        blocks.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            *rows.columns,
            f"explode(sequence(1, least(remaining, {_COPIES_PER_BLOCK}))) AS copy",
        )
        .drop("copy")
    )
