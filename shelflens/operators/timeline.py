"""Cumulative sums over time that scale to large or skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelflens.functions.arithmetic import total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import join_null_safe
from shelflens.sources.workspace import materialize


def reverse_cumulative_sums(
    df: DataFrame, group_cols: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per group and timestamp, with each measure's sum over strictly later timestamps and its group total.

    The output columns are ``later_<measure>`` and ``all_<measure>``. Null timestamps count only toward the
    total and get a later sum of 0. Sums are computed within and then across hourly buckets, so no task sorts a whole group.
    """
    timestamp_totals = materialize(
        df.groupBy(*group_cols, time_col)
        .agg(*named_columns(**{measure: total(measure) for measure in measures}))
        .selectExpr(
            "*", f"unix_date(CAST({time_col} AS DATE)) * 24L + hour({time_col}) AS hour"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    cross_hour_exprs, later_exprs = {}, {}
    for measure in measures:
        cross_hour_exprs[f"all_{measure}"] = f"sum({measure}) OVER ({partition_clause})"
        cross_hour_exprs[f"beyond_{measure}"] = (
            f"sum({measure}) OVER ({partition_clause} ORDER BY hour DESC) - {measure}"
        )
        within_hour_expr = f"sum({measure}) OVER ({partition_clause}, hour ORDER BY {time_col} DESC) - {measure}"
        later_exprs[f"later_{measure}"] = (
            f"IF({time_col} IS NULL, 0, beyond_{measure} + {within_hour_expr})"
        )
    hourly_sums = (
        timestamp_totals.groupBy(*group_cols, "hour")
        .agg(*named_columns(**{measure: total(measure) for measure in measures}))
        .select(*group_cols, "hour", *named_columns(**cross_hour_exprs))
    )
    return join_null_safe(timestamp_totals, hourly_sums, [*group_cols, "hour"]).select(
        *group_cols,
        time_col,
        *named_columns(**later_exprs),
        *(f"all_{measure}" for measure in measures),
    )
