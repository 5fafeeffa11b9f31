"""Pivot daily sums to one row per week, so keys are shuffled once per week rather than once per day.

The ``week`` column holds the Monday of the week. A measure such as ``upd`` is stored in columns ``upd_0`` (Monday) to
``upd_6``, each of which is null if and only if that day has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflens.functions.arithmetic import filtered_agg

WEEKDAYS = range(7)


def weekday_columns(*measures: str) -> list[str]:
    """Return the seven weekday column names for each measure."""
    return [f"{measure}_{day}" for measure in measures for day in WEEKDAYS]


def weekday_sums(**measure_exprs: str) -> dict[str, str]:
    """Build aggregates that pivot on ``weekday``. Each keyword maps a measure to the expression to sum, with nulls as 0."""
    return {
        f"{measure}_{day}": filtered_agg(
            f"sum(coalesce({expr}, 0))", f"weekday = {day}"
        )
        for measure, expr in measure_exprs.items()
        for day in WEEKDAYS
    }


def week_total(measure: str) -> str:
    """Return a SQL expression that sums a measure's seven weekday columns."""
    return " + ".join(f"coalesce({column}, 0)" for column in weekday_columns(measure))


def unpivot_weekdays(weekly_df: DataFrame, *measures: str) -> DataFrame:
    """Unpivot the given measures to one row per ``crawl_date``. Missing days are not filled."""
    stack_args = [
        ", ".join(
            [f"date_add(week, {day})", *(f"{measure}_{day}" for measure in measures)]
        )
        for day in WEEKDAYS
    ]
    daily_df = weekly_df.selectExpr(
        "*",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (crawl_date, {', '.join(measures)})",
    )
    return daily_df.dropna(subset=list(measures)).drop(
        "week", *weekday_columns(*measures)
    )
