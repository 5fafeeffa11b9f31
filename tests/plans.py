"""Helpers for inspecting a job's physical plans, including those of intermediate checkpoints."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan: the initial plan before an action on ``df``, the final AQE plan after one."""
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_materialized_plans(
    spark: SparkSession,
    monkeypatch: pytest.MonkeyPatch,
    callback: Callable[[str], None],
) -> None:
    """Call ``callback`` with the physical plan of each DataFrame just before it is checkpointed."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        callback(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)


def find_file_scans(table_name: str, plans: list[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and table_name in line
    ]
