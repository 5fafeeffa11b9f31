"""Helpers for tables where each micro-batch reads only a few ``crawl_date`` values.

The tables are partitioned by ``week``, since frequent batches would create too many small files in daily partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.dates import in_dates, in_weeks, week_start
from shelflens.sinks.stored import StoredTable


def create_weekly_table(
    spark: SparkSession, path: str, schema: str, rebalance: bool = True
) -> StoredTable:
    """Create a table with ``schema`` plus the ``week`` partition column added by ``with_week``."""
    return StoredTable(
        spark, path, f"{schema}, week date", partition_by="week", rebalance=rebalance
    )


def with_week(df: DataFrame) -> DataFrame:
    """Add the ``week`` partition column, derived from ``crawl_date``."""
    return df.selectExpr("*", f"{week_start('crawl_date')} AS week")


def filter_to_days(stored_df: DataFrame, days: Sequence[int]) -> DataFrame:
    """Filter to the given day numbers and drop ``week``. Partitions for other weeks are pruned."""
    return (
        stored_df.filter(in_weeks("week", days))
        .filter(in_dates("crawl_date", days))
        .drop("week")
    )
