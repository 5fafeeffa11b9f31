"""Audit the source tables for null keys and duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import total
from shelflens.functions.columns import named_columns
from shelflens.sources.schemas import SOURCES, Source
from shelflens.sources.tables import REPORT_TABLES, Tables


def audit_table(df: DataFrame, source: Source) -> DataFrame:
    """Return one summary row counting null keys, which understate metrics, and duplicates, which inflate them.

    Partial aggregation collapses identical rows before the first shuffle and duplicate keys before the
    second, so heavy duplication does not cause skew.
    """
    key_exprs = {
        column: f"lower({column})" if column == "country_code" else column
        for column in source.key
    }
    has_complete_key = " AND ".join(f"{column} IS NOT NULL" for column in key_exprs)
    distinct_rows = df.groupBy(*df.columns).agg(*named_columns(copies="count(*)"))
    key_counts = distinct_rows.groupBy(*named_columns(**key_exprs)).agg(
        *named_columns(key_rows="sum(copies)", variants="count(*)")
    )
    return key_counts.select(
        *named_columns(
            table_name=f"'{source.name}'",
            row_count=total("key_rows"),
            null_key_rows=total("key_rows", f"NOT ({has_complete_key})"),
            repeated_keys=f"count_if({has_complete_key} AND key_rows > 1)",
            surplus_rows=total("key_rows - 1", has_complete_key),
            exact_repeats=total("key_rows - variants"),
        )
    )


def audit_sources(tables: Tables) -> DataFrame:
    """Run ``audit_table`` on each of the report's eight source tables and union the results."""
    return reduce(
        DataFrame.unionByName,
        (
            audit_table(getattr(tables, table_name), SOURCES[table_name])
            for table_name in REPORT_TABLES
        ),
    )


def run_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source tables' schemas and count their null keys and duplicates."""
    return audit_sources(Tables.read(spark, data_dir, *REPORT_TABLES))
