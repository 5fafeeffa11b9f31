"""Read CSV database exports of the source tables and convert them to Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import Tables, table_path

# Matches ``COPY ... TO ... (FORMAT csv, HEADER)`` output: an unquoted empty field is null, a quoted one is
# an empty string. Spark distinguishes the two only if ``nullValue`` is set to a different sentinel.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}


def make_csv_reader(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """Return a ``Tables.connect`` reader for ``<folder>/<table name>.csv``. Columns are matched by name.

    Values may span lines, so each file is read by a single task. Export large tables as a folder of files.
    """
    schemas = {source.name: source.schema for source in SOURCES.values()}

    def read_csv_table(table_name: str) -> DataFrame:
        raw_df = spark.read.options(**_CSV_OPTIONS).csv(f"{folder}/{table_name}.csv")
        present_fields = [
            field for field in schemas[table_name] if field.name in raw_df.columns
        ]
        return raw_df.select(
            *(raw_df[field.name].cast(field.dataType) for field in present_fields)
        )

    return read_csv_table


def write_sources(tables: Tables, data_dir: str) -> None:
    """Write the given tables as Parquet in the layout ``Tables.read`` expects, partitioning observations by day."""
    for role, df in vars(tables).items():
        if df is not None:
            partition_columns = ["crawl_date"] if role == "observations" else []
            df.hint("rebalance", *partition_columns).write.partitionBy(
                partition_columns
            ).parquet(table_path(data_dir, role))
