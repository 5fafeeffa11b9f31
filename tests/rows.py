"""Build small source tables from dictionaries; columns omitted from a row are null."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelflens import Tables
from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import table_path

Rows = list[dict]


def create_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCES[table_name].schema))


def create_source_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SOURCES[table_name].schema
    )


def create_tables(spark: SparkSession, rows_by_table: Mapping[str, Rows]) -> Tables:
    return Tables(
        **{
            table_name: create_source_df(
                spark, table_name, rows_by_table.get(table_name, [])
            )
            for table_name in SOURCES
        }
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Rows], on_top_of: Path | None = None
) -> str:
    """Write all source tables as Parquet, prepending the rows from the ``on_top_of`` directory if given."""
    for table_name in SOURCES:
        table = create_arrow_table(table_name, rows_by_table.get(table_name, []))
        if on_top_of is not None:
            table = pa.concat_tables(
                [
                    pq.read_table(table_path(str(on_top_of), table_name)).cast(
                        table.schema
                    ),
                    table,
                ]
            )
        pq.write_table(table, table_path(str(output_dir), table_name))
    return str(output_dir)
