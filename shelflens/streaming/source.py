"""Read source tables as Parquet file streams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelflens.sinks.stored import StoredTable
from shelflens.sources.schemas import SOURCES, SourceError
from shelflens.sources.tables import read_table, table_path

FILES_PER_BATCH = 1000
ROWS_PER_FILE = 2_000_000


def read_stream(
    spark: SparkSession,
    input_dir: str,
    source_key: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the source table's declared schema."""
    return (
        spark.readStream.schema(SOURCES[source_key].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    source_key: str,
    columns: Sequence[str],
    staging_dir: str,
    num_batches: int,
) -> DataFrame:
    """Stream the given columns of a stored table in about ``num_batches`` micro-batches, or more if it is large.

    Regardless of the table's layout, its rows are staged once as files under ``staging_dir`` so that an interrupted
    replay can resume. Each micro-batch is limited to ``FILES_PER_BATCH`` files of at most ``ROWS_PER_FILE`` rows.
    """
    source_df = read_table(spark, data_dir, source_key).select(*columns)
    row_count = source_df.count()
    write_options = {
        "maxRecordsPerFile": str(min(math.ceil(row_count / num_batches), ROWS_PER_FILE))
    }
    staging_table = StoredTable(
        spark, staging_dir, source_df.schema, write_options=write_options
    )
    source_fingerprint = (
        f"{row_count} rows, {zlib.crc32(table_path(data_dir, source_key).encode()):08x}"
    )
    if staging_table.labels() not in ([], [source_fingerprint]):
        raise SourceError(
            f"{SOURCES[source_key].name}: {staging_dir} replays other rows; follow a growing table with read_stream"
        )
    files = staging_table.commit(source_df, source_fingerprint).inputFiles()
    files_per_batch = min(math.ceil(len(files) / num_batches), FILES_PER_BATCH)
    return read_stream(
        spark, unquote(files[0].rpartition("/")[0]), source_key, files_per_batch
    ).select(*columns)
