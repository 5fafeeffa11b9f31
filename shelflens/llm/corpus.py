"""Helpers for reading corpus tables and selecting the columns that the operators need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from shelflens.functions.columns import named_columns
from shelflens.sources.workspace import materialize

MAX_BROADCAST_IDS = 4_000_000  # about 130 MB as a hash table


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def hash_file_metadata(table: DataFrame) -> int:
    """Hash the paths, sizes and modification times of a table's data files without reading any data column."""
    files = table.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().selectExpr("coalesce(bit_xor(xxhash64(*)), 0)").first()[0]


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select non-null ``doc_id bigint`` and ``text`` columns, followed by ``extra_columns``."""
    columns = named_columns(doc_id="CAST(doc_id AS BIGINT)", text="coalesce(text, '')")
    return docs.filter("doc_id IS NOT NULL").select(*columns, *extra_columns)


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``. Ignore other values and drop documents with conflicting labels."""
    votes = labels.select(
        *named_columns(doc_id="CAST(doc_id AS BIGINT)"),
        col(column).try_cast("int").alias("vote"),
    )
    by_doc = votes.filter("doc_id IS NOT NULL AND vote IN (0, 1)").groupBy("doc_id")
    return (
        by_doc.agg(*named_columns(label="min(vote)", highest="max(vote)"))
        .filter("label = highest")
        .drop("highest")
    )


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``doc_id``, so the sample is reproducible across runs."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def exclude_ids(
    docs: DataFrame,
    excluded: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
    key: str = "doc_id",
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on the id column ``key``, preserving the schema of ``docs``.

    The ids are counted up front to choose the join strategy: adaptive query execution would only switch to a
    broadcast join after shuffling the texts.
    """
    ids = materialize(excluded.select(key).distinct()).alias("unwanted")
    ids = broadcast(ids) if ids.count() <= max_broadcast_ids else ids.hint("merge")
    docs_with_id = docs.filter(f"{key} IS NOT NULL").alias("docs")
    return docs_with_id.join(ids, expr(f"docs.{key} = unwanted.{key}"), "left_anti")


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
