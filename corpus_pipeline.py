"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels`` and
``benchmark``. All stages but the last preserve the input columns. Every stage drops rows with a null ``doc_id``,
treats null text as empty, processes long texts without truncation, and returns no rows for empty input.

Run with ``spark-submit corpus_pipeline.py DATA FOLDER``. Rerun with the same arguments to resume an interrupted run.
"""

from __future__ import annotations

import argparse
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflens.llm.bm25 import Search
from shelflens.llm.corpus import hash_file_metadata, read_corpus
from shelflens.llm.decontamination import drop_contaminated
from shelflens.llm.near_dedup import drop_near_duplicates
from shelflens.llm.quality import drop_low_quality
from shelflens.llm.retrieval_packing import pack_documents, with_checksums
from shelflens.llm.substring_dedup import deduplicate_substrings
from shelflens.session import build_session
from shelflens.sinks.stored import StoredTable
from shelflens.sources.workspace import new_workspace_path

INPUT_TABLES = ("documents", "labels", "benchmark")
EXACT_SEARCH = Search(breadth=None, depth=None)


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier. If no document is labeled, all are kept."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of duplicates, near-duplicates or empty texts."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13+ words that also occur in a smaller ``doc_id``, and drop documents emptied as a result."""
    return deduplicate_substrings(docs, min_words=13)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. If the benchmark is empty, all are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, search: Search = Search()
) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per document chunk with its token ids.

    By default, a document's neighbours are retrieved using its rarest terms. ``EXACT_SEARCH`` ranks all documents
    that share any term with it, at quadratic cost.
    """
    return with_checksums(pack_documents(docs, window=2048, search=search))


STAGES = [
    ("quality_filter", quality_filter),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def get_completed_stages(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of completed stages, with each stage's output ``path``, row count and input hashes."""
    schema = "step int, stage string, path string, rows bigint, inputs array<bigint>"
    return StoredTable(spark, f"{folder}/progress", schema)


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    search: Search = Search(),
) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet under ``folder`` for the next stage to read.

    A stage is complete once it is committed to the ``progress`` table, so a rerun skips completed stages and never
    reads partial output. Raises ``ValueError`` if ``folder`` holds a run with different input files or a different
    ``search`` for ``packing``. ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    folder = folder or new_workspace_path(spark, "corpus")
    input_hashes = [
        hash_file_metadata(read_corpus(spark, sf_dir, table)) for table in INPUT_TABLES
    ]
    progress_table = get_completed_stages(spark, folder)
    if search != Search():
        input_hashes.append(zlib.crc32(repr(search).encode()))
    completed_stages = progress_table.read().collect()
    if any(row.inputs != input_hashes for row in completed_stages):
        raise ValueError(
            f"{folder} holds a run over other input files or with another search; use a new folder"
        )
    docs = read_corpus(spark, sf_dir)
    stage_paths = {row.stage: row.path for row in completed_stages}
    for step, (name, stage) in enumerate(STAGES, 1):
        if name not in stage_paths:
            path = stage_paths[name] = f"{folder}/{name}-{uuid.uuid4().hex[:8]}"
            stage_kwargs = {"search": search} if stage is packing else {}
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(path)
            metadata_columns = {
                "step": lit(step),
                "stage": lit(name),
                "path": lit(path),
                "inputs": lit(input_hashes),
            }
            progress_table.commit(
                spark.read.parquet(path)
                .selectExpr("count(*) AS rows")
                .withColumns(metadata_columns),
                name,
            )
        docs = spark.read.parquet(stage_paths[name])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("folder", help="where the stages are written")
    parser.add_argument(
        "--exact-search",
        action="store_true",
        help="pack by all shared terms; the cost is quadratic",
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.folder, EXACT_SEARCH if args.exact_search else Search())
    get_completed_stages(spark, args.folder).read().orderBy("step").select(
        "stage", "rows", "path"
    ).show(truncate=False)


if __name__ == "__main__":
    main()
