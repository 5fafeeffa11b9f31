"""Token count statistics from an exact histogram of tokenized document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. A corpus of ``n`` tokens has fewer than
``sqrt(2n) + 1`` distinct lengths, so the histogram stays small even for a large corpus. Its suffix sums give totals,
quantiles and the token count after truncation at any context limit, without rescanning the text.

An empty text has length 0. Every row is counted, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from shelflens.functions.columns import named_columns
from shelflens.llm.corpus import read_corpus, select_texts
from shelflens.llm.tasks import map_text_slices
from shelflens.llm.tokens import ID_BYTES, Encoder
from shelflens.sources.workspace import materialize

LENGTHS_PER_BUCKET = 256


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's token count as ``n_tokens``."""
    encoder = Encoder(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        byte_lengths = pc.binary_length(encoder.encode(batch["text"])).to_numpy()
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": byte_lengths.astype("int64") // ID_BYTES,
        }

    return map_text_slices(
        select_texts(docs), count_batch_tokens, "doc_id bigint, n_tokens bigint"
    )


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` in ``token_counts``, as ``length``, with:

    * ``documents``: the number of documents of this length;
    * ``documents_at_least``, ``tokens_at_least``: the suffix sums over this and all greater lengths;
    * ``total_documents``, ``total_tokens``: the totals over all lengths;
    * ``quantile``: the fraction of documents of this length or shorter;
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    """
    by_length = token_counts.groupBy(
        *named_columns(length="n_tokens", band=f"n_tokens DIV {LENGTHS_PER_BUCKET}")
    )
    histogram = materialize(
        by_length.agg(*named_columns(documents="count(*)", tokens="sum(n_tokens)"))
    )
    # Compute running sums within length buckets, so only the bucket totals go through a single-partition window.
    bucket_totals = histogram.groupBy("band").agg(
        *named_columns(documents="sum(documents)", tokens="sum(tokens)")
    )
    bucket_totals = bucket_totals.select(
        "band",
        *named_columns(
            documents_above="sum(documents) OVER (ORDER BY band DESC) - documents",
            tokens_above="sum(tokens) OVER (ORDER BY band DESC) - tokens",
            total_documents="sum(documents) OVER ()",
            total_tokens="sum(tokens) OVER ()",
        ),
    )
    bucket_window = "OVER (PARTITION BY band ORDER BY length DESC)"
    suffix_sums = histogram.join(bucket_totals, "band").selectExpr(
        "length",
        "documents",
        f"documents_above + sum(documents) {bucket_window} AS documents_at_least",
        f"tokens_above + sum(tokens) {bucket_window} AS tokens_at_least",
        "total_documents",
        "total_tokens",
    )
    quantile_expr = (
        "(total_documents - documents_at_least + documents) / total_documents"
    )
    return suffix_sums.select(
        "*",
        *named_columns(
            quantile=quantile_expr, truncated_tokens=_truncated_total_expr("length")
        ),
    )


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """For each ``level``, return the smallest ``length`` that covers at least that fraction of the documents."""
    exploded_df = histogram.withColumn(
        "level", explode(lit([float(level) for level in levels]))
    )
    return (
        exploded_df.filter("quantile >= level")
        .groupBy("level")
        .agg(*named_columns(length="min(length)"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count the documents that exceed it and the tokens remaining after truncation."""
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    return exploded_df.groupBy("context_limit").agg(
        *named_columns(
            truncated_documents="max(IF(length > context_limit, documents_at_least, 0))",
            truncated_tokens=f"min(IF(length > context_limit, {_truncated_total_expr('context_limit')}, total_tokens))",
        )
    )


def _truncated_total_expr(limit_column: str) -> str:
    return f"total_tokens - tokens_at_least + {limit_column} * documents_at_least"


def run_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's token length histogram, with totals, quantiles and the truncated total at each length."""
    return length_histogram(count_tokens(read_corpus(spark, data_dir)))
