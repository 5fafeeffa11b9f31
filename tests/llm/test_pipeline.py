"""Test the pipeline on a synthetic corpus seeded with junk, duplicates, shared passages and benchmark items."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import make_edge_case_documents, generate_text

CLEAN, JUNK = range(100), range(100, 130)
COPY, NEAR_COPY, QUOTING, LEAKING = range(130, 134)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(23)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(rng, 300 if doc_id < 3 else rng.randint(3, 30))
        for doc_id in CLEAN
    ]
    texts += [generate_text(rng, 10).upper().replace(" ", "!!! ") for _ in JUNK]
    benchmark_item = generate_text(rng, 4)
    unique_text = generate_text(rng, 10)
    quotation = " ".join(texts[2].split()[40:100])
    texts += [
        texts[0],
        f"{texts[1]} again",
        f"{quotation} {unique_text}",
        f"{generate_text(rng, 5)} {benchmark_item} {generate_text(rng, 5)}",
    ]
    rows = [
        (doc_id, text, "xx", f"site{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (
            rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [(n, int(n in CLEAN)) for n in range(0, 130, 2)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(0, benchmark_item)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir), {**dict(zip(CLEAN, texts)), QUOTING: unique_text}


@pytest.fixture(scope="module")
def stopped_folder(spark, planted, tmp_path_factory):
    """Return the directory of a run that failed while writing its third stage."""
    run_dir = str(tmp_path_factory.mktemp("run"))
    stages = corpus_pipeline.STAGES
    failing_stage = stages[2][0], lambda spark, docs, data_dir: docs.filter(
        "assert_true(doc_id <> 7, 'stopped') IS NULL"
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(corpus_pipeline, "STAGES", [*stages[:2], failing_stage])
        corpus_pipeline.run(spark, planted[0], run_dir)
    return run_dir


def test_rejects_resuming_with_different_input(spark, stopped_folder, sample_dir):
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, sample_dir, stopped_folder)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_edge_case_rows_and_schema(spark, planted, name, stage):
    docs = make_edge_case_documents(spark)
    filtered_df = stage(spark, docs, planted[0])
    empty_df = stage(spark, docs.limit(0), planted[0])

    output_rows = filtered_df.collect()
    rows_with_id = docs.dropna(subset="doc_id").collect()
    assert filtered_df.dtypes == empty_df.dtypes == docs.dtypes
    assert empty_df.isEmpty()
    assert set(output_rows) <= set(rows_with_id)
    # Two of the three texts with no words count as duplicates, and two ids occur twice.
    assert len(rows_with_id) - len(output_rows) == (4 if name == "near_dedup" else 0)


def test_empty_tables_produce_empty_output(spark, planted, tmp_path):
    for table in corpus_pipeline.INPUT_TABLES:
        spark.read.parquet(f"{planted[0]}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
