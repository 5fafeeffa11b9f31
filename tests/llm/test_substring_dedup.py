"""Test seed-and-extend substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random
from itertools import groupby

import duckdb
import pytest

from shelflens.definitions import build_sql_definition
from shelflens.llm.substring_dedup import (
    remove_duplicate_spans,
    run_substring_dedup,
    deduplicate_substrings,
)
from tests.llm.corpora import documents, make_edge_case_texts, words


def reference_substring_dedup(rows, length):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(tokenized):
        removed = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + length]), doc_id
                )
                < doc_id
            ):
                removed[start : start + length] = [True] * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        remaining_words = [
            word for word, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield doc_id, remaining_words, len(tokens), sum(removed), [
            (span[0], len(span)) for span in spans
        ]


def assert_matches_reference(docs, length, **options):
    actual = [
        (
            row.doc_id,
            row.text.encode().split(),
            row.n_words,
            row.n_removed,
            list(map(tuple, row.repeats)),
        )
        for row in remove_duplicate_spans(docs, length, **options).collect()
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(docs.collect(), length))
    assert any(0 < n_removed < n_words for _, _, n_words, n_removed, _ in actual)


def generate_overlapping_texts(rng, count):
    """Generate texts by concatenating overlapping slices of a few passages, some of which are periodic."""
    passages = [words(rng, 40) for _ in range(4)] + [
        ["la"] * 40,
        ["ti", "ta", "to"] * 14,
    ]
    for _ in range(count):
        tokens = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(30)
            tokens += rng.choice(passages)[start : start + rng.randint(8, 20)] + words(
                rng, rng.randrange(3)
            )
        yield "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in tokens)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("crowded", [256, 3])
def test_overlapping_passages_match_reference(spark, small_batches, crowded):
    rng = random.Random(15)
    texts = [
        *generate_overlapping_texts(rng, 200),
        *make_edge_case_texts(),
        make_edge_case_texts()[-1][500_000:],
    ]
    assert_matches_reference(
        documents(spark, dict(zip(rng.sample(range(-999, 999), len(texts)), texts))),
        13,
        crowded=crowded,
    )


@pytest.mark.parametrize(("length", "anchor_words"), [(13, 5), (12, 1), (12, 12)])
def test_two_word_vocabulary_with_shared_anchors_matches_reference(
    spark, length, anchor_words
):
    rng = random.Random(16)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(100)]
    assert_matches_reference(documents(spark, texts), length, anchor_words=anchor_words)


def test_rows_with_duplicate_ids_are_processed_independently(spark):
    texts = list(generate_overlapping_texts(random.Random(17), 60))
    assert_matches_reference(
        documents(spark, texts[:30]).union(documents(spark, texts[:10] + texts[40:])),
        13,
    )


def test_dedup_preserves_whitespace_and_schema_and_drops_emptied_documents(spark):
    shared_span = " ".join(f"w{i}" for i in range(13))
    rows = [
        (1, f" {shared_span}\n", 0),
        (2, f"a\t{shared_span}  b\nc", 0),
        (3, shared_span, 0),
        (4, None, None),
        (5, shared_span[3:], 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars bigint")
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(map(tuple, deduped_df.collect())) == [
        rows[0],
        (2, "a\tb\nc", 5),
        rows[3],
        rows[4],
    ]


def test_sample_corpus_matches_sql_definition(spark, samples):
    with duckdb.connect() as conn:
        conn.read_parquet(str(samples / "sf0.001" / "documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(build_sql_definition("words_left_after_repeats")).fetchall()
    assert sorted(
        map(tuple, run_substring_dedup(spark, str(samples / "sf0.001")).collect())
    ) == sorted(expected)
