"""Test source divergence against a dense pure-Python reference implementation and the SQL definition."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelflens.llm.divergence import (
    _fixed_point_divide,
    run_source_divergence,
    source_divergences,
    term_counts_by_source,
)
from tests.compare import assert_matches_definition
from tests.llm.corpora import VOCABULARY, make_edge_case_documents


def extract_terms(text):
    return [
        term.decode()
        for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def reference_divergence(rows, min_documents, top_terms):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    results = []
    for text, lang, source in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))
    for lang, counts_by_source in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]

        def smoothed_distribution(counts):
            total = sum(counts[term] + 5 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

        p = {
            name: smoothed_distribution(counts)
            for name, counts in counts_by_source.items()
        }
        q = smoothed_distribution(sum(counts_by_source.values(), Counter()))
        for name, probs in p.items():
            l1_distances = {
                other: sum(abs(probs[term] - p[other][term]) for term in vocab)
                for other in p
                if other != name
            }
            excess_probs = {
                term: probs[term] - q[term]
                for term in vocab
                if counts_by_source[name][term] and probs[term] > q[term]
            }
            for part, values, limit in (
                ("pair", l1_distances, None),
                ("term", excess_probs, top_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                results += [
                    (lang, name, part, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(results)


def make_documents_with_source(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id bigint, text string, lang string, source string"
    ).coalesce(3)


@pytest.mark.parametrize("layout", [{}, {"terms_per_shard": 12, "pairs_per_task": 9}])
def test_matches_reference_regardless_of_sharding(spark, layout):
    rng = random.Random(3)
    words = [*VOCABULARY[:60], "É", "é", "￿", "😀", "It's", "a1b", "A_Z"]
    lang_source_pairs = [
        (lang, source)
        for lang in ("en", "de", None)
        for source in ("a", "a", "a", "b", "ü", "", None)
    ]
    rows = [
        (
            " ".join(rng.choices(words, k=rng.randint(0, 25))),
            *rng.choice(lang_source_pairs),
        )
        for _ in range(150)
    ]
    rows += [
        rows[0],
        (None, "en", "silent"),
        ("123 ?", "en", "digits"),
        ("once", "la", "x"),
        ("twice", "la", "y"),
    ]
    rows += [("lonely", "eo", "only")] * 4

    actual = source_divergences(
        make_documents_with_source(spark, rows), min_documents=4, top_terms=7, **layout
    ).collect()

    assert sorted(actual) == reference_divergence(rows, 4, 7)
    assert ("la", "x", "pair", "y", 0, 1) in actual


def test_filters_terms_by_document_frequency_not_term_frequency(spark):
    rows = [
        ("loud loud loud Wide", "en", "a"),
        ("wide", "en", "b"),
        ("wide", "de", "b"),
    ]
    counts = term_counts_by_source(
        make_documents_with_source(spark, rows), min_documents=2, shards=3
    ).collect()
    assert set(counts) == {
        ("en", "a", "wide", 1),
        ("en", "b", "wide", 1),
        ("en", None, "wide", 2),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark).selectExpr(
        "* EXCEPT (source)", "nullif(doc_id % 3, 0) AS source", "1 AS term"
    )
    rows = [
        (row.text, row.lang, row.source and str(row.source))
        for row in docs_df.dropna(subset="doc_id").collect()
    ]
    result_df = source_divergences(docs_df, min_documents=2)
    empty_result_df = source_divergences(docs_df.limit(0))

    assert sorted(result_df.collect()) == reference_divergence(rows, 2, 50)
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


def test_fixed_point_probabilities_are_exact_for_large_counts():
    counts = [1, 10**12 + 7, 9 * 10**14 - 1, 9 * 10**14]
    total = 9 * 10**14
    assert _fixed_point_divide(np.array(counts), total).tolist() == [
        1 + 10**9 * count // total for count in counts
    ]


def test_sample_documents_match_sql_definition(spark, sample_dir):
    assert_matches_definition(
        run_source_divergence(spark, sample_dir), "source_divergences", sample_dir
    )
