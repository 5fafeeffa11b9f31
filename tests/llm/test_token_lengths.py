"""Test the token length histogram against aggregates computed directly from the documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from shelflens.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    run_length_histogram,
    count_tokens,
    truncated_totals,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    load_sample_texts,
    token_ids,
)


def test_histogram_quantiles_and_truncated_totals_match_numpy(spark):
    rng = random.Random(2)
    texts = [
        *make_edge_case_texts(),
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(80)),
        *["a tie"] * 11,
    ]
    lengths = np.array(list(map(len, token_ids(texts))))
    levels = [0, 0.03, 0.1, 0.5, 0.99, 1]
    limits = [0, 1, 2, 255, 256, 777, lengths.max().item(), 10**10]

    histogram = length_histogram(count_tokens(documents(spark, texts)))

    assert sorted(map(tuple, histogram.collect())) == [
        (
            length,
            (lengths == length).sum(),
            (lengths >= length).sum(),
            lengths[lengths >= length].sum(),
            len(texts),
            lengths.sum(),
            (lengths <= length).mean(),
            np.minimum(lengths, length).sum(),
        )
        for length in np.unique(lengths)
    ]
    assert dict(length_quantiles(histogram, levels).collect()) == {
        level: np.quantile(lengths, level, method="inverted_cdf") for level in levels
    }
    assert sorted(map(tuple, truncated_totals(histogram, limits).collect())) == [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]


def test_sample_corpus_histogram_matches_token_counts(spark, sample_dir):
    length_counts = Counter(
        map(len, token_ids(list(load_sample_texts(sample_dir).values())))
    )
    assert (
        dict(row[:2] for row in run_length_histogram(spark, sample_dir).collect())
        == length_counts
    )
