"""Test operators on edge cases: nulls, duplicate rows, very large texts, column name collisions and empty input."""

from __future__ import annotations

import math

import pytest
from shelflens.llm.token_lengths import length_histogram, count_tokens
from tests.llm.corpora import make_edge_case_documents


def make_labels(docs):
    return docs.filter("doc_id % 3 <> 1").selectExpr(
        "doc_id", "pmod(doc_id, 2) AS quality", "pmod(doc_id, 2) AS toxic"
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_edge_case_documents(spark).cache()


def test_empty_input_produces_empty_histogram(docs):
    assert length_histogram(count_tokens(docs.limit(0))).collect() == []
