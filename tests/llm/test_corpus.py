"""Test excluding documents by ID, both within and above the broadcast threshold."""

from __future__ import annotations

import pytest

from shelflens.llm.corpus import exclude_ids
from tests.llm.corpora import collect_by_id, documents
from tests.plans import physical_plan


@pytest.mark.parametrize(("max_broadcast_ids", "shuffled"), [(2, False), (1, True)])
def test_exclude_ids_shuffles_only_above_broadcast_threshold(
    spark, max_broadcast_ids, shuffled
):
    docs_df = documents(spark, {0: "a", 1: "b", 2: None, 3: "d", None: "e"})
    excluded_df = docs_df.filter("doc_id IN (1, 3)")

    result_df = exclude_ids(docs_df, excluded_df.union(excluded_df), max_broadcast_ids)

    assert ("hashpartitioning" in physical_plan(result_df)) == shuffled
    assert sorted(collect_by_id(result_df)) == [0, 2]
