"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from shelflens.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    run_decontamination,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    load_sample_texts,
    words,
)
from tests.plans import physical_plan


def make_benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_overlaps(doc_words, item_words):
    window_size = min(len(item_words), 13)
    min_matches = math.ceil(window_size * 11 / 13)
    for shift in range(-len(item_words), len(doc_words)):
        item_offset = max(0, -shift)
        is_match = [
            a == b
            for a, b in zip(doc_words[item_offset + shift :], item_words[item_offset:])
        ]
        window_starts = [
            start
            for start in range(len(is_match) - window_size + 1)
            if sum(is_match[start : start + window_size]) >= min_matches
        ]
        if match_positions := {
            i
            for start in window_starts
            for i in range(start, start + window_size)
            if is_match[i]
        }:
            start, stop = min(match_positions), max(match_positions) + 1
            yield item_offset + shift + start, item_offset + start, stop - start, stop - start - len(
                match_positions
            )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_finds_all_overlaps_with_correct_spans(spark, max_broadcast_bytes):
    rng = random.Random(18)
    items = [words(rng, length) for length in (*range(1, 14), 20, 20, 45, 45)] + [
        ["la", "di"] * 9
    ]
    texts = []
    for _ in range(900):
        noisy_excerpt = [
            word if rng.random() > 0.12 else "other"
            for word in rng.choice(items)[rng.randrange(4) :]
        ]
        texts.append(
            words(rng, rng.randrange(8))
            + noisy_excerpt[: rng.randint(10, 45)]
            + words(rng, rng.randrange(8))
        )
    docs_df = documents(spark, list(map(" ".join, texts)))
    benchmark_df = make_benchmark(spark, list(map(" ".join, items)))

    overlaps_df = find_benchmark_overlaps(
        docs_df.union(docs_df),
        benchmark_df.union(benchmark_df),
        None,
        max_broadcast_bytes,
    )

    assert sorted(map(tuple, overlaps_df.collect())) == sorted(
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text, item)
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    flags = collect_by_id(
        flag_contaminated(
            documents(spark, texts), make_benchmark(spark, [" ".join(item)])
        )
    )
    assert [flags[doc_id].contaminated for doc_id in range(len(texts))] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_short_items_tolerate_same_substitution_rate(spark):
    items = [[f"w{length}x{i}" for i in range(length)] for length in range(1, 13)]
    cases = [
        (item, replaced)
        for item in items
        for count in range(3)
        for replaced in combinations(item, count)
    ]
    texts = [
        " ".join(["before", *("x" if word in replaced else word for word in item)])
        for item, replaced in cases
    ]

    flags = collect_by_id(
        flag_contaminated(
            documents(spark, texts), make_benchmark(spark, list(map(" ".join, items)))
        )
    )

    expected = [len(replaced) <= (len(item) >= 7) for item, replaced in cases]
    assert [flags[doc_id].contaminated for doc_id in range(len(texts))] == expected


def test_texts_are_scanned_once_and_not_shuffled_for_large_benchmark(spark, tmp_path):
    session = spark.newSession()
    item = " ".join(words(random.Random(24), 30))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    documents(session, [f"{make_edge_case_texts()[-1]} {item}"]).write.parquet(
        str(tmp_path / "corpus")
    )

    overlaps_df = find_benchmark_overlaps(
        session.read.parquet(str(tmp_path / "corpus")),
        make_benchmark(session, [item]),
        None,
        0,
    )

    plan = physical_plan(overlaps_df)
    assert plan.count("FileScan") == 1
    assert "AS around" in plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert [row.length for row in overlaps_df.collect()] == [30]


def test_ignores_case_and_punctuation_without_python_udfs(spark):
    item = [f"é{i}" for i in range(14)]
    docs_df = documents(
        spark,
        [
            *make_edge_case_texts(),
            f"{make_edge_case_texts()[-1]} {',  '.join(item).upper()}!",
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark(spark, {None: " ".join(item), 1: None, 2: "", 3: "one"})
    )

    assert sorted(collect_by_id(clean_df)) == [
        doc_id for doc_id, text in enumerate(make_edge_case_texts()) if text != "one"
    ]
    assert not any(
        node in physical_plan(clean_df)
        for node in ("EvalPython", "InArrow", "InPandas", "NestedLoop")
    )


@pytest.mark.parametrize("settings", [{"masks": ("######",)}, {"substitutions": 3}])
def test_rejects_masks_that_could_miss_overlaps(settings):
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(**settings)


def test_flags_all_exact_matches_and_few_other_sample_documents(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    texts = load_sample_texts(sample_dir)
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in run_decontamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert set() < exact_match_ids <= flagged_ids and len(flagged_ids) < len(texts) / 20
