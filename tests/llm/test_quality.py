"""Test the co-training quality classifier by held-out accuracy. The spam examples are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from shelflens.llm.corpus import read_corpus
from shelflens.llm.quality import (
    CoTrainingConfig,
    classify_quality,
    extract_feature_views,
    drop_low_quality,
    run_quality,
)
from tests.llm.corpora import collect_by_id, documents, generate_text, load_sample_texts


def make_labels(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, quality int")


def test_co_training_generalizes_metadata_view_to_unlabelled_sources(spark):
    rng, rows = random.Random(20), []
    for doc_id in range(900):
        text = generate_text(rng, rng.randint(2, 12))
        is_good = doc_id % 2
        source = f"{'library' if is_good else 'farm'}-{0 if doc_id < 300 else rng.randint(1, 3)}"
        rows.append(
            (doc_id, text if is_good else text.upper().replace("A", "$"), source)
        )
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labels = make_labels(spark, ((doc_id, doc_id % 2) for doc_id in range(300)))

    def compute_accuracy(exchanges):
        scores = classify_quality(
            docs, labels, settings=CoTrainingConfig(exchanges=exchanges)
        ).filter("doc_id >= 300")
        is_correct = [
            [(score > 0.5) == row.doc_id % 2 for score in row[1:4]]
            for row in scores.collect()
        ]
        return dict(
            zip(("combined", "content", "metadata"), np.mean(is_correct, axis=0))
        )

    baseline = compute_accuracy(0)
    co_trained = compute_accuracy(3)

    assert baseline["metadata"] < 0.7
    assert min(co_trained.values()) > 0.97


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def reference_logistic_regression(examples, penalty):
    """Fit ridge logistic regression on (features, target, weight) tuples. The last feature is the constant 1."""
    x, y, weight = map(np.array, zip(*examples))
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    coef = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ coef)
        coef -= np.linalg.solve(
            x.T * (weight * p * (1 - p)) @ x + ridge,
            x.T @ (weight * (p - y)) + ridge @ coef,
        )
    return coef


def reference_co_training(views, labels, exchanges, quota):
    """Score two ``views`` (matrices with a row per document). ``labels`` cover the first rows and are half positive."""
    pseudo_labelled, unlabelled, logits = (
        ([], []),
        set(range(len(labels), len(views[0]))),
        0,
    )

    def fit_predict(view, excluded=()):
        labelled = [
            (views[view][n], label, 1)
            for n, label in enumerate(labels)
            if n not in excluded
        ]
        return views[view] @ reference_logistic_regression(
            labelled + pseudo_labelled[view], (0.01, 3)[view]
        )

    for _ in range(exchanges):
        view_logits, selected = [fit_predict(view).round(6) for view in (0, 1)], set()
        for teacher, label in np.ndindex(2, 2):
            teacher_probs, student_probs = (
                sigmoid(view_logits[view] * (2 * label - 1))
                for view in (teacher, 1 - teacher)
            )
            most_confident = sorted(
                (-teacher_probs[n], n)
                for n in unlabelled
                if teacher_probs[n] >= 0.9 and student_probs[n] > 0.1
            )[:quota]
            pseudo_labelled[1 - teacher].extend(
                (views[1 - teacher][n], label, 0.25) for _, n in most_confident
            )
            selected |= {n for _, n in most_confident}
        unlabelled -= selected
    by_class = sorted(range(len(labels)), key=labels.__getitem__)
    smoothing = 1 / (len(labels) / 2 + 2)
    for view in (0, 1):
        folds = [
            (by_class[fold::4], fit_predict(view, by_class[fold::4]))
            for fold in range(4)
        ]
        held_out = [
            ((fold_logits[n], 1), abs(labels[n] - smoothing), 1)
            for indices, fold_logits in folds
            for n in indices
        ]
        slope, intercept = reference_logistic_regression(held_out, 0.1)
        logits += slope * fit_predict(view) + intercept
    return sigmoid(logits)


def test_scores_match_reference_co_training_with_duplicate_documents(spark):
    rng = random.Random(25)
    schema = "doc_id bigint, text string, source string"
    pages = [
        (generate_text(rng, rng.randint(2, 6)), f"site{n % 2 if n % 23 else 2}")
        for n in range(200)
    ]
    pages = [
        (text if n % 2 else text.replace("a", "$"), source)
        for n, (text, source) in enumerate(pages)
    ]
    pages += [(text, "mirror") for text, _ in pages[160:]]
    docs = spark.createDataFrame([(n, *page) for n, page in enumerate(pages)], schema)
    # Sort the labelled rows first, in the order used for sampling and fold assignment.
    rows = (
        extract_feature_views(docs)
        .sort(expr("IF(doc_id < 160, 0, doc_id)"), xxhash64("doc_id"))
        .collect()
    )
    content = np.array(
        [[*np.frombuffer(row.content, np.float16), 1] for row in rows], float
    )
    metadata = np.array(
        [[*(bucket in row.metadata for bucket in range(256)), 1] for row in rows], float
    )
    labels = {row.doc_id: row.doc_id % 2 for row in rows[:160]}

    config = CoTrainingConfig(exchanges=2, max_exchanged=6)
    scores = collect_by_id(
        classify_quality(docs, make_labels(spark, labels.items()), settings=config)
    )

    expected = reference_co_training(
        (content, metadata), list(labels.values()), exchanges=2, quota=3
    )
    np.testing.assert_allclose(
        [scores[row.doc_id].score for row in rows], expected, atol=1e-4
    )


def test_scores_all_sample_documents_and_keeps_most(spark, sample_dir):
    scores = collect_by_id(run_quality(spark, sample_dir))
    assert scores.keys() == load_sample_texts(sample_dir).keys()
    assert 0.7 < np.mean([row.keep for row in scores.values()]) < 0.95


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    labels = read_corpus(spark, sample_dir, "labels")
    scores = classify_quality(docs, labels.filter("doc_id % 3 > 0")).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = scores.collect()
    assert np.mean([row.keep for row in rows if row.quality]) > 0.98
    assert np.mean([row.keep for row in rows if not row.quality]) < 0.15
    assert np.mean([row.score for row in rows]) == pytest.approx(
        np.mean([row.quality for row in rows]), abs=0.03
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([], 3),
        ([(0, 1)], 3),
        ([(0, 0), (0, 0)], 0),
        ([(0, 0), (0, 1), (1, None), (None, 0), (9, 0)], 3),
    ],
    ids=["none", "only good", "only bad", "none usable"],
)
def test_handles_missing_single_class_and_invalid_labels(spark, labels, kept):
    assert (
        drop_low_quality(
            documents(spark, ["a b", None, "c"]), make_labels(spark, labels)
        ).count()
        == kept
    )
