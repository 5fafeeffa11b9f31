"""Test the window network's gradient, output distribution and generalization to held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelflens.llm.pseudo_likelihood import (
    SUFFIX_CLASSES,
    UNSEEN_COUNT,
    Architecture,
    WindowNetwork,
    run_pseudo_likelihood,
    score_documents,
    tokenize,
    train_window_model,
)
from tests.llm.corpora import collect_by_id, documents, load_sample_texts


def chain(rng, length):
    """Generate words from a Markov chain in which each word has two possible successors."""
    states = [rng.randrange(20)]
    while len(states) < length:
        states.append((states[-1] + rng.choice([1, 7])) % 20)
    return [f"w{state}" for state in states]


def examples(model, text):
    return model.network.examples(*tokenize(pa.array([text])))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    return train_window_model(
        documents(spark, [" ".join(chain(rng, 100)) for _ in range(400)]), batch_size=64
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_unigram_baseline(
    spark, model
):
    rng = random.Random(8)
    text = chain(rng, 300)
    scores = collect_by_id(
        score_documents(
            documents(spark, [" ".join(text), " ".join(rng.sample(text, 300))]), model
        )
    )
    assert scores[0].pseudo_perplexity < 3 < 20 < scores[1].pseudo_perplexity


def test_prediction_uses_bidirectional_context_and_masks_target_token(model):
    def log_prob(text, position):
        return model.network.log_probabilities(*examples(model, text))[position]

    assert log_prob("w1 w2 w3 w4 w5", 2) > log_prob("w1 w2 w3 w16 w17", 2) + 1
    assert log_prob("w1 w2 w3 w4 w5", 2) > log_prob("w16 w17 w3 w4 w5", 2) + 1
    assert (
        examples(model, "w1 w2 w3 w4 w5")[0][2].tolist()
        == examples(model, "w1 w2 w9 w4 w5")[0][2].tolist()
    )


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Return a model that treats only a few tokens as frequent, along with the counts of all tokens."""
    rng = random.Random(11)
    texts = [[f"t{int(rng.paretovariate(0.7))}" for _ in range(60)] for _ in range(50)]
    model = train_window_model(
        documents(spark, list(map(" ".join, texts))), batch_size=32, frequent_tokens=12
    )
    return model, Counter(word for text in texts for word in text)


def reference_probabilities(network, counts, context, tokens):
    """Return the probability of each of ``tokens`` given four context words, where None is padding outside the text."""
    architecture = network.architecture
    flat_weights = iter(network.weights.tolist())
    layers = []
    for n_rows, n_cols in architecture.shapes:
        layers.append(
            [[next(flat_weights) for _ in range(n_cols)] for _ in range(n_rows)]
        )
    embeddings, hidden_weights, (hidden_bias,), class_weights, (class_bias,) = layers
    words = [*counts, *filter(None, context), *tokens]
    keys = dict(zip(words, tokenize(pa.array(words))[1].tolist()))
    frequent_keys = network.frequent.tolist()
    token_index = {
        word: len(frequent_keys) + key % SUFFIX_CLASSES for word, key in keys.items()
    }
    token_index |= {
        word: frequent_keys.index(key)
        for word, key in keys.items()
        if key in frequent_keys
    }
    class_totals = Counter(
        {
            architecture.frequency_classes + suffix: UNSEEN_COUNT
            for suffix in range(SUFFIX_CLASSES)
        }
    )
    for word, count in counts.items():
        class_totals[network.class_of[token_index[word]]] += count + UNSEEN_COUNT

    def linear(inputs, weights, bias):
        return [
            sum(x * row[unit] for x, row in zip(inputs, weights)) + offset
            for unit, offset in enumerate(bias)
        ]

    inputs = [
        x
        for word in context
        for x in embeddings[
            network.embedding_of[token_index[word]] if word else architecture.edge
        ]
    ]
    hidden = [max(value, 0) for value in linear(inputs, hidden_weights, hidden_bias)]
    exp_logits = list(map(math.exp, linear(hidden, class_weights, class_bias)))
    classes = [network.class_of[token_index[token]] for token in tokens]
    return [
        exp_logits[c]
        / sum(exp_logits)
        * (counts[token] + UNSEEN_COUNT)
        / class_totals[c]
        for token, c in zip(tokens, classes)
    ]


def test_score_matches_reference_for_frequent_rare_and_unseen_tokens(
    spark, long_tailed
):
    (model, counts), padding = long_tailed, [None, None]
    texts = [
        "T1 t2\nt3",
        None,
        "t4",
        " ",
        " ".join([*list(counts)[-5:] * 2, "never-seen", "t1"]),
    ]
    docs = documents(spark, texts).coalesce(1)

    scores = sorted(score_documents(docs.union(docs), model).collect())

    assert (
        0 < len(model.network.frequent) <= 12 < len(counts) == model.vocabulary.count()
    )
    for doc_id, text in enumerate(texts):
        words = [*padding, *(text or "").lower().split(), *padding]
        windows = [
            (words[n - 2 : n] + words[n + 1 : n + 3], [words[n]])
            for n in range(2, len(words) - 2)
        ]
        log_probs = [
            math.log(*reference_probabilities(model.network, counts, *window))
            for window in windows
        ]
        perplexity = (
            pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-4)
            if log_probs
            else None
        )
        expected = (
            doc_id,
            len(log_probs),
            pytest.approx(sum(log_probs), rel=1e-4),
            perplexity,
        )
        assert list(map(tuple, scores[2 * doc_id : 2 * doc_id + 2])) == [expected] * 2


def test_token_probabilities_sum_to_one(spark, long_tailed):
    model, counts = long_tailed
    scores = score_documents(
        documents(
            spark, [*counts, *(f"unseen{digit}" for digit in range(SUFFIX_CLASSES))]
        ),
        model,
    )
    assert scores.selectExpr("sum(exp(pseudo_log_likelihood))").first()[
        0
    ] == pytest.approx(1, abs=1e-4)


def test_large_vocabulary_is_counted_exactly_in_spark_and_widens_network(spark):
    texts = [
        " ".join(f"once{doc_id}x{position}" for position in range(1000))
        for doc_id in range(100)
    ]
    wide_model = train_window_model(
        documents(spark, [*texts, "often " * 9]), frequent_tokens=500
    )
    scores = collect_by_id(
        score_documents(
            documents(spark, [texts[0], texts[0].replace("once", "never")]), wide_model
        )
    )

    assert (wide_model.vocabulary.count(), len(wide_model.network.frequent)) == (
        100_001,
        1,
    )
    assert scores[1].pseudo_perplexity / scores[0].pseudo_perplexity == pytest.approx(
        1 + 1 / UNSEEN_COUNT, rel=1e-3
    )
    assert (
        wide_model.network.architecture.embedded_tokens > Architecture().embedded_tokens
    )
    assert wide_model.network.architecture.classes > Architecture().classes
    assert Architecture.for_vocabulary(10**7) == Architecture.for_vocabulary(10**11)


def test_class_ids_stay_in_range_for_millions_of_tokens():
    ranks = np.arange(1, 3_000_001)
    architecture = Architecture.for_vocabulary(3_000_000)
    network = WindowNetwork.from_counts(
        ranks, np.maximum(1, 5_000_000 // ranks), np.ones(SUFFIX_CLASSES), architecture
    )
    assert (
        network.class_of[:-SUFFIX_CLASSES].max() == architecture.frequency_classes - 1
    )
    assert len(network.weights) == sum(map(math.prod, architecture.shapes))


def test_gradient_matches_finite_differences(model):
    network = replace(model.network, weights=model.network.weights.astype(float))
    batch = examples(model, "w1 w2 w9 w4 w5 w5 other")
    direction = np.random.default_rng(0).normal(size=len(network.weights))
    perturbed_networks = [
        replace(network, weights=network.weights + step * direction)
        for step in (1e-6, -1e-6)
    ]
    loss_plus, loss_minus = (
        -perturbed.log_probabilities(*batch).sum() for perturbed in perturbed_networks
    )
    assert network.gradient(*batch) @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-3
    )


def test_sample_documents_get_finite_scores_covering_all_tokens(spark, sample_dir):
    scores = collect_by_id(run_pseudo_likelihood(spark, sample_dir))
    lengths = {
        doc_id: len(text.encode().split())
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    assert {doc_id: row.n_tokens for doc_id, row in scores.items()} == lengths
    assert all(
        -20 * row.n_tokens <= row.pseudo_log_likelihood <= 0 for row in scores.values()
    )
