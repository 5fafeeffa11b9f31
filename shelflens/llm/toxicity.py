"""Score toxicity with multiple-instance learning and identify the offending sentences.

A document is a bag of sentences and is toxic if any sentence is. A logistic model over words and stems gives each
sentence a probability, and the document score is their noisy-or, ``1 - prod(1 - p)``. Training uses only
document labels and maximises their likelihood through the noisy-or, which attributes each label to the sentences
that explain it. Weights are sparse and non-negative, so harmless words cannot offset an insult.

Length alone must not make a document toxic, so training and scoring apply the same correction. In a text with more
than ``LONG_TEXT_SENTENCES`` sentences, each probability is raised to the power
``log(sentences) / log(LONG_TEXT_SENTENCES)``. This barely affects a clear insult, while probabilities below
``1 / LONG_TEXT_SENTENCES`` shrink faster than their number grows. Sentences longer than ``MAX_SENTENCE_WORDS`` words
are split so that weak evidence cannot accumulate in one. In training, a leak term accounts for toxic labels that no
sentence explains.

The model is fitted on a bounded sample of the labelled documents. Every document is scored in full, without a
shuffle. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import (
    lengths_to_offsets,
    find,
    build_struct_lists,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    sigmoid,
    value_counts,
)
from shelflens.llm.corpus import (
    deterministic_sample,
    get_valid_labels,
    read_corpus,
    select_texts,
)
from shelflens.llm.tasks import map_text_slices
from shelflens.llm.words import WordBatch, hash_spans, term_counts
from shelflens.sources.workspace import materialize

STEM_BYTES = (4, 5, 6, 7)
MAX_SENTENCE_WORDS = 40
LONG_TEXT_SENTENCES = 100
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"

_MAX_LOGIT = 30  # clip logits so that probabilities do not round to 1
_FEATURE_BITS = 39
_LEARNING_RATES = np.linspace(0.4, 0.02, 300)
_SCORES_SCHEMA = "doc_id bigint, score double, offending array<struct<number: bigint, score: double, sentence: string>>"


@dataclass(frozen=True)
class SentenceModel:
    """A logistic model: a sentence's logit is ``bias`` plus the ``weights`` of its ``features`` (sorted hashes)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_sentence_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_labelled: int = 20_000,
    max_labelled_bytes: int = 64 << 20,
    max_features: int = 2048,
    l1_penalty: float = 0.2,
    dropout: float = 0.7,
    leak: float = 0.02,
) -> SentenceModel:
    """Fit the model on at most ``max_labelled`` labelled documents and ``max_labelled_bytes`` of text.

    Documents are sampled by a hash of ``doc_id`` and deduplicated by text and label. Spark selects the ``max_features``
    words and stems most associated with toxic documents; ``l1_penalty`` is the L1 regularization strength. Each step
    masks a ``dropout`` fraction of the sentences in toxic documents; otherwise the first insult learned would explain
    a document and its other insults would never be learned. ``leak`` is the probability that a harmless document is
    labelled toxic. Without toxic examples, the model predicts nothing as toxic.
    """
    sampled_labels = broadcast(
        deterministic_sample(get_valid_labels(labels, label_column), max_labelled)
    )
    labelled_docs = (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .filter(f"octet_length(text) <= {max_labelled_bytes}")
    )
    sample = materialize(
        labelled_docs.groupBy("text", "label").agg(*named_columns(doc_id="min(doc_id)"))
    )
    sizes = sample.groupBy("doc_id").agg(*named_columns(size="sum(octet_length(text))"))
    sizes = sizes.withColumn(
        "total", expr("sum(size) OVER (ORDER BY xxhash64(doc_id))")
    )
    sample = sample.join(
        broadcast(sizes.filter(f"total <= {max_labelled_bytes}")), "doc_id", "left_semi"
    )
    features = _select_features(sample, max_features)

    def build_bags(batch: pa.RecordBatch) -> dict:
        _, text_offsets, sentence_ids, feature_ids = _build_instances(
            WordBatch.terms(batch["text"]), features
        )
        rows = offsets_to_parent_indices(text_offsets)[sentence_ids]
        occurrences = build_struct_lists(
            rows,
            len(batch),
            sentence=np.int32(sentence_ids - text_offsets[rows]),
            feature=np.int32(feature_ids),
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "sentences": np.diff(text_offsets),
            "uses": occurrences,
        }

    schema = "doc_id bigint, label int, sentences bigint, uses array<struct<sentence: int, feature: int>>"
    return _fit_noisy_or(
        map_text_slices(sample, build_bags, schema).toArrow().sort_by("doc_id"),
        features,
        l1_penalty,
        dropout,
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``score`` in [0, 1] and its ``offending`` sentences with their zero-based ``number`` and ``score``.

    Offending sentences are those that reach ``threshold``. If only the document does, its highest-scoring sentence
    is reported, the first on ties. A text without words has no sentences and scores 0. Duplicate rows are scored
    independently.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        sentence_offsets, text_offsets, sentence_ids, feature_ids = _build_instances(
            WordBatch.terms(batch["text"]), model.features
        )
        logits = model.bias + np.bincount(
            sentence_ids, model.weights[feature_ids], len(sentence_offsets) - 1
        )
        rows = offsets_to_parent_indices(text_offsets)
        hazards = _hazards(logits, _length_exponents(np.diff(text_offsets))[rows])
        doc_scores = -np.expm1(-np.bincount(rows, hazards, len(batch)).astype(float))
        sentence_scores = -np.expm1(-hazards)
        is_offending = sentence_scores >= threshold
        for row in np.flatnonzero((doc_scores >= threshold) & (doc_scores > 0)):
            is_offending[
                text_offsets[row]
                + logits[text_offsets[row] : text_offsets[row + 1]].argmax()
            ] = True
        offending_ids = np.flatnonzero(is_offending)
        excerpts = WordBatch.terms(batch["text"], lower=False).passages(
            sentence_offsets[offending_ids], np.diff(sentence_offsets)[offending_ids]
        )
        positions = offending_ids - text_offsets[rows[offending_ids]]
        offending = build_struct_lists(
            rows[offending_ids],
            len(batch),
            number=positions,
            score=sentence_scores[offending_ids],
            sentence=excerpts,
        )
        return {"doc_id": batch["doc_id"], "score": doc_scores, "offending": offending}

    return map_text_slices(select_texts(docs), score_batch, _SCORES_SCHEMA)


def _length_exponents(sentence_counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(sentence_counts, LONG_TEXT_SENTENCES)) / np.log(
        LONG_TEXT_SENTENCES
    )


def _hazards(logits: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for ``p = sigmoid(logit) ** exponent``. Hazards are additive under a noisy-or."""
    return -np.log1p(-(sigmoid(np.minimum(logits, _MAX_LOGIT)) ** exponents))


def _hazard_gradients(logits: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    return (
        exponents
        * sigmoid(-np.minimum(logits, _MAX_LOGIT))
        * np.expm1(_hazards(logits, exponents))
    )


def _hash_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the index of the source word for each."""
    hashes = [words.hashes()]
    word_indices = [np.arange(len(words.rows))]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > stem_length)
        hashes.append(
            ~hash_spans(
                words.data,
                words.starts[long_words],
                np.full(len(long_words), stem_length),
            )
        )
        word_indices.append(long_words)
    return np.concatenate(hashes) & ((1 << _FEATURE_BITS) - 1), np.concatenate(
        word_indices
    )


def _sentence_offsets(words: WordBatch) -> np.ndarray:
    offsets = words.sentence_bounds()
    chunk_counts = -(-np.diff(offsets) // MAX_SENTENCE_WORDS)
    return np.append(
        np.repeat(offsets[:-1], chunk_counts)
        + MAX_SENTENCE_WORDS * concat_ranges(0 * chunk_counts, chunk_counts),
        offsets[-1],
    )


def _build_instances(words: WordBatch, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sentence offsets (in words), text offsets (in sentences), and each occurrence's sentence and feature index."""
    sentence_offsets, (hashes, word_indices) = _sentence_offsets(words), _hash_features(
        words
    )
    match_indices, feature_ids = find(hashes, features)
    sentence_ids = (
        np.searchsorted(sentence_offsets, word_indices[match_indices], "right") - 1
    )
    order = np.argsort(sentence_ids, kind="stable")
    return (
        sentence_offsets,
        np.searchsorted(sentence_offsets, words.bounds),
        sentence_ids[order],
        feature_ids[order],
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic documents, by z-score against the length-weighted base rate."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        words = WordBatch.terms(batch["text"])
        hashes, word_indices = _hash_features(words)
        features, rows, _ = term_counts(hashes, words.rows[word_indices])
        offsets = run_offsets(features)
        toxic_counts = np.diff(
            lengths_to_offsets(batch["label"].to_numpy()[rows])[offsets]
        )
        return {
            "feature": features[offsets[:-1]],
            "holders": np.diff(offsets),
            "toxic": toxic_counts,
        }

    base_rate = (
        sample.selectExpr(
            "(sum(label * length(text)) + 1) / (sum(length(text)) + 2)"
        ).first()[0]
        or 0.5
    )
    counts = map_text_slices(
        sample,
        count_doc_frequencies,
        "feature bigint, holders bigint, toxic bigint",
        4 << 20,
    ).groupBy("feature")
    counts = counts.agg(
        *named_columns(
            found="sum(toxic)",
            excess=f"sum(toxic - {base_rate}D * holders) / sqrt(sum(holders))",
        )
    )
    top_features = (
        counts.filter("found > 1 AND excess > 0")
        .orderBy(desc(F.round("excess", 9)), "feature")
        .limit(max_features)
    )
    return value_counts(top_features.toArrow()["feature"].to_numpy())[0]


def _fit_noisy_or(
    bags: pa.Table, features: np.ndarray, l1_penalty: float, dropout: float, leak: float
) -> SentenceModel:
    """Maximise the noisy-or likelihood of the labels with projected Adam."""
    labels = bags["label"].to_numpy()
    bag_sizes = bags["sentences"].to_numpy()
    occurrences = bags["uses"].combine_chunks()
    if not labels.any():
        return SentenceModel(features, np.zeros(len(features)), -np.inf)
    occurrence_bag_ids = offsets_to_parent_indices(
        lengths_to_offsets(occurrences.value_lengths().to_numpy())
    )
    sentence_ids, feature_ids = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    # Sentences without features all have the same logit, so only their count is needed.
    _, first_indices, sentence_ids = np.unique(
        lengths_to_offsets(bag_sizes)[occurrence_bag_ids] + sentence_ids,
        return_index=True,
        return_inverse=True,
    )
    bag_ids = occurrence_bag_ids[first_indices]
    rng = np.random.default_rng(0)
    featureless_counts = bag_sizes - np.bincount(bag_ids, minlength=len(labels))
    exponents = _length_exponents(bag_sizes)
    params = np.append(
        np.zeros(len(features)), np.log(labels.sum() / (bag_sizes.sum() + 1))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step, learning_rate in enumerate(_LEARNING_RATES, 1):
        weight_sums = np.bincount(sentence_ids, params[feature_ids], len(bag_ids))
        # Masking a document's only offending sentence would attribute its label to harmless ones.
        dropout_eligible = labels * (
            np.bincount(bag_ids, params[-1] + weight_sums > 0, len(labels)) > 1
        )
        keep_mask = rng.random(len(bag_ids)) >= dropout * dropout_eligible[bag_ids]
        logits = params[-1] + weight_sums * keep_mask
        featureless_hazard = featureless_counts * _hazards(params[-1], exponents)
        hazard = (
            np.bincount(bag_ids, _hazards(logits, exponents[bag_ids]), len(labels))
            + featureless_hazard
            - np.log1p(-leak)
        )
        grad_hazard = np.where(labels, -1 / np.expm1(hazard.clip(1e-12, 50)), 1)
        grad_logit = grad_hazard[bag_ids] * _hazard_gradients(
            logits, exponents[bag_ids]
        )
        grad_bias = grad_logit.sum() + grad_hazard @ (
            featureless_counts * _hazard_gradients(params[-1], exponents)
        )
        penalty = (
            l1_penalty * step / len(_LEARNING_RATES)
        )  # warm-up: the full penalty from the start would keep all weights at 0
        gradient = np.append(
            np.bincount(
                feature_ids, (grad_logit * keep_mask)[sentence_ids], len(features)
            )
            + penalty,
            grad_bias,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    is_active = params[:-1] > 0
    return SentenceModel(features[is_active], params[:-1][is_active], float(params[-1]))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic sentence. A fifth of the labels is held out for evaluation."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scores = score_toxicity(
        docs, train_sentence_model(docs, labels.filter(f"NOT ({IS_HELD_OUT})"))
    )
    return scores.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
        "size(offending) AS n_offending",
        "array_max(transform(offending, one -> struct(one.score, one.sentence))).sentence AS worst_sentence",
    )
