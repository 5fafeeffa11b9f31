"""Classify document quality by co-training on a content view and a metadata view.

The *content* view uses character classes, word lengths, repetition and hashed words. The *metadata* view uses no
word features: only columns such as source and language, plus the document's size and line layout.

Both views are first fitted on the labelled documents. In each round, each view pseudo-labels its most confident
unlabelled documents from the whole corpus, and the *other* view trains on them (Blum and Mitchell, "Combining Labeled
and Unlabeled Data with Co-Training", 1998). Finally, each view is calibrated on held-out labels and their log-odds
are combined. Calibration shrinks an uninformative view towards the prior, so it does not degrade the combined score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, pmod, transform, xxhash64

from shelflens.llm.arrays import (
    from_byte_buffer,
    offsets_to_parent_indices,
    to_byte_buffer,
    sigmoid,
)
from shelflens.llm.corpus import (
    deterministic_sample,
    get_valid_labels,
    quoted_col,
    read_corpus,
    select_texts,
    exclude_ids,
)
from shelflens.llm.tasks import map_text_slices
from shelflens.llm.words import WordBatch, hash_ngrams, term_counts
from shelflens.operators.ranking import top_n_rows
from shelflens.sources.workspace import materialize

METADATA_COLUMNS = ("source", "lang")
METADATA_HASH_BUCKETS = 256
WORD_HASH_BUCKETS = 64
MAX_WORD_LENGTH = 16
# Each entry is one character class; all remaining characters share one extra class.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    *string.punctuation,
)

_CHAR_CLASS_BY_BYTE = np.array(
    [
        next((i + 1 for i, chars in enumerate(CHAR_CLASSES) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_NUM_CONTENT_FEATURES = len(CHAR_CLASSES) + 1 + MAX_WORD_LENGTH + WORD_HASH_BUCKETS + 2
# Document size, line count and mean line length, bucketed on a log scale with two buckets per doubling.
_LINE_COUNT_EXPR = r"(octet_length(text) - octet_length(replace(text, '\n')) + 1)"
_LAYOUT_FEATURE_EXPRS = [
    f"floor(2 * log2(1 + {size}))"
    for size in (
        "octet_length(text)",
        _LINE_COUNT_EXPR,
        f"octet_length(text) / {_LINE_COUNT_EXPR}",
    )
]
_L2_PENALTIES = (0.01, 3.0)  # (content view, metadata view)
_PSEUDO_LABEL_WEIGHT = 0.25
_NUM_FOLDS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. They bound the in-memory training set regardless of corpus size."""

    max_labelled: int = 10_000  # labelled documents, sampled by a hash of ``doc_id``
    exchanges: int = 3
    confidence: float = 0.9  # minimum predicted probability for a pseudo-label
    max_exchanged: int = (
        500  # pseudo-labels per round and view, split in proportion to the labelled classes
    )


@dataclass(frozen=True)
class QualityModel:
    """The calibrated weights of both views and the prior log-odds that a document is high quality."""

    views: tuple[np.ndarray, np.ndarray]
    prior: float


def extract_feature_views(
    docs: DataFrame, metadata: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Extract ``content`` and ``metadata`` features per row. Null is its own category; missing columns are skipped."""
    column_hashes = [
        xxhash64(lit(name), quoted_col(name))
        for name in metadata
        if name in docs.columns
    ]
    layout_hashes = [
        xxhash64(lit(i), F.expr(expr)) for i, expr in enumerate(_LAYOUT_FEATURE_EXPRS)
    ]
    feature_hashes = concat("stated", array(layout_hashes))
    buckets = transform(
        feature_hashes, lambda x: pmod(x, METADATA_HASH_BUCKETS).cast("short")
    ).alias("metadata")

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        content = _extract_content_features(batch["text"]).astype(np.float16, order="C")
        packed = from_byte_buffer(
            content,
            np.arange(len(batch) + 1) * _NUM_CONTENT_FEATURES * content.itemsize,
        )
        return {
            "doc_id": batch["doc_id"],
            "content": packed,
            "metadata": batch["metadata"],
        }

    input_df = select_texts(docs, array(column_hashes).alias("stated")).select(
        "doc_id", "text", buckets
    )
    return map_text_slices(
        input_df,
        featurize_batch,
        "doc_id bigint, content binary, metadata array<smallint>",
    )


def co_train(
    views: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on the output of ``extract_feature_views`` plus a ``label`` column that is null for unlabelled rows.

    ``views`` is scanned once per round. If the labels contain only one class, every document is assigned that
    class. If there are no labels, every score is 0.5.
    """
    labelled = deterministic_sample(
        views.filter("label IS NOT NULL"), settings.max_labelled
    ).toArrow()
    labels = labelled["label"].to_numpy().astype(float)
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    learners = [
        _ViewLearner(matrix, labels, penalty)
        for matrix, penalty in zip(_to_design_matrices(labelled), _L2_PENALTIES)
    ]
    if len(set(labels)) < 2:
        return QualityModel(
            tuple(learner.constant(prior) for learner in learners), prior
        )
    quotas = np.ceil(
        min(settings.max_exchanged, len(labels) / 4)
        * sigmoid(np.array([-prior, prior]))
    ).astype(int)
    unlabelled_df = views.filter("label IS NULL").drop("label")
    used_ids = np.zeros(0, np.int64)
    for _ in range(settings.exchanges):
        selected = _select_most_confident(
            unlabelled_df,
            [learner.fit() for learner in learners],
            used_ids,
            settings.confidence,
            quotas,
        )
        for student, (learner, matrix) in enumerate(
            zip(learners, _to_design_matrices(selected))
        ):
            from_other_view = selected["teacher"].to_numpy() != student
            learner.add_pseudo_labels(
                matrix[from_other_view], selected["label"].to_numpy()[from_other_view]
            )
        used_ids = np.append(used_ids, selected["doc_id"].to_numpy())
    return QualityModel(tuple(learner.calibrated(prior) for learner in learners), prior)


def score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's probability of being high quality as ``score``, ``content_score`` and ``metadata_score``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata = (
                matrix @ weights
                for matrix, weights in zip(_to_design_matrices(batch), model.views)
            )
            logits = {
                "score": content + metadata - model.prior,
                "content_score": content,
                "metadata_score": metadata,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: sigmoid(logit) for name, logit in logits.items()},
                }
            )

    return views.mapInArrow(
        score_batches,
        "doc_id bigint, score double, content_score double, metadata_score double",
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[str] = METADATA_COLUMNS,
    settings: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Train a model and score every row, including labelled and empty ones. ``keep`` is ``score >= threshold``.

    Duplicate rows count as separate examples and are each scored. When selecting pseudo-labels, ties in
    confidence are broken by the smaller ``doc_id``.
    """
    views = materialize(
        extract_feature_views(docs, metadata).join(
            get_valid_labels(labels, label_column), "doc_id", "left"
        )
    )
    scores = score_views(views, co_train(views, settings))
    return scores.withColumn("keep", col("score") >= threshold)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop documents rejected by ``classify_quality``. If one row is rejected, all rows with its ``doc_id`` are dropped."""
    return exclude_ids(
        docs, classify_quality(docs, labels, **options).filter("NOT keep")
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    words = WordBatch(texts)
    terms = WordBatch.terms(texts)
    hashes = terms.hashes()
    trigram_starts = terms.gram_starts(3)

    def compute_sqrt_frequencies(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_duplicate_ratio(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        total, distinct = (
            np.bincount(indices, minlength=len(texts))
            for indices in (rows, term_counts(values, rows)[1])
        )
        return (total - distinct) / np.maximum(total, 1)

    return np.column_stack(
        [
            compute_sqrt_frequencies(
                offsets_to_parent_indices(words.text_bounds),
                _CHAR_CLASS_BY_BYTE.take(words.data),
                len(CHAR_CLASSES) + 1,
            ),
            compute_sqrt_frequencies(
                words.rows,
                np.minimum(words.lengths, MAX_WORD_LENGTH) - 1,
                MAX_WORD_LENGTH,
            ),
            compute_sqrt_frequencies(
                terms.rows, hashes & (WORD_HASH_BUCKETS - 1), WORD_HASH_BUCKETS
            ),
            compute_duplicate_ratio(hashes, terms.rows),
            compute_duplicate_ratio(
                hash_ngrams(hashes, 3)[trigram_starts], terms.rows[trigram_starts]
            ),
        ]
    )


def _to_design_matrices(views: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Build the content and metadata design matrices, each with a trailing intercept column."""
    content, buckets = (
        pa.table(views)[name].combine_chunks() for name in ("content", "metadata")
    )
    metadata = np.zeros((len(views), METADATA_HASH_BUCKETS), np.float16)
    metadata[
        np.repeat(np.arange(len(views)), buckets.value_lengths()),
        buckets.flatten().to_numpy(),
    ] = 1
    content = (
        to_byte_buffer(content)[0].view(np.float16).reshape(-1, _NUM_CONTENT_FEATURES)
    )
    return [
        np.column_stack([matrix, np.ones(len(views))]) for matrix in (content, metadata)
    ]


def _select_most_confident(
    unlabelled_df: DataFrame,
    weights: list[np.ndarray],
    used_ids: np.ndarray,
    confidence: float,
    quotas: np.ndarray,
) -> pa.Table:
    """Select the most confident documents not in ``used_ids``, up to the quota per ``teacher`` view and ``label``.

    A document is skipped if the other view predicts the opposite label with at least ``confidence``.
    """
    min_margin = np.log(confidence / (1 - confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, logits = batch["doc_id"].to_numpy(), [
                x @ w for x, w in zip(_to_design_matrices(batch), weights)
            ]
            for teacher, label in np.ndindex(2, 2):
                margin, other_margin = (
                    logits[view].round(6) * (2 * label - 1)
                    for view in (teacher, 1 - teacher)
                )
                indices = np.flatnonzero(
                    (margin >= min_margin)
                    & (other_margin > -min_margin)
                    & ~np.isin(doc_ids, used_ids)
                )
                indices = indices[
                    np.lexsort((doc_ids[indices], -margin[indices]))[: quotas[label]]
                ]
                candidates = batch.take(indices).append_column(
                    "teacher", np.full(len(indices), teacher)
                )
                yield candidates.append_column(
                    "label", np.full(len(indices), label)
                ).append_column("margin", margin[indices])

    candidates_df = unlabelled_df.mapInArrow(
        select_candidates,
        f"{unlabelled_df.schema.toDDL()}, teacher long, label long, margin double",
    )
    top_df = top_n_rows(
        candidates_df, ["teacher", "label"], "margin DESC, doc_id", quotas.max()
    )
    top_df = top_df.filter(f"place <= IF(label = 0, {quotas[0]}, {quotas[1]})")
    return top_df.toArrow().sort_by([("doc_id", "ascending"), ("teacher", "ascending")])


class _ViewLearner:
    """Logistic regression for one view. Stores the labelled examples first, followed by the pseudo-labelled ones."""

    def __init__(self, matrix: np.ndarray, labels: np.ndarray, penalty: float) -> None:
        self._matrix = matrix
        self._labels = labels
        self._penalty = penalty
        self._labelled = len(labels)
        self._importance = np.ones(len(labels))
        self._weights = np.zeros(matrix.shape[1])

    def add_pseudo_labels(self, matrix: np.ndarray, labels: np.ndarray) -> None:
        self._matrix, self._labels = np.vstack([self._matrix, matrix]), np.append(
            self._labels, labels
        )
        self._importance = np.append(
            self._importance, np.full(len(labels), _PSEUDO_LABEL_WEIGHT)
        )

    def fit(self) -> np.ndarray:
        self._weights = _fit_logistic_regression(
            self._matrix, self._labels, self._importance, self._penalty, self._weights
        )
        return self._weights

    def constant(self, log_odds: float) -> np.ndarray:
        return np.append(np.zeros(len(self._weights) - 1), log_odds)

    def calibrated(self, prior: float) -> np.ndarray:
        """Return the final weights, calibrated by Platt scaling on out-of-fold predictions of the true labels."""
        weights = self.fit()
        labels = self._labels[: self._labelled]
        logits = np.zeros(self._labelled)
        class_order = np.argsort(labels, kind="stable")
        for fold in range(_NUM_FOLDS):
            held_out = class_order[fold::_NUM_FOLDS]
            sample_weights = self._importance.copy()
            sample_weights[held_out] = 0
            fold_weights = _fit_logistic_regression(
                self._matrix, self._labels, sample_weights, self._penalty, weights
            )
            logits[held_out] = self._matrix[held_out] @ fold_weights
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
        )
        ones = np.ones(len(labels))
        slope, intercept = _fit_logistic_regression(
            np.column_stack([logits, ones]), targets, ones, 0.1, np.zeros(2)
        )
        return (
            slope * weights + self.constant(intercept)
            if slope > 0
            else self.constant(prior)
        )


def _fit_logistic_regression(
    matrix: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit by Newton's method with step halving, starting from ``weights``. The intercept (last) is barely penalised."""
    ridge = np.append(np.full(len(weights) - 1, penalty), 1e-3)

    def loss(trial_weights: np.ndarray) -> float:
        logits = matrix @ trial_weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ trial_weights**2 / 2
        )

    for _ in range(50):
        predicted = sigmoid(matrix @ weights)
        gradient = matrix.T @ (sample_weights * (predicted - targets)) + ridge * weights
        scaled = matrix * np.sqrt(sample_weights * predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if step @ gradient < 1e-3:
            return weights - step
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-view and combined quality scores and the ``keep`` flag for every document."""
    return classify_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
