"""Score documents by masked pseudo-likelihood, using a context-window network trained on the corpus itself.

Text is lowercased and split on whitespace, and each token is identified by a 64-bit hash. The network masks one token
and predicts it from the context on both sides. The sum of these conditional log-probabilities over a document is its
pseudo-log-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

The output is a class-factored softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the network
predicts the token's class, and corpus counts give the token's probability within that class. Frequent tokens are
assigned to classes by frequency, and rare tokens by suffix. Token probabilities sum to 1 in every context.

The vocabulary grows with the corpus, so it stays in a DataFrame with a count for every distinct token. Only the
network and the frequent tokens, both bounded in size, are sent to tasks. A rare token's class is derived from its
suffix, and its count is joined in during scoring.

Training covers every token in the corpus and uses parameter averaging: in each round, every task trains a local copy
of the weights on its own partition, and Spark averages the copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import lengths_to_offsets, cut_lists
from shelflens.llm.corpus import read_corpus, select_texts
from shelflens.llm.tasks import map_text_slices, slice_batches
from shelflens.llm.vocabulary import count_keys, get_most_frequent, lookup_indices
from shelflens.llm.words import WordBatch
from shelflens.sources.workspace import materialize_as_parquet

UNSEEN_COUNT = 0.01  # Additive smoothing, so that no token has zero probability
SUFFIX_CLASSES = (
    8  # Number of rare-token classes; a token's key modulo this is its suffix class
)
MAX_FREQUENT_TOKENS = 1 << 19  # 18 bytes each
MAX_EMBEDDED_TOKENS = 1 << 15

_UPDATES_PER_SUM = 16


@dataclass(frozen=True)
class Architecture:
    """Network dimensions."""

    reach: int = 2  # Context tokens on each side
    embedded_tokens: int = (
        4096  # The most frequent tokens get their own embeddings; the rest share one per class
    )
    embedding_size: int = 12
    hidden_size: int = 32
    frequency_classes: int = 48

    @classmethod
    def for_vocabulary(cls, vocab_size: int) -> Architecture:
        """Scale the network to the vocabulary size, no smaller than the defaults and capped to limit task size.

        By Zipf's law, each doubling of rank covers the same probability mass, so each gets the same number of classes.
        """
        return cls(
            embedded_tokens=min(
                max(round(vocab_size**0.75), cls.embedded_tokens), MAX_EMBEDDED_TOKENS
            ),
            frequency_classes=max(
                3 * min(vocab_size, MAX_FREQUENT_TOKENS).bit_length(),
                cls.frequency_classes,
            ),
        )

    @property
    def classes(self) -> int:
        return self.frequency_classes + SUFFIX_CLASSES

    @property
    def edge(self) -> int:
        """Index of the padding embedding used before and after each text."""
        return self.embedded_tokens + self.classes

    @property
    def shapes(self) -> list[tuple[int, int]]:
        input_size = 2 * self.reach * self.embedding_size
        return [
            (self.edge + 1, self.embedding_size),
            (input_size, self.hidden_size),
            (1, self.hidden_size),
            (self.hidden_size, self.classes),
            (1, self.classes),
        ]


@dataclass(frozen=True)
class WindowNetwork:
    """Network ``weights`` and lookup tables from token ID to embedding index, class and within-class log-probability.

    IDs are assigned to the ``frequent`` tokens in ascending key order. They are followed by one ID per suffix class,
    which represents any other token in that class with a placeholder count of 1.
    """

    architecture: Architecture
    frequent: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls,
        frequent_keys: np.ndarray,
        counts: np.ndarray,
        rare_counts: np.ndarray,
        architecture: Architecture,
    ) -> WindowNetwork:
        """Initialize a network that predicts unigram frequencies. ``rare_counts`` are smoothed totals per suffix class."""
        num_bins = architecture.frequency_classes
        frequency_order = np.argsort(-counts, kind="stable")
        class_of = np.append(
            np.zeros(len(counts)), num_bins + np.arange(SUFFIX_CLASSES)
        ).astype(np.int16)
        class_of[frequency_order] = (
            lengths_to_offsets(counts[frequency_order])[:-1]
            * num_bins
            // max(counts.sum(), 1)
        )
        embedding_of = architecture.embedded_tokens + class_of.astype(np.int32)
        embedded_ids = frequency_order[: architecture.embedded_tokens]
        embedding_of[embedded_ids] = np.arange(len(embedded_ids))
        class_counts = np.bincount(
            class_of, np.append(counts + UNSEEN_COUNT, rare_counts)
        )
        rng = np.random.default_rng(0)
        shapes = architecture.shapes
        layers = [
            rng.normal(0, 0.3, shapes[0]),
            rng.normal(0, shapes[1][0] ** -0.5, shapes[1]),
            np.zeros(shapes[2]),
            np.zeros(shapes[3]),
            np.log(np.maximum(class_counts / class_counts.sum(), 1e-12)),
        ]
        weights = np.concatenate([layer.ravel() for layer in layers], dtype=np.float32)
        log_share = np.log(
            np.append(counts + UNSEEN_COUNT, np.ones(SUFFIX_CLASSES))
            / class_counts[class_of]
        )
        return cls(
            architecture,
            frequent_keys,
            embedding_of,
            class_of,
            log_share.astype(np.float32),
            weights,
        )

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Map token keys to token IDs."""
        indices = lookup_indices(self.frequent, keys)
        return np.where(
            indices < len(self.frequent),
            indices,
            indices + (keys & (SUFFIX_CLASSES - 1)),
        )

    def examples(
        self, words: WordBatch, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's context embedding indices and target token ID. Windows never cross text boundaries."""
        radius = self.architecture.reach
        tokens = self.tokens(keys)
        positions = np.arange(len(tokens)) + radius * (words.rows + 1)
        padded = np.full(
            len(tokens) + radius * len(words.bounds), self.architecture.edge
        )
        padded[positions] = self.embedding_of.take(tokens)
        return (
            np.stack(
                [
                    padded.take(positions + offset)
                    for offset in range(-radius, radius + 1)
                    if offset
                ],
                axis=1,
            ),
            tokens,
        )

    def log_probabilities(
        self, contexts: np.ndarray, tokens: np.ndarray, batch_size: int = 2048
    ) -> np.ndarray:
        """Return the log-probability of each token given its context."""
        layers = self._layers()
        classes = self.class_of.take(tokens)
        class_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), batch_size):
            batch = slice(start, start + batch_size)
            _, _, exp_logits, normalizer = _forward_pass(layers, contexts[batch])
            class_probs[batch] = (
                exp_logits[np.arange(len(exp_logits)), classes[batch]] / normalizer
            )
        return np.log(class_probs) + self.log_share.take(tokens)

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the total negative log-likelihood with respect to ``weights``."""
        indices, values = self.sparse_gradient(contexts, tokens)
        return np.bincount(indices, values, len(self.weights))

    def sparse_gradient(
        self, contexts: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient as (indices, values), covering only the ``weights`` that these examples use."""
        layers = embeddings, hidden_weights, _, output_weights, _ = self._layers()
        inputs, hidden, logit_grad, normalizer = _forward_pass(layers, contexts)
        logit_grad /= normalizer[:, None]
        logit_grad[np.arange(len(tokens)), self.class_of.take(tokens)] -= 1
        hidden_grad = logit_grad @ output_weights.T
        hidden_grad *= hidden > 0
        (used_rows, inverse), columns = np.unique(
            contexts, return_inverse=True
        ), np.arange(embeddings.shape[1])
        flat_indices = inverse.reshape(-1, 1) * len(columns) + columns
        embedding_grad = np.bincount(
            flat_indices.ravel(), (hidden_grad @ hidden_weights.T).ravel()
        )
        indices = np.append(
            used_rows[:, None] * len(columns) + columns,
            np.arange(embeddings.size, len(self.weights)),
        )
        ones = np.ones(len(tokens), np.float32)
        grads = (
            embedding_grad,
            inputs.T @ hidden_grad,
            ones @ hidden_grad,
            hidden.T @ logit_grad,
            ones @ logit_grad,
        )
        return indices, np.concatenate(
            [grad.ravel() for grad in grads], dtype=np.float32
        )

    def _layers(self) -> list[np.ndarray]:
        shapes = self.architecture.shapes
        flat_layers = np.split(
            self.weights,
            lengths_to_offsets([rows * columns for rows, columns in shapes])[1:-1],
        )
        return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]


@dataclass(frozen=True)
class WindowModel:
    """A ``network`` and its ``vocabulary``, a DataFrame with the ``key`` and ``count`` of each token."""

    network: WindowNetwork
    vocabulary: DataFrame


def tokenize(texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
    """Return the tokens and their keys. A key is a token hash whose low bits hold the class of its two-byte suffix."""
    words = WordBatch(pc.utf8_lower(texts))
    last_byte = words.data[words.ends - 1]
    second_last_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    return (
        words,
        words.hashes() & -SUFFIX_CLASSES
        | (last_byte + 3 * second_last_byte) % SUFFIX_CLASSES,
    )


def train_window_model(
    docs: DataFrame,
    architecture: Architecture | None = None,
    epochs: int = 1,
    rounds_per_epoch: int = 2,
    batch_size: int = 2048,
    learning_rate: float = 0.1,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> WindowModel:
    """Build a vocabulary from ``docs`` and train the network on every token once per epoch.

    Each epoch splits the documents into ``rounds_per_epoch`` shards by a hash of ``doc_id`` and trains on them in
    sequence, averaging the tasks' weights after each shard. Duplicate rows are all counted. At most ``frequent_tokens``
    tokens are assigned to frequency classes. If ``architecture`` is omitted, it is derived from the vocabulary size.
    """
    texts = select_texts(docs)
    vocabulary = count_keys(texts, lambda batch: tokenize(batch)[1])
    frequent_keys, counts = get_most_frequent(
        vocabulary, min(frequent_tokens, MAX_FREQUENT_TOKENS)
    )
    rare_by_suffix = vocabulary.filter(f"count < {counts.min(initial=2**62)}").groupBy(
        *named_columns(ending=f"key & {SUFFIX_CLASSES - 1}")
    )
    rare_counts, vocab_size = np.full(SUFFIX_CLASSES, UNSEEN_COUNT), len(
        frequent_keys
    )  # Reserve mass for one unseen token per class
    for suffix_class, num_distinct, total_count in rare_by_suffix.agg(
        *named_columns(tokens="count(*)", uses="sum(count)")
    ).collect():
        rare_counts[suffix_class] += total_count + num_distinct * UNSEEN_COUNT
        vocab_size += num_distinct
    architecture = architecture or Architecture.for_vocabulary(vocab_size)
    network = WindowNetwork.from_counts(
        frequent_keys, counts, rare_counts, architecture
    )
    for step in range(epochs * rounds_per_epoch):
        shard = texts.filter(
            f"pmod(xxhash64(doc_id), {rounds_per_epoch}) = {step % rounds_per_epoch}"
        ).select("text")
        network = _train_and_average(
            shard, network, batch_size, learning_rate / (1 + step) ** 0.5
        )
    return WindowModel(network, vocabulary)


def score_documents(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Compute ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each row.

    Lower perplexity means more typical text. A text with no tokens has a log-likelihood of 0 and a null perplexity.
    Duplicate rows and rows with duplicate IDs are scored independently.
    """
    network = model.network

    def score_batch(batch: pa.RecordBatch) -> dict:
        words, keys = tokenize(batch["text"])
        contexts, tokens = network.examples(words, keys)
        log_likelihoods = np.bincount(
            words.rows, network.log_probabilities(contexts, tokens), len(batch)
        ).astype(float)
        rare_positions = np.flatnonzero(tokens >= len(network.frequent))
        rare_keys = cut_lists(
            keys[rare_positions], np.searchsorted(rare_positions, words.bounds)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(words.bounds),
            "by_network": log_likelihoods,
            "rare": rare_keys,
        }

    scores = map_text_slices(
        select_texts(docs),
        score_batch,
        "doc_id bigint, n_tokens bigint, by_network double, rare array<bigint>",
    )
    scores = materialize_as_parquet(
        scores.withColumn("row", monotonically_increasing_id()), "network-scores"
    )
    rare_log_counts = (
        scores.selectExpr("row", "explode(rare) AS key")
        .join(model.vocabulary, "key", "left")
        .groupBy("row")
        .agg(*named_columns(by_counts=f"sum(ln(coalesce(count, 0) + {UNSEEN_COUNT}D))"))
    )
    metric_columns = named_columns(
        pseudo_log_likelihood="by_network + coalesce(by_counts, 0)",
        pseudo_perplexity="exp(try_divide(-pseudo_log_likelihood, n_tokens))",
    )
    return scores.join(rare_log_counts, "row", "left").select(
        "doc_id", "n_tokens", *metric_columns
    )


def _forward_pass(
    layers: list[np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the input embeddings, hidden activations, exponentiated class logits and softmax normalizer."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = inputs @ hidden_weights
    hidden += hidden_bias
    np.maximum(hidden, np.zeros_like(hidden), out=hidden)
    scores = hidden @ output_weights
    scores += output_bias
    np.exp(scores.clip(-40, 40, out=scores), out=scores)
    return inputs, hidden, scores, scores @ np.ones(scores.shape[1], np.float32)


def _train_and_average(
    texts: DataFrame, network: WindowNetwork, batch_size: int, learning_rate: float
) -> WindowNetwork:
    """Run AdaGrad on each partition and apply the average of the weight deltas, weighted by token count."""

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_network = replace(network, weights=network.weights.copy())
        sum_squares = np.ones_like(network.weights)
        num_tokens = 0
        for batch in slice_batches(record_batches):
            contexts, tokens = network.examples(*tokenize(batch["text"]))
            num_minibatches = -(-len(tokens) // batch_size)
            for i in range(
                num_minibatches
            ):  # Stride so that each minibatch mixes all documents in the slice
                indices, gradient = local_network.sparse_gradient(
                    contexts[i::num_minibatches].copy(), tokens[i::num_minibatches]
                )
                sum_squares[indices] = accumulated = (
                    sum_squares.take(indices) + gradient * gradient
                )
                local_network.weights[indices] -= (
                    learning_rate * gradient / np.sqrt(accumulated)
                )
            num_tokens += len(tokens)
        if num_tokens:
            yield pa.record_batch(
                {
                    "change": [
                        (
                            np.append(local_network.weights - network.weights, 1.0)
                            * num_tokens
                        ).tobytes()
                    ]
                }
            )

    deltas = texts.mapInArrow(train_partition, "change binary").rdd.map(
        lambda row: np.frombuffer(row.change)
    )
    num_partitions = deltas.getNumPartitions()
    deltas = deltas.mapPartitionsWithIndex(
        lambda partition_id, partition: ((partition_id, delta) for delta in partition)
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _UPDATES_PER_SUM)
        deltas = deltas.map(lambda kv: (kv[0] // _UPDATES_PER_SUM, kv[1])).reduceByKey(
            np.add, num_partitions
        )
    totals = sum(deltas.values().collect(), np.zeros(len(network.weights) + 1))
    return replace(
        network,
        weights=network.weights + (totals[:-1] / max(totals[-1], 1)).astype(np.float32),
    )


def run_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the window network on all documents and score each of them."""
    docs = read_corpus(spark, data_dir)
    return score_documents(docs, train_window_model(docs))
