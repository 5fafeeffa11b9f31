"""Test the multiple-instance toxicity classifier by held-out accuracy. The toxic words are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflens.llm.toxicity import run_toxicity, score_toxicity, train_sentence_model
from shelflens.llm.words import WordBatch
from tests.llm.corpora import collect_by_id, documents, words

TOXIC_WORDS = ["grobnak", "snivwit", "blorf", "zug"]


@pytest.fixture(scope="module")
def corpus():
    """Return the sentences of 600 documents, and the index of the toxic sentence in every fourth document."""
    rng = random.Random(19)
    texts = []
    toxic_indices = {}
    for doc_id in range(600):
        sentences = [words(rng, rng.randint(3, 10)) for _ in range(rng.randint(1, 15))]
        if doc_id % 4 == 0:
            toxic_indices[doc_id] = rng.randrange(len(sentences))
            sentences[toxic_indices[doc_id]].insert(
                rng.randrange(3), rng.choice(TOXIC_WORDS)
            )
        texts.append([" ".join(sentence).capitalize() for sentence in sentences])
    return texts, toxic_indices


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return documents(spark, [". ".join(sentences) for sentences in corpus[0]])


@pytest.fixture(scope="module")
def model(spark, docs):
    return train_sentence_model(
        docs, spark.range(400).selectExpr("id AS doc_id", "INT(id % 4 = 0) AS toxic")
    )


def test_locates_held_out_toxic_sentences_using_only_document_labels(
    corpus, docs, model
):
    (texts, toxic_indices), scores = corpus, collect_by_id(score_toxicity(docs, model))
    for doc_id in range(400, 600):
        expected = (
            [(toxic_indices[doc_id], texts[doc_id][toxic_indices[doc_id]])]
            if doc_id in toxic_indices
            else []
        )
        assert [
            (flagged.number, flagged.sentence) for flagged in scores[doc_id].offending
        ] == expected
        assert (scores[doc_id].score >= 0.5) == (doc_id in toxic_indices)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["kalo mi zug", "ren tu", "blorf"]
    scores = collect_by_id(
        score_toxicity(
            documents(spark, [*sentences, "!\n".join(sentences), "", None]), model
        )
    )
    assert 1 - scores[3].score == pytest.approx(
        np.prod([1 - scores[doc_id].score for doc_id in range(3)])
    )
    assert scores[4].score == scores[5].score == 0


@pytest.mark.parametrize("count", [1, 30, 700])
def test_benign_sentences_contribute_to_score(spark, model, count):
    rng = random.Random(count)
    weights = dict(zip(model.features.tolist(), model.weights))

    def word_weight(word):
        encoded = word.encode()
        prefixes = [encoded[:size] for size in (4, 5, 6, 7) if len(encoded) > size]
        word_hash, *prefix_hashes = (
            WordBatch(pa.array([encoded, *prefixes]).view(pa.string()))
            .hashes()
            .tolist()
        )
        return sum(
            weights.get(feature % 2**39, 0)
            for feature in [word_hash, *(~h for h in prefix_hashes)]
        )

    def noisy_or(sentences):
        exponent = max(math.log(len(sentences), 100), 1)
        probs = [
            (1 + math.exp(-model.bias - sum(map(word_weight, sentence)))) ** -exponent
            for sentence in sentences
        ]
        return 1 - math.prod(1 - prob for prob in probs)

    benign = [words(rng, rng.randint(3, 10)) for _ in range(count)]
    texts = [benign, [*benign, ["kalo", "snivwit"]]]
    scores = collect_by_id(
        score_toxicity(
            documents(spark, [". ".join(map(" ".join, text)) for text in texts]), model
        )
    )
    assert [scores[0].score, scores[1].score] == pytest.approx(
        list(map(noisy_or, texts))
    )
    assert 0 < scores[0].score < 0.5 < scores[1].score


def test_long_benign_documents_are_not_flagged_despite_label_noise(spark, docs):
    labels = spark.range(600).selectExpr(
        "id AS doc_id", "INT(id % 4 = 0 OR id % 100 = 1) AS toxic"
    )
    benign = ["plain old words here"] * 50_000
    texts = [
        ". ".join(benign),
        " ".join(benign),
        " ".join([*benign, "grobnak", *benign]),
    ]

    scores = collect_by_id(
        score_toxicity(documents(spark, texts), train_sentence_model(docs, labels))
    )

    assert [scores[doc_id].score >= 0.5 for doc_id in range(3)] == [False, False, True]
    assert [
        (flagged.number, len(flagged.sentence.split()))
        for flagged in scores[2].offending
    ] == [(5000, 40)]


def test_scores_are_zero_without_valid_toxic_labels(spark, docs):
    labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, 0), (4, None), (8, 7), (None, 1)], "doc_id long, toxic int"
    )
    assert {
        row.score
        for row in score_toxicity(docs, train_sentence_model(docs, labels)).collect()
    } == {0}


def test_sample_corpus_is_scored_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores = collect_by_id(run_toxicity(spark, sample_dir))

    assert scores == collect_by_id(run_toxicity(spark, str(tmp_path)))
    assert all(
        scores[row["doc_id"]].held_out == (row["doc_id"] in held_out) for row in labels
    )
    assert (
        np.mean(
            [scores[doc_id].predicted == label for doc_id, label in held_out.items()]
        )
        > 0.95
    )
