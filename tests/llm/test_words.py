"""Test word splitting, hashing and token encoding against plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shelflens.llm.tokens import DEFAULT_TOKENIZER, Encoder
from shelflens.llm.words import WordBatch
from tests.llm.corpora import make_edge_case_texts, token_ids, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"aAbJ'sZ09.,!<|>-_ \n\t\x00éÉ×ß\xa0 ̌́Σ😀",
    "  ",
    "abcdefgh",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=3,
)


def decoded(encoded):
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@given(TEXT_LISTS)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    expected = [text.encode().split() for text in texts]
    batch = WordBatch(pa.array(texts))
    all_words = [word for text in expected for word in text]

    assert np.diff(batch.bounds).tolist() == list(map(len, expected))
    assert [
        batch.data[start:end].tobytes() for start, end in zip(batch.starts, batch.ends)
    ] == all_words
    assert (
        len(set(all_words))
        == len(set(batch.hashes()))
        == len(set(zip(all_words, batch.hashes())))
    )


def test_splits_sentences_at_newlines_and_terminal_punctuation():
    batch = WordBatch.terms(
        pa.array(["One two. Three 3.5!  ... Four\nfive", "", "six"]), lower=False
    )
    bounds = batch.sentence_bounds()
    assert batch.passages(bounds[:-1], np.diff(bounds)).to_pylist() == [
        "One two",
        "Three 3.5",
        "Four",
        "five",
        "six",
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_piecewise_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @given(TEXT_LISTS)
    @settings(deadline=None, max_examples=500)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert decoded(encoder.encode(pa.array(texts))) == expected

    assert_encodings_match()


def test_cache_overflow_does_not_change_encoding(spark, monkeypatch):
    monkeypatch.setattr("shelflens.llm.tokens._MEMO_SLOTS", 256)
    monkeypatch.setattr("shelflens.llm.tokens._PIECES_PER_LOOKUP", 32)
    texts = [(text or "")[:20_000] for text in make_edge_case_texts()]
    assert decoded(Encoder(spark).encode(pa.array(texts))) == token_ids(texts)


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_words(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    path = str(tmp_path / "unsplit.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(path)
    texts = ["two words, and more.", ""]
    assert decoded(Encoder(spark, path).encode(pa.array(texts))) == token_ids(
        texts, path
    )
