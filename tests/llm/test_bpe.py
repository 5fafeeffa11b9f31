"""Test forced-boundary BPE encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
import string
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflens.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    round_trip_documents,
    run_bpe_round_trip,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    load_sample_texts,
    token_ids,
    get_tokenizer_path,
)

LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|endof",
    "text|>",
    "'s",
    "'LL",
    "aaaaa",
    "é",
]
EDGE_CASE_FRAGMENTS += [
    "̸",
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x1f",
    "İ",
    "Σ",
    "ẞ",
    "123",
    "...",
    "</w>",
    "😀",
    "the",
    "É",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", LOSSLESS_TOKENIZER])
def codecs(request):
    return BytePairCodec(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def assert_matches_reference_tokenizer(codecs, texts):
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(codecs, texts):
    assert_matches_reference_tokenizer(codecs, texts)


def test_long_texts_without_spaces(codecs):
    rng = random.Random(1)
    alphabets = [string.ascii_lowercase, "ab", "=-", "東京都のタワー", "абвгде"]
    assert_matches_reference_tokenizer(
        codecs,
        [
            "a" * 100_001,
            *("".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets),
        ],
    )


def test_fragments_split_exactly_at_byte_pairs_absent_from_vocab():
    codec = BytePairCodec(get_tokenizer_path(LOSSLESS_TOKENIZER))
    reference = Tokenizer.from_file(get_tokenizer_path(LOSSLESS_TOKENIZER))
    vocab_pairs = {pair for token in reference.get_vocab() for pair in pairwise(token)}
    word = "".join(random.Random(2).choices(string.ascii_letters, k=2000))
    expected = [
        offset
        for offset, pair in enumerate(pairwise(word), 1)
        if pair not in vocab_pairs
    ]

    boundaries = codec.merges.fragment_bounds(
        np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)])
    )

    assert len(expected) > 500 and boundaries.tolist() == [0, *expected, len(word)]
    assert set(expected) <= {start for start, _ in reference.encode(word).offsets}


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 60_000), max_size=8), max_size=3
    )
)
def test_decode_matches_reference_for_arbitrary_ids(codecs, id_lists):
    codec, reference = codecs
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_lossless_tokenizer_round_trips_all_texts(spark):
    texts = make_edge_case_texts()
    path = get_tokenizer_path(LOSSLESS_TOKENIZER)
    decoded_df = decode_documents(encode_documents(documents(spark, texts), path), path)
    assert sorted(decoded_df.collect()) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [None, 0, -7, 10**6, 1]), (None, [0])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert sorted(decode_documents(encoded_df).collect()) == [
        (0, ""),
        (1, ""),
        (2, '! "'),
    ]


def test_encodes_edge_case_and_duplicate_rows_independently(spark):
    docs_df = make_edge_case_documents(spark)
    rows = docs_df.dropna(subset="doc_id").collect()
    expected = zip([row.doc_id for row in rows], token_ids([row.text for row in rows]))
    assert sorted(row[:2] for row in round_trip_documents(docs_df).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "change",
    [{"model": {"dropout": 0.1}}, {"pre_tokenizer": {"add_prefix_space": True}}],
)
def test_rejects_tokenizer_options_that_change_ids(tmp_path, change):
    config = json.loads(Path(get_tokenizer_path(LOSSLESS_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(
            config | {section: config[section] | change[section] for section in change}
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(tmp_path / "other.json")


def test_sample_document_digests_match_reference(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    reference = Tokenizer.from_file(get_tokenizer_path())
    rows_by_id = collect_by_id(run_bpe_round_trip(spark, sample_dir))
    assert rows_by_id.keys() == texts.keys()
    for doc_id, ids in zip(texts, token_ids(list(texts.values()))):
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert rows_by_id[doc_id] == (
            doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in digest_inputs),
        )
