"""Encode and decode documents with byte-pair encoding (BPE), splitting at guaranteed token boundaries.

Two bytes that are not adjacent in any vocabulary token can never be merged into one token, regardless of merge
order. The position between them is a guaranteed token boundary, as is the end of a word. The fragments between these
boundaries are encoded independently and their ids concatenated. This keeps merging cheap even for text without
spaces, lets duplicate fragments be encoded once, and allows merges to be vectorized across a batch of texts.

The token ids match those produced by the ``tokenizers`` library for the same file. The library is used only for the
file's normalization and pre-tokenization rules, so that both follow its Unicode tables. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    cut_lists,
    concat_lists,
    to_byte_buffer,
)
from shelflens.llm.corpus import read_corpus, select_texts
from shelflens.llm.merges import MergeTable, bytes_of, decode_byte_level
from shelflens.llm.tasks import map_text_slices, slice_by_weight
from shelflens.llm.tokens import PROBE_TEXT, load_tokenizer, find_piece_offsets

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_MAX_CACHE_BYTES = 24 << 20
_SLICE_BYTES = 4 << 20
_SLICE_IDS = 1 << 20


class BytePairCodec:
    """Serializable byte-level BPE codec built from a ``tokenizers`` file; see ``load_tokenizer``.

    Special tokens that appear in a text are encoded as their ids, but none are added. There is no truncation or
    padding. Raises ``ValueError`` if the file uses other options that would change the ids or the decoded text.
    """

    def __init__(self, tokenizer_file: str | None = None) -> None:
        tokenizer = load_tokenizer(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = added_tokens
        self._special = re.compile(
            b"|".join(
                re.escape(text.encode())
                for text in sorted(added_tokens, key=len, reverse=True)
            )
        )
        if (
            not _is_supported_tokenizer(config)
            or not self._finds_words_piece_by_piece()
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.merges = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._known = self._encode_pieces(pa.array([], pa.string()))

        # Without a decoder, the library returns the raw vocabulary tokens joined by spaces.
        token_to_bytes, self._between_tokens = (
            (str.encode, b" ") if config["decoder"] is None else (bytes_of, b"")
        )
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in model["vocab"].items()
        }
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Pieces are cached across calls because most words repeat."""
        pieces, text_offsets = self._pieces(texts)
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known[:0]
        uncached_pieces = pieces.dictionary.filter(
            pc.invert(pc.is_in(pieces.dictionary, self._known["piece"]))
        )
        self._known = pa.concat_batches(
            [self._known, self._encode_pieces(uncached_pieces)]
        )
        ids = self._known["ids"].take(
            pc.index_in(pieces.dictionary, self._known["piece"])
        )
        return concat_lists(ids.take(pieces.indices), text_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = cut_lists(
            tokens.drop_null(),
            valid_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())],
        )
        joined = pc.binary_join(tokens, self._between_tokens).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_pieces(self, pieces: pa.Array) -> pa.RecordBatch:
        words, word_counts = [], []
        for piece in pieces.to_numpy(zero_copy_only=False):
            piece_words = [] if piece in self._special_ids else self._words(piece)
            words += piece_words
            word_counts.append(len(piece_words))
        ids = concat_lists(
            self.merges.encode(*decode_byte_level(words)),
            lengths_to_offsets(word_counts),
        )
        special_indices = pc.index_in(
            pieces, pa.array(list(self._special_ids), pa.string())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], ids.type
        ).take(special_indices)
        return pa.record_batch({"piece": pieces, "ids": pc.coalesce(special_ids, ids)})

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into special tokens and whole-word pieces. Return the pieces and the texts' offsets into them."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_piece_offsets(data, text_offsets)] = True
        for start, end in pairwise(text_offsets.tolist() if self._special_ids else []):
            for match in self._special.finditer(data.data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return pc.dictionary_encode(
            from_byte_buffer(data, piece_offsets).view(pa.string())
        ), np.searchsorted(piece_offsets, text_offsets)

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _finds_words_piece_by_piece(self) -> bool:
        pieces, _ = self._pieces(pa.array([PROBE_TEXT]))
        return self._words(PROBE_TEXT) == [
            word for piece in pieces.to_pylist() for word in self._words(piece)
        ]


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Empty text yields no ids, and duplicate rows are preserved."""
    codec = BytePairCodec(tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "token_ids": codec.encode(batch["text"])}

    return map_text_slices(
        select_texts(docs),
        encode_batch,
        "doc_id bigint, token_ids array<int>",
        _SLICE_BYTES,
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` to ``text`` for each ``doc_id``, including special tokens. Null decodes to empty text."""
    codec = BytePairCodec(tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_weight(
                batch, batch["token_ids"].value_lengths().to_numpy(), _SLICE_IDS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "text": codec.decode(batch_slice["token_ids"]),
                    }
                )

    columns = named_columns(
        doc_id="CAST(doc_id AS BIGINT)", token_ids="coalesce(token_ids, array())"
    )
    return (
        encoded_df.filter("doc_id IS NOT NULL")
        .select(*columns)
        .mapInArrow(decode_batches, "doc_id bigint, text string")
    )


def round_trip_documents(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Like ``encode_documents``, but add the ``decoded`` text in the same pass to show where tokenization is lossy."""
    codec = BytePairCodec(tokenizer_file)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        ids = codec.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "decoded": codec.decode(ids),
        }

    schema = "doc_id bigint, token_ids array<int>, decoded string"
    return map_text_slices(select_texts(docs), round_trip_batch, schema, _SLICE_BYTES)


def _is_supported_tokenizer(config: dict) -> bool:
    return (
        config["model"]["type"] == "BPE"
        and "ByteLevel" in json.dumps(config["pre_tokenizer"])
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and not any(config["model"][option] for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    summary_columns = named_columns(
        n_tokens="BIGINT(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return round_trip_documents(read_corpus(spark, data_dir)).select(
        "doc_id", *summary_columns
    )
