"""Encode texts with a ``tokenizers`` file, tokenizing each distinct word only once.

Tokenization is by far the most expensive step of counting and packing, and most words in a corpus are
repeats. Texts are therefore split into pieces at the tokenizer's own boundaries, and each Python worker caches
the token ids per piece. A tokenizer that merges across those boundaries receives whole texts instead. If plain
lowercase words need only BPE merges, uncached ones are encoded in bulk, bypassing the tokenizer.
"""

from __future__ import annotations

import json
import os
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflens.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    concat_ranges,
    to_byte_buffer,
)
from shelflens.llm.merges import MergeTable
from shelflens.llm.words import PUNCTUATION, hash_spans

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

_MEMO_SLOTS = 1 << 21  # 32 MB per worker, plus the same again for the token ids
_PIECES_PER_LOOKUP = 1 << 19
_PIECES_PER_CALL = 64
# Piecewise encoding is enabled if the tokenizer returns the same ids for this text and for its pieces.
PROBE_TEXT = (
    "One two, THREE.\nIt's 4,000.5 e.g. (five)...\n\n  Six\tété? a-b  \n seven!! "
)
_PLAIN_WORD_PATTERN = "^[ \n][a-zß-öø-ÿ]+$"
_PLAIN_WORD_PROBES = [" a", "\nthe", " straße", " éléphantesque", " qqqxzj"]
_IS_PUNCTUATION = bytes(byte in PUNCTUATION for byte in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_COMBINING_MARK_LEAD_BYTE = 0xCC


def load_tokenizer(tokenizer_file: str | None = None) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return _build_tokenizer(_read_definition(tokenizer_file))


def _read_definition(tokenizer_file: str | None) -> bytes:
    return Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()


def _build_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """A tokenizer for use in Spark tasks. Its file is read once and broadcast, so executors need no local copy.

    No special tokens are added. A tokenizer uses many times its file size in memory, which the process never
    releases. It is therefore built and probed on the workers, which need it anyway, and never on the driver.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None) -> None:
        # Workers reuse a broadcast value across tasks, so the tokenizer and cache stored in it are reused too.
        shared = self._shared = spark.sparkContext.broadcast(
            {"definition": _read_definition(tokenizer_file)}
        )
        probe_rdd = spark.sparkContext.range(1, numSlices=1).map(
            lambda _: _probe_tokenizer(_get_shared_tokenizer(shared.value))
        )
        (
            self.greatest_id,
            self._by_pieces,
            self._uncased,
            self._special,
            self._merges,
        ) = probe_rdd.collect()[0]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value of little-endian unsigned 32-bit integers."""
        data, text_offsets = to_byte_buffer(texts)
        lowercased = _lowercase_ascii(data)
        if self._by_pieces and not any(
            map(lowercased.tobytes().__contains__, self._special)
        ):
            piece_offsets = find_piece_offsets(lowercased, text_offsets)
            ids, counts = self._ids_of_pieces(
                lowercased if self._uncased else data, piece_offsets
            )
            id_offsets = lengths_to_offsets(counts)[
                np.searchsorted(piece_offsets, text_offsets)
            ]
        else:
            encoded = _encode_texts(
                _get_shared_tokenizer(self._shared.value), texts.to_pylist()
            )
            ids = np.fromiter(chain(*encoded), "<u4")
            id_offsets = lengths_to_offsets(list(map(len, encoded)))
        return from_byte_buffer(ids, id_offsets * ID_BYTES)

    def _ids_of_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shared, results = self._shared.value, []
        for start in range(0, len(offsets), _PIECES_PER_LOOKUP):
            if "memo" not in shared or shared["memo"].is_full():
                shared["memo"] = _PieceCache(
                    _get_shared_tokenizer(shared), self._merges
                )
            results.append(
                shared["memo"].look_up(
                    data, offsets[start : start + _PIECES_PER_LOOKUP + 1]
                )
            )
        ids, counts = map(np.concatenate, zip(*results))
        return ids, counts


class _PieceCache:
    """A cache of token ids, keyed by a 64-bit hash of each piece."""

    def __init__(self, tokenizer: Tokenizer, merges: MergeTable | None) -> None:
        self._tokenizer = tokenizer
        self._merges = merges
        self._ids = array("I")
        self._pieces = 0
        self._hashes = np.zeros(_MEMO_SLOTS, np.int64)
        self._spans = np.full(
            _MEMO_SLOTS, -1
        )  # high 32 bits: offset of a piece's ids; low 32 bits: their count

    def is_full(self) -> bool:
        return self._pieces > _MEMO_SLOTS // 2 or len(self._ids) > 4 * _MEMO_SLOTS

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count per piece."""
        slots = self._claim_slots(hash_spans(data, offsets[:-1], np.diff(offsets)))
        spans = self._spans.take(slots)
        misses = np.flatnonzero(spans < 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        self._learn(
            new_slots,
            from_byte_buffer(data, offsets)
            .view(pa.string())
            .take(misses[first_indices]),
        )
        spans[misses] = self._spans[slots[misses]]
        counts = spans & 0xFFFFFFFF
        return (
            np.frombuffer(self._ids, "<u4").take(concat_ranges(spans >> 32, counts)),
            counts,
        )

    def _claim_slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & (_MEMO_SLOTS - 1)
        pending = np.flatnonzero(self._hashes.take(slots) != hashes)
        while len(pending):
            insertable = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[insertable]] = hashes[insertable]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % _MEMO_SLOTS
        return slots

    def _learn(self, slots: np.ndarray, pieces: pa.Array) -> None:
        if self._merges is not None:
            plain_indices = np.flatnonzero(
                pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN)
            )
            ids = _encode_plain_words(self._merges, pieces.take(plain_indices))
            self._remember(
                slots[plain_indices],
                ids.flatten().to_numpy().astype("<u4"),
                np.int64(ids.offsets[1:]),
            )
        for chunk in _chunk_indices(np.flatnonzero(self._spans[slots] < 0)):
            texts = pieces.take(chunk).to_pylist()
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ends = np.searchsorted(encoding.word_ids, np.arange(len(chunk)), "right")
            self._remember(slots[chunk], np.array(encoding.ids, "<u4"), ends)

    def _remember(self, slots: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        counts = np.diff(ends, prepend=0)
        base_offset = len(self._ids)
        self._ids.frombytes(ids.tobytes())
        self._spans[slots] = (base_offset + ends - counts) << 32 | counts
        self._pieces += len(slots)


def _get_shared_tokenizer(shared: dict) -> Tokenizer:
    if "tokenizer" not in shared:
        shared["tokenizer"] = _build_tokenizer(shared["definition"])
    return shared["tokenizer"]


def _probe_tokenizer(
    tokenizer: Tokenizer,
) -> tuple[int, bool, bool, list[bytes], MergeTable | None]:
    """Return the maximum token id, piecewise encoding support, case insensitivity, special tokens and merge table."""
    data, offsets = to_byte_buffer(pa.array([PROBE_TEXT]))
    pieces = (
        from_byte_buffer(data, find_piece_offsets(_lowercase_ascii(data), offsets))
        .view(pa.string())
        .to_pylist()
    )
    text_ids, lowercase_ids, *piece_ids = _encode_texts(
        tokenizer, [PROBE_TEXT, PROBE_TEXT.lower(), *pieces]
    )
    supports_piecewise = text_ids == list(chain(*piece_ids))
    is_uncased = text_ids == lowercase_ids
    special_tokens = [
        token.content.encode().lower()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        max(tokenizer.get_vocab().values()),
        supports_piecewise,
        is_uncased,
        special_tokens,
        _get_plain_word_merges(tokenizer),
    )


def _get_plain_word_merges(tokenizer: Tokenizer) -> MergeTable | None:
    """Return the merge table if merges alone reproduce the tokenizer's output for plain words after whitespace."""
    model = json.loads(tokenizer.to_str())["model"]
    if not model.get("end_of_word_suffix"):
        return None
    try:
        merges = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
    except ValueError:
        return None
    merged_ids = _encode_plain_words(merges, pa.array(_PLAIN_WORD_PROBES)).to_pylist()
    return (
        merges if merged_ids == _encode_texts(tokenizer, _PLAIN_WORD_PROBES) else None
    )


def _encode_plain_words(merges: MergeTable, pieces: pa.Array) -> pa.Array:
    return merges.encode(*to_byte_buffer(pc.utf8_slice_codeunits(pieces, 1)))


def _chunk_indices(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _PIECES_PER_CALL]
        for start in range(0, len(indices), _PIECES_PER_CALL)
    ]


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _lowercase_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, except before a possible combining mark, where case affects Unicode normalization."""
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_upper[:-1] &= data[1:] < _COMBINING_MARK_LEAD_BYTE
    return data | (is_upper.view(np.uint8) << 5)


def find_piece_offsets(lowercased: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, at the start of whitespace runs, and between a Latin letter and punctuation."""
    second_previous = lowercased[:-2]
    previous = lowercased[1:-1]
    current = lowercased[2:]
    starts_whitespace = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    for byte in _UNICODE_SPACE_BYTES:
        starts_whitespace &= second_previous != byte
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    after_letter |= (
        (second_previous == 0xC3) & (previous != 0x97) & (previous != 0xB7)
    )  # U+00C0 to U+00FF, except U+00D7 and U+00F7
    is_boundary = np.zeros(len(lowercased) + 1, bool)
    is_boundary[2:-1] = starts_whitespace | (
        after_letter & np.frombuffer(current.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
