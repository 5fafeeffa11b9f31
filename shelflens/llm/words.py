"""Split a batch of texts into words and hash them, without creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflens.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    offsets_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
    value_counts,
)

WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_windows[offsets] & _BYTE_PREFIX_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(blocks + remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_blocks)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(
            starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
        ),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per sliding window of ``n`` consecutive hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += hashes[offset : offset + num_ngrams].view(np.uint64)
    return mix64(ngram_hashes)


def term_counts(
    hashes: np.ndarray, rows: np.ndarray, row_bits: int = 24
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (term, row) pair, sorted by term. Term hashes lose their top ``row_bits`` bits."""
    pairs, counts = value_counts(hashes << row_bits | rows)
    return pairs >> row_bits, pairs & ((1 << row_bits) - 1), counts


class WordBatch:
    """The words of a batch of texts, indexed consecutively. A word is a run of bytes not in ``separators``.

    ``data`` holds the concatenated texts, each followed by a newline, and ``text_bounds`` their byte offsets.
    ``starts`` and ``ends`` are each word's byte offsets in ``data``. ``bounds`` holds each text's word offsets,
    and ``rows`` maps each word to the index of its text.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        self.data, self.text_bounds = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        normalized = self.data.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(word_boundaries, self.text_bounds) // 2
        self.rows = offsets_to_parent_indices(self.bounds)

    @classmethod
    def terms(cls, texts: pa.Array, lower: bool = True) -> WordBatch:
        """Split texts on whitespace and ASCII punctuation, lowercasing them by default."""
        return cls(pc.utf8_lower(texts) if lower else texts, WHITESPACE + PUNCTUATION)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the index of the first word of every n-gram that lies within a single text."""
        end_rows = self.rows[n - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def sentence_ends(self) -> np.ndarray:
        """Return the offsets in ``data`` of newlines and of spaces after ``.``, ``!`` or ``?``."""
        previous, current = self.data[:-1], self.data[1:]
        after_terminator = (
            (previous == ord(".")) | (previous == ord("!")) | (previous == ord("?"))
        )
        return (
            np.flatnonzero(
                (current == ord("\n")) | (after_terminator & (current == ord(" ")))
            )
            + 1
        )

    def sentence_bounds(self) -> np.ndarray:
        """Return the sentence boundaries as word offsets. Every sentence has at least one word."""
        return value_counts(
            np.append(np.searchsorted(self.starts, self.sentence_ends()), 0)
        )[0]

    def passages(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return the text of ``word_counts`` words from each of ``start_indices``, including inner separators."""
        byte_lengths = (
            self.ends[start_indices + word_counts - 1] - self.starts[start_indices]
        )
        return from_byte_buffer(
            self.data[concat_ranges(self.starts[start_indices], byte_lengths)],
            lengths_to_offsets(byte_lengths),
        ).view(pa.string())
