"""Vectorized byte-level BPE encoding of a batch of words, pre-split at boundaries that no merge can cross."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflens.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    cut_lists,
    concat_lists,
    offsets_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
    run_offsets,
)

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

_HASH_TABLE_SIZE = 1_000_003


class MergeTable:
    """Ranked merges of a byte-level BPE vocabulary. ``joinable`` marks the byte pairs that occur within a token."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        known_tokens = {
            char + suffix for char in alphabet for suffix in ("", end_of_word_suffix)
        }
        if not known_tokens <= vocabulary.keys():
            raise ValueError("the vocabulary must have a token for every byte")
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token of earlier ones"
                )
            known_tokens.add(left + right)
        self._id_of_symbol = np.int32(
            [
                vocabulary[char + suffix]
                for suffix in ("", end_of_word_suffix)
                for char in alphabet
            ]
        )
        self._id_of_merge = np.int32(
            [vocabulary[left + right] for left, right in merges]
        )
        self._pairs = np.int64(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
            + [2**63 - 1]
        )
        self._by_pair = np.argsort(self._pairs)
        self._no_merge = len(merges)
        self._in_slot = np.full(
            _HASH_TABLE_SIZE, self._no_merge, np.min_scalar_type(self._no_merge)
        )
        self._in_slot[self._pairs[-2::-1] % _HASH_TABLE_SIZE] = np.arange(len(merges))[
            ::-1
        ]

        data, offsets = decode_byte_level(
            [token.removesuffix(end_of_word_suffix) for token in vocabulary]
        )
        pair_starts = np.flatnonzero(np.diff(offsets_to_parent_indices(offsets)) == 0)
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[pair_starts], data[pair_starts + 1]] = True

    def fragment_bounds(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that no merge can cross: between words, and between bytes never adjacent in a token."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, data: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
        """Encode each word in the byte buffer as a list of token IDs."""
        offsets = self.fragment_bounds(data, word_offsets)
        symbols = data.astype(np.uint16)
        symbols[word_offsets[1:] - 1] += 256
        fragments = pc.dictionary_encode(
            from_byte_buffer(symbols, offsets * symbols.itemsize)
        )
        unique_data, unique_offsets = to_byte_buffer(fragments.dictionary)
        ids = self._merge(
            self._id_of_symbol[unique_data.view(np.uint16)],
            offsets_to_parent_indices(unique_offsets // symbols.itemsize),
        )
        return concat_lists(
            ids.take(fragments.indices), np.searchsorted(offsets, word_offsets)
        )

    def _merge(self, ids: np.ndarray, fragment_ids: np.ndarray) -> pa.Array:
        """Repeatedly merge all occurrences of each fragment's lowest-ranked pair until no merge applies."""
        finished = [(ids[:0], fragment_ids[:0])]
        ranks = self._rank(ids, fragment_ids, np.arange(len(ids)))
        while len(ids):
            offsets = run_offsets(fragment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < self._no_merge
            finished.append((ids[~is_active], fragment_ids[~is_active]))
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaa", so merge the leftmost first.
            run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
            positions = positions[concat_ranges(0 * run_lengths, run_lengths) % 2 == 0]
            ids[positions], is_active[positions + 1] = (
                self._id_of_merge[ranks[positions]],
                False,
            )
            active = np.flatnonzero(is_active)
            ids = ids[active]
            fragment_ids = fragment_ids[active]
            ranks = ranks[active]
            positions = np.searchsorted(active, positions)
            changed = np.append(positions, positions[positions > 0] - 1)
            ranks[changed] = self._rank(ids, fragment_ids, changed)
        ids, fragment_ids = map(np.concatenate, zip(*finished))
        return cut_lists(
            ids[np.argsort(fragment_ids, kind="stable")],
            lengths_to_offsets(np.bincount(fragment_ids)),
        )

    def _rank(
        self, ids: np.ndarray, fragment_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the token pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = ids[positions].astype(np.int64) << 32 | ids[next_positions]
        ranks = self._in_slot.take(pairs % _HASH_TABLE_SIZE)
        # Fall back to binary search only for the few pairs with a hash collision.
        collisions = np.flatnonzero(
            (self._pairs.take(ranks) != pairs) & (ranks < self._no_merge)
        )
        ranks[collisions] = self._by_pair[
            np.searchsorted(self._pairs, pairs[collisions], sorter=self._by_pair)
        ]
        can_merge = (
            (self._pairs.take(ranks) == pairs)
            & (next_positions > positions)
            & (fragment_ids[positions] == fragment_ids[next_positions])
        )
        return np.where(can_merge, ranks, self._no_merge)


def bytes_of(letters: str) -> bytes:
    return letters.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def decode_byte_level(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte-level strings into a single byte buffer and the offsets of the words within it."""
    return np.frombuffer(bytes_of("".join(words)), np.uint8), lengths_to_offsets(
        list(map(len, words))
    )
