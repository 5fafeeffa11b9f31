"""NumPy and Arrow helpers for ragged arrays stored as flat values plus offsets (``bounds``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flattened element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def first_n_per_group_mask(group_ids: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first ``n`` elements of each run of consecutive equal group ids."""
    group_sizes = np.diff(run_offsets(group_ids))
    return concat_ranges(0 * group_sizes, group_sizes) < n


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def find(
    hashes: np.ndarray, sorted_targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in the ascending ``sorted_targets`` and return the indices of the matches in both arrays."""
    low_bits_mask = (1 << 18) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[sorted_targets & low_bits_mask] = True
    candidate_indices = np.flatnonzero(prefilter[hashes & low_bits_mask])
    target_indices = np.minimum(
        np.searchsorted(sorted_targets, hashes[candidate_indices]),
        len(sorted_targets) - 1,
    )
    is_match = sorted_targets[target_indices] == hashes[candidate_indices]
    return candidate_indices[is_match], target_indices[is_match]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def cut_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def concat_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets in ``bounds``."""
    return cut_lists(
        lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())[bounds]
    )


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``num_lists`` lists of structs. ``parent_indices`` maps each struct to its list and must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
