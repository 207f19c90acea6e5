"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with one SplitMix64 step."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the other rows. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def smallest_k_per_row(row_ids: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, sorted by row and value.

    Ties are broken by input order.
    """
    order = np.lexsort((values, row_ids))
    return order[concat_ranges(0, np.diff(run_offsets(row_ids[order]))) < k]


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that total under ``target_size`` before their last row."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unpack_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating nulls as empty lists."""
    lengths = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), lengths_to_offsets(
        np.asarray(lengths)
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by edges ``(left, right)``, updating ``labels`` in place.

    Each row is labelled with the smallest row index in its component.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def min_id_per_label(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum id among rows with the same label."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]
