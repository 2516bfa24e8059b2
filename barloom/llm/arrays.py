"""NumPy helpers for the flat arrays that tasks read from Arrow batches."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Batch size for sparse matrix-vector products, which keeps intermediate arrays small.
_ENTRIES_PER_STEP = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` token hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([token_hashes, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(token_hashes), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(token_hashes)]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers. Sums wrap around on overflow, and an empty run sums to 0."""
    prefix_sums = np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterable[tuple[int, int]]:
    """Split rows into one or more consecutive ``(start, length)`` slices, each totalling about ``target_size``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes + 1)[:-1] // target_size)
    ).tolist() or [0]
    return zip(starts, np.diff([*starts, len(sizes)]).tolist())


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_keys`` and return the indices of the matches in ``values`` and in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == values[in_bounds]]
    return matched, positions[matched]


def connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, given undirected edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list for each consecutive run of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list column. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_lengths(self) -> np.ndarray:
        """Return the number of stored entries in each row."""
        return np.bincount(self.rows, minlength=self.height)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return self._sums(weights, self.columns, self.rows, self.height)

    def transposed_times(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return self._sums(weights, self.rows, self.columns, width)

    def _sums(
        self,
        weights: np.ndarray,
        src_indices: np.ndarray,
        dst_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = np.zeros(size)
        for start in range(0, len(self.values), _ENTRIES_PER_STEP):
            batch = slice(start, start + _ENTRIES_PER_STEP)
            sums += np.bincount(
                dst_indices[batch],
                weights[src_indices[batch]] * self.values[batch],
                size,
            )
        return sums

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow column of type ``SPARSE_ROW_SCHEMA``. Entries must be sorted by row."""
        lengths = self.row_lengths()
        fields = [
            to_list_array(self.columns.astype(np.int32), lengths),
            to_list_array(self.values.astype(np.float32), lengths),
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from an Arrow column of type ``SPARSE_ROW_SCHEMA``."""
        (columns, lengths), (values, _) = map(from_lists, column.flatten())
        return cls(
            len(lengths),
            np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            columns,
            values,
        )


SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"
