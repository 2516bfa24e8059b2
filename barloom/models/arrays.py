"""Convert Arrow list columns to NumPy matrices without a Python loop over rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a single array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lengths(lists: ListColumn) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def to_matrix(lists: ListColumn) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def to_padded_matrix(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per list, and a mask of the non-padding entries."""
    sizes = lengths(lists)
    mask = np.arange(sizes.max()) < sizes[:, None]
    values = np.zeros(mask.shape)
    values[mask] = flatten_lists(lists)
    return values, mask


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` largest scores, treating ``-inf`` as missing."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    rows = np.repeat(np.arange(len(scores)), k)
    has_score = scores[rows, columns] > -np.inf
    return rows[has_score], columns[has_score]
