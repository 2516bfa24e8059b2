"""Bounds and signatures for the partition filter used in set similarity joins (Deng, Li, Wen and Feng, 2015).

Two sets that meet the similarity threshold have a Hamming distance of at most H. Elements are hash-partitioned into
segments. A segment in which the two subsets differ contributes at least 1 to the distance, or at least 2 if they are
not one deletion apart. A set therefore only needs to probe enough subset and deletion keys to establish a lower bound
of H + 1, and can choose the cheapest ones.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
    run_start_mask,
    run_sums,
    window_hashes,
)
from barloom.llm.words import TokenizedTexts

# Maximum set size of each size band, growing by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))
# Extra segments, as a fraction of the required H + 1. They let a set skip its most frequent subsets when probing.
_SPARE_SEGMENTS = 0.15


class PackedSets(NamedTuple):
    """Sets stored as a flat array of 64-bit ``elements``, ascending within each set, along with their ``sizes``."""

    elements: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit hashes of each set."""
        return tuple(
            mix64(run_sums(values, self.sizes)).view(np.int64)
            for values in (self.elements, mix64(self.elements))
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> PackedSets:
    """Build the set of distinct hashed word shingles for each text.

    A text with fewer than ``shingle_words`` words has one shingle, and a text with no words has none.
    """
    words = TokenizedTexts(texts, fold_ascii=True)
    padded_hashes = np.zeros(words.counts.sum() + shingle_words * len(texts), np.uint64)
    text_offsets = lengths_to_offsets(words.counts + shingle_words)[:-1]
    padded_hashes[concat_ranges(text_offsets, words.counts)] = words.hashes()
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    shingles = window_hashes(padded_hashes, shingle_words)[
        concat_ranges(text_offsets, shingle_counts)
    ]
    for text_shingles in np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1]):
        text_shingles.sort()
    text_indices = owners(shingle_counts)
    is_first_occurrence = run_start_mask(shingles) | run_start_mask(text_indices)
    return PackedSets(
        shingles[is_first_occurrence],
        np.bincount(text_indices[is_first_occurrence], minlength=len(texts)),
    )


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments, with one entry per (set, size band) pair.

    ``owners``, ``bands`` and ``segments`` hold each entry's set index, band and segment count. ``subsets`` holds one
    key per segment of each entry. For each element of each entry, ``deletions`` holds the key of its subset with that
    element removed, and ``homes`` holds the index of that subset in ``subsets``.
    """

    owners: np.ndarray
    bands: np.ndarray
    segments: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray
    homes: np.ndarray


class PartitionScheme:
    """Size bands and segments for a Jaccard ``threshold``. Two sets are compared in the band of the smaller one."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def linked(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether two sets with this overlap meet the Jaccard threshold, using exact integer arithmetic."""
        return self._of * overlap >= self._shared * (size + other_size - overlap)

    def _proof(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum Hamming distance at which sets of these sizes fall below the threshold."""
        return (size + other_size) * (self._of - self._shared) // (
            self._of + self._shared
        ) + 1

    def proof_against_smaller(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the Hamming distance needed to prune all candidates in a band that are no larger than the set."""
        return self._proof(sizes, np.minimum(sizes, _BAND_UPPER_BOUNDS[bands]))

    def proof_against_all(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the Hamming distance needed to prune all candidates that a set can be compared with in a band."""
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        return self._proof(
            sizes,
            np.where(
                sizes <= upper_bounds, sizes * self._of // self._shared, upper_bounds
            ),
        )

    def is_home(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Check whether each entry's band is the set's own size band, where it is indexed."""
        return sizes <= _BAND_UPPER_BOUNDS[bands]

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set index, band) pairs, from the band of each set's smallest possible match up to its own band."""
        min_bands = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * self._shared // self._of)
        )
        band_counts = np.where(
            sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_bands + 1, 0
        )
        return owners(band_counts), concat_ranges(min_bands, band_counts)

    def cut(self, sets: PackedSets) -> SegmentedSets:
        """Partition the sets into segments and compute their subset and deletion keys.

        A subset's key is the sum of its elements plus a salt for its band and segment, so each deletion key takes a
        single subtraction.
        """
        set_indices, bands = self.entries(sets.sizes)
        required_segments = self.proof_against_all(_BAND_UPPER_BOUNDS[bands], bands)
        segment_counts = (
            np.ceil((1 + _SPARE_SEGMENTS) * required_segments).astype(np.int64) + 1
        )
        sizes = sets.sizes[set_indices]
        elements = sets.elements[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_indices], sizes)
        ]
        segment_indices = (elements >> 32).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 32
        subset_indices = (
            np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes) + segment_indices
        )
        segment_salts = mix64(
            concat_ranges(bands << 32, segment_counts).view(np.uint64) + GOLDEN_GAMMA
        )
        subset_keys = segment_salts + run_sums(
            elements, np.bincount(subset_indices, minlength=len(segment_salts))
        )
        return SegmentedSets(
            set_indices,
            bands,
            segment_counts,
            subset_keys.view(np.int64),
            (subset_keys[subset_indices] - elements).view(np.int64),
            subset_indices,
        )
