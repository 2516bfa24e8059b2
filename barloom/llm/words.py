"""Vectorized tokenization of text batches into hashed words, without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
    run_sums,
    slice_by_size,
)

# Lookup tables marking which UTF-8 byte values can be part of a word.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of about this size.
_SLICE_BYTES = 1 << 19
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts tokenized in order into words: runs of bytes allowed by ``word_bytes``. Nulls have no words.

    ``counts`` holds the word count of each text. ``owners`` holds each word's text index, and ``starts`` and
    ``lengths`` its byte span in ``data``. If ``fold_ascii`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, fold_ascii: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        joined = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        if fold_ascii:
            joined = joined.lower()
        is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = np.ascontiguousarray(boundaries[::2])
        self.lengths = boundaries[1::2] - self.starts
        self.counts = np.diff(
            np.searchsorted(
                self.starts,
                lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1),
            )
        )
        self.owners = owners(self.counts)
        self._eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads() + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += run_sums(
            mix64(mix64(chunks) + offsets.astype(np.uint64)), chunk_counts
        )
        return hashes


def _slice_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of their ``text`` column to limit memory use."""
    for batch in batches:
        for start, length in _slice_ranges(batch["text"]):
            yield batch.slice(start, length)


def map_texts(
    func: Callable[[pa.Array], pa.Array | np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in slices that never split an individual text."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts.slice(*span))) for span in _slice_ranges(texts)]
        )

    return apply_to_slices(F.col("text").cast("string"))
