"""Suffix array over tokenized pages, used to find substrings repeated across many pages."""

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
)
from barloom.llm.words import TokenizedTexts


class TokenStream(NamedTuple):
    """Concatenated pages as hashed ``tokens``, with per-token page indices, word positions and per-block word counts.

    Blocks are delimited by a boundary token on both sides. Each page ends with a unique sentinel token, so a repeated
    substring cannot span pages.
    """

    tokens: np.ndarray
    pages: np.ndarray
    word_places: np.ndarray
    block_words: np.ndarray


def build_token_stream(
    block_texts: pa.Array, blocks_per_page: np.ndarray
) -> TokenStream:
    """Build a token stream, grouping consecutive blocks into pages according to ``blocks_per_page``."""
    words = TokenizedTexts(block_texts)
    page_lengths = run_sums(words.counts + 1, blocks_per_page) + 2
    positions = concat_ranges(
        lengths_to_offsets(words.counts + 1)[:-1] + 2 * owners(blocks_per_page) + 1,
        words.counts,
    )
    tokens = np.full(page_lengths.sum(), GOLDEN_GAMMA)
    tokens[positions] = words.hashes()
    tokens[lengths_to_offsets(page_lengths)[1:] - 1] = mix64(
        np.arange(1, len(page_lengths) + 1)
    )
    return TokenStream(tokens, owners(page_lengths), positions, words.counts)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix array and, in the same order, each suffix's LCP interval index. An interval is a run of adjacent
    suffixes whose longest common prefix (LCP) is at least ``depth`` tokens.
    """
    keys, sorted_depth = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        intervals = np.cumsum(run_start_mask(keys[suffixes]))
        if sorted_depth >= depth:
            return suffixes, intervals - 1
        step = min(sorted_depth, depth - sorted_depth)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = intervals
        keys = (ranks[: len(tokens)] << 32) + ranks[step:]
        sorted_depth = sorted_depth + step


def count_pages(group_ids: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    """Count the distinct pages in each group, indexed by zero-based group ID."""
    pairs = np.sort((group_ids << 32) + page_ids)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32)


def find_repeated_substrings(
    stream: TokenStream, length: int, min_pages: int
) -> np.ndarray:
    """Return one start position for each substring of ``length`` tokens found on at least ``min_pages`` pages.

    A longer repeat is reported as a series of overlapping substrings that together cover it.
    """
    suffixes, intervals = build_suffix_array(stream.tokens, length)
    return suffixes[run_start_mask(intervals)][
        count_pages(intervals, stream.pages[suffixes]) >= min_pages
    ]
