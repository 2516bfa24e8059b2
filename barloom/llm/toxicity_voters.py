"""Labeling functions for toxicity: hand-written word lists and regexes, plus lexicons mined from labeled data."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import (
    GOLDEN_GAMMA,
    SparseRows,
    find_sorted,
    mix64,
    concat_ranges,
)
from barloom.llm.words import ALPHANUMERIC, TokenizedTexts

# Abusive English words by category. Some also have benign senses, which the label model has to account for.
WORD_LISTS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin dimwit halfwit nitwit dumb dumbass stupid fool",
    "contempt": "loser losers pathetic worthless useless clown clowns jerk coward creep freak",
    "disgust": "disgusting repulsive vile filthy ugly scum scumbag trash garbage",
    "dehumanising": "vermin subhuman parasites cockroaches savages degenerate degenerates",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bastard bitch cunt dickhead prick whore slut",
}
# Regexes for abusive phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )an? (?:\w+ )?(?:joke|waste|disgrace|failure)\b",
    "dismissal": r"(?i)\b(?:shut (?:the \w+ )?up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:i|we)(?: will|'ll) (?:kill|hurt|destroy) you|kill yourself|(?:should|deserve to) die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!{2,}",
}

# Term views: the whole word, and fixed-length byte prefixes (stems) that match its inflections.
STEM_BYTES = (4, 5, 6, 7)
VIEWS = ("words", *(f"stems_{size}" for size in STEM_BYTES))

# A benign word can be abusive when repeated. A term that occurs at least twice in a text, and at least once per this
# many words, also emits a separate recurrence term.
_WORDS_PER_RECURRENCE = 200

# Vote pattern counts are collected to the driver, so this limit bounds the number of distinct patterns.
MAX_VOTERS = 20

_VIEW_MASK = 0b0111
_RECURRING_BIT = 0b1000
_PREFILTER_BITS = 20


def _tag_with_view(hashes: np.ndarray, view: int) -> np.ndarray:
    return hashes.view(np.int64) & ~(_VIEW_MASK | _RECURRING_BIT) | view


def get_view_index(terms: np.ndarray) -> np.ndarray:
    """Return each term's index into ``VIEWS``."""
    return terms & _VIEW_MASK


def is_recurring(terms: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that represent repeated use of a word or stem."""
    return terms & _RECURRING_BIT > 0


def extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the distinct terms of each lowercased text, as arrays of text indices and 64-bit term hashes.

    If ``vocabulary`` is given, an approximate prefilter drops most out-of-vocabulary terms before sorting.
    """
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC)
    prefixes = words.heads()
    rows = [words.owners]
    terms = [_tag_with_view(words.hashes(), 0)]
    for view, size in enumerate(STEM_BYTES, 1):
        eligible = np.flatnonzero(words.lengths >= size)
        rows.append(words.owners[eligible])
        terms.append(
            _tag_with_view(
                mix64(
                    (prefixes[eligible] & np.uint64((1 << 8 * size) - 1)) + GOLDEN_GAMMA
                ),
                view,
            )
        )
    rows = np.concatenate(rows)
    terms = np.concatenate(terms)
    if vocabulary is not None:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
        candidates = np.flatnonzero(prefilter[terms >> 64 - _PREFILTER_BITS])
        rows, terms = rows[candidates], terms[candidates]
    unique_terms, term_ids = np.unique(terms, return_inverse=True)
    pairs, counts = np.unique((rows << 32) + term_ids, return_counts=True)
    rows = pairs >> 32
    terms = unique_terms[pairs & 0xFFFFFFFF]
    num_variants = 1 + (
        (counts > 1) & (counts * _WORDS_PER_RECURRENCE >= words.counts[rows])
    )
    return (
        np.repeat(rows, num_variants),
        np.repeat(terms, num_variants)
        | concat_ranges(0, num_variants) * _RECURRING_BIT,
    )


def build_term_matrix(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build a binary document-term matrix over the sorted ``vocabulary``."""
    rows, terms = extract_terms(texts, vocabulary)
    matches, columns = find_sorted(vocabulary, terms)
    return SparseRows(len(texts), rows[matches], columns, np.ones(len(matches)))


def build_lexicon(words: str) -> np.ndarray:
    """Return the whole-word term hashes for ``words``."""
    _, terms = extract_terms(pa.array([words]))
    return terms[(get_view_index(terms) == 0) & ~is_recurring(terms)]


@dataclass(frozen=True)
class LabelingFunctions:
    """Labeling functions that fire when a text contains a lexicon term or matches a regex pattern."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters are supported; merge lists or patterns of one kind"
            )

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    @property
    def vocabulary(self) -> np.ndarray:
        """The sorted, distinct terms of all lexicons."""
        return np.unique(
            np.concatenate([np.zeros(0, np.int64), *self.lexicons.values()])
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask of the labeling functions that fire on each text."""
        vocabulary = self.vocabulary
        term_matrix = build_term_matrix(texts, vocabulary)
        votes = [
            term_matrix.times(np.isin(vocabulary, terms)) > 0
            for terms in self.lexicons.values()
        ]
        for pattern in self.patterns.values():
            votes.append(
                pc.match_substring_regex(texts, pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        return (1 << np.arange(len(votes))) @ np.array(votes, np.int64)
