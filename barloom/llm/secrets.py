"""Detection and masking of credentials in text.

Three regexes detect known credential formats, and a token-efficiency test detects the rest. A BPE vocabulary trained on
ordinary text encodes words, paths and names in few tokens, but needs one for every character or two of a random string.
"""

import base64
import os
import re
from collections.abc import Callable
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECRET_KINDS = ("assign", "access", "hex", "random")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Identifiers and checksums that look random but are not secrets: subresource integrity hashes, UUIDs, hex digests from
# MD5 to SHA-512, ULIDs, content identifiers (CIDs) and plain numbers.
_KNOWN_FORMATS_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*
      | [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}
      | (?:0x)?(?:[0-9A-Fa-f]{8}){4,16}
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | [0-9]+
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# One part of an identifier: a single-case or camel-case word with an optional numeric suffix. Words in other languages
# use as many tokens as random letters, so single-case random strings can only be distinguished by length.
_WORD_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]{0,39}|[A-Z]{1,40}|[a-z]{0,20}(?:[A-Z][a-z]{2,20})+)[0-9]{0,4}"
)
_SEPARATOR_PATTERN = re.compile(r"[-_/+=]")
_BASE64_MARKER = ";base64,"


class Span(NamedTuple):
    """A detected secret's location, as code point offsets with an exclusive end. Its value starts at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


class SecretScanner:
    """Detects secrets using regexes and a token-efficiency test.

    ``vocabulary_path`` points to a tiktoken rank file, by default in the ``TOKENIZER_DIR`` directory. The file is read
    on the driver and serialized with the tasks. After known digests and identifiers are removed, a candidate string is
    classified as ``random`` if it has at least ``min_chars`` characters and averages at most ``max_chars_per_token``.
    """

    def __init__(
        self,
        vocabulary_path: str | None = None,
        min_chars: int = 20,
        max_chars_per_token: float = 2.0,
    ):
        with open(
            vocabulary_path
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            "rb",
        ) as file:
            self._rank_lines = file.read()
        self._min_chars = min_chars
        self._max_chars_per_token = max_chars_per_token
        candidate_pattern = rf"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"
        self._patterns = [
            re.compile(pattern, re.ASCII)
            for pattern in (
                _ASSIGNMENT_PATTERN,
                _ACCESS_KEY_PATTERN,
                _HEX_PATTERN,
                candidate_pattern,
            )
        ]
        self._encoding = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def chars_per_token(self, text: str) -> float:
        """Return the average number of characters per token. ``text`` must not be empty."""
        if self._encoding is None:
            fields = self._rank_lines.split()
            ranks = dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            )
            self._encoding = tiktoken.Encoding(
                "scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return len(text) / len(self._encoding.encode_ordinary(text))

    def _is_random(self, match: re.Match) -> bool:
        if match.string.endswith(_BASE64_MARKER, 0, match.start()):
            return False
        remainder = _KNOWN_FORMATS_PATTERN.sub("", match[0])
        if len(remainder) < self._min_chars or all(
            map(_WORD_PATTERN.fullmatch, _SEPARATOR_PATTERN.split(remainder))
        ):
            return False
        return self.chars_per_token(remainder) <= self._max_chars_per_token

    def spans(self, text: str) -> list[Span]:
        """Return secret spans sorted by start and kind, omitting ``random`` spans fully covered by other kinds."""
        assignments, access_keys, hex_matches, candidates = (
            pattern.finditer(text) for pattern in self._patterns
        )
        findings = [
            Span("assign", *match.span(), match.start(1))
            for match in assignments
            if len(match[1]) >= _MIN_ASSIGNED_CHARS
        ]
        findings += [
            Span("access", *match.span(), match.start()) for match in access_keys
        ]
        findings += [Span("hex", *match.span(), match.start()) for match in hex_matches]
        coverage_mask = bytearray(len(text))
        for span in findings:
            coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        uncovered_candidates = (
            match for match in candidates if coverage_mask.find(0, *match.span()) >= 0
        )
        findings += [
            Span("random", *match.span(), match.start())
            for match in uncovered_candidates
            if self._is_random(match)
        ]
        return sorted(
            findings, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def masked(self, text: str, mask: str) -> str:
        """Replace each secret in ``text`` with ``mask``. Overlapping secrets are merged into a single mask."""
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.spans(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def suspects(self, texts: pa.Array) -> list[str | None]:
        """Return texts that match any pattern, and None for the rest to avoid converting them to Python strings."""
        has_match = pc.match_substring_regex(
            texts, "|".join(pattern.pattern for pattern in self._patterns)
        )
        candidate_bytes = pc.if_else(has_match, texts, None).cast(pa.large_binary())
        return [
            text and text.decode(errors="replace")
            for text in candidate_bytes.to_pylist()
        ]


def _map_candidate_texts(
    scanner: SecretScanner,
    func: Callable[[str], Any],
    spark_type: str,
    arrow_type: pa.DataType,
) -> Column:
    """Apply ``func`` to texts that pass the scanner's regex prefilter, returning null for the rest."""

    @F.arrow_udf(spark_type)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and func(text) for text in scanner.suspects(texts)], arrow_type
        )

    return scan(F.col("text").cast("string"))


def find_secrets(docs_df: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array with one ``Span`` per secret found in ``text``.

    Within each kind, matches are leftmost and non-overlapping. An assignment's span starts at its keyword. Spans with
    the same start follow the order of ``SECRET_KINDS``. Null or empty texts have no spans, and long texts are never
    truncated. Rows are scanned independently, so null ids, duplicate rows and other columns have no effect. Empty input
    produces empty output.
    """
    scanner = scanner or SecretScanner()
    span_type = pa.struct(
        [("kind", pa.string()), *((name, pa.int32()) for name in Span._fields[1:])]
    )
    spark_type = "array<struct<kind: string, start: int, end: int, value_start: int>>"
    spans = _map_candidate_texts(
        scanner, scanner.spans, spark_type, pa.list_(span_type)
    )
    return docs_df.select(
        "doc_id", F.coalesce(spans, F.array().cast(spark_type)).alias("spans")
    )


def mask_secrets(
    docs_df: DataFrame, scanner: SecretScanner | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the secrets that ``find_secrets`` detects in ``text``, preserving all rows, columns and null texts."""
    scanner = scanner or SecretScanner()
    masked_text = _map_candidate_texts(
        scanner, lambda text: scanner.masked(text, mask), "string", pa.string()
    )
    return docs_df.withColumn("text", F.coalesce(masked_text, "text"))
