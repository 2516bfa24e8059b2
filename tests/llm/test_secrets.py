"""All keys, passwords and digests in this file are fake test data."""

import random
import re
import string

import pytest

from barloom.llm.secrets import SecretScanner, find_secrets, mask_secrets
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_text_columns,
)

RANDOM_KEY = "q8ZxT3vLk9WbN2yRf7HdJ4sP"
ACCESS_KEY = "AKIA" + "X7Q2" * 4


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def by_brute_force(text):
    """Compute reference spans by matching each pattern, then filtering on minimum length."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (match.start(), 0, match.end())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        (match.start(), 1, match.end())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (match.start(), 2, match.end())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(spans)
    ]


def test_span_code_point_offsets_match_brute_force(spark, scanner):
    fragments = [
        "Token",
        "API_key",
        "passwd",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "ABCD1234", "0a1b2c3d4e5f"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    findings = collect_by_id(find_secrets(make_documents_df(spark, texts), scanner))
    actual = [
        [tuple(span[:3]) for span in findings[doc_id].spans if span.kind != "random"]
        for doc_id in range(1500)
    ]
    assert actual == list(map(by_brute_force, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567"],
)
def test_random_strings_are_detected_by_token_count(scanner, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(500)]
    assert (
        sum(
            scanner.spans(f"use {key} here") == [("random", 4, 4 + len(key), 4)]
            for key in keys
        )
        >= 490
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "AbstractSingletonProxyFactoryBean",
        "XMLHttpRequestUploadProgress",
        "usr/local/share/applications/python3",
        "Donaudampfschifffahrtsgesellschaft",
        "request-7C9E6679-7425-40DE-944B-E07FC1F90AE7",
        "9E107D9D372BB6826BD81D3542A419D6",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAEAAAAB",
        "-" * 80,
    ],
)
def test_digests_and_identifiers_are_not_flagged(scanner, harmless):
    assert scanner.spans(f"see {harmless} now") == []


def test_masking_preserves_keyword_and_removes_all_secrets(scanner):
    text = f'😀 token = "{"0a1b" * 10}", {ACCESS_KEY} and {RANDOM_KEY}; secret: short'
    masked = scanner.masked(text, "[SECRET]")
    assert masked == '😀 token = "[SECRET]", [SECRET] and [SECRET]; secret: short'
    assert scanner.spans(masked) == []


def test_handles_edge_case_rows(spark, scanner):
    long_text = generate_text(0, 200_000)
    rows = [
        (0, None),
        (1, ""),
        (2, RANDOM_KEY),
        (2, RANDOM_KEY),
        (None, "fine"),
        (3, f"{long_text} {ACCESS_KEY}"),
    ]
    docs = with_text_columns(make_documents_df(spark, rows), "spans")
    starts = [
        [span.start for span in row.spans]
        for row in find_secrets(docs, scanner).collect()
    ]
    assert starts == [[], [], [0], [0], [], [len(long_text) + 1]]
    masked_df = mask_secrets(docs, scanner, "*")
    assert masked_df.columns == docs.columns
    assert [row.text for row in masked_df.collect()] == [
        None,
        "",
        "*",
        "*",
        "fine",
        f"{long_text} *",
    ]
    assert find_secrets(make_documents_df(spark, []), scanner).isEmpty()
