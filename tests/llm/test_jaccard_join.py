import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barloom.llm import jaccard_blocks, jaccard_join
from barloom.llm.arrays import connected_components
from barloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    with_text_columns,
    generate_words,
)


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_expected_pairs(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicates through successive random edits, so that many pairs fall close to any threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 9, 14, 22, 35, 60, 90, 200):
        variants = [generate_words(length, length)]
        for _ in range(35):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 25)):
                pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
                variant[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng.randrange(30), rng.randint(0, 2)
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, block_shingles",
    [(4, 0.85, 700), (5, 0.8, 1 << 18), (1, 0.9, 300), (2, 0.5, 900)],
)
def test_all_similar_pairs_are_probed_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, block_shingles
):
    allocations = {}

    def spy_verified_components(allocations_df, *args):
        allocations.update({row.node: row for row in allocations_df.collect()})
        return jaccard_blocks.verified_components(allocations_df, *args)

    monkeypatch.setattr(jaccard_join, "verified_components", spy_verified_components)
    texts = generate_near_duplicates(width)
    result_df = jaccard_components(
        make_documents_df(spark, texts), width, threshold, block_shingles
    )
    expected_pairs = find_expected_pairs(texts, width, threshold)
    shingle_sets = [shingles(text, width) for text in texts]
    roots = connected_components(len(texts), *np.array(expected_pairs).T)
    assert sorted(map(tuple, result_df.collect())) == list(
        zip(range(len(texts)), map(len, shingle_sets), roots)
    )

    for pair in expected_pairs:
        smaller, larger = sorted((shingle_sets[doc_id] for doc_id in pair), key=len)
        if smaller != larger:
            assert set(allocations[shingle_sets.index(larger)].probes) & set(
                allocations[shingle_sets.index(smaller)].lists
            )


def test_large_near_duplicate_cluster_needs_no_second_pass(spark, monkeypatch):
    rows_per_pass = []
    original_link_groups = jaccard_blocks._link_groups

    def spy_link_groups(sets_df, scheme):
        rows_per_pass.append(sets_df.count())
        return original_link_groups(sets_df, scheme)

    monkeypatch.setattr(jaccard_blocks, "_link_groups", spy_link_groups)
    common_prefix = generate_text("common", 30)
    texts = [f"{generate_text(0, 120)} end{i}" for i in range(600)]
    texts += [f"{common_prefix} {generate_text(i, 90)}" for i in range(1, 601)]
    components = defaultdict(list)
    for row in jaccard_components(
        make_documents_df(spark, texts), block_shingles=5000
    ).collect():
        components[row.component_id].append(row.doc_id)
    assert sorted(components[0]) == list(range(600)) and len(components) == 601
    assert 600 < rows_per_pass[0] < 700 and rows_per_pass[1] == 0


def test_similarity_threshold_is_inclusive(spark):
    base_words = [f"w{i}" for i in range(20)]
    texts = [
        base_words,
        base_words[:17],
        [f"x{word}" for word in base_words],
        [f"x{word}" for word in base_words[:16]],
    ]
    result_df = jaccard_components(
        make_documents_df(spark, [" ".join(text) for text in texts]), 1, 0.85
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_handles_edge_case_rows(spark, settings):
    settings({"spark.barloom.broadcastBytes": "0"})
    long_text = " ".join(f"w{i}" for i in range(60_000))
    cases = [
        *(
            (0, None, 0, 0),
            (1, "", 0, 1),
            (2, " \t\n", 0, 2),
            (None, "two words", 1, None),
        ),
        *(
            (4, "Two\x0bWORDS ", 1, 4),
            (5, "two words", 1, 4),
            (6, "É", 1, 6),
            (7, "é", 1, 7),
            (7, "é", 1, 7),
        ),
        *(
            (-8, long_text, 59_996, -8),
            (9, f"{long_text} more", 59_997, -8),
            (10, "two\xa0words", 1, 10),
        ),
        *(
            (11, "left", 1, 11),
            (13, "left", 1, 11),
            (13, "right", 1, 11),
            (12, "right", 1, 11),
            (13, None, 0, 11),
        ),
    ]
    docs = with_text_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "node",
        "doc",
        "component_id",
        "count",
    )
    expected = [
        (doc_id, n_shingles, component_id)
        for doc_id, _, n_shingles, component_id in cases
    ]
    assert sorted(map(tuple, jaccard_components(docs).collect()), key=str) == sorted(
        expected, key=str
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        {case[3] for case in cases}, key=str
    )
