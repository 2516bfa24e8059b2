import random

import pytest

from barloom.llm.license_templates import get_common_templates
from barloom.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_text_columns,
    generate_words,
)

TEMPLATES_SCHEMA = "license string, text string"


def shingles(text):
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_lsh_bands_meet_target_collision_probability():
    settings = ScanSettings()
    band_rows_by_size = {
        size: settings.band_rows(size) for size in range(1, settings.piece_size + 1)
    }
    for size, band_rows in band_rows_by_size.items():
        assert (
            settings.miss_chance(size, band_rows)
            <= 1e-3
            < settings.miss_chance(size, band_rows + 1)
        )
    assert set(band_rows_by_size.values()) == {1, 2}
    with pytest.raises(ValueError):
        ScanSettings(hashes=8).band_rows(1)


def test_detects_each_template_at_every_offset_and_distinguishes_similar_licenses(
    spark,
):
    cases = [
        (name, f"{generate_text(1, offset)} {text} {generate_text(2)}")
        for name, text in get_common_templates()
        for offset in range(4)
    ]
    results = collect_by_id(
        scan_licenses(make_documents_df(spark, [text for _, text in cases]))
    )
    assert [
        (results[doc_id].licenses, results[doc_id].containment)
        for doc_id in range(len(cases))
    ] == [(name, 1) for name, _ in cases]


def test_edited_notices_match_brute_force_containment(spark):
    rng = random.Random(0)
    templates = [(f"L{i}", generate_text(100 + i, 3 + 6 * i)) for i in range(15)]
    texts = []
    for doc_id in range(400):
        notice = [
            word if rng.random() > 0.06 else "edit"
            for word in rng.choice(templates)[1].split()
        ]
        texts.append(
            " ".join(
                [*generate_words(doc_id + 1000, rng.randint(0, 30)), *notice, "end"]
            )
        )
    results = collect_by_id(
        scan_licenses(
            make_documents_df(spark, texts),
            spark.createDataFrame(templates, TEMPLATES_SCHEMA),
        )
    )
    for doc_id, text in enumerate(texts):
        containment, name = max(
            (len(shingles(text) & shingles(template)) / len(shingles(template)), name)
            for name, template in templates
        )
        assert (results[doc_id].license, results[doc_id].containment) == (
            (name, containment) if containment >= 0.8 else (None, 0)
        )
    assert 100 < sum(row.n_licenses for row in results.values()) < 350


def test_handles_edge_case_rows(spark, settings):
    settings({"spark.barloom.broadcastBytes": "0"})
    multi_license_text = "Released UNDER the mit-license.\nAll rights reserved!"
    rows = [
        (0, None),
        (1, ""),
        (2, multi_license_text),
        (2, multi_license_text),
        (2, "all rights"),
        (None, f"{generate_text(0, 200_000)} CC BY-NC 4.0"),
    ]
    results = scan_licenses(
        with_text_columns(make_documents_df(spark, rows), "license", "row_key", "words")
    ).collect()
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted(map(tuple, results), key=str) == [
        *((doc_id, 0, "", None, 0) for doc_id in range(3)),
        *[(2, 2, f"{all_rights_reserved},MIT", all_rights_reserved, 1)] * 2,
        (None, 1, "CC-BY-NC-4.0", "CC-BY-NC-4.0", 1),
    ]


def test_handles_empty_tables_and_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    invalid_templates_df = spark.createDataFrame(
        [("A", "two words"), ("B", None), (None, "two words more")], TEMPLATES_SCHEMA
    )
    assert (
        scan_licenses(
            make_documents_df(spark, ["two words more"]), invalid_templates_df
        )
        .first()
        .n_licenses
        == 0
    )
