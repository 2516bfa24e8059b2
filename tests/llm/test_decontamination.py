"""Decontamination tests. All benchmark questions in this file are synthetic."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from barloom.llm import decontamination
from barloom.llm.decontamination import (
    canonical_template,
    drop_contaminated,
    flag_contamination,
)
from barloom.session import build_session
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_text_columns,
)

QUESTION_TEMPLATE = """{} walks {} {} to the old market while {} rides {} {} along the river. If {} then waits for {} near the gate,
    how many {} did {} travel?"""
QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Raj", 12, "miles", "Ann", "Raj", "miles", "Ann"
)
PASSAGE = generate_text(7, 40)
ARITHMETIC_QUESTION = "Add 12 + 7 + 31 + 5 + 19 + 2 + 8 + 40"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (3, "Which planet has the most moons?"),
    (4, ARITHMETIC_QUESTION),
]
BENCHMARK_SCHEMA = "item_id long, text string"

CASES = {
    "verbatim": (QUESTION, 1, False),
    "upper case": (QUESTION.upper(), 1, False),
    "other punctuation": (" | ".join(PASSAGE.split()), 2, False),
    "new values": (
        QUESTION_TEMPLATE.format(
            *"Mei Lin|2.5|km|Zoë|nine|km|Mei Lin|Zoë|km|Mei Lin".split("|")
        ),
        1,
        True,
    ),
    "a value swapped in two ways": (
        QUESTION_TEMPLATE.format(*"Bo 4 km Cy 5 hours Di Ed grams Flo".split()),
        None,
        False,
    ),
    "two people with one name": (
        QUESTION_TEMPLATE.format("Bo", 4, "km", "Bo", 5, "km", "Bo", "Bo", "km", "Bo"),
        None,
        False,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), 2, False),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), None, False),
    "an insertion": (
        " ".join([*PASSAGE.split()[:9], "extra", *PASSAGE.split()[9:18]]),
        2,
        False,
    ),
    "a short item": ("which planet has the most moons", 3, False),
    "the same sum": (ARITHMETIC_QUESTION, 4, False),
    "any table of numbers": ("Add 1 2 3 4 5 6 7 8", None, False),
    "nothing": ("", None, False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_text_columns(
        spark.createDataFrame(
            [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (5, None), (6, "Why?")],
            BENCHMARK_SCHEMA,
        ),
        "key",
    )


@pytest.fixture(scope="module")
def verdicts(spark, benchmark):
    texts = [
        f"{generate_text(1)}. {text} {generate_text(2)}" for text, *_ in CASES.values()
    ]
    return dict(
        zip(
            CASES,
            sorted(
                flag_contamination(make_documents_df(spark, texts), benchmark).collect()
            ),
        )
    )


def test_replaces_values_with_typed_placeholders(spark):
    template = canonical_template(
        F.lit("If Mary Ann pays $1,250.50 for TWO Litres, what is left?")
    )
    expected = "if <name> pays <unit> <number> for <number> <unit> what is left"
    assert spark.range(1).select(template).first()[0] == expected.split()


@pytest.mark.parametrize("case", CASES)
def test_flags_contamination(verdicts, case):
    _, item_id, swapped = CASES[case]
    assert (
        verdicts[case].contaminated,
        verdicts[case].item_id,
        verdicts[case].swapped,
    ) == (bool(item_id), item_id, swapped)


def test_handles_edge_case_rows(spark, benchmark, settings):
    settings(
        {
            "spark.barloom.broadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    long_text = f"{'Name ' * 50_000} {'1,' * 50_000} {PASSAGE}. {QUESTION}"
    rows = [
        (0, None),
        (1, ""),
        (2, "fine"),
        (None, "fine"),
        (2, PASSAGE),
        (2, PASSAGE),
        (None, PASSAGE),
        (3, long_text),
    ]
    docs = with_text_columns(
        make_documents_df(spark, rows), "row_key", "doc", "tokens", "item_id"
    )
    flagged_df = flag_contamination(docs, benchmark)
    assert sorted(row.n_items for row in flagged_df.collect()) == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        2,
    ]
    assert collect_by_id(flagged_df)[3].item_id == 1
    assert sorted(drop_contaminated(docs, benchmark).collect(), key=str) == sorted(
        docs.collect()[:4], key=str
    )


def test_handles_empty_tables(spark, benchmark):
    assert flag_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [PASSAGE]),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_drops_long_text_with_repeated_matches_without_oom(spark, benchmark):
    docs = make_documents_df(spark, [f"{PASSAGE}\n" * 1000, generate_text(3)])
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [1]


def test_fully_scans_long_text_with_repeated_matches(spark, benchmark):
    docs = make_documents_df(
        spark, [f"{PASSAGE.upper()}\n" * 1000 + ARITHMETIC_QUESTION]
    )
    (result,) = flag_contamination(docs, benchmark).collect()
    assert (result.n_items, result.item_id, result.matched_tokens, result.swapped) == (
        2,
        2,
        40,
        False,
    )


@pytest.mark.parametrize("piece_tokens", [1, 11])
def test_chunking_does_not_change_results(spark, benchmark, monkeypatch, piece_tokens):
    edge_case_text = "The Ann Lee Bo Cy Di, 1,2.3:4 漢字かな e\u0301 😀 𝐀𝐛 $5\r\n"
    texts = [text for text, *_ in CASES.values()]
    docs = make_documents_df(
        spark,
        [
            None,
            "?! ",
            *texts,
            *(f"{edge_case_text}{text}. {edge_case_text}" for text in texts),
        ],
    )
    unchunked_results = collect_by_id(flag_contamination(docs, benchmark))
    monkeypatch.setattr(decontamination, "_UNCUT_BYTES", 0)
    monkeypatch.setattr(decontamination, "_PIECE_TOKENS", piece_tokens)
    assert collect_by_id(flag_contamination(docs, benchmark)) == unchunked_results


def check_millions_of_tokens_in_a_small_heap():
    """Scan millions of tokens with a small heap. Run in a subprocess, since a running session's heap size is fixed."""
    small_heap_conf = {
        "spark.master": "local[1]",
        "spark.driver.memory": "512m",
        "spark.sql.shuffle.partitions": "1",
    }
    spark = build_session("barloom-small-heap", small_heap_conf)
    docs = make_documents_df(spark, [PASSAGE]).withColumn(
        "text", F.lpad("text", 8_000_000 + len(PASSAGE), "a b ")
    )
    (result,) = flag_contamination(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).collect()
    assert (result.n_items, result.item_id, result.matched_tokens) == (1, 2, 40)


def test_scans_millions_of_tokens_with_small_heap(pytestconfig):
    script = f"import {__name__} as module; module.check_millions_of_tokens_in_a_small_heap()"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=600,
    )
