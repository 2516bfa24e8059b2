import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm.arrays import connected_components, concat_ranges, run_sums
from barloom.llm.frames import checkpoint_with_cleanup, sample_texts
from barloom.llm.optimize import minimize
from barloom.llm.words import TokenizedTexts, map_texts
from tests.llm.corpora import make_documents_df, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("abAB \t\né\0\xa0", max_size=60), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), fold_ascii=True)
    expected = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    assert tokenized.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    words = [
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
        "x" * 5000 + "a",
        "x" * 5000 + "b",
    ]
    assert len(set(TokenizedTexts(pa.array(words)).hashes().tolist())) == 4


def test_handles_zero_length_runs():
    lengths = np.array([2, 0, 1, 0])
    assert concat_ranges(np.array([5, 9, 1, 4]), lengths).tolist() == [5, 6, 1]
    assert run_sums(np.array([1, 2, 3]), lengths).tolist() == [3, 0, 3, 0]


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert connected_components(501, chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert np.allclose(minimize(rosenbrock, np.array([-1.0, 1.0]), 200), 1, atol=1e-4)


def test_map_texts_preserves_row_alignment_across_slices(spark):
    texts = [None, "a " * 400_000, "", "b " * 300_000, "c d"] * 2
    counts_df = (
        make_documents_df(spark, texts)
        .coalesce(1)
        .select(map_texts(lambda batch: TokenizedTexts(batch).counts, "long"))
    )
    assert [count for (count,) in counts_df.collect()] == [
        0,
        400_000,
        0,
        300_000,
        2,
    ] * 2


def test_sample_respects_row_and_size_limits_and_ignores_partitioning(spark):
    docs = make_documents_df(spark, [generate_text(i, 10) for i in range(300)])
    labels_df = docs.select("doc_id", F.lit(1.0).alias("target"))
    sample, repartitioned_sample = (
        sorted(sample_texts(df, labels_df, 20, 10**6).collect())
        for df in (docs, docs.repartition(3))
    )
    assert len(sample) == 20 and sample == repartitioned_sample
    assert (
        200
        < sum(len(row.text) for row in sample_texts(docs, labels_df, 20, 300).collect())
        <= 300
    )


def test_checkpoint_preserves_session_conf_and_keeps_input_usable(spark):
    original_conf = spark.conf.getAll
    counts_df = spark.range(100).groupBy(F.col("id") % 3).count()
    assert sorted(checkpoint_with_cleanup(counts_df).collect()) == sorted(
        counts_df.collect()
    )
    assert spark.conf.getAll == original_conf
