import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import collect_by_id, with_text_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 2 THEN 'tiny' WHEN id % 4 = 0 THEN 'books' ELSE 'web' END AS source"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', int(10 + id % 7)) AS text", source_expr
    )


def test_poisson_quantiles_match_inverse_cdf(spark):
    cases = list(
        product([1e-9, 0.01, 0.37, 0.5, 0.999999], [0.001, 1.0, 7.5, 199.0, 201.0, 5e4])
    )
    quantile = poisson_quantile(F.col("chance"), F.col("mean"))
    result_df = spark.createDataFrame(cases, "chance double, mean double").select(
        quantile
    )
    for (probability, mean), (count,) in zip(cases, result_df.collect()):
        pmf = [
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(int(1.1 * mean) + 200)
        ]
        assert count == np.searchsorted(np.cumsum(pmf), probability, "right")


def test_mixture_matches_target_proportions_and_is_globally_shuffled(corpus):
    rates_df = compute_sampling_rates(
        corpus, {"web": 2, "books": 5, "tiny": 3, "absent": 9}, total_chars=400_000
    )
    mixed_df = mix_sources(corpus, rates_df)
    pdf = mixed_df.withColumn("partition", F.spark_partition_id()).toPandas()
    proportions = pdf.text.str.len().groupby(pdf.source).sum() / 400_000
    assert proportions.to_dict() == pytest.approx(
        {"web": 0.2, "books": 0.5, "tiny": 0.3}, abs=0.015
    )
    assert pdf.shuffle_key.is_monotonic_increasing
    assert (
        pdf.groupby("doc_id")
        .copy_no.nunique()
        .equals(pdf.groupby("doc_id").copies.max())
    )
    assert (
        (pdf.source == "tiny").groupby(pdf.partition).mean().between(0.25, 0.45).all()
    )


def test_copy_counts_are_poisson_and_depend_only_on_seed(corpus):
    rates_df = compute_sampling_rates(corpus, exponent=1)
    doc_ids = [row.doc_id for row in mix_sources(corpus, rates_df).collect()]
    frequencies = Counter(Counter(doc_ids).values())
    for copies in (1, 2, 3):
        assert frequencies[copies] / 20_000 == pytest.approx(
            1 / math.e / math.factorial(copies), abs=0.01
        )
    assert doc_ids == [
        row.doc_id for row in mix_sources(corpus.repartition(3), rates_df).collect()
    ]
    assert doc_ids != [
        row.doc_id for row in mix_sources(corpus, rates_df, seed=1).collect()
    ]


def test_handles_edge_case_rows(spark, settings):
    settings({"spark.barloom.broadcastBytes": "0"})
    rows = [
        (0, "x" * 10**6, "long"),
        (1, "abcd", None),
        (1, "abcd", None),
        (None, None, None),
        (2, "", "hollow"),
    ]
    docs = with_text_columns(
        spark.createDataFrame(rows, SCHEMA), "Rate", "doc", "draw", "size", "a.b"
    )
    rates_df = compute_sampling_rates(
        docs, {None: 80, "long": 10**7, "hollow": 5}, total_chars=10**7 + 80
    )
    assert {
        source: round(row.rate) for source, row in collect_by_id(rates_df).items()
    } == {None: 10, "long": 10, "hollow": 0}
    mixed_df = mix_sources(docs, rates_df)
    assert mixed_df.columns[3:] == [
        "doc",
        "draw",
        "size",
        "a.b",
        "rate",
        "copies",
        "copy_no",
        "shuffle_key",
    ]
    counts = collect_by_id(
        mixed_df.groupBy("doc_id").agg(F.count("*") / F.max("copies"), F.max("draw"))
    )
    assert set(map(tuple, counts.values())) == {
        (0, 1, "other"),
        (1, 2, "other"),
        (None, 1, "other"),
    }


def test_handles_empty_inputs_and_rejects_negative_weights(spark, corpus):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()
    assert mix_sources(corpus, compute_sampling_rates(corpus, {})).isEmpty()
    with pytest.raises(ValueError):
        compute_sampling_rates(corpus, {"web": -1})
