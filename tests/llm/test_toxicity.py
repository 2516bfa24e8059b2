"""The insults in this file are synthetic test data and are not directed at anyone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.label_model import fit_label_model
from barloom.llm.toxicity import fit_toxicity_model, score_toxicity
from barloom.llm.toxicity_voters import PATTERNS, LabelingFunctions, build_lexicon
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_text_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
KNOWN_INSULTS = ["idiot", "loser", "scum", "vermin", "Stupid!", "pathetic", "trash"]
UNKNOWN_INSULTS = [f"grumpf{suffix}" for suffix in generate_words(0, 40)]


def make_corpus(spark, *insult_lists):
    """Build a corpus in which every sixth document contains three words from each insult list."""
    texts = []
    for doc_id in range(900):
        insults = [
            word
            for choices in insult_lists
            for word in random.Random(doc_id).choices(choices, k=3)
        ]
        texts.append(" ".join(generate_words(doc_id, 30) + insults * (doc_id % 6 == 0)))
    return make_documents_df(spark, texts)


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.10, 0.01, 0.30], [0.80, 0.60, 0.70, 0.50, 0.30]]
    )
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 2] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(6, patterns, np.full(len(patterns), np.nan), counts)

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies() == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.04
    )
    assert model.correlations()[2, 5] > 0.8 > 0.1 > abs(model.correlations()[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b100100, 0b000011])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.9


def test_each_labeling_function_sets_a_distinct_bit():
    labeling_functions = LabelingFunctions(
        {"rude": build_lexicon("idiot dummkopf")}, PATTERNS
    )
    texts = [
        "IDIOT.",
        "idiotic",
        "You're such a joke",
        "oh, shut up",
        "I'll hurt you",
        "f**k",
        "GET OUT NOW!!",
        None,
    ]
    assert labeling_functions.vote(pa.array(texts)).tolist() == [
        1,
        0,
        2,
        4,
        8,
        16,
        32,
        0,
    ]
    with pytest.raises(ValueError):
        LabelingFunctions({}, {str(i): "x" for i in range(21)})


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    docs = make_corpus(spark, KNOWN_INSULTS, ["zonk"])
    model = fit_toxicity_model(docs)
    assert all(
        (row.score >= 0.3) == (row.doc_id % 6 == 0)
        for row in score_toxicity(docs, model).collect()
    )
    assert model.voters.vote(pa.array(["zonk zonk"])).tolist() == [0]
    assert (
        score_toxicity(make_documents_df(spark, ["zonk zonk"]), model).first().score
        > 0.5
    )


@pytest.fixture(scope="module")
def mined_model(spark):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(90)]
    dirty_labels = [(None, 1), (1, None), (2, 7), (9999, 1), *labels[:9]]
    return fit_toxicity_model(
        make_corpus(spark, UNKNOWN_INSULTS),
        spark.createDataFrame(labels + dirty_labels, LABELS_SCHEMA),
    )


def test_classifier_learns_unknown_vocabulary_from_few_labels(spark, mined_model):
    held_out = score_toxicity(
        make_corpus(spark, UNKNOWN_INSULTS).filter("doc_id >= 90"), mined_model
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 6 == 0) for row in held_out)


def test_handles_edge_case_rows(spark, mined_model):
    rows = [
        (0, None),
        (1, ""),
        (2, "Grumpfy grumpfish"),
        (None, f"{generate_text(5, 100_000)} grumpfy grumpfish"),
    ]
    docs = with_text_columns(
        make_documents_df(spark, [*rows, rows[2], (3, generate_text(5, 100_000))]),
        "score",
        "target",
    )
    scored_df = score_toxicity(docs, mined_model)
    scores = {doc_id: row.score for doc_id, row in collect_by_id(scored_df).items()}
    assert scored_df.count() == 6
    assert 0 < scores[0] == scores[1] <= scores[3] < 0.1 and 0.5 < scores[
        2
    ] == pytest.approx(scores[None])


def test_handles_empty_tables(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    assert (
        score_toxicity(make_documents_df(spark, ["hello"]), model).first().score < 0.01
    )
