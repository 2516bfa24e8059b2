import random

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.quality import (
    fit_quality_model,
    grade_documents,
    ordinal_loss,
    select_documents,
    extract_text_features,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_text_columns,
    generate_words,
)

GRADES = [1, 2, 4, 5]
RATINGS_SCHEMA = "doc_id long, grade double"


def generate_rated_text(doc_id):
    """Generate deliberately corrupted test text. Lower grades have more uppercase words ending in ``!!``."""
    level, rng = doc_id % 4, random.Random(doc_id)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < 0.9 - 0.3 * level else word
        for word in generate_words(doc_id, 150)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark, [generate_rated_text(doc_id) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    ratings = [(doc_id, float(GRADES[doc_id % 4])) for doc_id in range(400)]
    edge_case_ratings = [
        (None, 5.0),
        (1, None),
        (2, float("nan")),
        (9999, 3.0),
        *ratings[:50],
    ]
    return fit_quality_model(
        corpus, spark.createDataFrame(ratings + edge_case_ratings, RATINGS_SCHEMA)
    )


def test_gradient_matches_finite_differences():
    features = extract_text_features(
        pa.array([generate_rated_text(doc_id) for doc_id in range(12)]), 16
    )
    levels = np.arange(12) % 4
    params = np.random.default_rng(0).normal(size=3 + 16)
    loss, gradient = ordinal_loss(params, features, levels, 0.1)
    numerical_gradient = [
        (ordinal_loss(params + 1e-7 * direction, features, levels, 0.1)[0] - loss)
        / 1e-7
        for direction in np.eye(19)
    ]
    assert np.allclose(gradient, numerical_gradient, atol=1e-5)


def test_predicts_held_out_grades_within_tolerance(corpus, model):
    assert list(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    predictions = grade_documents(
        corpus.filter("doc_id >= 400"), model, min_grade=4
    ).collect()
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in predictions]
        )
        < 0.1
    )
    assert np.mean([row.keep == (row.doc_id % 4 >= 2) for row in predictions]) > 0.97


def test_tail_probability_decreases_as_min_grade_increases(corpus, model):
    single_doc_df = corpus.filter("doc_id = 402")
    tail_probs = [
        grade_documents(single_doc_df, model, grade).first().tail_probability
        for grade in (1, 2, 3, 4, 5, 6)
    ]
    assert (
        tail_probs == sorted(tail_probs, reverse=True)
        and (tail_probs[0], tail_probs[-1]) == (1, 0)
        and tail_probs[2] == tail_probs[3]
    )


def test_handles_edge_case_rows(spark, model):
    clean_text = generate_text(1, 100)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, " ".join([clean_text] * 3000)),
    ]
    docs = with_text_columns(make_documents_df(spark, rows), "score", "keep", "target")
    predictions = collect_by_id(grade_documents(docs, model, min_grade=4))
    assert [tuple(predictions[doc_id][1:]) for doc_id in range(3)] == [
        (1, 0, False)
    ] * 3
    assert predictions[4].expected_grade == pytest.approx(
        predictions[None].expected_grade, abs=0.05
    )
    selected_df = select_documents(docs, model, min_grade=4)
    assert selected_df.collect() == docs.collect()[3:]
    assert "Exchange" not in get_physical_plan(selected_df)


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, True)), ([(0, 2.0)], (2, 0, False))]
)
def test_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = make_documents_df(spark, ["some text", None])
    fitted_model = fit_quality_model(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    predictions = collect_by_id(grade_documents(docs, fitted_model, min_grade=3))
    assert tuple(predictions[0][1:]) == expected and not predictions[1].keep
    assert grade_documents(
        make_documents_df(spark, []), fitted_model, min_grade=3
    ).isEmpty()
