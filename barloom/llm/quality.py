"""Document quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A text's score is a weighted sum of its hashed features. Ordered thresholds divide the score range into grades, with
``P(grade > k) = sigmoid(score - threshold[k])``. Weights are shared across grades, so rare grades benefit from the
training data of common ones, and the tail probability is non-increasing in the grade.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    GOLDEN_GAMMA,
    SPARSE_ROW_SCHEMA,
    SparseRows,
    from_lists,
    mix64,
    run_start_mask,
)
from barloom.llm.frames import sample_texts
from barloom.llm.optimize import minimize, sigmoid
from barloom.llm.words import TokenizedTexts, map_texts

# Word shape lookup: letters and digits map to their character class, and other ASCII characters map to themselves.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, ``thresholds`` between adjacent grades, and a weight per hashed feature."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray


def extract_text_features(texts: pa.Array, num_features: int) -> SparseRows:
    """Hash each text's words, word shapes and shape bigrams into ``num_features`` columns.

    A shape encodes the classes of a word's first and last characters, and whether it repeats the previous word.
    Feature values are the square root of the relative frequency, which normalizes for text length.
    """
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    has_previous_word = ~run_start_mask(words.owners)
    first_class, last_class = (
        _SHAPE_OF_BYTE[words.data[offsets]]
        for offsets in (words.starts, words.starts + words.lengths - 1)
    )
    shapes = (first_class * 256 + last_class) * 2 + (
        has_previous_word & ~run_start_mask(word_hashes)
    )
    feature_hashes = np.stack(
        [
            word_hashes,
            mix64(shapes + GOLDEN_GAMMA),
            mix64((np.roll(shapes, 1) * has_previous_word << 20) + shapes),
        ]
    )
    column_indices = ((feature_hashes >> 32) * np.uint64(num_features) >> 32).astype(
        np.int64
    )
    packed_indices, counts = np.unique(
        (words.owners << 32) + column_indices, return_counts=True
    )
    row_indices = packed_indices >> 32
    return SparseRows(
        len(texts),
        row_indices,
        packed_indices & 0xFFFFFFFF,
        np.sqrt(counts / words.counts[row_indices]),
    )


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first threshold and the log gaps. This parameterization keeps them ordered."""
    return np.cumsum(np.concatenate([parameters[:1], np.exp(parameters[1:])]))


def ordinal_loss(
    parameters: np.ndarray,
    features: SparseRows,
    grade_indices: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized mean negative log-likelihood and its gradient.

    ``parameters`` holds the threshold parameters followed by the feature weights.
    """
    num_thresholds = grade_indices.max()
    weights = parameters[num_thresholds:]
    edges = np.concatenate(
        [[-np.inf], _decode_thresholds(parameters[:num_thresholds]), [np.inf]]
    )
    scores = features.times(weights)
    lower_logits = edges[grade_indices] - scores
    upper_logits = edges[grade_indices + 1] - scores
    gaps = np.diff(edges)[grade_indices]
    gap_factors = -np.expm1(-gaps)
    losses = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, -upper_logits)
        - np.log(gap_factors)
    )

    log_factor_grad = np.exp(-gaps) / gap_factors
    lower_grad = (sigmoid(lower_logits) + log_factor_grad) / len(grade_indices)
    upper_grad = -(sigmoid(-upper_logits) + log_factor_grad) / len(grade_indices)
    threshold_grad = (
        np.bincount(grade_indices, lower_grad)[1:]
        + np.bincount(grade_indices, upper_grad)[:-1]
    )
    threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
        [[1], np.exp(parameters[1:num_thresholds])]
    )
    weight_grad = l2_penalty * weights - features.transposed_times(
        lower_grad + upper_grad, len(weights)
    )
    return losses.mean() + l2_penalty / 2 * weights @ weights, np.concatenate(
        [threshold_param_grad, weight_grad]
    )


def _fit_ordinal_model(
    sample: pa.Table, num_features: int, l2_penalty: float
) -> pa.Table:
    """Fit the model on ``sample`` and return its fields as a single-row table."""
    sample = sample.sort_by("order")
    grades, grade_indices = np.unique(sample["target"].to_numpy(), return_inverse=True)
    features = SparseRows.from_arrow(sample["features"])
    num_thresholds = len(grades) - 1
    parameters = np.zeros(num_thresholds + num_features)
    if num_thresholds:
        parameters = minimize(
            lambda point: ordinal_loss(point, features, grade_indices, l2_penalty),
            parameters,
            _MAX_ITERATIONS,
        )
    return pa.table(
        {
            "grades": [grades],
            "thresholds": [_decode_thresholds(parameters[:num_thresholds])],
            "weights": [parameters[num_thresholds:]],
        }
    )


def fit_quality_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    num_features: int = 1 << 18,
    l2_penalty: float = 1e-5,
    max_rows: int = 10_000,
    max_bytes: int = 64 << 20,
) -> OrdinalModel:
    """Fit a quality model on ``docs_df`` (``doc_id``, ``text``) and ``ratings_df`` (``doc_id``, ``grade``).

    Grades are numeric, and higher is better. Training runs in a single task on a random sample of rated texts, capped
    at ``max_rows`` rows and ``max_bytes`` in total. Ratings without a matching document, a text or a finite grade are
    ignored. Duplicate ratings count once, while conflicting ratings each count.
    """
    grade = F.col("grade").cast("double")
    valid_ratings_df = ratings_df.filter(F.abs(grade) < float("inf")).select(
        "doc_id", grade.alias("target")
    )
    training_df = sample_texts(docs_df, valid_ratings_df, max_rows, max_bytes).select(
        "target",
        F.xxhash64("text", "target").alias("order"),
        map_texts(
            lambda texts: extract_text_features(texts, num_features).to_arrow(),
            SPARSE_ROW_SCHEMA,
        ).alias("features"),
    )
    schema = "grades array<double>, thresholds array<double>, weights array<double>"
    model_table = (
        training_df.groupBy()
        .applyInArrow(
            lambda sample: _fit_ordinal_model(sample, num_features, l2_penalty), schema
        )
        .toArrow()
    )
    grades, thresholds, weights = (
        from_lists(column)[0] for column in model_table.columns
    )
    return OrdinalModel(
        tuple(grades.tolist()),
        tuple(thresholds.tolist()),
        weights if len(grades) else np.zeros(num_features),
    )


def _score(weights: np.ndarray) -> Column:
    def score_batch(texts: pa.Array) -> np.ndarray:
        features = extract_text_features(texts, len(weights))
        return np.where(features.row_lengths() > 0, features.times(weights), -np.inf)

    return map_texts(score_batch, "double")


def _tail_probability(score: Column, model: OrdinalModel, min_grade: float) -> Column:
    """Return the probability that the grade is at least ``min_grade``."""
    if not model.grades:
        return F.lit(None).cast("double")
    num_lower_grades = sum(grade < min_grade for grade in model.grades)
    if num_lower_grades in (0, len(model.grades)):
        return F.lit(float(num_lower_grades == 0))
    return 1 / (1 + F.exp(model.thresholds[num_lower_grades - 1] - score))


def _is_selected(
    score: Column, model: OrdinalModel, min_grade: float, min_probability: float
) -> Column:
    return (score > float("-inf")) & F.coalesce(
        _tail_probability(score, model, min_grade) >= min_probability, F.lit(True)
    )


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for each row.

    A document is kept if its tail probability, ``P(grade >= min_grade)``, is at least ``min_probability``. Texts are
    graded independently and without truncation, so null ids, duplicate rows and other columns have no effect. Null or
    blank texts get the lowest grade and are not kept. A model trained on no ratings returns null predictions and keeps
    all other texts. Empty input produces empty output.
    """
    score = F.col("score")
    expected_grade = F.lit(model.grades[0] if model.grades else None).cast("double")
    for previous_grade, grade in zip(model.grades, model.grades[1:]):
        expected_grade += (grade - previous_grade) * _tail_probability(
            score, model, grade
        )
    return docs_df.select("doc_id", _score(model.weights).alias("score")).select(
        "doc_id",
        expected_grade.alias("expected_grade"),
        _tail_probability(score, model, min_grade).alias("tail_probability"),
        _is_selected(score, model, min_grade, min_probability).alias("keep"),
    )


def select_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as ``keep``, leaving all columns unchanged."""
    return docs_df.filter(
        _is_selected(_score(model.weights), model, min_grade, min_probability)
    )
