"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on every document. A label model estimates their accuracies and correlations
from their agreement, and assigns each document a probability of being toxic. A linear classifier is then trained on
these soft labels. Through co-occurrence, it also learns terms that no labeling function covers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import SPARSE_ROW_SCHEMA, SparseRows
from barloom.llm.frames import checkpoint_with_cleanup, sample_texts
from barloom.llm.label_model import LabelModel, fit_label_model
from barloom.llm.optimize import minimize, sigmoid
from barloom.llm.toxicity_voters import (
    PATTERNS,
    VIEWS,
    WORD_LISTS,
    LabelingFunctions,
    is_recurring,
    build_lexicon,
    build_term_matrix,
    extract_terms,
    get_view_index,
)
from barloom.llm.words import map_texts, slice_text_batches

# Feature selection thresholds: a term's minimum lift in the odds of toxicity, and its minimum log-likelihood ratio.
_MIN_LIFT = 2
_MIN_EVIDENCE = 6
# A mined term must cover at least this many additional toxic texts, net of a cost for each false positive.
_MIN_GAIN = 3
_FALSE_POSITIVE_COST = 2
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier (sorted ``terms``, ``weights``, ``bias``) with its labeling functions and label model."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: LabelingFunctions
    label_model: LabelModel


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top ``max_terms`` terms associated with toxicity, by log-likelihood ratio."""

    def count_terms(batches):
        for batch in slice_text_batches(batches):
            rows, terms = extract_terms(batch["text"])
            unique_terms, columns, doc_counts = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                columns, batch["target"].to_numpy()[rows]
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )

    (prior,) = sample.agg(
        (F.zeroifnull(F.sum("target")) + 1) / (F.count("*") + 2)
    ).first()
    partial_counts = sample.mapInArrow(
        count_terms, "term long, toxic double, clean double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(count / (toxic + clean) / expected_rate))

    llr = F.round(llr_component(toxic, prior) + llr_component(clean, 1 - prior), 6)
    candidates = totals.filter(
        (toxic / prior >= _MIN_LIFT * clean / (1 - prior)) & (llr >= _MIN_EVIDENCE)
    )
    return np.sort(
        candidates.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _build_training_matrix(
    sample: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    features = map_texts(
        lambda texts: build_term_matrix(texts, terms).to_arrow(), SPARSE_ROW_SCHEMA
    )
    table = sample.select(
        features.alias("features"),
        "target",
        F.xxhash64("text", "target").alias("order"),
    )
    table = table.toArrow().sort_by("order")
    return SparseRows.from_arrow(table["features"]), table["target"].to_numpy()


def _greedy_set_cover(
    matrix: SparseRows, labels: np.ndarray, eligible: np.ndarray
) -> list[int]:
    """Greedily select columns covering the toxic rows. Terms that merely co-occur add no coverage and are skipped."""
    costs = np.where(
        eligible,
        _FALSE_POSITIVE_COST * matrix.transposed_times(1 - labels, len(eligible)),
        np.inf,
    )
    uncovered, selected = labels.copy(), []
    while (gains := matrix.transposed_times(uncovered, len(eligible)) - costs).max(
        initial=0
    ) >= _MIN_GAIN:
        selected.append(gains.argmax())
        uncovered[matrix.rows[matrix.columns == selected[-1]]] = 0
        remaining = uncovered[matrix.rows] > 0
        matrix = SparseRows(
            matrix.height,
            matrix.rows[remaining],
            matrix.columns[remaining],
            matrix.values[remaining],
        )
    return selected


def _mine_lexicons(labeled: DataFrame, max_terms: int) -> dict[str, np.ndarray]:
    """Mine one lexicon per term view, extending coverage to languages that the hand-written lists miss."""
    terms = _select_discriminative_terms(labeled, max_terms)
    matrix, labels = _build_training_matrix(labeled, terms)
    covers = (
        _greedy_set_cover(matrix, labels, get_view_index(terms) == view)
        for view in range(len(VIEWS))
    )
    return {f"mined_{name}": terms[cover] for name, cover in zip(VIEWS, covers)}


def _fit_voters(
    texts: DataFrame, labeled: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    """Fit the label model to the votes on all documents. Only vote pattern counts are collected to the driver."""
    combined = texts.select("text").unionByName(labeled, allowMissingColumns=True)
    votes = combined.select(
        map_texts(labeling_functions.vote, "long").alias("pattern"), "target"
    )
    vote_counts = votes.groupBy("pattern", "target").count().toArrow()
    vote_counts = vote_counts.sort_by(
        [("pattern", "ascending"), ("target", "ascending")]
    )
    return fit_label_model(
        len(labeling_functions.names),
        *(column.to_numpy() for column in vote_counts.columns),
    )


def _fit_classifier(
    matrix: SparseRows, targets: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with sparse, non-negative weights to soft labels.

    Each weight is the square of a parameter, so a ridge penalty on the parameters is a lasso penalty on the weights.
    """

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, roots = parameters[0], parameters[1:]
        logits = bias + matrix.times(roots**2)
        errors = sigmoid(logits) - targets
        # A clean pseudo-observation with no terms keeps the bias finite and low, even if the sample is all toxic.
        loss = (
            (np.logaddexp(0, logits) - targets * logits).sum()
            + np.logaddexp(0, bias)
            + penalties @ roots**2
        )
        root_gradient = (
            2 * roots * (matrix.transposed_times(errors, len(roots)) + penalties)
        )
        return loss, np.concatenate([[errors.sum() + sigmoid(bias)], root_gradient])

    fitted = minimize(
        loss_and_gradient,
        np.concatenate([[0], np.full(len(penalties), 0.1)]),
        _MAX_ITERATIONS,
    )
    return fitted[1:] ** 2, float(fitted[0])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    penalty: float = 0.05,
    max_terms: int = 8192,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The label model is fitted to the votes on all documents. Lexicons are mined from a random sample of the labeled
    texts, and the classifier is trained on that sample plus a random sample of all texts. Each sample is capped at
    ``max_rows`` texts and ``max_bytes`` in total, and contributes at most ``max_terms`` terms. Labels with no matching
    document or text, or with a value other than 0 or 1, are ignored. Duplicate labels count once.
    """
    texts = _sanitize_texts(docs)
    null_targets = texts.select("doc_id", F.lit(None).cast("double").alias("target"))
    targets = (
        null_targets
        if labels is None
        else labels.select("doc_id", F.col("toxic").cast("double").alias("target"))
    )
    labeled = sample_texts(
        texts, targets.filter(F.col("target").isin(0, 1)), max_rows, max_bytes
    )

    seed_lexicons = {name: build_lexicon(words) for name, words in word_lists.items()}
    labeling_functions = LabelingFunctions(
        {**seed_lexicons, **_mine_lexicons(labeled, max_terms)}, dict(patterns)
    )
    label_model = _fit_voters(texts, labeled, labeling_functions)

    unlabeled = sample_texts(texts, null_targets, max_rows, max_bytes).join(
        labeled, "text", "left_anti"
    )
    soft_label = map_texts(
        lambda batch: label_model.posterior(labeling_functions.vote(batch)), "double"
    )
    sample = checkpoint_with_cleanup(
        unlabeled.withColumn("target", soft_label)
    ).unionByName(labeled)
    terms = np.union1d(
        _select_discriminative_terms(sample, max_terms), labeling_functions.vocabulary
    )
    # Recurrence is diluted in long texts, so penalize it more: it gets weight only if the base term is insufficient.
    weights, bias = _fit_classifier(
        *_build_training_matrix(sample, terms), penalty * (1 + is_recurring(terms))
    )
    return ToxicityModel(terms, weights, bias, labeling_functions, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is toxic.

    Null or empty text scores the same as text with no matching terms. Terms count at any position in a long text.
    The score depends only on the text, so identical texts score equally, and null IDs, duplicate rows and extra
    columns have no effect. Empty input returns no rows.
    """
    terms = model.terms
    weights = model.weights
    bias = model.bias
    score = map_texts(
        lambda texts: sigmoid(bias + build_term_matrix(texts, terms).times(weights)),
        "double",
    )
    return _sanitize_texts(docs).select("doc_id", score.alias("score"))
