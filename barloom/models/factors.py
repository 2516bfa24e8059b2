"""Normalized daily return vectors per symbol, and the market factor extracted from them with PCA."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName
from barloom.operators.rows import distinct_dates_array
from barloom.workspace import materialize

MIN_DAYS = 20


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def align_to_calendar(entries: ColumnOrName, calendar: ColumnOrName) -> Column:
    """Convert ``(date, value)`` entries to a dense array aligned with ``calendar``, filling missing dates with 0."""
    zeros_by_date = F.map_from_arrays(
        calendar, F.array_repeat(F.lit(0.0), F.size(calendar))
    )
    return F.map_values(
        F.map_zip_with(
            zeros_by_date,
            F.map_from_entries(entries),
            lambda _, zero, x: F.coalesce(x, zero),
        )
    )


def build_unit_vectors(returns: DataFrame) -> DataFrame:
    """Build a mean-centred, L2-normalized ``vector`` of each symbol's non-null daily returns, with 0 on missing dates.

    Symbols with fewer than 20 returns, or with constant returns, are excluded.
    """
    daily_return = F.col("daily_return")
    symbols = returns.groupBy("symbol").agg(
        F.collect_list(F.struct("date", daily_return)).alias("entries"),
        F.avg(daily_return).alias("mean"),
        F.sqrt(F.var_pop(daily_return) * F.count("*")).alias("length"),
        (
            (F.count("*") >= MIN_DAYS) & (F.min(daily_return) < F.max(daily_return))
        ).alias("usable"),
    )
    normalized = F.transform(
        "entries",
        lambda entry: F.struct(
            entry["date"], (entry["daily_return"] - F.col("mean")) / F.col("length")
        ),
    )
    symbols = symbols.filter("usable").withColumn(
        "calendar", distinct_dates_array(returns)
    )
    return symbols.select(
        "symbol", align_to_calendar(normalized, "calendar").alias("vector")
    )


def market_factor(returns: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading common factor, and that factor's explained variance ratio.

    The loadings are the leading eigenvector of the symbol-by-symbol Gram matrix, signed to have a non-negative sum.
    The date-by-date matrix is used instead: it has the same eigenvalues and doesn't grow with the number of symbols.
    """
    vectors = materialize(build_unit_vectors(returns))
    component, explained_share = np.zeros(1), None
    if not vectors.isEmpty():
        # PCA centres its input. Adding the negation of every vector makes the mean zero, so centring has no effect.
        augmented = vectors.select(
            F.explode(F.array("vector", F.transform("vector", lambda x: -x))).alias(
                "vector"
            )
        )
        points = augmented.select(array_to_vector("vector").alias("point"))
        model = PCA(k=1, inputCol="point", outputCol="score").fit(points)
        component = model.pc.toArray()[:, 0]
        explained_share = float(model.explainedVariance[0])

    score = F.col("score")
    scores = vectors.select("symbol", dot("vector", F.lit(component)).alias("score"))
    signed_norm = F.sqrt(F.sum(score * score)) * F.when(F.sum(score) < 0, -1).otherwise(
        1
    )
    loading = score / scores.select(signed_norm).scalar()
    return scores.select(
        "symbol",
        loading.alias("loading"),
        F.lit(explained_share).cast("double").alias("explained_share"),
    )
