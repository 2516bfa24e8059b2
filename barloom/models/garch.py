"""Per-symbol GARCH(1,1) models with variance targeting: the long-run variance is fixed at the mean squared return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.models.arrays import to_padded_matrix
from barloom.schemas import DOUBLE, schema

MIN_DAYS = 60
MAX_PERSISTENCE = 0.999

# The likelihood can have several local maxima. Start with a grid search over the feasible (alpha, beta) pairs, then
# refine around the best point with decreasing step sizes.
_GRID_STEP = 0.05
_GRID = (
    np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
    * _GRID_STEP
)
_REFINEMENT_OFFSETS = np.array(
    np.meshgrid([0, -1, 1, -2, 2], [0, -1, 1, -2, 2])
).reshape(2, -1)
_REFINEMENTS = 8

# Keep batches small enough for their working arrays to stay in the CPU cache.
_SYMBOLS_PER_BATCH = 128

_FIT_SCHEMA = schema(
    variance=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_volatility=DOUBLE,
)


def _select_best_fit(
    squared_returns: np.ndarray,
    valid_mask: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> list[np.ndarray]:
    """Return each symbol's maximum-likelihood candidate fit. Rows are symbols; columns are days or candidates."""
    variance = squared_returns.sum(axis=1, keepdims=True) / valid_mask.sum(
        axis=1, keepdims=True
    )
    omega = variance * (1 - alpha - beta)
    h = np.broadcast_to(variance, omega.shape)
    log_likelihood = np.zeros(omega.shape)
    for squared_return, is_valid in zip(
        squared_returns.T[:, :, None], valid_mask.T[:, :, None]
    ):
        log_likelihood -= 0.5 * is_valid * (np.log(h) + squared_return / h)
        h = np.where(is_valid, omega + alpha * squared_return + beta * h, h)
    best_idx = log_likelihood.argmax(axis=1, keepdims=True)
    fields = np.broadcast_arrays(variance, alpha, beta, log_likelihood, np.sqrt(h))
    return [np.take_along_axis(field, best_idx, axis=1) for field in fields]


def fit_garch(returns: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Fit each row of ``returns`` and return its variance, alpha, beta, log-likelihood and next-day volatility."""
    squared_returns = returns**2
    fit = _select_best_fit(squared_returns, valid_mask, *_GRID)
    for refinement in range(1, _REFINEMENTS + 1):
        step = _GRID_STEP / 2**refinement
        alpha = fit[1] + step * _REFINEMENT_OFFSETS[0]
        beta = fit[2] + step * _REFINEMENT_OFFSETS[1]
        feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        fit = _select_best_fit(
            squared_returns,
            valid_mask,
            np.where(feasible, alpha, fit[1]),
            np.where(feasible, beta, fit[2]),
        )
    return np.hstack(fit)


@F.arrow_udf(_FIT_SCHEMA)
def _fit_garch_udf(series: pa.Array) -> pa.Array:
    batch_starts = range(0, len(series), _SYMBOLS_PER_BATCH)
    fits = np.vstack(
        [
            fit_garch(*to_padded_matrix(series.slice(start, _SYMBOLS_PER_BATCH)))
            for start in batch_starts
        ]
    )
    return pa.StructArray.from_arrays(list(fits.T), _FIT_SCHEMA.names)


def conditional_volatility(returns: DataFrame) -> DataFrame:
    """Fit GARCH and forecast next-day volatility for each symbol with at least 60 non-null returns, not all zero."""
    sorted_returns = F.sort_array(F.collect_list(F.struct("date", "daily_return")))[
        "daily_return"
    ]
    series = returns.groupBy("symbol").agg(
        F.count("*").alias("days"),
        F.bool_or(F.col("daily_return") != 0).alias("moves"),
        sorted_returns.alias("returns"),
    )
    eligible = series.filter((F.col("days") >= MIN_DAYS) & F.col("moves"))
    return eligible.withColumn("fit", _fit_garch_udf("returns")).select(
        "symbol", "days", "fit.*"
    )
