"""Arbitrage-free implied volatility surfaces.

Uses the SSVI model from Gatheral and Jacquier, "Arbitrage-free SVI volatility surfaces" (2014). At log-moneyness k
the total variance is

    w = theta / 2 * (1 + rho * phi * k + sqrt((phi * k + rho)**2 + 1 - rho**2)),  phi = eta / sqrt(theta * (1 + theta))

where theta is an expiry's at-the-money total variance. The surface is free of butterfly and calendar arbitrage if theta
is non-decreasing in expiry and ``eta * (1 + |rho|) <= 2``. The fit only considers parameters that meet both conditions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barloom.functions.times import timestamp_at_second
from barloom.market import SESSION_LENGTH, SESSION_OPEN
from barloom.models.arrays import flatten_lists, lengths
from barloom.models.black_scholes import years_to_expiry
from barloom.operators.bars import with_date
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import join_lookup
from barloom.schemas import DOUBLE, schema
from barloom.workspace import materialize

# The grid search caps the absolute skew. Each iteration recentres the grid on the best point and halves its width.
_MAX_SKEW = 0.95
_NUM_ITERATIONS = 8
_GRID = np.array(np.meshgrid(np.linspace(-1, 1, 7), np.linspace(-1, 1, 7))).reshape(
    2, -1, 1
)

# Weak regularization towards a flat smile, which determines the shape on days with too few quotes to identify it.
_FLATNESS_PENALTY = 1e-5

_FIT_SCHEMA = schema(skew=DOUBLE, curvature=DOUBLE, atm_variances=ArrayType(DOUBLE))


def total_variance(k, theta, rho, eta):
    """Compute the SSVI total variance. Accepts NumPy arrays or Spark columns."""
    phi_k = eta / (theta * (1 + theta)) ** 0.5 * k
    return theta / 2 * (1 + rho * phi_k + ((phi_k + rho) ** 2 + 1 - rho**2) ** 0.5)


def _isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``values``, using the pool adjacent violators algorithm."""
    pools = []
    for value, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_size = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((value, weight, size))
    return np.array([value for value, _, size in pools for _ in range(size)])


def fit_surface(
    years: np.ndarray, k: np.ndarray, vol: np.ndarray, weight: np.ndarray
) -> dict:
    """Fit one day's quotes by weighted least squares in log variance, alternating shape and ATM variance updates."""
    expiry_idx = np.unique(years, return_inverse=True)[1]
    weight = weight / weight.sum()
    expiry_weight = np.bincount(expiry_idx, weight)
    observed = np.log(vol**2 * years)

    def update_log_theta(log_theta: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        return _isotonic_regression(
            log_theta + np.bincount(expiry_idx, weight * residuals) / expiry_weight,
            expiry_weight,
        )

    log_theta = update_log_theta(np.zeros(len(expiry_weight)), observed)
    rho, eta_ratio, radius = 0.0, 0.5, 1.0
    for _ in range(_NUM_ITERATIONS):
        rhos = np.clip(rho + radius * _GRID[0], -_MAX_SKEW, _MAX_SKEW)
        eta_ratios = np.clip(eta_ratio + radius / 2 * _GRID[1], 0, 1)
        etas = 2 * eta_ratios / (1 + np.abs(rhos))
        residuals = observed - np.log(
            total_variance(k, np.exp(log_theta)[expiry_idx], rhos, etas)
        )
        best_idx = np.argmin(
            residuals**2 @ weight
            + _FLATNESS_PENALTY * (rhos**2 + eta_ratios**2).ravel()
        )
        rho = rhos[best_idx, 0]
        eta_ratio = eta_ratios[best_idx, 0]
        eta = etas[best_idx, 0]
        radius = radius / 2
        log_theta = update_log_theta(log_theta, residuals[best_idx])
    return {"skew": rho, "curvature": eta, "atm_variances": np.exp(log_theta)}


@F.arrow_udf(_FIT_SCHEMA)
def _fit_surface_udf(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        offsets = np.cumsum(lengths(columns[0]))[:-1]
        yield pa.array(
            [
                fit_surface(*day)
                for day in zip(
                    *[np.split(flatten_lists(column), offsets) for column in columns]
                )
            ]
        )


def bin_quotes(quotes: DataFrame, band_width: float) -> DataFrame:
    """Average each expiry's quotes into log-moneyness bins for fitting, including quotes far from the money."""
    k = F.col("log_moneyness")
    years = F.col("years")
    vol = F.col("market_vol")
    # Downweight quotes far from the money, where prices carry little information about volatility.
    weight = F.sqrt("quotes") / (1 + k * k / (vol * vol * years))
    return quotes.groupBy(*SYMBOL_DAY_KEY, "expiry", years, F.rint(k / band_width)).agg(
        (F.sum(weight * k) / F.sum(weight)).alias("k"),
        (F.sum(weight * vol) / F.sum(weight)).alias("vol"),
        F.sum(weight).alias("weight"),
    )


def fit_volatility_surfaces(
    implied_vols: DataFrame, band_width: float = 0.005
) -> DataFrame:
    """Fit a surface to the option bars' implied volatilities per underlying and day, and evaluate it at quoted strikes.

    ``market_vol`` is the median implied volatility of the strike's bars, across calls, puts and all exchanges.
    Moneyness is relative to the day's median ``spot``, and ``years`` is measured from mid-session. ``skew`` (rho),
    ``curvature`` (eta) and ``atm_variance`` (theta) define the surface at any other strike.

    Strikes are grouped into log-moneyness bins of width ``band_width`` for fitting. Strikes have ten digits, so an
    expiry has at most ``23 / band_width`` bins.
    """
    strikes = materialize(
        with_date(implied_vols)
        .groupBy(*SYMBOL_DAY_KEY, "expiry", "strike")
        .agg(
            F.percentile_approx("implied_vol", 0.5).alias("market_vol"),
            F.percentile_approx(
                F.when(F.col("implied_vol").isNotNull(), F.col("spot")), 0.5
            ).alias("quoted_spot"),
            F.count("implied_vol").alias("quotes"),
        )
        .filter(F.col("quotes") > 0)
    )
    spots = strikes.groupBy(SYMBOL_DAY_KEY).agg(
        F.percentile_approx("quoted_spot", 0.5).alias("spot")
    )
    k = F.col("log_moneyness")
    years = F.col("years")
    vol = F.col("market_vol")
    quotes = join_lookup(strikes, spots, SYMBOL_DAY_KEY).withColumns(
        {
            "years": years_to_expiry(
                timestamp_at_second("date", SESSION_OPEN + SESSION_LENGTH // 2)
            ),
            "log_moneyness": F.log(F.col("strike") / F.col("spot")),
        }
    )

    # Fitting is CPU-intensive relative to its input size, so partition by core count rather than data size.
    num_partitions = implied_vols.sparkSession.sparkContext.defaultParallelism
    points = bin_quotes(quotes, band_width).repartition(num_partitions, *SYMBOL_DAY_KEY)
    daily_points = points.groupBy(SYMBOL_DAY_KEY).agg(
        F.sort_array(F.collect_list(F.struct(years, "k", "vol", "weight"))).alias(
            "points"
        ),
        F.sort_array(F.collect_set("expiry")).alias("expiries"),
    )
    fits = daily_points.withColumn(
        "fit",
        _fit_surface_udf("points.years", "points.k", "points.vol", "points.weight"),
    )
    slices = fits.select(
        *SYMBOL_DAY_KEY,
        "fit.skew",
        "fit.curvature",
        F.inline(F.arrays_zip("expiries", "fit.atm_variances")).alias(
            "expiry", "atm_variance"
        ),
    )
    fitted_vol = F.sqrt(
        total_variance(k, F.col("atm_variance"), F.col("skew"), F.col("curvature"))
        / years
    )
    return quotes.join(slices, [*SYMBOL_DAY_KEY, "expiry"]).select(
        *SYMBOL_DAY_KEY,
        *["expiry", "strike", "spot", years, k, "quotes", vol],
        fitted_vol.alias("fitted_vol"),
        *["atm_variance", "skew", "curvature"],
    )
