"""Anomaly scoring for bars against a per-symbol baseline.

The baseline is the median and spread of three features. Quantiles are robust to the outliers being detected, and
quantile sketches merge across tasks, so a heavily traded symbol's rows are never shuffled to a single task.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.times import seconds_between
from barloom.market import MINUTE
from barloom.operators.bars import get_current_bars
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import join_lookup
from barloom.operators.quality import has_bad_range, has_nonpositive_price

# Minimum spread per feature, which keeps scores finite for symbols with zero variance.
_MIN_SPREADS = {"price": 1e-4, "range": 1e-4, "volume": 0.25}

# The spread is the distance from the median to this quantile, scaled to the standard deviation of a normal distribution.
_UPPER_QUANTILE = 0.9
_SKETCH_ACCURACY = 1000

# A close this far (as a log ratio) from both adjacent closes is treated as a bad print if those two are consistent.
_MIN_SPIKE = 0.1

# Minimum score for a bar with invalid prices.
_INVALID_PRICE_SCORE = 100.0


def extract_bar_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``price``, ``range`` and ``volume`` features and its ``impossible`` and ``spike`` flags.

    ``price`` is the absolute log return divided by the square root of elapsed minutes. It takes the smaller of the
    values from the day's previous two closes, so the bar after a bad print isn't flagged too. The first bar of a day is
    measured from its own open.
    """
    day_window = Window.partitionBy(SYMBOL_DAY_KEY).orderBy("timestamp")
    log_close = F.col("level")

    def scaled_return(lag: int) -> Column:
        minutes = (
            seconds_between(F.lag("timestamp", lag).over(day_window), "timestamp")
            / MINUTE
        )
        return F.abs(log_close - F.lag(log_close, lag).over(day_window)) / F.sqrt(
            F.greatest(minutes, F.lit(1.0))
        )

    intrabar_return = F.abs(log_close - F.log("open"))
    log_prev, log_next = (
        F.coalesce(F.lag(log_close, offset).over(day_window), F.log("open"))
        for offset in (1, -1)
    )
    jump_size = F.least(F.abs(log_close - log_prev), F.abs(log_close - log_next))
    return (
        get_current_bars(bars)
        .withColumn("level", F.log("close"))
        .select(
            "symbol",
            "timestamp",
            "close",
            F.least(
                scaled_return(1), F.coalesce(scaled_return(2), intrabar_return)
            ).alias("price"),
            F.abs(F.log("high") - F.log("low")).alias("range"),
            F.log1p("volume").alias("volume"),
            (has_bad_range() | has_nonpositive_price()).alias("impossible"),
            (
                (jump_size > _MIN_SPIKE) & (F.abs(log_next - log_prev) < jump_size / 2)
            ).alias("spike"),
        )
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Compute ``FEATURE_median`` and ``FEATURE_spread`` per symbol and feature, excluding bars with invalid prices."""
    agg_exprs = []
    for name, floor in _MIN_SPREADS.items():
        quantiles = F.percentile_approx(name, [0.5, _UPPER_QUANTILE], _SKETCH_ACCURACY)
        spread = (quantiles[1] - quantiles[0]) / NormalDist().inv_cdf(_UPPER_QUANTILE)
        agg_exprs += [
            quantiles[0].alias(f"{name}_median"),
            F.greatest(spread, F.lit(floor)).alias(f"{name}_spread"),
        ]
    return features.filter(~F.col("impossible")).groupBy("symbol").agg(*agg_exprs)


def score_bars(
    features: DataFrame, baseline: DataFrame, threshold: float = 6
) -> DataFrame:
    """Compute a robust z-score per feature, floored at zero. ``score`` is the maximum, used to rank bars for review.

    ``verdict`` is ``feed_error`` for invalid prices and for spikes scoring at least ``threshold``,
    ``unusual_trading`` for other bars that reach the threshold, and ``normal`` otherwise.
    """
    scores = {
        f"{name}_score": F.greatest(
            (F.col(name) - F.col(f"{name}_median")) / F.col(f"{name}_spread"),
            F.lit(0.0),
        )
        for name in _MIN_SPREADS
    }
    is_anomalous = F.col("score") >= threshold
    verdict = (
        F.when(F.col("impossible") | (is_anomalous & F.col("spike")), "feed_error")
        .when(is_anomalous, "unusual_trading")
        .otherwise("normal")
    )
    return (
        join_lookup(features, baseline, ["symbol"], "left")
        .withColumns(scores)
        .withColumn(
            "score",
            F.greatest(*scores, F.when(F.col("impossible"), _INVALID_PRICE_SCORE)),
        )
        .select(
            "symbol", "timestamp", "close", *scores, "score", verdict.alias("verdict")
        )
    )
