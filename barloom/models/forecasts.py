"""Next-day volatility and large-move forecasts, trained on the pooled history of all symbols."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.daily import SYMBOL_DAY_KEY

MIN_HISTORY_DAYS = 5
LARGE_MOVE_PCT = 2

# Percentages are modelled as log(offset + magnitude). Features are capped so a bad print can't dominate the averages.
_OFFSET_PCT = 0.2
_CAP_PCT = 8.0

_RIDGE_PENALTY = 1e-3


class NoTrainingDataError(ValueError):
    """Raised when no symbol has enough history before the cutoff."""


def _log_magnitude(pct_col: str) -> Column:
    return F.when(
        F.col(pct_col).isNotNull(),
        F.log(_OFFSET_PCT + F.least(F.abs(pct_col), F.lit(_CAP_PCT))),
    )


def build_features(summary: DataFrame, target: str) -> DataFrame:
    """Build features for days with a non-null ``target`` and at least five prior values, the latest as ``previous``.

    ``features`` holds the symbol's mean log volatility, log absolute return and log bar count over the trailing day,
    week, month and full history. Every window frame ends on the previous day to prevent target leakage.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    frames = [
        symbol_window.rowsBetween(start, -1)
        for start in (-1, -5, -20, Window.unboundedPreceding)
    ]
    signals = {
        "log_volatility": _log_magnitude("volatility"),
        "log_move": _log_magnitude("daily_return"),
        "log_bars": F.log("bar_count"),
    }
    averages = [
        F.coalesce(F.avg(signal).over(frame), F.lit(0.0))
        for signal in signals
        for frame in frames
    ]
    features = summary.withColumns(signals).select(
        *SYMBOL_DAY_KEY,
        target,
        F.last(target, ignorenulls=True).over(frames[-1]).alias("previous"),
        F.count(target).over(frames[-1]).alias("earlier_days"),
        array_to_vector(F.array(*averages)).alias("features"),
    )
    return features.filter(
        F.col(target).isNotNull() & (F.col("earlier_days") >= MIN_HISTORY_DAYS)
    ).drop("earlier_days")


def _get_training_rows(
    features: DataFrame, cutoff: dt.date, label: Column
) -> DataFrame:
    rows = features.filter(F.col("date") < cutoff).select(
        "features", label.cast("double").alias("label")
    )
    if rows.isEmpty():
        raise NoTrainingDataError(
            f"no symbol has over {MIN_HISTORY_DAYS} usable days before {cutoff}"
        )
    return rows


def train_volatility_model(
    features: DataFrame, cutoff: dt.date
) -> LinearRegressionModel:
    """Regress log volatility on the features. Back-transforming approximates the median, which minimizes MAE."""
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    return regression.fit(
        _get_training_rows(features, cutoff, F.log(_OFFSET_PCT + F.abs("volatility")))
    )


def _select_forecast_with_actuals(df: DataFrame, forecast: Column) -> DataFrame:
    previous = F.col("previous").alias("previous_volatility")
    return df.select(
        *SYMBOL_DAY_KEY, "volatility", previous, forecast.alias("forecast")
    )


def forecast_volatility(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Return each day's ``forecast`` with its actual and previous volatility."""
    return _select_forecast_with_actuals(
        model.transform(features),
        F.greatest(F.exp("prediction") - _OFFSET_PCT, F.lit(0.0)),
    )


def baseline_forecast(features: DataFrame) -> DataFrame:
    """Carry the previous volatility forward, as a fallback for :func:`forecast_volatility` without training data."""
    return _select_forecast_with_actuals(features, F.abs("previous"))


def evaluate_forecasts(
    forecasts: DataFrame, summary: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the previous-day and training-median baselines."""
    training_median = (
        summary.filter(F.col("date") < cutoff).select(F.median("volatility")).scalar()
    )
    prediction_cols = {
        "model_mae": "forecast",
        "previous_day_mae": "previous_volatility",
        "median_mae": "training_median",
    }
    errors = [
        F.avg(F.abs(F.col(column) - F.col("volatility"))).alias(metric)
        for metric, column in prediction_cols.items()
    ]
    return forecasts.withColumn("training_median", training_median).agg(
        F.count("*").alias("days"), *errors
    )


def _is_large_move() -> Column:
    return F.abs("daily_return") >= LARGE_MOVE_PCT


def train_move_model(features: DataFrame, cutoff: dt.date) -> LogisticRegressionModel:
    """Fit a logistic regression for a move of 2% or more in either direction."""
    return LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
        _get_training_rows(features, cutoff, _is_large_move())
    )


def score_moves(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Return each day's actual ``large_move`` label and the predicted ``probability`` of a large move."""
    probability = vector_to_array("probability")[1]
    return model.transform(features).select(
        *SYMBOL_DAY_KEY,
        _is_large_move().alias("large_move"),
        probability.alias("probability"),
    )


def baseline_scores(features: DataFrame) -> DataFrame:
    """Assign every day a probability of 0.5, as a fallback for :func:`score_moves` without training data."""
    return features.select(
        *SYMBOL_DAY_KEY,
        _is_large_move().alias("large_move"),
        F.lit(0.5).alias("probability"),
    )


def evaluate_move_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and actual rates of large moves."""
    labelled = scores.withColumn("label", F.col("large_move").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("days"),
        F.lit(auc).alias("area_under_roc"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("large_move_share"),
    )
