"""Model training jobs. Each writes its ``model`` and, if it can be evaluated, ``quality`` metrics to a new folder.

Results are always computed from the reloaded model, so the saved model is the one that was evaluated.
"""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from barloom.dates import DateLike, DateRange, as_date
from barloom.jobs.reports import report_metrics
from barloom.models import anomalies, forecasts, industries, profiles
from barloom.operators.daily import SYMBOL_DAY_KEY, daily_returns, daily_summary
from barloom.sources.folders import write_folder
from barloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


def run_volatility_forecast(
    rows: DataFrame, cutoff: DateLike, folder: str
) -> DataFrame:
    """Train on the days before ``cutoff`` and forecast volatility for each day on or after it."""
    cutoff = as_date(cutoff)
    summary = materialize(
        daily_summary(rows).select(
            *SYMBOL_DAY_KEY, "volatility", "daily_return", "bar_count"
        )
    )
    features = materialize(forecasts.build_features(summary, "volatility"))
    test_features = DateRange(start=cutoff).select(features)
    try:
        forecasts.train_volatility_model(features, cutoff).save(f"{folder}/model")
    except forecasts.NoTrainingDataError as exc:
        log.warning("no volatility model is saved: %s", exc)
        return forecasts.baseline_forecast(test_features)
    predictions = forecasts.forecast_volatility(
        LinearRegressionModel.load(f"{folder}/model"), test_features
    )
    report_metrics(
        forecasts.evaluate_forecasts(predictions, summary, cutoff),
        f"{folder}/quality",
        "volatility forecast",
    )
    return predictions


def run_move_classifier(rows: DataFrame, cutoff: DateLike, folder: str) -> DataFrame:
    """Train on the days before ``cutoff`` and predict the probability of a large move for each day on or after it."""
    cutoff = as_date(cutoff)
    features = materialize(
        forecasts.build_features(daily_summary(rows), "daily_return")
    )
    test_features = DateRange(start=cutoff).select(features)
    try:
        forecasts.train_move_model(features, cutoff).save(f"{folder}/model")
    except forecasts.NoTrainingDataError as exc:
        log.warning("no large move model is saved: %s", exc)
        return forecasts.baseline_scores(test_features)
    predictions = forecasts.score_moves(
        LogisticRegressionModel.load(f"{folder}/model"), test_features
    )
    report_metrics(
        forecasts.evaluate_move_scores(predictions),
        f"{folder}/quality",
        "large move classifier",
    )
    return predictions


def run_profile_clustering(
    rows: DataFrame, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster symbols by volume profile and save the cluster centroids as the model."""
    clustered = profiles.cluster_profiles(
        profiles.build_volume_profiles(rows), num_clusters
    )
    return profiles.distances_to_centroid(
        clustered,
        write_folder(profiles.compute_centroids(clustered), f"{folder}/model"),
    )


def run_industry_inference(
    rows: DataFrame, members: DataFrame, folder: str
) -> DataFrame:
    """Train on the industries in ``members``, holding out every fifth symbol of each, and predict for all symbols."""
    returns = materialize(daily_returns(rows).select(*SYMBOL_DAY_KEY, "daily_return"))
    labels, moves = run_concurrently(
        rows.sparkSession,
        lambda: materialize(industries.label_symbols(returns, members)),
        lambda: materialize(industries.relative_moves(returns)),
    )
    model = write_folder(
        industries.train_industry_model(moves, labels), f"{folder}/model"
    )
    predictions = materialize(industries.predict_industries(model, moves, labels))
    report_metrics(
        industries.holdout_accuracy(predictions),
        f"{folder}/quality",
        "industry inference",
    )
    return predictions


def run_anomaly_scoring(rows: DataFrame, folder: str) -> DataFrame:
    """Fit a baseline for each symbol and score every bar against it."""
    features = materialize(anomalies.extract_bar_features(rows))
    return anomalies.score_bars(
        features, write_folder(anomalies.fit_baseline(features), f"{folder}/model")
    )
