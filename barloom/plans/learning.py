"""Statistical and machine learning queries on equity bars: peers, clusters, factors, forecasts and anomalies.

Queries that save a model create a new ``run-N`` subfolder of ``folder`` on each run, preserving earlier models.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.dates import DateLike
from barloom.jobs import training
from barloom.models import correlation, factors, garch, neighbours
from barloom.operators.daily import daily_returns, non_null_returns
from barloom.plans.inputs import read_broad_index, read_equity_rows
from barloom.sources.folders import next_run_folder
from barloom.workspace import new_scratch_path

# Default train/test split: models train on earlier days and predict from this date onward.
_DEFAULT_CUTOFF = "2024-03-15"


def _resolve_run_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    return next_run_folder(spark, folder or new_scratch_path(spark, purpose))


def industry_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each index constituent's top three industry peers by daily return correlation."""
    return correlation.find_industry_peers(
        daily_returns(read_equity_rows(spark, data_dir)),
        read_broad_index(spark, data_dir),
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly correlated symbols, regardless of industry."""
    return correlation.comovement_groups(
        daily_returns(read_equity_rows(spark, data_dir))
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours across the market by daily return similarity."""
    return neighbours.find_similar_symbols(
        factors.build_unit_vectors(non_null_returns(read_equity_rows(spark, data_dir)))
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor in daily returns."""
    return factors.market_factor(non_null_returns(read_equity_rows(spark, data_dir)))


def conditional_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's daily returns and forecast volatility one step ahead."""
    return garch.conditional_volatility(
        non_null_returns(read_equity_rows(spark, data_dir))
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = _DEFAULT_CUTOFF,
    *,
    folder: str | None = None
) -> DataFrame:
    """Forecast daily volatility from ``cutoff`` onward, saving the model and its error metrics in ``folder``."""
    folder = _resolve_run_folder(spark, folder, "forecast")
    return training.run_volatility_forecast(
        read_equity_rows(spark, data_dir), cutoff, folder
    )


def large_move_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = _DEFAULT_CUTOFF,
    *,
    folder: str | None = None
) -> DataFrame:
    """Predict the daily probability of a 2%+ move from ``cutoff`` onward, saving the model and metrics in ``folder``."""
    return training.run_move_classifier(
        read_equity_rows(spark, data_dir),
        cutoff,
        _resolve_run_folder(spark, folder, "moves"),
    )


def volume_profile_clusters(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Group symbols into four clusters by intraday volume profile, saving the mean profiles in ``folder``."""
    return training.run_profile_clustering(
        read_equity_rows(spark, data_dir),
        _resolve_run_folder(spark, folder, "profiles"),
    )


def industry_inference(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Predict each symbol's industry from its price moves, saving the model and its accuracy in ``folder``."""
    folder = _resolve_run_folder(spark, folder, "industries")
    return training.run_industry_inference(
        read_equity_rows(spark, data_dir), read_broad_index(spark, data_dir), folder
    )


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Score each bar against its symbol's baseline and flag likely feed errors, saving the baselines in ``folder``."""
    return training.run_anomaly_scoring(
        read_equity_rows(spark, data_dir),
        _resolve_run_folder(spark, folder, "anomalies"),
    )
