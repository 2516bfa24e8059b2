"""Tests for model accuracy on held-out data and for data leakage during training."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.jobs import training
from barloom.plans import learning
from barloom.plans.inputs import read_broad_index, read_equity_rows
from tests.builders import make_bar, make_equity_df, values
from tests.comparison import query_to_pandas

CUTOFF = "2024-03-15"


def to_sorted_pandas(df, *columns) -> pd.DataFrame:
    return df.orderBy(*columns).toArrow().to_pandas()


def get_prediction_days(target: str, data_dir: str) -> pd.DataFrame:
    return query_to_pandas(
        f"""SELECT symbol, date, {target}, lag({target}) OVER w AS previous_{target}
            FROM equity_days WHERE {target} IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)
            QUALIFY row_number() OVER w > 5 AND date >= '{CUTOFF}' ORDER BY ALL""",
        data_dir,
    )


@pytest.mark.parametrize(
    "market", ["small_market", "medium_market", "large_market", "odd_market"]
)
def test_volatility_forecast_outperforms_baselines(spark, request, market, tmp_path):
    data_dir = request.getfixturevalue(market)
    result = to_sorted_pandas(
        learning.volatility_forecast(spark, data_dir, folder=str(tmp_path)),
        "symbol",
        "date",
    )
    assert result.drop(columns="forecast").equals(
        get_prediction_days("volatility", data_dir)
    )
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()

    median = query_to_pandas(
        f"SELECT median(volatility) FROM equity_days WHERE date < '{CUTOFF}'", data_dir
    ).iat[0, 0]
    predictions = (result.forecast, result.previous_volatility, median)
    errors = [
        (prediction - result.volatility).abs().mean() for prediction in predictions
    ]
    assert values(spark.read.parquet(str(tmp_path / "run-1/quality"))) == [
        pytest.approx((len(result), *errors))
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert errors[0] < errors[2] or market != "large_market"


@pytest.mark.parametrize("market", ["large_market", "odd_market"])
def test_large_move_classifier_auc_and_calibration(spark, request, market, tmp_path):
    data_dir = request.getfixturevalue(market)
    result = to_sorted_pandas(
        learning.large_move_classifier(spark, data_dir, folder=str(tmp_path)),
        "symbol",
        "date",
    )
    expected = get_prediction_days("daily_return", data_dir)
    assert result[["symbol", "date"]].equals(expected[["symbol", "date"]])
    assert (
        result.large_move == (expected.daily_return.abs() >= 2)
    ).all() and result.probability.between(0, 1).all()

    positives = result.large_move.sum()
    auc = (
        result.probability.rank()[result.large_move].mean() - (positives + 1) / 2
    ) / (len(result) - positives)
    assert spark.read.parquet(
        str(tmp_path / "run-1/quality")
    ).first().area_under_roc == pytest.approx(auc, abs=0.002)
    if market == "large_market":
        assert auc >= 0.62
        assert abs(result.probability.mean() - result.large_move.mean()) < 0.05


@pytest.mark.parametrize(
    "job", [training.run_volatility_forecast, training.run_move_classifier]
)
def test_predictions_do_not_use_same_day_or_future_data(
    spark, small_market, job, tmp_path
):
    bars_df = read_equity_rows(spark, small_market)
    perturbation = F.when(
        F.col("timestamp").cast("date") >= "2024-03-20", 1 + F.minute("timestamp") / 100
    ).otherwise(1)
    predictions = [
        to_sorted_pandas(
            job(df, CUTOFF, str(tmp_path / name)).where("date <= '2024-03-20'"),
            "symbol",
            "date",
        ).iloc[:, -1]
        for name, df in {
            "real": bars_df,
            "shaken": bars_df.withColumn("close", F.col("close") * perturbation),
        }.items()
    ]
    assert len(predictions[0]) > 30
    np.testing.assert_allclose(*predictions, rtol=1e-6)


@pytest.mark.parametrize(
    "cutoff", ["2024-01-03", "2024-01-08"], ids=["no training days", "only flat days"]
)
@pytest.mark.parametrize(
    "job", [training.run_volatility_forecast, training.run_move_classifier]
)
def test_predictions_with_empty_or_constant_training_data(spark, job, cutoff, tmp_path):
    bars_df = make_equity_df(
        spark, *[make_bar("A", f"2024-01-{day:02} 09:15", 5) for day in range(1, 10)]
    )
    predictions = [
        row[-1]
        for row in job(bars_df, cutoff, str(tmp_path))
        .where("date >= '2024-01-08'")
        .collect()
    ]
    assert len(predictions) == 2 and all(
        0 <= prediction <= 1 for prediction in predictions
    )


@pytest.mark.parametrize("market", ["small_market", "large_market", "odd_market"])
def test_volume_profile_clusters(spark, request, market, tmp_path):
    data_dir = request.getfixturevalue(market)
    volumes = query_to_pandas(
        """SELECT symbol, time_bucket(INTERVAL 15 MINUTE, timestamp)::TIME AS slot, sum(volume)::BIGINT AS volume
           FROM equity_bars WHERE slot BETWEEN '09:15' AND '15:15' GROUP BY ALL""",
        data_dir,
    ).pivot_table(
        index="symbol", columns="slot", values="volume", aggfunc="sum", fill_value=0
    )
    result = to_sorted_pandas(
        learning.volume_profile_clusters(spark, data_dir, folder=str(tmp_path)),
        "symbol",
    )
    assert dict(zip(result.symbol, result.session_volume)) == dict(volumes.sum(axis=1))

    profiles = volumes.values / volumes.values.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)
    saved_model = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "run-1/model")), "cluster"
    )
    np.testing.assert_allclose(np.vstack(saved_model.mean_profile).sum(axis=1), [1] * 4)
    if market == "large_market":
        assert (result.distance**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_each_distinct_profile_gets_its_own_cluster(spark, kinds, tmp_path):
    hours = [10] * 300 + list(range(11, 10 + kinds))
    bars_df = make_equity_df(
        spark,
        *[
            make_bar(f"S{n}", f"2024-01-02 {hour}:00", 1)
            for n, hour in enumerate(hours)
        ],
    )
    result = training.run_profile_clustering(bars_df, str(tmp_path))
    assert values(result.select("cluster", "distance").distinct()) == [
        (cluster, 0) for cluster in range(kinds)
    ]


@pytest.mark.parametrize("market", ["large_market", "odd_market"])
def test_industry_inference(spark, request, market, tmp_path):
    data_dir = request.getfixturevalue(market)
    expected = query_to_pandas(
        """SELECT symbol, industry AS listed_industry,
               industry IS NOT NULL AND row_number() OVER (PARTITION BY industry ORDER BY symbol) % 5 = 0 AS held_out
           FROM (SELECT DISTINCT symbol FROM equity_1min) LEFT JOIN broad USING (symbol) ORDER BY symbol""",
        data_dir,
    )
    result = to_sorted_pandas(
        learning.industry_inference(spark, data_dir, folder=str(tmp_path)), "symbol"
    )
    assert result.drop(columns="predicted_industry").equals(expected)
    assert set(result.predicted_industry) <= set(
        result.listed_industry[~result.held_out].dropna()
    )
    is_correct = (result.predicted_industry == result.listed_industry)[result.held_out]
    assert values(spark.read.parquet(str(tmp_path / "run-1/quality"))) == [
        pytest.approx((len(is_correct), is_correct.mean()))
    ]
    assert is_correct.mean() >= 0.85 or market != "large_market"


def test_held_out_symbols_are_excluded_from_training(spark, medium_market, tmp_path):
    bars_df = read_equity_rows(spark, medium_market)
    constituents_df = read_broad_index(spark, medium_market)
    result = training.run_industry_inference(
        bars_df, constituents_df, str(tmp_path / "real")
    )
    held_out = [row.symbol for row in result.where("held_out").collect()]

    # Add a date that only the held-out symbols have. It must not appear in the model.
    held_out_df = make_equity_df(
        spark,
        *[
            make_bar(symbol, f"2030-01-02 09:{n}", n)
            for symbol in held_out
            for n in (15, 16)
        ],
    )
    training.run_industry_inference(
        bars_df.unionByName(held_out_df), constituents_df, str(tmp_path / "extended")
    )
    assert (
        held_out
        and spark.read.parquet(str(tmp_path / "extended" / "model"))
        .where("date = '2030-01-02'")
        .isEmpty()
    )


def compute_garch_path(returns, alpha, beta):
    variance = h = sum(r * r for r in returns) / len(returns)
    log_likelihood = 0
    for r in returns:
        log_likelihood -= 0.5 * (math.log(h) + r * r / h)
        h = variance * (1 - alpha - beta) + alpha * r * r + beta * h
    return variance, log_likelihood, math.sqrt(h)


@pytest.mark.parametrize("market", ["medium_market", "odd_market"])
def test_garch_likelihood_matches_or_exceeds_grid_search(spark, request, market):
    data_dir = request.getfixturevalue(market)
    series = query_to_pandas(
        """SELECT symbol, list(daily_return ORDER BY date) AS returns FROM equity_days WHERE daily_return IS NOT NULL
           GROUP BY symbol HAVING count(*) >= 60 AND max(abs(daily_return)) > 0 ORDER BY symbol""",
        data_dir,
    )
    result = to_sorted_pandas(
        learning.conditional_volatility_fit(spark, data_dir), "symbol"
    )
    assert list(result.symbol) == list(series.symbol) != []
    grid = [
        (a / 20, b / 20)
        for a, b in itertools.product(range(20), repeat=2)
        if a + b < 20
    ]
    for fit, returns in zip(result.itertuples(), series.returns):
        assert (
            fit.days == len(returns)
            and min(fit.alpha, fit.beta) >= 0
            and fit.alpha + fit.beta <= 0.999
        )
        fit_stats = (fit.variance, fit.log_likelihood, fit.next_volatility)
        assert fit_stats == pytest.approx(
            compute_garch_path(returns, fit.alpha, fit.beta), rel=1e-10
        )
        assert (
            fit.log_likelihood
            >= max(compute_garch_path(returns.tolist(), *params)[1] for params in grid)
            - 1e-9
        )


def test_injected_anomalies_are_detected_and_classified(spark, tmp_path):
    rng = np.random.default_rng(0)
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.001, 300)))
    closes[200:] *= 1.05
    rows = [
        make_bar(
            "A",
            f"2024-01-02 {10 + n // 60}:{n % 60:02}",
            close,
            volume=int(rng.integers(500, 1500)),
        )
        for n, close in enumerate(closes)
    ]
    rows[50] |= {"close": closes[50] * 10, "high": closes[50] * 10}
    rows[100] |= {"low": 0.0}
    rows[150] |= {"volume": 10**6}
    rows += [make_bar("FLAT", f"2024-01-02 10:0{n}", 5) for n in range(5)] + [
        make_bar("ZERO", "2024-01-02 10:00", 0)
    ]
    result = to_sorted_pandas(
        training.run_anomaly_scoring(make_equity_df(spark, *rows), str(tmp_path)),
        "symbol",
        "timestamp",
    )
    assert np.isfinite(result.score).all()
    assert dict(result.verdict[result.verdict != "normal"]) == {
        50: "feed_error",
        100: "feed_error",
        150: "unusual_trading",
        200: "unusual_trading",
        305: "feed_error",
    }


def test_all_bars_are_scored_and_few_are_flagged(spark, medium_market):
    result = to_sorted_pandas(
        learning.bar_anomaly_scores(spark, medium_market), "symbol", "timestamp"
    )
    statement = "SELECT symbol, timestamp, close > 5 * open AS tenfold FROM equity_bars ORDER BY ALL"
    bars = query_to_pandas(statement, medium_market)
    assert result[["symbol", "timestamp"]].equals(bars[["symbol", "timestamp"]])
    assert set(result.verdict[bars.tenfold]) == {"feed_error"}
    assert (result.verdict != "normal").mean() < 0.02
