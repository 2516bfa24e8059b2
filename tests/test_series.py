"""Indicators that are computed week by week must match a single pass over the full history."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barloom.operators import series
from barloom.plans import equities, sql
from tests.builders import parse_timestamp, make_bar, make_equity_df, values
from tests.comparison import assert_same_table, query_to_pandas, run_sql
from tests.odd_market import write_market


@pytest.fixture(scope="module")
def uneven_market(tmp_path_factory):
    """Write a skewed dataset with one dense symbol, one sparse symbol and 30 short series with repeated prices."""
    rng = np.random.default_rng(0)
    start = parse_timestamp("2023-12-29 23:00")
    prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 6000)))
    prices[3000:3400] = 0
    rows = [
        make_bar("DENSE", start + dt.timedelta(seconds=47 * n), close)
        for n, close in enumerate(prices)
    ]
    rows += [
        make_bar("SPARSE", start + dt.timedelta(days=17 * n), close)
        for n, close in enumerate(prices[:45])
    ]
    for i in range(30):
        closes = rng.choice([-1.0, 5, 6, 7, 8], i + 1)
        rows += [
            make_bar(f"TIES{i}", start + dt.timedelta(days=2 * n), close)
            for n, close in enumerate(closes)
        ]
    return write_market(tmp_path_factory.mktemp("uneven"), {"equity_1min": rows})


@pytest.mark.parametrize("market", ["medium_market", "odd_market", "uneven_market"])
def test_macd_matches_pandas_ewm(spark, request, market):
    data_dir = request.getfixturevalue(market)
    bars = query_to_pandas(
        "SELECT symbol, timestamp, close FROM equity_bars ORDER BY ALL", data_dir
    )

    def compute_ema(column: pd.Series, span: int) -> pd.Series:
        return column.groupby(bars.symbol).transform(
            lambda history: history.ewm(span=span, adjust=False).mean()
        )

    result = (
        equities.minute_macd(spark, data_dir)
        .orderBy("symbol", "timestamp")
        .toArrow()
        .to_pandas()
    )
    fast_ema = compute_ema(bars.close, 12)
    slow_ema = compute_ema(bars.close, 26)
    assert result[["symbol", "timestamp"]].equals(bars[["symbol", "timestamp"]])
    np.testing.assert_allclose(result.ema_12, fast_ema, rtol=1e-11)
    np.testing.assert_allclose(result.ema_26, slow_ema, rtol=1e-11)
    tolerance = 1e-12 * bars.close.abs().groupby(bars.symbol).transform("max")
    assert ((result.macd - (fast_ema - slow_ema)).abs() <= tolerance).all()
    assert (
        (result.signal - compute_ema(fast_ema - slow_ema, 9)).abs() <= tolerance
    ).all()
    assert (result.groupby("symbol").first()[["macd", "signal"]] == 0).all(axis=None)


@pytest.mark.parametrize("name", ["rolling_price_bands", "max_drawdown"])
def test_indicators_match_sql_on_skewed_data(spark, uneven_market, name):
    result = getattr(equities, name)(spark, uneven_market)
    assert_same_table(
        result.toArrow(), run_sql(sql.load_statements()[name], uneven_market)
    )


def test_constant_closes_produce_zero_width_bands(spark):
    bars_df = make_equity_df(
        spark,
        *[
            make_bar("A", f"2024-01-{day:02} 09:15", 0.1 if day > 1 else 1e9)
            for day in range(1, 22)
        ],
    )
    assert values(series.price_bands(bars_df))[-1][2:] == (0.1, 0.1, 0.1, 0.1)


def test_macd_requires_distinct_spans(spark):
    with pytest.raises(ValueError, match="differ"):
        series.macd(make_equity_df(spark), 9, 26, 9)
