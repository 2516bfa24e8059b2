"""Tests for implied volatility against a reference pricer, and for fitted surfaces against known parameters."""

import datetime as dt
import math

import numpy as np
import pytest

from barloom.models import black_scholes, surface
from barloom.plans import derivatives
from tests.builders import make_bar, table
from tests.comparison import query_to_pandas


def price_option(opt_type, spot, strike, years, vol):
    sign = 1 if opt_type == "CE" else -1
    total_vol = vol * math.sqrt(years)
    d1 = math.log(spot / strike) / total_vol + total_vol / 2
    cdf_values = [math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - total_vol)]
    return sign * (spot * cdf_values[0] - strike * cdf_values[1])


def test_normal_cdf():
    x = np.linspace(-45, 45, 20_001)
    np.testing.assert_allclose(
        black_scholes.normal_cdf(x),
        [math.erfc(-z / math.sqrt(2)) / 2 for z in x],
        0,
        1e-15,
    )


def test_solver_recovers_volatility_across_full_range():
    rng, count = np.random.default_rng(0), 20_000
    spot = 10 ** rng.uniform(0, 5, count)
    strike = spot * np.exp(rng.normal(0, 0.5, count))
    years = 10 ** rng.uniform(-5.5, 0.5, count)
    vol = 10 ** rng.uniform(-2, math.log10(5), count)
    otm_types = np.where(strike > spot, "CE", "PE")
    prices = np.array(
        [price_option(*option) for option in zip(otm_types, spot, strike, years, vol)]
    )
    implied_vol = black_scholes.solve_volatility(spot, strike, years, prices)
    is_solved = np.isfinite(implied_vol)
    assert is_solved.sum() > 4000
    np.testing.assert_allclose(implied_vol[is_solved], vol[is_solved], rtol=1e-9)


@pytest.mark.parametrize("market", ["medium_market", "odd_market"])
def test_every_option_bar_is_solved_or_out_of_range(spark, request, market):
    data_dir = request.getfixturevalue(market)
    bars = query_to_pandas(
        """SELECT o.exchange, o.symbol, expiry, strike, opt_type, o.timestamp, s.close AS spot, o.close
           FROM option_bars o ASOF LEFT JOIN equity_bars s
               ON o.symbol = s.symbol AND o.date = s.date AND o.timestamp >= s.timestamp
           WHERE opt_type IN ('CE', 'PE') ORDER BY ALL""",
        data_dir,
    )
    result = derivatives.implied_volatility(spark, data_dir)
    result = result.orderBy(result.columns).toArrow().to_pandas()
    assert result.drop(columns="implied_vol").equals(bars.drop(columns="close"))
    assert result.implied_vol.notna().sum() > 100
    for option, vol in zip(bars.itertuples(), result.implied_vol):
        years = (
            dt.datetime.combine(option.expiry, dt.time(15, 30)) - option.timestamp
        ) / dt.timedelta(days=365)
        params = (option.opt_type, option.spot, float(option.strike), years)
        is_priceable = all(param > 0 for param in params[1:])
        if (
            is_priceable
            and price_option(*params, 0.01) + 0.001
            < option.close
            < price_option(*params, 5) - 0.001
        ):
            assert (
                price_option(*params, vol * (1 - 1e-8))
                < option.close
                < price_option(*params, vol * (1 + 1e-8))
            )
        else:
            assert math.isnan(vol)


def test_known_surface_is_recovered_from_prices(spark):
    timestamp = dt.datetime(2024, 1, 2, 12, 22, 30)
    rho = -0.45
    eta = 0.9
    options = []
    for expiry, atm_vol in [
        (dt.date(2024, 1, 25), 0.3),
        (dt.date(2024, 2, 29), 0.26),
        (dt.date(2024, 3, 28), 0.25),
    ]:
        years = (
            dt.datetime.combine(expiry, dt.time(15, 30)) - timestamp
        ) / dt.timedelta(days=365)
        for strike in range(800, 1250, 25):
            vol = math.sqrt(
                surface.total_variance(
                    math.log(strike / 1000), atm_vol**2 * years, rho, eta
                )
                / years
            )
            for opt_type in ("CE", "PE"):
                contract = {
                    "expiry": expiry,
                    "strike": str(strike),
                    "opt_type": opt_type,
                }
                options.append(
                    make_bar(
                        "A",
                        timestamp,
                        price_option(opt_type, 1000, strike, years, vol),
                        **contract,
                    )
                )
    equity_df = table(spark, "equity_1min", [make_bar("A", timestamp, 1000)])
    implied_vol_df = black_scholes.implied_volatility(
        table(spark, "options_1min", options), equity_df
    )
    fit = surface.fit_volatility_surfaces(implied_vol_df).toArrow().to_pandas()
    assert len(fit) == len(options) / 2
    np.testing.assert_allclose(fit.fitted_vol, fit.market_vol, atol=0.002)
    np.testing.assert_allclose(fit["skew"], rho, atol=0.03)
    np.testing.assert_allclose(fit.curvature, eta, atol=0.03)


def test_extreme_strikes_stay_in_separate_bins(spark):
    common_exprs = [
        "'A' AS symbol",
        "current_date() AS date",
        "current_date() AS expiry",
        "1D AS years",
        "1 AS quotes",
    ]
    moneyness_expr = "explode(array(-9D, -4, 0, 0.001, 4, 9)) AS log_moneyness"
    quotes_df = spark.range(1).selectExpr(
        *common_exprs, "2D AS market_vol", moneyness_expr
    )
    points = sorted(
        row.k for row in surface.bin_quotes(quotes_df, band_width=0.005).collect()
    )
    assert points == pytest.approx([-9, -4, 0.0005, 4, 9])


@pytest.mark.parametrize("market", ["medium_market", "odd_market"])
def test_fitted_surfaces_are_arbitrage_free(spark, request, market):
    fit = (
        derivatives.volatility_surface_fit(spark, request.getfixturevalue(market))
        .toArrow()
        .to_pandas()
    )
    assert (fit.fitted_vol > 0).all() and not fit.duplicated(
        ["symbol", "date", "expiry", "strike"]
    ).any()
    if market == "medium_market":
        assert (fit.fitted_vol / fit.market_vol - 1).abs().median() < 0.05

    strikes = np.linspace(0.4, 2.5, 85)
    expiries = fit.drop_duplicates(["symbol", "date", "expiry"]).sort_values("expiry")
    for _, surface_params in expiries.groupby(["symbol", "date"])[
        ["atm_variance", "skew", "curvature"]
    ]:
        variances = [
            surface.total_variance(np.log(strikes), *params)
            for params in surface_params.values
        ]
        call_prices = np.array(
            [
                [
                    price_option("CE", 1, k, 1, math.sqrt(w))
                    for k, w in zip(strikes, row)
                ]
                for row in variances
            ]
        )
        assert (
            np.diff(call_prices, 2, axis=1) > -1e-12
        ).all(), "a butterfly has a negative price"
        assert (
            np.diff(call_prices, axis=0) > -1e-12
        ).all(), "a calendar spread has a negative price"
