"""Futures and options queries."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from barloom.dates import DateLike
from barloom.jobs.sketch_table import store_contract_sketches
from barloom.models import black_scholes, surface
from barloom.operators import futures, options, sketches
from barloom.plans.inputs import (
    BarSelection,
    read_equity_rows,
    read_futures_rows,
    read_option_rows,
)
from barloom.workspace import new_scratch_path


def futures_basis(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute each futures bar's premium over the latest spot price as of that minute."""
    return futures.basis(
        read_futures_rows(spark, data_dir, **selection),
        read_equity_rows(spark, data_dir, **selection),
    )


def continuous_futures(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Build a continuous minute series per symbol from its front contracts, back-adjusted at each roll."""
    return futures.continuous_series(read_futures_rows(spark, data_dir, **selection))


def futures_oi_buildup(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Classify each contract's daily open interest change as a buildup or unwinding of long or short positions."""
    return futures.open_interest_buildup(
        read_futures_rows(spark, data_dir, **selection)
    )


def option_chain(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Build end-of-day option chains, with calls and puts side by side."""
    return options.option_chain(read_option_rows(spark, data_dir, **selection))


def put_call_ratio(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute put/call ratios by volume and by open interest, per underlying and day."""
    return options.put_call_ratio(read_option_rows(spark, data_dir, **selection))


def option_max_pain(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Find the strike that minimizes the payout to option holders, per chain and day."""
    return options.max_pain(read_option_rows(spark, data_dir, **selection))


def atm_straddle(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute the implied move per chain and day: the at-the-money straddle price divided by the spot price."""
    return options.atm_straddle(
        read_option_rows(spark, data_dir, **selection),
        read_equity_rows(spark, data_dir, **selection),
    )


def implied_volatility(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute the Black-Scholes implied volatility from each option bar's close."""
    equity_rows = read_equity_rows(spark, data_dir, **selection)
    return black_scholes.implied_volatility(
        read_option_rows(spark, data_dir, **selection), equity_rows
    )


def volatility_surface_fit(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Fit a smooth, arbitrage-free volatility surface per underlying and day, and return it with the input quotes."""
    return surface.fit_volatility_surfaces(
        implied_volatility(spark, data_dir, **selection)
    )


def approx_active_contracts(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Estimate the distinct option contracts traded per day, month and overall, from daily sketches in ``folder``.

    Sketches are rebuilt from ``start_date`` onward. Those stored in ``folder`` by earlier runs are also included.
    """
    rows = read_option_rows(spark, data_dir, start_date=start_date)
    return sketches.estimate_active_contracts(
        store_contract_sketches(
            rows, folder or new_scratch_path(spark, "sketches")
        ).current()
    )
