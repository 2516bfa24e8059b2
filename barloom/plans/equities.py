"""Equity indicators and market statistics."""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import backtest, cross_section, daily, intraday, series
from barloom.operators.bars import filter_symbols
from barloom.plans.inputs import (
    BarSelection,
    read_broad_index,
    read_equity_rows,
    read_narrow_index,
)
from barloom.sources.dataset import read_table


def _load_returns(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    return daily.non_null_returns(read_equity_rows(spark, data_dir, **selection))


def top_movers(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return cross_section.top_movers(_load_returns(spark, data_dir, **selection))


def industry_daily_returns(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute the mean return, rank, and best and worst symbols per industry and day."""
    return cross_section.industry_returns(
        _load_returns(spark, data_dir, **selection), read_broad_index(spark, data_dir)
    )


def market_breadth_index(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute advance/decline counts and an equal-weight index per index list and day."""
    constituents = read_table(spark, data_dir, "constituents")
    return cross_section.market_breadth(
        _load_returns(spark, data_dir, **selection), constituents
    )


def market_beta(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute each symbol's beta to the full narrow index's mean return. ``symbols`` filters only the output."""
    symbols = selection.pop("symbols", None)
    betas = cross_section.market_beta(
        _load_returns(spark, data_dir, **selection), read_narrow_index(spark, data_dir)
    )
    return filter_symbols(betas, symbols)


def overnight_gaps(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute overnight price gaps, which daily returns exclude."""
    return daily.overnight_gaps(read_equity_rows(spark, data_dir, **selection))


def realized_volatility(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute each symbol's daily and annualized 20-day realized volatility from minute returns."""
    return daily.realized_volatility(read_equity_rows(spark, data_dir, **selection))


def volume_spikes(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Find days on which a symbol traded more than three times its baseline volume."""
    return daily.volume_spikes(read_equity_rows(spark, data_dir, **selection))


def running_vwap(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute the running intraday VWAP, volume, high and low at each bar."""
    return intraday.running_vwap(read_equity_rows(spark, data_dir, **selection))


def intraday_volume_profile(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute each symbol's volume distribution across the trading session in 15-minute buckets."""
    return intraday.volume_profile(read_equity_rows(spark, data_dir, **selection))


def rolling_price_bands(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute Bollinger Bands at each bar: the 20-bar moving average plus or minus two standard deviations."""
    return series.price_bands(read_equity_rows(spark, data_dir, **selection))


def max_drawdown(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Find each symbol's largest peak-to-trough decline and when it recovered."""
    return series.max_drawdown(read_equity_rows(spark, data_dir, **selection))


def minute_macd(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD line and its 9-bar signal line at each bar."""
    return series.macd(read_equity_rows(spark, data_dir, **selection))


def breakout_backtest(
    spark: SparkSession,
    data_dir: str,
    range_minutes: Sequence[int] = (15, 30, 60),
    **selection: Unpack[BarSelection]
) -> DataFrame:
    """Backtest an opening-range breakout for each range length, returning all trades with cumulative P&L per symbol."""
    return backtest.opening_range_trades(
        read_equity_rows(spark, data_dir, **selection), range_minutes
    )
