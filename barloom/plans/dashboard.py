"""Queries for daily returns, volatility and their dashboard heatmaps."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from barloom.dates import DateLike
from barloom.jobs import publishing
from barloom.market import BROAD_LIST, NARROW_LIST
from barloom.operators import daily, dashboard_requests, heatmaps, sketches
from barloom.operators.bars import Symbols, filter_symbols
from barloom.operators.universe import (
    SymbolInput,
    with_classification,
    get_index_members,
    parse_watchlist,
    with_tile_sector,
)
from barloom.plans.inputs import (
    DASHBOARD_END,
    DASHBOARD_START,
    BarSelection,
    read_broad_index,
    read_equity_rows,
    read_latest_day_equity_rows,
    export_index_csvs,
    read_narrow_index,
)
from barloom.sources.dataset import read_table
from barloom.sources.index_lists import read_index_lists
from barloom.workspace import materialize, new_scratch_path


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
) -> DataFrame:
    """Compute the first close, last close and percent return per symbol and day, sorted by both."""
    equity_rows = read_equity_rows(
        spark, data_dir, start_date=start_date, end_date=end_date
    )
    return filter_symbols(daily.daily_returns(equity_rows), symbols).orderBy(
        daily.SYMBOL_DAY_KEY
    )


def daily_volatility(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
) -> DataFrame:
    """Compute the volatility of minute closes as a percentage of their mean, per symbol and day, sorted by both."""
    equity_rows = read_equity_rows(
        spark, data_dir, start_date=start_date, end_date=end_date
    )
    return filter_symbols(daily.daily_volatility(equity_rows), symbols).orderBy(
        daily.SYMBOL_DAY_KEY
    )


def daily_records_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    **selection: Unpack[BarSelection],
) -> DataFrame:
    """Export daily metrics for the broad index, or for ``symbols``, to ``folder/daily.json``, and read them back."""
    symbols = selection.pop("symbols", read_broad_index(spark, data_dir))
    path = f"{folder or new_scratch_path(spark, 'export')}/daily.json"
    return publishing.export_daily_records(
        read_equity_rows(spark, data_dir, **selection), symbols, path
    )


def average_return(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute each symbol's mean daily return and add its heatmap sector."""
    averages = heatmaps.average_returns(
        daily.daily_returns(read_equity_rows(spark, data_dir, **selection))
    )
    return with_tile_sector(averages, read_narrow_index(spark, data_dir))


def latest_snapshot(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute returns for the market's latest trading day and add each symbol's industry."""
    returns = daily.daily_returns(
        read_latest_day_equity_rows(spark, data_dir, **selection)
    )
    return with_classification(returns, read_broad_index(spark, data_dir), "industry")


def returns_heatmap(
    spark: SparkSession,
    data_dir: str,
    symbols: SymbolInput = "",
    start_date: DateLike | None = DASHBOARD_START,
    end_date: DateLike | None = DASHBOARD_END,
) -> DataFrame:
    """Build the returns heatmap tiles. ``symbols`` is comma-separated and defaults to the narrow index if blank."""
    members = read_narrow_index(spark, data_dir)
    returns = daily.daily_returns(
        read_equity_rows(spark, data_dir, start_date=start_date, end_date=end_date)
    )
    return heatmaps.return_tiles(
        filter_symbols(returns, parse_watchlist(symbols, members)), members
    )


def volatility_heatmap(
    spark: SparkSession,
    data_dir: str,
    symbols: SymbolInput = "",
    start_date: DateLike | None = DASHBOARD_START,
    end_date: DateLike | None = DASHBOARD_END,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Return the volatility grid cells, and publish the grid in wide format to ``folder/grid``.

    ``symbols`` is comma-separated and defaults to the narrow index if blank.
    """
    watchlist = parse_watchlist(symbols, read_narrow_index(spark, data_dir))
    equity_rows = read_equity_rows(
        spark, data_dir, start_date=start_date, end_date=end_date
    )
    return publishing.publish_volatility_grid(
        equity_rows, watchlist, f"{folder or new_scratch_path(spark, 'heatmap')}/grid"
    )


def volatility_matrix(
    spark: SparkSession,
    data_dir: str,
    symbols: SymbolInput = "",
    start_date: DateLike | None = DASHBOARD_START,
    end_date: DateLike | None = DASHBOARD_END,
) -> DataFrame:
    """Return the :func:`volatility_heatmap` grid pivoted to one row per symbol and one column per date."""
    volatility = daily.daily_volatility(
        read_equity_rows(spark, data_dir, start_date=start_date, end_date=end_date)
    )
    watchlist = parse_watchlist(symbols, read_narrow_index(spark, data_dir))
    return heatmaps.volatility_matrix(
        materialize(filter_symbols(volatility, watchlist))
    )


def industry_snapshot(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike | None = "2026-02-20",
    end_date: DateLike | None = "2026-02-20",
    *,
    symbols: Symbols = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute returns by industry for the narrow index, or for ``symbols``, on their last trading day in the range.

    The result is published to ``folder/snapshot``.
    """
    constituents = read_index_lists(
        spark, export_index_csvs(spark, data_dir, BROAD_LIST, NARROW_LIST)
    )
    watchlist = (
        get_index_members(constituents, NARROW_LIST) if symbols is None else symbols
    )
    equity_rows = read_latest_day_equity_rows(
        spark, data_dir, symbols=watchlist, start_date=start_date, end_date=end_date
    )
    path = f"{folder or new_scratch_path(spark, 'heatmap')}/snapshot"
    return publishing.publish_industry_snapshot(
        equity_rows, get_index_members(constituents, BROAD_LIST), path
    )


def sector_return_tree(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Compute average returns by sector, industry and symbol, both equal-weighted and weighted by traded value."""
    summary = daily.daily_summary(read_equity_rows(spark, data_dir, **selection))
    return heatmaps.sector_tree(summary, read_broad_index(spark, data_dir))


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Estimate percentiles of one-minute returns per industry and month, for colour scales that ignore outliers."""
    return sketches.return_quantiles(
        read_equity_rows(spark, data_dir, **selection),
        read_broad_index(spark, data_dir),
    )


def _read_request_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "heatmap_requests"),
        read_narrow_index(spark, data_dir),
        read_equity_rows(spark, data_dir),
    )


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols of each dashboard request, with their bar counts in the requested date range."""
    return dashboard_requests.requested_bar_counts(
        *_read_request_inputs(spark, data_dir)
    )


def requested_returns_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tiles for every returns heatmap request."""
    return dashboard_requests.requested_return_tiles(
        *_read_request_inputs(spark, data_dir)
    )


def requested_volatility_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cells for every volatility grid request."""
    return dashboard_requests.requested_volatility_cells(
        *_read_request_inputs(spark, data_dir)
    )
