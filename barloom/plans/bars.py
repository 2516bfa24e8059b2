"""Queries for current and resampled bars."""

from collections.abc import Collection
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.dates import DateLike, DateRange, as_date
from barloom.jobs.adjusted_table import publish_adjusted_bars
from barloom.jobs.fetching import validate_requests
from barloom.market import CALENDAR_WIDTHS, HOME_EXCHANGE, INTRADAY_WIDTHS, MINUTE
from barloom.operators import history_requests, intraday, resample
from barloom.operators.bars import count_stored_bars
from barloom.plans.inputs import (
    BarSelection,
    read_bar_rows,
    read_equity_rows,
    read_futures_rows,
    read_option_rows,
)
from barloom.schemas import FUTURE_KEY, OPTION_KEY
from barloom.sources.dataset import read_table
from barloom.sources.folders import next_run_folder
from barloom.sources.warehouse import BAR_TABLE_SPECS, exchange_now
from barloom.workspace import new_scratch_path

_WHOLE_MINUTE_WIDTHS = tuple(
    name for name, duration in INTRADAY_WIDTHS.items() if duration >= MINUTE
)


def equity_latest(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Return the current equity bars: the last row inserted for each symbol and minute, regardless of exchange."""
    return BAR_TABLE_SPECS["equity_1min"].current(
        read_equity_rows(spark, data_dir, **selection)
    )


def futures_latest(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Return the current futures bars: the last row inserted for each symbol, expiry and minute."""
    return BAR_TABLE_SPECS["futures_1min"].current(
        read_futures_rows(spark, data_dir, **selection)
    )


def options_latest(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Return the current option bars: the last row inserted for each contract and minute."""
    return BAR_TABLE_SPECS["options_1min"].current(
        read_option_rows(spark, data_dir, **selection)
    )


def stored_bar_count(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Count the current equity bars per symbol."""
    return count_stored_bars(read_equity_rows(spark, data_dir, **selection))


def resample_intraday(
    spark: SparkSession,
    data_dir: str,
    widths: Collection[str] = _WHOLE_MINUTE_WIDTHS,
    **selection: Unpack[BarSelection],
) -> DataFrame:
    """Resample equity bars to fixed intervals aligned to the session open. ``s`` and ``30s`` are for sub-minute input."""
    return resample.resample_intraday(
        read_equity_rows(spark, data_dir, **selection), widths
    )


def resample_calendar(
    spark: SparkSession,
    data_dir: str,
    widths: Collection[str] = tuple(CALENDAR_WIDTHS),
    **selection: Unpack[BarSelection],
) -> DataFrame:
    """Resample equity bars to daily, weekly and monthly intervals."""
    return resample.resample_calendar(
        read_equity_rows(spark, data_dir, **selection), widths
    )


def resample_futures(
    spark: SparkSession,
    data_dir: str,
    width: str = "15m",
    **selection: Unpack[BarSelection],
) -> DataFrame:
    """Resample each futures contract's bars to ``width``, with closing open interest."""
    return resample.resample_intraday(
        read_futures_rows(spark, data_dir, **selection), [width], FUTURE_KEY
    ).drop("width")


def resample_options(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Resample each option contract to daily bars, with closing open interest."""
    return resample.daily_bars(
        read_option_rows(spark, data_dir, **selection), OPTION_KEY
    )


def filled_price_grid(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Forward-fill each symbol's price onto a five-minute grid for the days it traded."""
    return intraday.forward_fill_prices(read_equity_rows(spark, data_dir, **selection))


def adjusted_price_history(
    spark: SparkSession,
    data_dir: str,
    today: DateLike = "2026-03-31",
    *,
    folder: str | None = None,
) -> DataFrame:
    """Back-adjust equity bars for splits and dividends up to ``today``, write them to ``folder`` and return them."""
    actions = read_table(spark, data_dir, "corporate_actions")
    folder = folder or new_scratch_path(spark, "adjusted")
    return publish_adjusted_bars(
        read_equity_rows(spark, data_dir), actions, as_date(today), folder
    ).current()


def _build_history_requests(
    spark: SparkSession, symbols: Collection[str], **wish: object
) -> DataFrame:
    if isinstance(symbols, str):
        raise TypeError("symbols must be a collection of symbols, not one string")
    requests = spark.createDataFrame(
        list(enumerate(symbols)), "request_id long, symbol string"
    )
    return requests.withColumns(
        {name: F.lit(value).cast("string") for name, value in wish.items()}
    )


def requested_price_history(
    spark: SparkSession,
    data_dir: str,
    symbols: Collection[str] | None = None,
    exchange: str = HOME_EXCHANGE,
    bar_interval: str = "minute",
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Return the bars for each history request at its requested interval. Rejected requests are written to ``folder/run-N``.

    If ``symbols`` is given, build one request per symbol from the other arguments instead, with IDs starting at 0.
    In that case ``start_date`` is required and ``end_date`` defaults to today.
    """
    if symbols is None:
        requests = read_table(spark, data_dir, "fetch_requests")
    else:
        date_range = DateRange.closed(start_date, end_date or exchange_now().date())
        date_params = {
            "from_date": date_range.start,
            "to_date": date_range.end,
            "requested_at": date_range.end,
        }
        requests = _build_history_requests(
            spark, symbols, exchange=exchange, bar_interval=bar_interval, **date_params
        )
    validated = validate_requests(
        requests, next_run_folder(spark, folder or new_scratch_path(spark, "refused"))
    )
    request_months = history_requests.explode_requested_months(validated)
    (months,) = request_months.agg(F.collect_set("month")).first()
    equity_rows = read_bar_rows(
        spark, data_dir, "equity_1min", symbols=request_months, months=set(months)
    )
    return history_requests.requested_bars(request_months, equity_rows)
