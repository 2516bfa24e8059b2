"""Back-adjust prices for splits and dividends so that they are comparable across ex-dates."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.bars import get_current_bars
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.rows import get_latest_rows
from barloom.schemas import PRICE_COLUMNS

_FACTOR_COLUMNS = ("price_factor", "volume_factor")


def get_effective_actions(notices: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Return each action's latest notice, with its ex-date as ``date``, unless cancelled or after ``as_of_date``."""
    latest = get_latest_rows(notices, ["action_id"], "notice_id")
    return latest.filter(
        ~F.col("cancelled") & (F.col("ex_date") <= as_of_date)
    ).withColumnRenamed("ex_date", "date")


def _daily_adjustment_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the cumulative adjustment factors of all later actions, per day, for each symbol that has actions."""
    affected_bars = join_lookup(
        bars, actions.select("symbol").distinct(), ["symbol"], "left_semi"
    )
    last_positive_close = F.max_by(
        "close", F.when(F.col("close") > 0, F.col("timestamp"))
    )
    daily = affected_bars.unionByName(
        actions.select(SYMBOL_DAY_KEY), allowMissingColumns=True
    ).groupBy(SYMBOL_DAY_KEY)
    preceding_window, following_window = (
        Window.partitionBy("symbol")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("date"), F.desc("date"))
    )
    daily = daily.agg(last_positive_close.alias("close")).withColumn(
        "before", F.last("close", ignorenulls=True).over(preceding_window)
    )

    ratio = F.col("ratio")
    amount = F.col("amount")
    previous_close = F.col("before")
    is_valid_split = (F.col("action_type") == "split") & (ratio > 0)
    is_valid_dividend = (
        (F.col("action_type") == "dividend") & (amount > 0) & (amount < previous_close)
    )
    action_factors = F.when(is_valid_split, 1 / ratio).when(
        is_valid_dividend, 1 - amount / previous_close
    ), F.when(is_valid_split, ratio)
    ex_date_factors = join_lookup(actions, daily, SYMBOL_DAY_KEY).groupBy(
        SYMBOL_DAY_KEY
    )
    ex_date_factors = ex_date_factors.agg(
        *[
            F.product(factor).alias(name)
            for factor, name in zip(action_factors, _FACTOR_COLUMNS)
        ]
    )
    cumulative_factors = [
        F.product(name).over(following_window).alias(name) for name in _FACTOR_COLUMNS
    ]
    return (
        daily.join(ex_date_factors, SYMBOL_DAY_KEY, "left")
        .select(*SYMBOL_DAY_KEY, *cumulative_factors)
        .dropna(subset="price_factor")
    )


def adjust_bars(rows: DataFrame, actions: DataFrame) -> DataFrame:
    """Adjust each current bar for its symbol's actions with a later ex-date (see :func:`get_effective_actions`).

    A split divides prices by its ratio and multiplies volumes by it. A dividend scales prices by
    ``1 - amount / close``, using the last positive close before its ex-date. Actions with a missing or invalid ratio
    or amount are ignored.
    """
    bars = get_current_bars(rows)
    factors = broadcast_if_small(_daily_adjustment_factors(bars, actions))
    return (
        join_lookup(bars, factors, SYMBOL_DAY_KEY, "left")
        .fillna(1, _FACTOR_COLUMNS)
        .select(
            "symbol",
            "timestamp",
            *[
                (F.col(name) * F.col("price_factor")).alias(name)
                for name in PRICE_COLUMNS
            ],
            (F.col("volume") * F.col("volume_factor")).alias("volume"),
            "price_factor",
        )
    )
