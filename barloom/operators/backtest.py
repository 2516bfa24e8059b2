"""Backtest a trading strategy on historical minute bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import percent_change
from barloom.functions.times import in_session, second_of_day
from barloom.market import MINUTE, SESSION_OPEN
from barloom.operators.bars import get_current_bars
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.rows import repartition_by_key

_TRADE_KEY = ["range_minutes", *SYMBOL_DAY_KEY]


def opening_range_trades(rows: DataFrame, range_minutes: Sequence[int]) -> DataFrame:
    """Return at most one breakout trade per range length, symbol and day, with each symbol's cumulative return.

    The opening range spans the closes of the session's first minutes. The first close outside it is the signal (long
    above, short below), and the trade enters at the next bar. It exits at the bar after the first close beyond the
    opposite bound, or else at the day's last bar. Only positive closes within the session are used, and transaction
    costs are ignored.
    """
    close = F.col("close")
    timestamp = F.col("timestamp")
    trade_window = Window.partitionBy(_TRADE_KEY)
    bar = F.struct(timestamp, close)

    def first_bar_where(condition: Column) -> Column:
        return F.min(F.when(condition, bar))

    bars = (
        get_current_bars(rows)
        .filter((close > 0) & in_session("timestamp"))
        .select(*SYMBOL_DAY_KEY, "timestamp", "close")
    )
    opening_range_close = F.when(
        second_of_day("timestamp") < SESSION_OPEN + F.col("range_minutes") * MINUTE,
        close,
    )
    above_range = close > F.col("top")
    below_range = close < F.col("bottom")
    after_signal = timestamp > F.col("signal.timestamp")
    is_long = F.col("signal.close") > F.col("top")
    trades = (
        repartition_by_key(bars, SYMBOL_DAY_KEY, rows.count())
        .withColumn("range_minutes", F.explode(F.lit(sorted(set(range_minutes)))))
        .withColumns(
            {
                "top": F.max(opening_range_close).over(trade_window),
                "bottom": F.min(opening_range_close).over(trade_window),
            }
        )
        .withColumn(
            "signal", first_bar_where(above_range | below_range).over(trade_window)
        )
        .filter(after_signal)
        .withColumn(
            "stop",
            first_bar_where(F.when(is_long, below_range).otherwise(above_range)).over(
                trade_window
            ),
        )
        .groupBy(*_TRADE_KEY, is_long.alias("is_long"))
        .agg(
            F.min(bar).alias("entry"),
            F.coalesce(
                first_bar_where(timestamp > F.col("stop.timestamp")), F.max(bar)
            ).alias("exit"),
        )
    )
    change_pct = percent_change("exit.close", "entry.close")
    return trades.select(
        *_TRADE_KEY,
        F.when(F.col("is_long"), "long").otherwise("short").alias("side"),
        F.col("entry.timestamp").alias("entry_at"),
        F.col("entry.close").alias("entry_price"),
        F.col("exit.timestamp").alias("exit_at"),
        F.col("exit.close").alias("exit_price"),
        F.when(F.col("is_long"), change_pct)
        .otherwise(0 - change_pct)
        .alias("return_pct"),
    ).withColumn(
        "cumulative_pct",
        F.sum("return_pct").over(Window.partitionBy(_TRADE_KEY[:2]).orderBy("date")),
    )
