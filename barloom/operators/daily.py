"""Daily metrics per symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.arrays import median_of_sorted
from barloom.functions.numbers import (
    percent_change,
    round_to_hundredths,
    rounded_return,
)
from barloom.market import TRADING_DAYS_PER_YEAR
from barloom.operators.bars import (
    get_current_bars,
    with_date,
    earliest_bar_value,
    latest_bar_value,
)

SYMBOL_DAY_KEY = ["symbol", "date"]

# Rolling window length in trading days, roughly one month.
LOOKBACK_DAYS = 20


def daily_open_close(rows: DataFrame) -> DataFrame:
    """Compute ``open_price`` and ``close_price`` as the *close* of each day's earliest and latest bar.

    Partial aggregation reduces each task's rows to one per symbol and day, so minute rows are never shuffled.
    """
    prices = [
        earliest_bar_value("close").alias("open_price"),
        latest_bar_value("close").alias("close_price"),
    ]
    return with_date(rows).groupBy(SYMBOL_DAY_KEY).agg(*prices)


def daily_returns(rows: DataFrame) -> DataFrame:
    """Add ``daily_return`` to :func:`daily_open_close`, in percent to two decimals. Null if ``open_price`` is 0."""
    return daily_open_close(rows).withColumn(
        "daily_return", rounded_return("open_price", "close_price")
    )


def non_null_returns(rows: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and ``daily_return`` for days with a non-null return."""
    return (
        daily_returns(rows)
        .filter(F.col("daily_return").isNotNull())
        .select(*SYMBOL_DAY_KEY, "daily_return")
    )


def daily_summary(rows: DataFrame) -> DataFrame:
    """Return the columns of :func:`daily_returns` plus metrics aggregated over all bars of the day.

    ``volatility`` is the population standard deviation of the closes as a percentage of their mean, to two decimals,
    and null if the mean is 0. ``turnover`` sums close times volume. Metrics that aren't selected are not computed.
    """
    grouped = get_current_bars(rows).groupBy(SYMBOL_DAY_KEY)
    summary = grouped.agg(
        F.min_by("close", "timestamp").alias("open_price"),
        F.max_by("close", "timestamp").alias("close_price"),
        round_to_hundredths(
            F.try_divide(F.stddev_pop("close"), F.avg("close")) * 100
        ).alias("volatility"),
        F.count("*").alias("bar_count"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("close") * F.col("volume")).alias("turnover"),
    )
    return summary.withColumn(
        "daily_return", rounded_return("open_price", "close_price")
    )


def daily_volatility(rows: DataFrame) -> DataFrame:
    """Return ``volatility`` from :func:`daily_summary`: the dispersion of prices, not returns, and not annualized."""
    return daily_summary(rows).select(*SYMBOL_DAY_KEY, "volatility")


def overnight_gaps(rows: DataFrame) -> DataFrame:
    """Compute the percent change from the previous traded day's close to each day's open and close."""
    prices = [
        earliest_bar_value("open").alias("day_open"),
        latest_bar_value("close").alias("day_close"),
    ]
    window = Window.partitionBy("symbol").orderBy("date")
    return (
        with_date(rows)
        .groupBy(SYMBOL_DAY_KEY)
        .agg(*prices)
        .withColumns(
            {
                "previous_date": F.lag("date").over(window),
                "previous_close": F.lag("day_close").over(window),
            }
        )
        .withColumn("gap_pct", percent_change("day_open", "previous_close"))
        .withColumn("close_to_close_pct", percent_change("day_close", "previous_close"))
    )


def volume_spikes(rows: DataFrame, factor: float = 3) -> DataFrame:
    """Return days whose volume exceeds ``factor`` times the median volume of the previous 20 traded days."""
    lookback_window = (
        Window.partitionBy("symbol").orderBy("date").rowsBetween(-LOOKBACK_DAYS, -1)
    )
    volume = F.col("volume")
    median_volume = F.col("usual_volume")
    return (
        daily_summary(rows)
        .withColumn(
            "earlier", F.sort_array(F.collect_list(volume).over(lookback_window))
        )
        .withColumn("usual_volume", median_of_sorted("earlier"))
        .filter(
            (F.size("earlier") == LOOKBACK_DAYS)
            & (median_volume > 0)
            & (volume > factor * median_volume)
        )
        .select(
            *SYMBOL_DAY_KEY,
            volume,
            median_volume,
            (volume / median_volume).alias("ratio"),
            "daily_return",
        )
    )


def realized_volatility(rows: DataFrame) -> DataFrame:
    """Compute daily and annualized 20-day realized volatility from intraday log returns between positive closes."""
    previous_close = F.lag("close").over(
        Window.partitionBy(SYMBOL_DAY_KEY).orderBy("timestamp")
    )
    daily_variance = (
        get_current_bars(rows)
        .filter(F.col("close") > 0)
        .withColumn("step", F.log(F.col("close") / previous_close))
        .filter(F.col("step").isNotNull())
        .groupBy(SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("step_count"),
            F.sum(F.col("step") * F.col("step")).alias("variance"),
        )
    )
    rolling_window = (
        Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - LOOKBACK_DAYS, 0)
    )
    annualized = 100 * F.sqrt(
        TRADING_DAYS_PER_YEAR * F.avg("variance").over(rolling_window)
    )
    return daily_variance.select(
        *SYMBOL_DAY_KEY,
        "step_count",
        (100 * F.sqrt("variance")).alias("realized_vol"),
        F.when(F.count("*").over(rolling_window) == LOOKBACK_DAYS, annualized).alias(
            "annualized_20d"
        ),
    )
