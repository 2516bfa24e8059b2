"""Data quality checks and gap detection for equity bars."""

from calendar import SATURDAY

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.arrays import median_of_sorted, find_missing_ranges
from barloom.functions.numbers import clamp
from barloom.functions.times import (
    bucket_start,
    in_session,
    month_number,
    session_slot,
    slot_start,
)
from barloom.market import MINUTE, SESSION_LENGTH
from barloom.operators.bars import get_current_bars, with_date
from barloom.operators.daily import SYMBOL_DAY_KEY, daily_open_close
from barloom.operators.rows import distinct_dates_array
from barloom.schemas import PRICE_COLUMNS
from barloom.workspace import materialize


def has_bad_range() -> Column:
    """Check whether a bar's high is not its highest price, or its low is not its lowest."""
    return (F.col("high") < F.greatest(*PRICE_COLUMNS)) | (
        F.col("low") > F.least(*PRICE_COLUMNS)
    )


def has_nonpositive_price() -> Column:
    """Check whether any of a bar's OHLC prices is zero or negative."""
    return F.least(*PRICE_COLUMNS) <= 0


def quality_report(rows: DataFrame) -> DataFrame:
    """Count the bars and the violations of each quality check per symbol and month."""
    checks = {
        "bad_range": has_bad_range(),
        "nonpositive_price": has_nonpositive_price(),
        "zero_volume": F.col("volume") == 0,
        "off_session": ~in_session("timestamp"),
        "off_minute": F.col("timestamp") != bucket_start("timestamp", MINUTE),
    }
    return (
        get_current_bars(rows)
        .groupBy("symbol", month_number("date").alias("yyyymm"))
        .agg(
            F.count("*").alias("bar_count"),
            *[F.count_if(check).alias(name) for name, check in checks.items()]
        )
    )


def find_bad_prints(
    rows: DataFrame, radius: int = 5, min_neighbours: int = 4, tolerance: float = 0.2
) -> DataFrame:
    """Find closes that deviate from the median of their neighbours by more than ``tolerance`` times that median.

    A bar's neighbours are up to ``radius`` bars on either side of it on the same day.
    """
    day_window = Window.partitionBy(SYMBOL_DAY_KEY).orderBy("timestamp")
    neighbours = F.array(
        *[
            F.lag("close", offset).over(day_window)
            for offset in range(-radius, radius + 1)
            if offset
        ]
    )
    close = F.col("close")
    median = F.col("local_median")

    # The median lies between the min and max, so closes within tolerance of both can be ruled out without sorting.
    min_close = F.array_min("around")
    max_close = F.array_max("around")
    is_candidate = (
        F.greatest(close - min_close, max_close - close) > tolerance * min_close
    )
    return (
        get_current_bars(rows)
        .withColumn("around", neighbours)
        .filter(is_candidate)
        .withColumn("around", F.sort_array(F.array_compact("around")))
        .withColumns(
            {"local_median": median_of_sorted("around"), "neighbours": F.size("around")}
        )
        .filter(
            (F.col("neighbours") >= min_neighbours)
            & (median > 0)
            & (F.abs(close - median) > tolerance * median)
        )
        .select("symbol", "timestamp", close, median, "neighbours")
    )


def find_missing_minute_runs(rows: DataFrame) -> DataFrame:
    """Find runs of session minutes with no bar, on days when the symbol has at least one row."""
    session_minutes = SESSION_LENGTH // MINUTE
    minute = clamp(session_slot("timestamp", MINUTE), -1, session_minutes)
    coverage = (
        with_date(rows)
        .groupBy(SYMBOL_DAY_KEY)
        .agg(F.collect_set(minute).alias("covered"))
    )
    return coverage.select(
        *SYMBOL_DAY_KEY, F.inline(find_missing_ranges("covered", session_minutes))
    ).select(
        "symbol",
        slot_start("date", "first", MINUTE).alias("gap_start"),
        slot_start("date", "last", MINUTE).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("minutes"),
    )


def find_missing_day_runs(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Find runs of consecutive trading dates with no rows for each symbol in ``members``.

    A trading date is one on which any symbol has a row, so weekends and holidays neither count nor end a run.
    """
    symbol_days = materialize(with_date(rows).select(SYMBOL_DAY_KEY).distinct())
    calendar = distinct_dates_array(symbol_days)
    day_no = (F.array_position(calendar, F.col("date")) - 1).cast("int")
    coverage = (
        symbol_days.withColumn("day_no", day_no)
        .groupBy("symbol")
        .agg(F.collect_list("day_no").alias("covered"))
    )
    member_coverage = (
        members.select("symbol").distinct().join(coverage, "symbol", "left")
    )
    filled = member_coverage.withColumns(
        {"covered": F.coalesce("covered", F.array()), "days": F.size(calendar)}
    )
    return filled.select(
        "symbol", F.inline(find_missing_ranges("covered", F.col("days")))
    ).select(
        "symbol",
        F.get(calendar, "first").alias("from_date"),
        F.get(calendar, "last").alias("to_date"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("missing_days"),
    )


def trading_calendar(rows: DataFrame) -> DataFrame:
    """Return the symbol count, bar count and first and last bar timestamps for each date with data.

    ``coverage`` is the date's symbol count divided by the month's maximum, which helps detect incomplete loads.
    """
    symbol_days = (
        get_current_bars(rows)
        .groupBy(SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    daily_stats = symbol_days.groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.sum("bars").alias("bar_count"),
        F.min("first").alias("first_bar"),
        F.max("last").alias("last_bar"),
    )
    max_symbols = F.max("symbols").over(Window.partitionBy(month_number("date")))
    is_weekend = F.weekday("date") >= int(SATURDAY)
    return daily_stats.withColumns(
        {"weekend": is_weekend, "coverage": F.col("symbols") / max_symbols}
    )


def find_suspected_splits(
    rows: DataFrame, tolerance: float = 0.08, max_gap_days: int = 7
) -> DataFrame:
    """Find days that open near 1/n or n times the previous close, suggesting a split or reverse split.

    ``price_factor`` is the adjustment multiplier for earlier prices, such as 0.5 for a 2-for-1 split. The ratio of the
    day's first close to the previous close must match it within ``tolerance``. To rule out a single bad print, the
    ratio of the day's close to the previous open must also match it, within three times ``tolerance``. Moves across
    gaps longer than ``max_gap_days`` are inconclusive and ignored.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    ratio = F.col("jump")
    factor = F.col("price_factor")
    daily_prices = daily_open_close(rows).filter(
        F.least("open_price", "close_price") > 0
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_date": F.lag("date").over(symbol_window),
            "previous_close": F.lag("close_price").over(symbol_window),
            "jump": F.col("open_price") / F.lag("close_price").over(symbol_window),
            "two_days": F.col("close_price") / F.lag("open_price").over(symbol_window),
        }
    )
    return (
        price_changes.withColumn(
            "price_factor",
            F.when(ratio < 1, 1 / F.rint(1 / ratio)).otherwise(F.rint(ratio)),
        )
        .filter((factor != 1) & (F.datediff("date", "previous_date") <= max_gap_days))
        .filter(
            (F.abs(ratio / factor - 1) <= tolerance)
            & (F.abs(F.col("two_days") / factor - 1) <= 3 * tolerance)
        )
        .select(
            *SYMBOL_DAY_KEY, "previous_date", "previous_close", "open_price", factor
        )
    )
