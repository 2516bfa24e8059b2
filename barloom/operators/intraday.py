"""Intraday price and volume metrics. Time-ordered windows are partitioned by symbol and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import clamp, percent_change
from barloom.functions.times import in_session, session_slot, slot_start
from barloom.market import MINUTE, SESSION_LENGTH
from barloom.operators.bars import get_current_bars, with_date, latest_bar_value
from barloom.operators.daily import SYMBOL_DAY_KEY

PROFILE_SLOT_SECONDS = 15 * MINUTE
NUM_PROFILE_SLOTS = SESSION_LENGTH // PROFILE_SLOT_SECONDS


def running_vwap(rows: DataFrame) -> DataFrame:
    """Compute the day's running volume, volume-weighted typical price, high and low at each bar."""
    running_window = (
        Window.partitionBy(SYMBOL_DAY_KEY)
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    traded_value = (F.col("high") + F.col("low") + F.col("close")) / 3 * F.col("volume")
    cum_volume = F.sum("volume").over(running_window)
    return get_current_bars(rows).select(
        "symbol",
        "timestamp",
        cum_volume.alias("cum_volume"),
        F.try_divide(F.sum(traded_value).over(running_window), cum_volume).alias(
            "vwap"
        ),
        F.max("high").over(running_window).alias("day_high"),
        F.min("low").over(running_window).alias("day_low"),
    )


def forward_fill_prices(rows: DataFrame, step: int = 5 * MINUTE) -> DataFrame:
    """Forward-fill closes onto a grid of timestamps spaced ``step`` seconds apart from the session open.

    Each grid timestamp (``mark``) gets the day's latest close strictly before it. Marks before the day's first bar get
    null, since prices do not carry over from the previous day.
    """
    num_marks = SESSION_LENGTH // step
    slot = clamp(session_slot("timestamp", step), 0, num_marks)
    closes = (
        with_date(rows)
        .groupBy(*SYMBOL_DAY_KEY, slot.alias("slot"))
        .agg(
            latest_bar_value("close").alias("close"),
            F.max("timestamp").alias("source_timestamp"),
        )
    )

    # Mark n is the end of slot n. A slot's close fills the marks up to the next slot with a bar. The day's first
    # populated slot also generates the null-valued marks before it.
    day_window = Window.partitionBy(SYMBOL_DAY_KEY).orderBy("slot")
    spans = closes.withColumns(
        {
            "first": F.when(F.row_number().over(day_window) == 1, 0).otherwise(
                F.col("slot")
            ),
            "last": F.lead("slot", default=num_marks).over(day_window) - 1,
        }
    )
    grid = spans.filter(F.col("first") <= F.col("last")).withColumn(
        "mark_no", F.explode(F.sequence("first", "last"))
    )
    has_price = F.col("mark_no") >= F.col("slot")
    return grid.select(
        "symbol",
        slot_start("date", F.col("mark_no") + 1, step).alias("mark"),
        *[
            F.when(has_price, F.col(name)).alias(name)
            for name in ("close", "source_timestamp")
        ],
    )


def filter_session_bars(rows: DataFrame) -> DataFrame:
    """Return the current bars within the trading session, with their 15-minute bucket as ``slot``."""
    return (
        get_current_bars(rows)
        .filter(in_session("timestamp"))
        .withColumn("slot", session_slot("timestamp", PROFILE_SLOT_SECONDS))
    )


def volume_profile(rows: DataFrame) -> DataFrame:
    """Compute volume, share of session volume and median bar volume per symbol and 15-minute slot.

    The exact median is computed by sorting each slot's bars. Sorts can spill to disk, so they need not fit in memory.
    """
    rank_window = Window.partitionBy("symbol", "slot").orderBy("volume")
    slot_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = (
        2 * F.row_number().over(rank_window).cast("long")
        - F.count("*").over(slot_window)
    ).between(0, 2)
    per_slot = (
        filter_session_bars(rows)
        .withColumn("middle", F.when(is_median_row, F.col("volume")))
        .groupBy("symbol", "slot")
        .agg(F.sum("volume").alias("volume"), F.avg("middle").alias("median"))
    )
    per_symbol = per_slot.groupBy("symbol").agg(
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("volume", "median")))
        ).alias("slots"),
        F.sum("volume").alias("session_volume"),
    )
    slot_stats = F.try_element_at("slots", F.col("slot"))
    volume = F.zeroifnull(slot_stats["volume"])
    return per_symbol.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(NUM_PROFILE_SLOTS - 1)))
    ).select(
        "symbol",
        "slot",
        volume.alias("volume"),
        F.try_divide(volume, "session_volume").alias("volume_share"),
        slot_stats["median"].alias("median_bar_volume"),
    )


def move_alerts(rows: DataFrame, threshold_pct: float = 3) -> DataFrame:
    """Find the first bar per symbol and day that closes at least ``threshold_pct`` away from the day's first close."""
    first_close = F.first("close").over(
        Window.partitionBy(SYMBOL_DAY_KEY).orderBy("timestamp")
    )
    bars = get_current_bars(rows).withColumn("open_price", first_close)
    return (
        bars.withColumn("move_pct", percent_change("close", "open_price"))
        .filter((F.col("open_price") > 0) & (F.abs("move_pct") >= threshold_pct))
        .groupBy(SYMBOL_DAY_KEY)
        .agg(
            F.min("timestamp").alias("alert_at"),
            *[
                F.min_by(name, "timestamp").alias(name)
                for name in ("open_price", "close", "move_pct")
            ],
        )
    )
