"""Resample bars to coarser intervals."""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import (
    bucket_start,
    period_start,
    second_of_day,
    seconds_interval,
)
from barloom.market import CALENDAR_WIDTHS, INTRADAY_WIDTHS, SESSION_OPEN
from barloom.operators.bars import get_current_bars
from barloom.operators.rows import repartition_by_key
from barloom.schemas import EQUITY_KEY


def _select_widths(widths: Collection[str], supported: Mapping[str, object]) -> dict:
    if (
        isinstance(widths, str)
        or not widths
        or any(name not in supported for name in widths)
    ):
        raise ValueError(
            f"widths must be a list of names out of {', '.join(supported)}, got {widths!r}"
        )
    return {name: supported[name] for name in widths}


def rollup_aggregates(bars: DataFrame, order_by: str) -> list[Column]:
    """Return OHLCV aggregates for raw or pre-aggregated bars. Open interest is a snapshot, so the last value is used."""
    aggregates = [
        F.min_by("open", order_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_by).alias("close"),
        F.sum("volume").alias("volume"),
    ]
    if "oi" in bars.columns:
        aggregates.append(F.max_by("oi", order_by).alias("oi"))
    return [
        *aggregates,
        (F.sum("bar_count") if "bar_count" in bars.columns else F.count("*")).alias(
            "bar_count"
        ),
    ]


def resample_intraday(
    rows: DataFrame, widths: Collection[str], instrument: Sequence[str] = EQUITY_KEY
) -> DataFrame:
    """Resample bars to each of the fixed ``widths``, with buckets aligned to the session open.

    Bars are shuffled once, by instrument and a time span equal to the least common multiple of the widths. All widths
    are then aggregated within those partitions. The partition count scales with the number of ``rows``.
    """
    width_seconds = _select_widths(widths, INTRADAY_WIDTHS)
    span = math.lcm(*width_seconds.values())
    bars = get_current_bars(rows, instrument).withColumn(
        "span_start", bucket_start("timestamp", span)
    )
    bars = repartition_by_key(bars, [*instrument, "span_start"], rows.count())
    bars = bars.withColumn(
        "elapsed", F.pmod(second_of_day("timestamp") - SESSION_OPEN, span)
    )
    elapsed = F.col("elapsed")
    buckets = [
        F.struct(
            F.lit(name).alias("width"), (elapsed - elapsed % seconds).alias("offset")
        )
        for name, seconds in width_seconds.items()
    ]
    group_key = ["width", *instrument, "span_start", "offset"]
    resampled = (
        bars.select("*", F.inline(F.array(*buckets)))
        .groupBy(group_key)
        .agg(*rollup_aggregates(bars, "timestamp"))
    )
    start = F.col("span_start") + seconds_interval(F.col("offset"))
    return resampled.select(
        "width",
        *instrument,
        start.alias("bucket_start"),
        *resampled.columns[len(group_key) :],
    )


def daily_bars(rows: DataFrame, instrument: Sequence[str] = EQUITY_KEY) -> DataFrame:
    """Aggregate to one bar per instrument and ``date``."""
    bars = get_current_bars(rows, instrument)
    return bars.groupBy(*instrument, "date").agg(*rollup_aggregates(bars, "timestamp"))


def resample_calendar(
    rows: DataFrame, widths: Collection[str], instrument: Sequence[str] = EQUITY_KEY
) -> DataFrame:
    """Resample to each of the calendar ``widths`` via daily bars, counting the ``trading_days`` in each period."""
    periods = [
        F.struct(
            F.lit(name).alias("width"),
            period_start("date", period).alias("period_start"),
        )
        for name, period in _select_widths(widths, CALENDAR_WIDTHS).items()
    ]
    daily = daily_bars(rows, instrument)
    return (
        daily.select("*", F.inline(F.array(*periods)))
        .groupBy("width", *instrument, "period_start")
        .agg(*rollup_aggregates(daily, "date"), F.count("*").alias("trading_days"))
    )
