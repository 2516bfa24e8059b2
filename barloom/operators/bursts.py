"""Sessionize each symbol's bars into bursts of trading separated by inactivity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.times import (
    timestamp_at_second,
    date_of,
    date_sequence,
    start_of_day,
    seconds_interval,
)
from barloom.market import DAY, MINUTE

MAX_BURST_GAP = 5 * MINUTE


def to_singleton_bursts(bar_keys: DataFrame) -> DataFrame:
    """Convert each ``symbol`` and ``timestamp`` pair to a single-bar burst. The pairs must be distinct."""
    timestamp = F.col("timestamp")
    return bar_keys.select(
        "symbol",
        timestamp.alias("burst_start"),
        timestamp.alias("burst_end"),
        F.lit(1).alias("bar_count"),
    )


def _merge_within_partition(bursts: DataFrame, partition_key: Column) -> DataFrame:
    window = Window.partitionBy("symbol", "lane").orderBy("burst_start", "burst_end")
    merge_cutoff = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + seconds_interval(MAX_BURST_GAP)
    return (
        bursts.withColumn("lane", partition_key)
        .withColumn("after_pause", F.col("burst_start") > merge_cutoff)
        .withColumn("burst_no", F.count_if("after_pause").over(window))
        .groupBy("symbol", "lane", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("bar_count").alias("bar_count"),
        )
    )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge a symbol's bursts that overlap or are at most five minutes apart. Input bursts must not share a bar.

    Bursts are split at midnight and merged within each day. Only those near a day boundary, at most two per day, are
    then compared across days.
    """
    start = F.col("burst_start")
    end = F.col("burst_end")
    day = F.col("day")
    segments = bursts.withColumn("day", F.explode(date_sequence(start, end))).select(
        "symbol",
        day,
        F.greatest(start, start_of_day(day)).alias("burst_start"),
        F.least(end, timestamp_at_second(day, DAY)).alias("burst_end"),
        F.when(day == date_of(start), F.col("bar_count"))
        .otherwise(0)
        .alias("bar_count"),
    )
    daily_bursts = _merge_within_partition(segments, day)
    is_interior = (start > timestamp_at_second("lane", MAX_BURST_GAP)) & (
        end < timestamp_at_second("lane", DAY - MAX_BURST_GAP)
    )
    return _merge_within_partition(
        daily_bursts, F.when(is_interior, F.col("lane"))
    ).drop("lane", "burst_no")
