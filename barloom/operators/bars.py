"""Deduplicate, filter and aggregate the raw rows of a bar table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName
from barloom.functions.times import date_of
from barloom.operators.joins import join_lookup
from barloom.operators.rows import get_latest_rows
from barloom.schemas import EQUITY_KEY

Symbols = DataFrame | Iterable[str] | None


def with_date(rows: DataFrame) -> DataFrame:
    """Add ``date``, the calendar date of ``timestamp``."""
    return rows.withColumn("date", date_of("timestamp"))


def get_current_bars(
    rows: DataFrame, instrument_key: Sequence[str] = EQUITY_KEY
) -> DataFrame:
    """Return the most recently ingested row for each instrument and timestamp, with its ``date``."""
    return with_date(
        get_latest_rows(rows, [*instrument_key, "timestamp"], "ingest_seq")
    )


def opening_order() -> Column:
    """Return a sort key that puts the current version of the earliest bar first."""
    return F.struct("timestamp", F.bitwise_not("ingest_seq").alias("age"))


def closing_order() -> Column:
    """Return a sort key that puts the current version of the latest bar last."""
    return F.struct("timestamp", "ingest_seq")


def earliest_bar_value(value: ColumnOrName) -> Column:
    """Aggregate raw rows to the ``value`` of the earliest current bar, avoiding the deduplication shuffle."""
    return F.min_by(value, opening_order())


def latest_bar_value(value: ColumnOrName) -> Column:
    """Aggregate raw rows to the ``value`` of the latest current bar, avoiding the deduplication shuffle."""
    return F.max_by(value, closing_order())


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter to the given symbols: an iterable, a DataFrame with a ``symbol`` column, or ``None`` for all.

    Apply this after aggregating by symbol. Spark pushes literal filters and small symbol lists down to the scan
    automatically, while a list that is too large to broadcast is joined with the aggregated rows only.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return join_lookup(
            df, symbols.select("symbol").distinct(), ["symbol"], "left_semi"
        ).select(df.columns)
    if isinstance(symbols, str):
        raise TypeError("symbols must be a collection of symbols, not one string")
    return df.filter(F.col("symbol").isin(list(symbols)))


def daily_bar_counts(rows: DataFrame) -> DataFrame:
    """Count distinct bars per symbol and date as ``bar_count``."""
    keys = with_date(rows.select("symbol", "timestamp").distinct())
    return keys.groupBy("symbol", "date").agg(F.count("*").alias("bar_count"))


def count_stored_bars(rows: DataFrame) -> DataFrame:
    """Count distinct bars per symbol as ``stored_count``."""
    return rows.groupBy("symbol").agg(
        F.count_distinct("timestamp").alias("stored_count")
    )
