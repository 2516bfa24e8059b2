"""Inclusive date ranges and date filters."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import date_of

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Convert a date or a strict ``yyyy-MM-dd`` string to a date. Raise ``ValueError`` for anything else."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        return dt.date.fromisoformat(value)
    raise ValueError(f"expected a date or yyyy-MM-dd text, got {value!r}")


def month_of(day: dt.date) -> int:
    """Return the month as a ``yyyymm`` integer."""
    return day.year * 100 + day.month


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: dt.date | None = None
    end: dt.date | None = None

    @classmethod
    def of(cls, start: DateLike | None, end: DateLike | None) -> DateRange:
        """Create a query range with optional bounds. The range is empty if ``start`` is after ``end``."""
        return cls(
            None if start is None else as_date(start),
            None if end is None else as_date(end),
        )

    @classmethod
    def closed(cls, start: DateLike, end: DateLike) -> DateRange:
        """Create a load range. Both bounds are required, and ``start`` must not be after ``end``."""
        start_date = as_date(start)
        end_date = as_date(end)
        if start_date > end_date:
            raise ValueError(
                f"the start date {start_date} is after the end date {end_date}"
            )
        return cls(start_date, end_date)

    @property
    def months(self) -> range:
        """The integer range spanning the first to the last ``yyyymm`` month, inclusive."""
        return range(
            month_of(self.start or dt.date.min), month_of(self.end or dt.date.max) + 1
        )

    def covers(self, day: Column) -> Column:
        """Return a predicate that is true if ``day`` is in the range."""
        start_condition = F.lit(True) if self.start is None else day >= self.start
        return (
            start_condition if self.end is None else start_condition & (day <= self.end)
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter rows to this range by ``date``, falling back to ``timestamp`` if that column is absent.

        Month-partitioned tables are also filtered on ``yyyymm`` to enable partition pruning.
        """
        df = df.filter(
            self.covers(F.col("date") if "date" in df.columns else date_of("timestamp"))
        )
        if "yyyymm" in df.columns and self != ALL_DATES:
            df = df.filter(
                F.col("yyyymm").between(self.months.start, self.months.stop - 1)
            )
        return df


ALL_DATES = DateRange()


def filter_by_dates(df: DataFrame, dates: Collection[dt.date]) -> DataFrame:
    """Filter to rows whose ``date`` is in ``dates``, which may be sparse. Other month partitions are pruned."""
    if "yyyymm" in df.columns:
        df = df.filter(F.col("yyyymm").isin(sorted(set(map(month_of, dates)))))
    return df.filter(F.col("date").isin(sorted(dates)))
