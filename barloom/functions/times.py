"""Dates and wall-clock times.

Bar times are ``timestamp_ntz``. Nothing here passes through a zoned timestamp, so the session's time zone and
its daylight saving changes have no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName, as_column
from barloom.market import SESSION_CLOSE, SESSION_OPEN

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def date_of(timestamp: ColumnOrName) -> Column:
    """The calendar date."""
    return as_column(timestamp).cast("date")


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The dates from that of ``start`` to that of ``end``, which must not be earlier."""
    return F.sequence(date_of(start), date_of(end))


def month_number(day: ColumnOrName) -> Column:
    """The month as ``yyyymm``."""
    return F.year(day) * 100 + F.month(day)


def period_start(day: ColumnOrName, period: str) -> Column:
    """The first date of the ``day``, ``week`` (from Monday) or ``month``."""
    return date_of(day) if period == "day" else F.trunc(date_of(day), period)


def seconds_interval(count: Column | int) -> Column:
    """An interval of ``count`` seconds."""
    return F.expr("INTERVAL '1' SECOND") * count


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The seconds from ``start`` to ``end``, with their fraction."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def start_of_day(day: ColumnOrName) -> Column:
    """The start of the date."""
    return date_of(day).cast("timestamp_ntz")


def timestamp_at_second(day: ColumnOrName, second: Column | int) -> Column:
    """The time ``second`` seconds after the date's start."""
    return start_of_day(day) + seconds_interval(second)


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Whole seconds since midnight."""
    return (as_column(timestamp) - start_of_day(timestamp)).cast("int")


def in_session(timestamp: ColumnOrName) -> Column:
    """Whether the time of day lies in the regular session."""
    return second_of_day(timestamp).between(SESSION_OPEN, SESSION_CLOSE - 1)


def session_slot(timestamp: ColumnOrName, width: Column | int) -> Column:
    """How many whole spans of ``width`` seconds have passed since the day's open. Negative before it."""
    return F.floor((second_of_day(timestamp) - SESSION_OPEN) / width).cast("int")


def slot_start(day: ColumnOrName, slot: ColumnOrName, width: Column | int) -> Column:
    """The time at which a :func:`session_slot` begins."""
    return timestamp_at_second(day, SESSION_OPEN + as_column(slot) * width)


def bucket_start(timestamp: ColumnOrName, width: Column | int) -> Column:
    """The start of the time's bucket. Buckets are ``width`` seconds long and aligned to the session open."""
    return slot_start(timestamp, session_slot(timestamp, width), width)


def parse_date(text: ColumnOrName) -> Column:
    """The date, if the text is exactly a real ``yyyy-MM-dd``. Otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_wall_clock(text: ColumnOrName) -> Column:
    """The real ``yyyy-MM-dd HH:mm:ss`` that the text starts with, or null.

    ``T`` may replace the space. What follows, such as a UTC offset, is ignored.
    """
    text = as_column(text)
    wall_clock = text.substr(1, len("yyyy-MM-dd HH:mm:ss"))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}"),
        wall_clock.try_cast("timestamp_ntz"),
    )
