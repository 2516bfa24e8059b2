"""Serve price history requests from the stored minute bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import map_lookup
from barloom.functions.times import (
    bucket_start,
    start_of_day,
    month_number,
    period_start,
)
from barloom.market import INTERVAL_SECONDS
from barloom.operators.bars import get_current_bars
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.resample import rollup_aggregates

_SERIES_MONTH_KEY = ["symbol", "exchange", "month"]


def explode_requested_months(requests: DataFrame) -> DataFrame:
    """Return one row per valid request and ``month`` in its date range. ``width`` is in seconds (0 for daily bars)."""
    valid_requests = requests.filter(F.isnull("refusal")).dropna(
        subset=["symbol", "exchange"]
    )
    month_starts = F.sequence(
        period_start("start_date", "month"),
        F.col("end_date"),
        F.expr("INTERVAL '1' MONTH"),
    )
    return valid_requests.select(
        *["request_id", "symbol", "exchange", "start_date", "end_date"],
        F.zeroifnull(map_lookup(INTERVAL_SECONDS, "bar_interval")).alias("width"),
        F.explode(F.transform(month_starts, month_number)).alias("month"),
    )


def requested_bars(months: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each request's bars at its requested interval, given the output of :func:`explode_requested_months`.

    Each series is aggregated once per width, regardless of how many requests need it. Buckets that span midnight stay
    split by date until each request's date filter has been applied.
    """
    series_widths = broadcast_if_small(
        months.select(*_SERIES_MONTH_KEY, "width").distinct()
    )
    bars = join_lookup(
        get_current_bars(rows).withColumn("month", month_number("date")),
        series_widths,
        _SERIES_MONTH_KEY,
    )
    start = F.when(
        F.col("width") > 0, bucket_start("timestamp", F.col("width"))
    ).otherwise(start_of_day("date"))
    partial_bars = bars.groupBy(
        *_SERIES_MONTH_KEY, "width", "date", start.alias("bucket_start")
    ).agg(*rollup_aggregates(bars, "timestamp"))
    matched_bars = join_lookup(
        months, partial_bars, [*_SERIES_MONTH_KEY, "width"]
    ).filter("date BETWEEN start_date AND end_date")
    return matched_bars.groupBy("request_id", "bucket_start").agg(
        *rollup_aggregates(matched_bars, "date")
    )
