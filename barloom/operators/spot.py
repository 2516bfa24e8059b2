"""As-of join from derivative bars to the spot price of the underlying equity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.bars import with_date
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import broadcast_if_small

SYMBOL_TIMESTAMP_KEY = ["symbol", "timestamp"]


def spot_prices(derivative_rows: DataFrame, equity_rows: DataFrame) -> DataFrame:
    """Return the underlying's latest same-day bar as of each symbol and timestamp in ``derivative_rows``.

    ``spot_timestamp`` and ``spot_close`` are null if the underlying hasn't traded yet that day. Both inputs are reduced
    to one row per symbol and timestamp before sorting, so the sort doesn't grow with the number of expiries and strikes.
    """
    lookup_keys = derivative_rows.select(
        *SYMBOL_TIMESTAMP_KEY, F.lit(True).alias("asked")
    )
    symbol_days = broadcast_if_small(
        with_date(derivative_rows).select(SYMBOL_DAY_KEY).distinct()
    )
    prices = (
        with_date(equity_rows)
        .join(symbol_days, SYMBOL_DAY_KEY, "left_semi")
        .select(*SYMBOL_TIMESTAMP_KEY, "close", "ingest_seq")
    )
    timeline = (
        lookup_keys.unionByName(prices, allowMissingColumns=True)
        .groupBy(SYMBOL_TIMESTAMP_KEY)
        .agg(
            F.max("asked").alias("asked"),
            F.max_by("close", "ingest_seq").alias("close"),
        )
    )
    running_window = (
        Window.partitionBy(SYMBOL_DAY_KEY)
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = with_date(timeline).withColumns(
        {
            "spot_timestamp": F.max(
                F.when(F.col("close").isNotNull(), F.col("timestamp"))
            ).over(running_window),
            "spot_close": F.last("close", ignorenulls=True).over(running_window),
        }
    )
    return forward_filled.filter("asked").select(
        *SYMBOL_TIMESTAMP_KEY, "spot_timestamp", "spot_close"
    )
