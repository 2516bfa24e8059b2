"""Audit past loads and corrections using the superseded rows of the equity table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import percent_change, rounded_return
from barloom.functions.times import period_start
from barloom.operators.bars import closing_order, with_date, opening_order
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import broadcast_if_small
from barloom.schemas import OHLCV_FIELDS
from barloom.workspace import materialize

_BAR_KEY = ["symbol", "timestamp"]

# Each key's rows are first deduplicated within blocks of 2**16 consecutive ingest_seq values.
_INSERT_BLOCK_BITS = 16


def flag_count_mismatches(counts: DataFrame) -> DataFrame:
    """Fill null ``batch_count`` and ``stored_count`` values with 0, and flag the rows where they differ."""
    counts = counts.fillna(0, ["batch_count", "stored_count"])
    return counts.withColumn("mismatch", F.col("batch_count") != F.col("stored_count"))


def reconcile_past_loads(rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Rerun the loader's row count check for each load and symbol, against the table as of the end of that load.

    ``batch_count`` is the number of distinct candles in the load. ``stored_count`` is the number of bars in its date
    range that had been inserted by then. Bars are joined only to the loads that cover their month.
    """
    batches = materialize(
        rows.groupBy("load_id", *_BAR_KEY, *OHLCV_FIELDS)
        .agg(F.max("ingest_seq").alias("last_seq"))
        .groupBy("load_id", "symbol")
        .agg(F.count("*").alias("batch_count"), F.max("last_seq").alias("last_seq"))
        .join(load_runs, "load_id")
    )
    start = F.col("start_date")
    end = F.col("end_date")
    months = F.when(
        start <= end,
        F.sequence(period_start(start, "month"), end, F.expr("INTERVAL '1' MONTH")),
    )
    first_inserts = with_date(
        rows.groupBy(_BAR_KEY).agg(F.min("ingest_seq").alias("first_seq"))
    )
    was_stored = F.col("date").between(start, end) & (
        F.col("first_seq") <= F.col("last_seq")
    )
    stored_counts = (
        first_inserts.withColumn("month", period_start("date", "month"))
        .join(
            broadcast_if_small(batches.withColumn("month", F.explode(months))),
            ["symbol", "month"],
        )
        .filter(was_stored)
        .groupBy("load_id", "symbol")
        .agg(F.count("*").alias("stored_count"))
    )
    counts = batches.join(stored_counts, ["load_id", "symbol"], "left")
    return flag_count_mismatches(
        counts.select("load_id", "symbol", "batch_count", "stored_count")
    )


def return_restatements(rows: DataFrame) -> DataFrame:
    """Find symbol-days whose current return differs from the return computed from their first load alone."""
    per_load = (
        with_date(rows)
        .groupBy(*SYMBOL_DAY_KEY, "load_id")
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            F.min(F.struct(opening_order().alias("order"), "close")).alias("opening"),
            F.max(F.struct(closing_order().alias("order"), "close")).alias("closing"),
        )
    )
    daily_returns = per_load.groupBy(SYMBOL_DAY_KEY).agg(
        F.min_by("load_id", "first_seq").alias("first_load_id"),
        F.max_by("load_id", "last_seq").alias("last_load_id"),
        F.min_by(rounded_return("opening.close", "closing.close"), "first_seq").alias(
            "first_return"
        ),
        rounded_return(F.min("opening")["close"], F.max("closing")["close"]).alias(
            "current_return"
        ),
    )
    return daily_returns.filter(
        ~F.col("first_return").eqNullSafe(F.col("current_return"))
    )


def _drop_consecutive_duplicates(rows: DataFrame, *extra_keys: Column) -> DataFrame:
    values = F.struct(*OHLCV_FIELDS)
    previous = F.lag(values).over(
        Window.partitionBy(*_BAR_KEY, *extra_keys).orderBy("ingest_seq")
    )
    return (
        rows.withColumn("repeat", values.eqNullSafe(previous))
        .filter(~F.col("repeat"))
        .drop("repeat")
    )


def revision_history(rows: DataFrame) -> DataFrame:
    """Return every version of each corrected bar, with the ``ingest_seq`` range in which it was current.

    A row starts a new version if its prices or volume differ from the previous row. Consecutive duplicates are first
    dropped within each block, so the copies of a frequently reinserted bar do not all end up in one task.
    """
    block_deduplicated = _drop_consecutive_duplicates(
        rows, F.shiftright("ingest_seq", _INSERT_BLOCK_BITS)
    )
    ingest_window = Window.partitionBy(_BAR_KEY).orderBy("ingest_seq")
    versions = _drop_consecutive_duplicates(block_deduplicated).select(
        *_BAR_KEY,
        F.row_number().over(ingest_window).alias("version_no"),
        F.col("ingest_seq").alias("valid_from_seq"),
        F.lead("ingest_seq").over(ingest_window).alias("valid_to_seq"),
        "load_id",
        *OHLCV_FIELDS,
    )
    return versions.filter(
        (F.col("version_no") > 1) | F.col("valid_to_seq").isNotNull()
    )


def cross_exchange_bars(rows: DataFrame) -> DataFrame:
    """Find minutes with bars from both NSE and BSE, with their spread and which exchange's bar supersedes the other."""

    def latest_close(exchange: str) -> Column:
        return F.max_by(
            "close", F.when(F.col("exchange") == exchange, F.col("ingest_seq"))
        )

    closes = (
        rows.filter(F.col("exchange").isin("NSE", "BSE"))
        .groupBy(_BAR_KEY)
        .agg(
            latest_close("NSE").alias("nse_close"),
            latest_close("BSE").alias("bse_close"),
            F.max_by(F.col("exchange") == "NSE", "ingest_seq").alias("nse_is_later"),
        )
    )
    return closes.filter(
        F.col("nse_close").isNotNull() & F.col("bse_close").isNotNull()
    ).select(
        *_BAR_KEY,
        "nse_close",
        "bse_close",
        percent_change("bse_close", "nse_close").alias("spread_pct"),
        F.when(F.col("nse_is_later"), "NSE").otherwise("BSE").alias("winner"),
    )
