"""Streaming jobs that process all available files in the data folder, then return their output table.

Pass the same ``folder`` again to resume and process only newly landed files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.rows import union_with_labels
from barloom.plans.inputs import read_broad_index, read_narrow_index
from barloom.sources.dataset import read_table, stream_table
from barloom.sources.warehouse import BAR_TABLE_SPECS, Warehouse
from barloom.streaming import bursts, candles, loads, views
from barloom.workspace import new_scratch_path, run_concurrently


def stream_equity_load(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Stream the broad index's landed candles into the equity table, and return its bars."""
    warehouse = Warehouse(spark, folder or new_scratch_path(spark, "warehouse"))
    validators = loads.build_equity_validators(
        read_broad_index(spark, data_dir), read_table(spark, data_dir, "instruments")
    )
    loads.CandleStream(warehouse, "equity").load(
        stream_table(spark, data_dir, "candles"), validators
    )
    return warehouse.bars("equity_1min").current()


def stream_load_reconcile(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Stream landed candles into the three seeded bar tables, and reconcile counts per table and symbol."""
    warehouse = Warehouse(spark, folder or new_scratch_path(spark, "warehouse"))
    run_concurrently(
        spark,
        *[partial(warehouse.import_bars, data_dir, name) for name in BAR_TABLE_SPECS]
    )
    instruments = read_table(spark, data_dir, "instruments")
    validators = loads.build_equity_validators(
        read_broad_index(spark, data_dir), instruments
    ) | loads.build_derivative_validators(instruments)
    stream = loads.CandleStream(warehouse, "bars")
    stream.load(stream_table(spark, data_dir, "candles"), validators)
    reports = run_concurrently(
        spark, *[partial(stream.reconcile, name) for name in validators]
    )
    return union_with_labels(dict(zip(validators, reports)), "table_name")


def stream_candle_distinct(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate the stream of landed candles."""
    raw_candles = stream_table(spark, data_dir, "candles")
    return candles.deduplicate_candle_stream(
        raw_candles, folder or new_scratch_path(spark, "candles")
    )


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain daily returns and volatility, updating them for late-arriving and corrected bars."""
    rows = stream_table(spark, data_dir, "equity_1min")
    return views.maintain_daily_metrics(
        rows, folder or new_scratch_path(spark, "daily")
    ).current()


def stream_resample_5m(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Resample to five-minute bars, updating each whenever one of its minute bars changes."""
    rows = stream_table(spark, data_dir, "equity_1min")
    return views.maintain_five_minute_bars(
        rows, folder or new_scratch_path(spark, "five-minutes")
    ).current()


def stream_move_alerts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain the active alerts for 3% moves from each day's first close."""
    rows = stream_table(spark, data_dir, "equity_1min")
    return views.maintain_move_alerts(
        rows, folder or new_scratch_path(spark, "alerts")
    ).current()


def stream_futures_spot_join(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain the live basis by joining each futures bar to its underlying's bar for the same minute."""
    futures_rows = stream_table(spark, data_dir, "futures_1min")
    equity_rows = stream_table(spark, data_dir, "equity_1min")
    return views.maintain_basis(
        futures_rows, equity_rows, folder or new_scratch_path(spark, "basis")
    ).current()


def stream_industry_snapshot(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain a snapshot of the narrow index's industry hierarchy for its latest trading day."""
    rows = stream_table(spark, data_dir, "equity_1min")
    folder = folder or new_scratch_path(spark, "snapshot")
    return views.maintain_industry_snapshot(
        rows,
        read_narrow_index(spark, data_dir),
        read_broad_index(spark, data_dir),
        folder,
    )


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trading into bursts separated by gaps of more than five minutes."""
    rows = stream_table(spark, data_dir, "equity_1min")
    return bursts.maintain_bursts(
        rows, folder or new_scratch_path(spark, "bursts")
    ).current()
