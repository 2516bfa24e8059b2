"""Validate landed candles and load futures and options bars."""

from pyspark.sql import DataFrame

from barloom.jobs.bar_load import get_latest_with_counts, load_bars
from barloom.operators.candles import (
    filter_accepted,
    as_rows,
    check_futures,
    validate_landed_candles,
    check_options,
    filter_rejected,
)
from barloom.sources.folders import append_new
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.warehouse import Warehouse
from barloom.workspace import materialize, run_concurrently


def accept_or_quarantine_candles(
    candles: DataFrame, instruments: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Append each candle exactly once to either the accepted or the quarantine path. Return all quarantined rows."""
    validated = validate_landed_candles(candles, instruments)
    _, quarantined = run_concurrently(
        candles.sparkSession,
        lambda: append_new(filter_accepted(validated), accepted_path),
        lambda: append_new(filter_rejected(validated), quarantine_path),
    )
    return quarantined


def _load(
    warehouse: Warehouse, derivative_type: str, validated: DataFrame
) -> KeyedTable:
    table_name = f"{derivative_type}_1min"
    table = warehouse.bars(table_name)
    bars = get_latest_with_counts(as_rows(filter_accepted(validated)), table.layout)
    run_concurrently(
        warehouse.spark,
        lambda: append_new(
            filter_rejected(validated), warehouse.folder("quarantine", derivative_type)
        ),
        lambda: load_bars(warehouse, table_name, materialize(bars)),
    )
    return table


def load_futures(
    warehouse: Warehouse, candles: DataFrame, instruments: DataFrame
) -> KeyedTable:
    """Load the futures in ``candles``. Rejected rows are written to ``quarantine/futures``."""
    return _load(warehouse, "futures", check_futures(candles, instruments))


def load_options(
    warehouse: Warehouse, candles: DataFrame, instruments: DataFrame
) -> KeyedTable:
    """Load the options in ``candles``. Rejected rows are written to ``quarantine/options``."""
    return _load(warehouse, "options", check_options(candles, instruments))
