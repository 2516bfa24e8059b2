"""Publish results to a directory for downstream consumers. Each run overwrites the previous output."""

from pyspark.sql import DataFrame

from barloom.operators import heatmaps
from barloom.operators.bars import Symbols, filter_symbols
from barloom.operators.daily import daily_returns, daily_summary, daily_volatility
from barloom.schemas import DATE, DOUBLE, STRING, schema
from barloom.sources.folders import overwrite_folder
from barloom.sources.text_files import read_json_lines, write_json_lines
from barloom.workspace import materialize

DAILY_RECORDS_SCHEMA = schema(
    symbol=STRING,
    date=DATE,
    open_price=DOUBLE,
    close_price=DOUBLE,
    daily_return=DOUBLE,
    volatility=DOUBLE,
)


def export_daily_records(df: DataFrame, symbols: Symbols, path: str) -> DataFrame:
    """Export the symbols' daily returns and volatility as JSON Lines, and return the records read back."""
    write_json_lines(
        filter_symbols(daily_summary(df), symbols).select(DAILY_RECORDS_SCHEMA.names),
        path,
    )
    return read_json_lines(df.sparkSession, path, DAILY_RECORDS_SCHEMA)


def publish_industry_snapshot(
    df: DataFrame, industry_lookup: DataFrame, path: str
) -> DataFrame:
    """Publish and return the industry tree for a single day of bars."""
    return overwrite_folder(
        heatmaps.industry_tree(daily_returns(df), industry_lookup), path
    )


def publish_volatility_grid(df: DataFrame, symbols: Symbols, path: str) -> DataFrame:
    """Publish the volatility grid in wide format (a column per date) and return it in long format (a row per cell)."""
    volatility = materialize(filter_symbols(daily_volatility(df), symbols))
    overwrite_folder(heatmaps.volatility_matrix(volatility), path)
    return heatmaps.volatility_cells(volatility)
