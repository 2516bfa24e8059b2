"""Materialized table of minute bars adjusted for splits and dividends."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.adjustments import adjust_bars, get_effective_actions
from barloom.operators.rows import diff_rows
from barloom.schemas import (
    OHLCV_FIELDS,
    DOUBLE,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from barloom.sources.keyed_table import KeyedTable, TableSpec

ADJUSTED_BARS_LAYOUT = TableSpec(
    schema(
        symbol=STRING,
        timestamp=TIMESTAMP_NTZ,
        **dict.fromkeys([*OHLCV_FIELDS, "price_factor"], DOUBLE),
        deleted=BOOLEAN,
        version=LONG,
    ),
    key=("symbol", "timestamp"),
    dated_by="timestamp",
)


def publish_adjusted_bars(
    raw_bars: DataFrame, action_notices: DataFrame, as_of_date: dt.date, path: str
) -> KeyedTable:
    """Adjust ``raw_bars`` for corporate actions and sync the table to the result.

    Adjustments are always computed from raw bars, so none is applied twice. Only changed rows are written, so a new
    corporate action rewrites just the affected symbol's earlier history.
    """
    table = KeyedTable(raw_bars.sparkSession, path, ADJUSTED_BARS_LAYOUT)
    (next_version,) = table.rows().agg(F.zeroifnull(F.max("version") + 1)).first()
    adjusted = adjust_bars(raw_bars, get_effective_actions(action_notices, as_of_date))
    changes = diff_rows(table.current(), adjusted, list(table.layout.key))
    table.append(changes.withColumn("version", F.lit(next_version)))
    return table
