"""Materialized table of daily sketches of traded option contracts."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from barloom.operators.sketches import daily_contract_sketches
from barloom.schemas import DATE, LONG, schema
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.workspace import materialize

SKETCHES_LAYOUT = TableSpec(
    schema(date=DATE, row_count=LONG, sketch=BinaryType(), version=LONG),
    key=("date",),
    dated_by="date",
)


def store_contract_sketches(options_df: DataFrame, path: str) -> KeyedTable:
    """Upsert the sketch for each date in ``options_df``, which must contain all rows for those dates."""
    table = KeyedTable(options_df.sparkSession, path, SKETCHES_LAYOUT)
    table.upsert(materialize(daily_contract_sketches(options_df)))
    return table
