"""Maintain the instrument master's snapshot and history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.instruments import (
    LISTING_KEY,
    listing_changes,
    listing_history,
    normalize_instruments,
)
from barloom.schemas import DATE, INT, LONG, STRING, schema
from barloom.sources.instrument_files import read_instrument_dump, write_snapshot
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.workspace import materialize

HISTORY_LAYOUT = TableSpec(
    schema(
        exchange=STRING,
        tradingsymbol=STRING,
        valid_from=DATE,
        valid_to=DATE,
        instrument_token=LONG,
        name=STRING,
        lot_size=INT,
        version=LONG,
    ),
    key=(*LISTING_KEY, "valid_from"),
    dated_by="valid_from",
)


def refresh_instrument_master(
    spark: SparkSession, dump_path: str, snapshot_path: str
) -> DataFrame:
    """Normalize the landed dump, overwrite the CSV snapshot and return the instrument master."""
    instrument_master = normalize_instruments(read_instrument_dump(spark, dump_path))
    write_snapshot(instrument_master, snapshot_path)
    return instrument_master


def initialize_history(archive: DataFrame, path: str) -> KeyedTable:
    """Write the SCD Type 2 listing history of all dumps in ``archive``. Existing validity intervals are unchanged."""
    table = KeyedTable(archive.sparkSession, path, HISTORY_LAYOUT)
    table.add_missing(listing_history(archive))
    return table


def merge_dump(history: KeyedTable, dump: DataFrame, dump_date: dt.date) -> None:
    """Idempotently merge the latest dump into the history. Raise ``ValueError`` if it predates the last change."""
    (last_change,) = (
        history.rows().agg(F.max(F.greatest("valid_from", "valid_to"))).first()
    )
    if last_change is not None and dump_date < last_change:
        raise ValueError(
            f"the history has a change on {last_change}, after the dump of {dump_date}"
        )
    history.upsert(materialize(listing_changes(history.current(), dump, dump_date)))
