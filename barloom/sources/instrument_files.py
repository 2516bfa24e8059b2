"""Read the broker's instrument dump, and read and write CSV snapshots of the instrument master built from it."""

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import (
    DATE,
    TIMESTAMP,
    INSTRUMENT_FIELDS,
    INSTRUMENTS_SCHEMA,
    LONG,
    STRING,
    schema,
)
from barloom.sources.text_files import read_csv, with_file_order, write_csv

SNAPSHOT_SCHEMA = schema(
    pos=LONG,
    **{**INSTRUMENT_FIELDS, "expiry": DATE},
    id=STRING,
    ticker=STRING,
    fetched_at=TIMESTAMP,
)


def read_instrument_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw instrument dump as ``instruments`` rows, inferring the format from the file extension.

    A ``.parquet`` dump already includes ``pos``. For ``.csv`` (with a header) and ``.json`` (an array of objects),
    ``pos`` is the row order in the file. Missing columns are null, and unknown columns are dropped.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    if extension == "parquet":
        return spark.read.schema(INSTRUMENTS_SCHEMA).parquet(path)
    if extension == "csv":
        raw_df = read_csv(spark, path, schema(**INSTRUMENT_FIELDS))
    elif extension == "json":
        raw_df = spark.read.json(
            path, schema(**INSTRUMENT_FIELDS), multiLine=True, mode="FAILFAST"
        )
    else:
        raise ValueError(
            f"an instrument dump must end in .parquet, .csv or .json, got {path!r}"
        )
    return with_file_order(raw_df).to(INSTRUMENTS_SCHEMA)


def write_snapshot(master_df: DataFrame, path: str) -> None:
    """Write the normalized instrument master, overwriting the previous snapshot."""
    write_csv(master_df.select(SNAPSHOT_SCHEMA.names), path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the instrument master snapshot with its declared column types."""
    return read_csv(spark, path, SNAPSHOT_SCHEMA)
