"""Readers for the data folder, which holds one Parquet file or folder, ``NAME.parquet``, per input table."""

import re

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import TABLE_SCHEMAS
from barloom.sources.folders import is_folder

# By default a file stream ignores files over a week older than the newest, which could skip files copied in late.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Tables partitioned by month also have a ``yyyymm`` column, used for partition pruning by date."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of about ``batch_bytes`` and at least one file."""
    path = table_path(data_dir, name)
    if not is_folder(spark, path):
        # A file stream requires a directory or glob, so turn a single file's path into a glob that matches only it.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path).select(TABLE_SCHEMAS[name].names)
