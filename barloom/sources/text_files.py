"""CSV and JSON readers and writers that round-trip values losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.schemas import STRING, schema
from barloom.sources.folders import get_overwrite_writer

_DATETIME_FORMAT_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Standard CSV: a header row, embedded quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    **_DATETIME_FORMAT_OPTIONS,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null sentinel that never occurs in the data, an empty field is still null but a quoted one is an empty string.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\0",
}

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_FILE = 1 << 33


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting the previous export."""
    get_overwrite_writer(rows, path).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, declared_schema: StructType) -> DataFrame:
    """Read CSV files that share a header, matching columns to ``declared_schema`` by name.

    The header determines the output columns and their order. Undeclared columns are read as strings.
    """
    column_types = {field.name: field.dataType for field in declared_schema}
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    return spark.read.options(**_CSV_READ_OPTIONS).csv(
        path, schema(**{name: column_types.get(name, STRING) for name in header})
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as JSON Lines with null fields included, overwriting the previous export."""
    get_overwrite_writer(rows, path).options(**_DATETIME_FORMAT_OPTIONS).json(
        path, ignoreNullFields=False
    )


def read_json_lines(
    spark: SparkSession, path: str, declared_schema: StructType
) -> DataFrame:
    """Read JSON Lines files, failing on malformed records."""
    return spark.read.options(**_DATETIME_FORMAT_OPTIONS).json(
        path, declared_schema, mode="FAILFAST"
    )


def with_file_order(raw_df: DataFrame) -> DataFrame:
    """Add a non-consecutive ``pos`` column that orders rows by file name, then by position within the file.

    ``raw_df`` must come directly from a ``multiLine`` reader, which never splits a file.
    """
    file_names = sorted(path.rpartition("/")[2] for path in raw_df.inputFiles())
    file_index = (
        F.array_position(
            F.lit(file_names).cast("array<string>"), F.col("_metadata.file_name")
        )
        - 1
    )
    return raw_df.withColumn(
        "pos",
        file_index * _ROWS_PER_FILE + F.monotonically_increasing_id() % _ROWS_PER_FILE,
    )
