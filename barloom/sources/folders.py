"""Read and write plain Parquet directories on any Spark-supported file system."""

import re
import secrets
from collections.abc import Container

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.operators.rows import null_safe_anti_join

# Name prefixes of the entries created by an unpartitioned write, whether or not it completed.
_OUTPUT_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. Return an empty list if ``path`` doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it doesn't exist."""
    if not is_folder(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def list_month_partitions(spark: SparkSession, path: str) -> list[int]:
    """Return the sorted ``yyyymm`` partition values under ``path``, or an empty list if there are none."""
    return sorted(
        int(name.removeprefix("yyyymm="))
        for name in entries(spark, path)
        if name.startswith("yyyymm=")
    )


def read_month_partitions(
    spark: SparkSession, path: str, schema: StructType, months: Container[int]
) -> DataFrame:
    """Read the given months from a directory partitioned by ``yyyymm``.

    A filter would also prune the other partitions, but only after listing all of their files.
    """
    partition_paths = [
        f"{path}/yyyymm={month}"
        for month in list_month_partitions(spark, path)
        if month in months
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(schema.names)
    )


def get_last_run_number(spark: SparkSession, base_dir: str) -> int:
    """Return the highest ``run-N`` number in ``base_dir``, or 0 if there are no runs."""
    return max(
        (
            int(name[4:])
            for name in entries(spark, base_dir)
            if re.fullmatch(r"run-\d+", name)
        ),
        default=0,
    )


def next_run_folder(spark: SparkSession, base_dir: str) -> str:
    """Return the next unused ``run-N`` path in ``base_dir``, so a rerun doesn't overwrite earlier output."""
    return f"{base_dir}/run-{get_last_run_number(spark, base_dir) + 1}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_folder(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not exist yet."""
    df.write.parquet(path)
    return read_folder(df.sparkSession, path, df.schema)


def overwrite_folder(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the previous output at ``path`` with ``df`` and read it back."""
    get_overwrite_writer(df, path).parquet(path)
    return read_folder(df.sparkSession, path, df.schema)


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` contains anything but unpartitioned Spark output."""
    for name in entries(df.sparkSession, path):
        if not name.startswith(_OUTPUT_FILE_PREFIXES):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of an earlier edition"
            )
    return df.write.mode("overwrite")


def get_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer.

    Each write stages its files under a random attempt ID. With the default ID it would also commit any files
    that a killed job had staged in the same directory, duplicating those rows.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30)
    )


def append_new(df: DataFrame, path: str, arrival: str = "candle_seq") -> DataFrame:
    """Append the distinct rows of ``df`` that aren't already stored at ``path``, and return all stored rows.

    The anti join reads only stored rows within ``df``'s range of the ``arrival`` column, so older files are skipped.
    """
    spark = df.sparkSession
    new_df = df.distinct()
    if is_folder(spark, path):
        bounds = df.agg(F.min(arrival), F.max(arrival)).first()
        new_df = null_safe_anti_join(
            new_df,
            read_folder(spark, path, df.schema).filter(F.col(arrival).between(*bounds)),
        )
    get_append_writer(new_df).parquet(path)
    return read_folder(spark, path, df.schema)
