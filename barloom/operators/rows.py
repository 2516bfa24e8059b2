"""Skew-tolerant helpers for deduplicating, comparing and ranking rows by key."""

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.barloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

_GROUPS_PER_PERIOD = 32


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, plus any ``aggregates`` over all rows of that key.

    Rows with the same key and version must be exact duplicates. Partial aggregation drops superseded rows before the
    shuffle, and columns unused downstream are pruned from the scan.
    """
    value_aggs = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    latest = df.groupBy(*key_cols).agg(*value_aggs, *aggregates)
    return latest.select(*df.columns, *latest.columns[len(df.columns) :])


def first_by_position(
    df: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Return the key and ``columns`` of the row with the lowest ``pos`` per key."""
    return df.groupBy(*key_cols).agg(
        *[F.min_by(name, "pos").alias(name) for name in columns]
    )


def last_by_position(
    df: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Return the key and ``columns`` of the row with the highest ``pos`` per key."""
    return df.groupBy(*key_cols).agg(
        *[F.max_by(name, "pos").alias(name) for name in columns]
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Anti-join ``left`` to ``right`` on all columns of ``right``, treating nulls as equal."""
    conditions = [
        F.col(f"mine.{name}").eqNullSafe(F.col(f"theirs.{name}"))
        for name in right.columns
    ]
    return left.alias("mine").join(right.alias("theirs"), conditions, "left_anti")


def diff_rows(old: DataFrame, new: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``. Deletes are flagged as ``deleted``."""
    values = F.struct(*[name for name in new.columns if name not in key_cols])
    joined = old.select(*key_cols, values.alias("old")).join(
        new.select(*key_cols, values.alias("new")), key_cols, "full"
    )
    changed = joined.filter(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(*key_cols, "new.*", F.col("new").isNull().alias("deleted"))


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so no single task receives all rows of a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_group_row_number(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each non-null ``group_col``, ordered by ``order_col``.

    To handle groups of any size, rows are range-partitioned evenly and numbered within each partition. Only the
    per-partition counts are accumulated per group.
    """
    partitioned = df.repartitionByRange(group_col, order_col).sortWithinPartitions(
        group_col, order_col
    )
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(group_col, "_range").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first_id")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_size")
    offsets = partition_stats.select(
        group_col, "_range", (preceding_count + 1 - F.col("_first_id")).alias("_offset")
    )
    row_number = (F.col("_id") + F.col("_offset")).cast("int")
    return partitioned.join(offsets, [group_col, "_range"]).select(
        *df.columns, row_number.alias(output_col)
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` by column name, with each DataFrame's label in a leading ``label_col`` column."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()],
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate row limit per task for heavy stages: ``spark.barloom.rowsPerTask``, 250,000 by default."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by key, using ``row_count`` to target :func:`get_rows_per_task` rows per partition.

    By default, Spark sizes partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``. That is
    too few for a stage that explodes its rows or sorts them several times. Small tables still use Spark's sizing.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(row_count / get_rows_per_task(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*key_cols)
    # With fewer partitions than spark.sql.shuffle.partitions, a join on the key would trigger another shuffle.
    return df.repartition(max(required_partitions, shuffle_partitions), *key_cols)


def repartition_for_write(
    df: DataFrame, period: Column, series_cols: Sequence[str]
) -> DataFrame:
    """Repartition for writing by period and, within each period, into a few dozen hash buckets of ``series_cols``.

    Adaptive query execution coalesces small partitions and splits skewed ones.
    """
    bucket = F.pmod(F.xxhash64(period, *series_cols), F.lit(_GROUPS_PER_PERIOD))
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return df.repartition(period, bucket)
    return (
        df.withColumn("_place", F.hash(period, bucket))
        .hint("rebalance", "_place")
        .drop("_place")
    )


def distinct_dates_array(df: DataFrame, date_col: str = "date") -> Column:
    """Return a scalar subquery of the distinct dates as an ascending array. Its size is bounded by the number of days."""
    return df.select(F.sort_array(F.collect_set(date_col))).scalar()


def collect_distinct_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct dates to the driver, for filters that need literal values before a scan starts."""
    return df.agg(F.collect_set("date")).first()[0]
