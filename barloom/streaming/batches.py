"""Shared streaming helpers for running micro-batches and reading the stored rows they affect."""

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.bars import with_date
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.rows import collect_distinct_dates, get_rows_per_task
from barloom.sources.keyed_table import KeyedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Approximate upper bound on the size of a bar row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 64


def process_available_batches(
    stream_df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each new micro-batch since the last run, then return."""
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``64m`` to bytes."""
    count, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(count) * 1024 ** "bkmgtp".index(unit or "b")


def tune_session_for_batch(batch_df: DataFrame) -> SparkSession:
    """Tune and return the stream's cloned session so that larger batches use more tasks rather than larger ones.

    Bars take over ten times as much space in an aggregation as on disk, so Spark's default partition sizes are too
    large. Settings that already give smaller partitions are kept. The session that started the stream is unchanged.
    """
    spark = batch_df.sparkSession
    conf = spark.conf
    rows_per_task = get_rows_per_task(spark)
    conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        max(
            int(conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            math.ceil(batch_df.count() / rows_per_task),
        ),
    )
    for setting in _PARTITION_SIZE_SETTINGS:
        conf.set(
            setting,
            min(
                _parse_byte_size(conf.get(setting)), rows_per_task * _SHUFFLED_ROW_BYTES
            ),
        )
    return spark


def make_affected_rows_reader(
    batch_df: DataFrame, batch_id: int
) -> Callable[[KeyedTable], DataFrame]:
    """Return a function that reads a table's rows for only the (symbol, date) pairs in ``batch_df``."""
    if batch_id == 0:
        # No filter is needed: any stored rows came from this first batch.
        return KeyedTable.rows
    affected_keys_df = broadcast_if_small(
        with_date(batch_df).select(SYMBOL_DAY_KEY).distinct()
    )
    dates = collect_distinct_dates(affected_keys_df)
    return lambda table: join_lookup(
        table.rows_on(dates), affected_keys_df, SYMBOL_DAY_KEY, "left_semi"
    )


def with_batch_version(df: DataFrame, batch_id: int) -> DataFrame:
    """Set ``version`` to the batch ID, so later batches supersede these rows but a replay doesn't."""
    return df.withColumn("version", F.lit(batch_id))


def filter_before_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Keep rows from earlier batches, excluding any written by an interrupted attempt of this batch."""
    return df.filter(F.col("version") < batch_id)
