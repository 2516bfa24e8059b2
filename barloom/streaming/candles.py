"""Deduplicate the stream of incoming candles."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import month_of
from barloom.functions.times import date_of, month_number, parse_wall_clock
from barloom.operators.rows import (
    null_safe_anti_join,
    collect_distinct_dates,
    repartition_for_write,
)
from barloom.schemas import CANDLE_FIELDS, DATE, INT, LONG, schema
from barloom.sources.folders import (
    get_append_writer,
    is_folder,
    read_folder,
    read_month_partitions,
)
from barloom.streaming.batches import process_available_batches

_CANDLE_COLUMNS = ["instrument_token", *CANDLE_FIELDS]
_DISTINCT_CANDLES_SCHEMA = schema(
    instrument_token=LONG, **CANDLE_FIELDS, day=DATE, yyyymm=INT
)

# Sentinel date used to partition candles whose date can't be parsed.
_UNKNOWN_DAY = dt.date(1970, 1, 1)


def deduplicate_candle_stream(stream_df: DataFrame, job_dir: str) -> DataFrame:
    """Append each distinct candle to ``job_dir/distinct`` exactly once, and return all candles written so far.

    The output doubles as the deduplication state: each batch is anti-joined with the stored candles for its dates.
    Duplicates are dropped however late they arrive, and a replayed batch appends only the rows that are still missing.
    """
    spark = stream_df.sparkSession
    path = f"{job_dir}/distinct"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        date_col = F.coalesce(date_of(parse_wall_clock("date")), F.lit(_UNKNOWN_DAY))
        new_df = batch_df.select(_CANDLE_COLUMNS).distinct()
        if is_folder(spark, path):
            dates = collect_distinct_dates(batch_df.select(date_col.alias("date")))
            stored_df = read_month_partitions(
                spark, path, _DISTINCT_CANDLES_SCHEMA, set(map(month_of, dates))
            ).filter(F.col("day").isin(dates))
            new_df = null_safe_anti_join(new_df, stored_df.select(_CANDLE_COLUMNS))
        output_df = new_df.withColumn("day", date_col).withColumn(
            "yyyymm", month_number("day")
        )
        get_append_writer(
            repartition_for_write(output_df, F.col("day"), ["instrument_token"])
        ).partitionBy("yyyymm").parquet(path)

    process_available_batches(stream_df, job_dir, process_batch)
    return read_folder(spark, path, _DISTINCT_CANDLES_SCHEMA).select(_CANDLE_COLUMNS)
