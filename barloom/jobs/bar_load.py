"""Shared final steps for loading landed candles: log the load, upsert the bars and reconcile row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import DateRange
from barloom.jobs.reports import report_counts
from barloom.operators.bars import with_date
from barloom.operators.rows import (
    null_safe_anti_join,
    collect_distinct_dates,
    get_latest_rows,
)
from barloom.sources.keyed_table import TableSpec
from barloom.sources.warehouse import Warehouse


def deduplicate_candles(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate rows on the bar table's content columns, keeping the highest ``ingest_seq``."""
    return df.groupBy(spec.content).agg(F.max("ingest_seq").alias("ingest_seq"))


def get_latest_distinct_candles(candles: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row per key from :func:`deduplicate_candles` output, with the key's count as ``candles``."""
    return get_latest_rows(
        candles, spec.key, "ingest_seq", F.count("*").alias("candles")
    )


def get_latest_with_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row per key, with the key's distinct candle count as ``candles``."""
    return get_latest_distinct_candles(deduplicate_candles(df, spec), spec)


def load_bars(
    warehouse: Warehouse, table_name: str, bars: DataFrame, batch_id: str | None = None
) -> None:
    """Upsert the materialized output of :func:`get_latest_with_counts`, regardless of stored sequence numbers.

    The load is logged with its date range, and ``reports/LOAD_ID/counts`` reconciles each symbol's candle count with
    the bars stored for those dates after the write. A replayed streaming ``batch_id`` keeps its original position in
    the load order: it writes only the remaining rows and never overwrites later loads.
    """
    table = warehouse.bars(table_name)
    dates = collect_distinct_dates(with_date(bars))
    if not dates:
        return
    load = warehouse.log_load(table_name, DateRange(min(dates), max(dates)), batch_id)
    updates = bars.withColumn("load_id", F.lit(load.id))
    if load.repeated:
        same_or_later_loads = warehouse.loads().filter(F.col("load_id") >= load.id)
        updates = null_safe_anti_join(
            updates,
            table.rows_on(dates)
            .join(same_or_later_loads, "load_id", "left_semi")
            .select(*table.layout.key),
        )
    table.upsert(updates)

    stored_keys = table.rows_beside(bars, dates).select(*table.layout.key).distinct()
    stored_counts = stored_keys.groupBy("symbol").agg(
        F.count("*").alias("stored_count")
    )
    batch_counts = bars.groupBy("symbol").agg(F.sum("candles").alias("batch_count"))
    report_counts(
        batch_counts.join(stored_counts, "symbol", "left"),
        f"{warehouse.reports(load)}/counts",
    )
