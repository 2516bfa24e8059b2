"""Input readers shared by most queries."""

from collections.abc import Container
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.dates import DateLike, DateRange
from barloom.functions.times import date_of
from barloom.market import BROAD_LIST, NARROW_LIST
from barloom.operators.bars import Symbols, filter_symbols
from barloom.operators.universe import get_index_members
from barloom.sources.dataset import read_table, table_path
from barloom.sources.folders import read_month_partitions, list_month_partitions
from barloom.sources.index_lists import export_index_lists
from barloom.sources.warehouse import BAR_TABLE_SPECS
from barloom.workspace import new_scratch_path

# The dashboard's default date range.
DASHBOARD_START = "2024-01-01"
DASHBOARD_END = "2024-12-31"


class BarSelection(TypedDict, total=False):
    """Optional filters on a query's input bars. No history before ``start_date`` is available to the query."""

    symbols: Symbols
    start_date: DateLike | None
    end_date: DateLike | None


def read_bar_rows(
    spark: SparkSession,
    data_dir: str,
    name: str,
    symbols: Symbols = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    months: Container[int] | None = None,
) -> DataFrame:
    """Read a bar table for the given symbols and inclusive date range, including superseded rows.

    For a table partitioned by month, only the partitions in range, or ``months`` if given, are listed and read.
    Filtering on its ``date`` column enables Parquet predicate pushdown, which a wall-clock timestamp does not.
    """
    date_range = DateRange.of(start_date, end_date)
    path = table_path(data_dir, name)
    if list_month_partitions(spark, path):
        rows = read_month_partitions(
            spark,
            path,
            BAR_TABLE_SPECS[name].stored_schema,
            date_range.months if months is None else months,
        )
        rows = rows.filter(date_range.covers(F.col("date")) | F.isnull("date")).drop(
            "date"
        )
    else:
        rows = read_table(spark, data_dir, name)
    return filter_symbols(date_range.select(rows), symbols)


def read_equity_rows(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Read the equity bar table, including superseded rows."""
    return read_bar_rows(spark, data_dir, "equity_1min", **selection)


def read_futures_rows(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Read the futures bar table, including superseded rows."""
    return read_bar_rows(spark, data_dir, "futures_1min", **selection)


def read_option_rows(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Read the options bar table, including superseded rows."""
    return read_bar_rows(spark, data_dir, "options_1min", **selection)


def read_latest_day_equity_rows(
    spark: SparkSession, data_dir: str, **selection: Unpack[BarSelection]
) -> DataFrame:
    """Read the selected equity rows for the latest date with data, scanning any month partitions newest first."""
    date_range = DateRange.of(selection.get("start_date"), selection.get("end_date"))
    if date_range.start is None or date_range.start != date_range.end:
        stored_months = list_month_partitions(
            spark, table_path(data_dir, "equity_1min")
        )
        for months_to_scan in [
            [month] for month in reversed(stored_months) if month in date_range.months
        ] or [None]:
            rows = read_bar_rows(
                spark, data_dir, "equity_1min", **selection, months=months_to_scan
            )
            if latest_date := rows.agg(date_of(F.max("timestamp"))).first()[0]:
                selection |= {"start_date": latest_date, "end_date": latest_date}
                break
    return read_equity_rows(spark, data_dir, **selection)


def read_broad_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broad index constituents, which define the symbols to load and their classification."""
    return get_index_members(read_table(spark, data_dir, "constituents"), BROAD_LIST)


def read_narrow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the narrow index constituents, which heatmaps show by default."""
    return get_index_members(read_table(spark, data_dir, "constituents"), NARROW_LIST)


def export_index_csvs(
    spark: SparkSession, data_dir: str, *list_names: str
) -> dict[str, list[str]]:
    """Export the named index lists (all by default) as CSV files for the jobs to read."""
    constituents = read_table(spark, data_dir, "constituents")
    if list_names:
        constituents = constituents.filter(F.col("list_name").isin(*list_names))
    return {
        **dict.fromkeys(list_names, []),
        **export_index_lists(constituents, new_scratch_path(spark, "lists")),
    }
