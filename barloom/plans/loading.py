"""Bar ingestion and table maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.dates import DateLike, DateRange
from barloom.jobs import compaction, daily_table, landed_candles, reply_load
from barloom.jobs.equity_load import EquityLoader
from barloom.market import BROAD_LIST
from barloom.operators import candles, sketches
from barloom.operators.bars import Symbols, filter_symbols
from barloom.operators.instruments import resolve_member_tokens
from barloom.operators.joins import broadcast_if_small
from barloom.operators.rows import union_with_labels
from barloom.plans.inputs import (
    DASHBOARD_END,
    DASHBOARD_START,
    read_broad_index,
    read_equity_rows,
    export_index_csvs,
    read_narrow_index,
)
from barloom.sources.broker import LandedCandleSource
from barloom.sources.dataset import read_table, table_path
from barloom.sources.warehouse import BAR_TABLE_SPECS, Warehouse
from barloom.workspace import new_scratch_path, run_concurrently


def _seed_warehouse(
    spark: SparkSession, data_dir: str, name: str, folder: str | None
) -> Warehouse:
    """Return a warehouse with table ``name`` seeded from the historical rows in ``data_dir``."""
    warehouse = Warehouse(spark, folder or new_scratch_path(spark, "warehouse"))
    warehouse.import_bars(data_dir, name)
    return warehouse


def _build_equity_loader(
    spark: SparkSession, data_dir: str, folder: str | None
) -> EquityLoader:
    warehouse, index_csvs = run_concurrently(
        spark,
        lambda: _seed_warehouse(spark, data_dir, "equity_1min", folder),
        lambda: export_index_csvs(spark, data_dir, BROAD_LIST),
    )
    source = LandedCandleSource(read_table(spark, data_dir, "candles"))
    return EquityLoader(
        warehouse, index_csvs[BROAD_LIST], table_path(data_dir, "instruments"), source
    )


def _read_landed_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "candles"), read_table(
        spark, data_dir, "instruments"
    )


def equity_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = "2026-02-16",
    end_date: DateLike = "2026-03-31",
    *,
    folder: str | None = None,
) -> DataFrame:
    """Backfill a date range for the broad index from landed candles, and reconcile fetched and stored counts."""
    date_range = DateRange.closed(start_date, end_date)
    return _build_equity_loader(spark, data_dir, folder).backfill(
        date_range.start, date_range.end
    )


def equity_catch_up(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = "2026-02-20",
    today: DateLike | None = "2026-03-31",
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load broad index bars up to ``today`` (``None`` for the current date), and return the updated equity table."""
    loader = _build_equity_loader(spark, data_dir, folder)
    loader.catch_up(start_date, today)
    return loader.warehouse.bars("equity_1min").current()


def futures_load(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Load the landed futures candles, and return the updated futures table."""
    warehouse = _seed_warehouse(spark, data_dir, "futures_1min", folder)
    return landed_candles.load_futures(
        warehouse, *_read_landed_inputs(spark, data_dir)
    ).current()


def options_load(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Load the landed option candles, and return the updated options table."""
    warehouse = _seed_warehouse(spark, data_dir, "options_1min", folder)
    return landed_candles.load_options(
        warehouse, *_read_landed_inputs(spark, data_dir)
    ).current()


def partial_fetch_load(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Load recorded broker responses and return the bars. A failed fetch does not affect the others."""
    responses = read_table(spark, data_dir, "broker_replies")
    instruments = read_table(spark, data_dir, "instruments")
    return reply_load.load_responses(
        responses, instruments, folder or new_scratch_path(spark, "replies")
    ).current()


def candle_quarantine(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Route landed candles to ``accepted`` or ``quarantine``, and return the rejected candles with their reasons."""
    folder = folder or new_scratch_path(spark, "candles")
    rejected = landed_candles.accept_or_quarantine_candles(
        *_read_landed_inputs(spark, data_dir),
        f"{folder}/accepted",
        f"{folder}/quarantine",
    )
    return rejected.select("candle_seq", "instrument_token", "date", "reason")


def _read_valid_member_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_candles, instruments = _read_landed_inputs(spark, data_dir)
    tokens = resolve_member_tokens(
        read_broad_index(spark, data_dir), instruments
    ).select("symbol", "instrument_token")
    return candles.filter_accepted(
        candles.validate_equity_candles(raw_candles, broadcast_if_small(tokens))
    )


def candle_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the broad index's valid candles, keeping the first ``candle_seq`` of each."""
    return candles.deduplicate_candles(_read_valid_member_candles(spark, data_dir))


def candle_to_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the broad index's valid candles to the rows a load would insert into the equity table."""
    return candles.as_equity_rows(_read_valid_member_candles(spark, data_dir))


def equity_bars_scan(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike | None = DASHBOARD_START,
    end_date: DateLike | None = DASHBOARD_END,
    *,
    symbols: Symbols = None,
    folder: str | None = None,
) -> DataFrame:
    """Write equity rows partitioned by month, then scan the date range for ``symbols`` (default: the narrow index)."""
    table = _seed_warehouse(spark, data_dir, "equity_1min", folder).bars("equity_1min")
    selected_symbols = (
        read_narrow_index(spark, data_dir) if symbols is None else symbols
    )
    return filter_symbols(
        table.current(DateRange.of(start_date, end_date)), selected_symbols
    )


def bar_table_compaction(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compact the three bar tables into ``folder``, dropping superseded rows, and report retained rows per month."""
    target = Warehouse(spark, folder or new_scratch_path(spark, "compacted"))
    table_pairs = {
        name: (read_table(spark, data_dir, name), target.bars(name))
        for name in BAR_TABLE_SPECS
    }
    run_concurrently(
        spark, *[partial(compaction.compact, *pair) for pair in table_pairs.values()]
    )
    return union_with_labels(
        {
            name: compaction.build_compaction_report(*pair)
            for name, pair in table_pairs.items()
        },
        "table_name",
    )


def approx_replaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of superseded rows per bar table and month, to identify compaction candidates."""
    keyed_tables = {
        name: (read_table(spark, data_dir, name), spec.key)
        for name, spec in BAR_TABLE_SPECS.items()
    }
    return union_with_labels(
        {
            name: sketches.replaced_share(rows, key)
            for name, (rows, key) in keyed_tables.items()
        },
        "table_name",
    )


def daily_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    since: DateLike = "2024-03-01",
    *,
    folder: str | None = None,
) -> DataFrame:
    """Build the daily table from the loads before ``since``, refresh it with the later ones, and return it."""
    rows = daily_table.mark_new_rows(
        read_equity_rows(spark, data_dir),
        read_table(spark, data_dir, "load_runs"),
        since,
    )
    table = daily_table.build_daily_table(
        rows.filter(~F.col("is_new")), folder or new_scratch_path(spark, "daily")
    )
    daily_table.refresh_daily_table(table, rows)
    return table.current()
