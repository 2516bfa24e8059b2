"""Data quality checks and audits for the stored equity bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import quality, revisions
from barloom.operators.bars import get_current_bars
from barloom.operators.instruments import audit_tokens
from barloom.plans.inputs import read_broad_index, read_equity_rows
from barloom.sources.dataset import read_table


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of every past load and symbol against the table as of that load."""
    return revisions.reconcile_past_loads(
        read_equity_rows(spark, data_dir), read_table(spark, data_dir, "load_runs")
    )


def return_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns restated by late-arriving or corrected bars after their initial load."""
    return revisions.return_restatements(read_equity_rows(spark, data_dir))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the corrected bars, for point-in-time reads as of an earlier insert."""
    return revisions.revision_history(read_equity_rows(spark, data_dir))


def cross_exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which an NSE and a BSE bar overwrite each other."""
    return revisions.cross_exchange_bars(read_equity_rows(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid prices, empty bars and irregular timestamps per symbol and month."""
    return quality.quality_report(read_equity_rows(spark, data_dir))


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate more than 20% from neighbouring bars and would distort returns and volatility."""
    return quality.find_bad_prints(read_equity_rows(spark, data_dir))


def missing_minute_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing minute bars per symbol and session."""
    return quality.find_missing_minute_runs(read_equity_rows(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill for broad index symbols that are missing entire trading days."""
    return quality.find_missing_day_runs(
        read_equity_rows(spark, data_dir), read_broad_index(spark, data_dir)
    )


def bar_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bar's token mapped to its symbol at the time, to detect renames and wrong fallback matches."""
    return audit_tokens(
        get_current_bars(read_equity_rows(spark, data_dir)),
        read_table(spark, data_dir, "instrument_archive"),
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that have bars and their coverage, to identify special sessions and incomplete loads."""
    return quality.trading_calendar(read_equity_rows(spark, data_dir))


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unadjusted stock splits, which would look like crashes in price gaps and drawdowns."""
    return quality.find_suspected_splits(read_equity_rows(spark, data_dir))
