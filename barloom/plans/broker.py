"""Queries for instruments, index lists, and broker requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.jobs.fetching import plan_windows, parse_responses
from barloom.jobs.instruments import (
    merge_dump,
    refresh_instrument_master,
    initialize_history,
)
from barloom.operators import fetching, instruments, universe
from barloom.plans.inputs import export_index_csvs
from barloom.sources.dataset import read_table, table_path
from barloom.sources.folders import next_run_folder
from barloom.sources.index_lists import read_index_lists
from barloom.sources.instrument_files import read_instrument_dump, read_snapshot
from barloom.workspace import new_scratch_path


def instrument_master_refresh(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Normalize the instrument dump into the snapshot ``folder/instruments.csv``, and return it as read back."""
    folder = folder or new_scratch_path(spark, "master")
    refresh_instrument_master(
        spark, table_path(data_dir, "instruments"), f"{folder}/instruments.csv"
    )
    return read_snapshot(spark, f"{folder}/instruments.csv")


def equity_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equities in the instrument dump across all exchanges, with their ID and ticker."""
    master = instruments.normalize_instruments(
        read_instrument_dump(spark, table_path(data_dir, "instruments"))
    )
    equities = instruments.filter_equity_instruments(master)
    return equities.select(
        "pos", "instrument_token", "exchange", "tradingsymbol", "name", "id", "ticker"
    )


def instrument_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Initialize the listing history from the earlier dumps, merge in the latest dump, and return the result."""
    archive = read_table(spark, data_dir, "instrument_archive")
    (latest_date,) = archive.agg(F.max("dump_date")).first()
    history = initialize_history(
        archive.filter(F.col("dump_date") < latest_date),
        folder or new_scratch_path(spark, "listings"),
    )
    if latest_date is not None:
        merge_dump(
            history, archive.filter(F.col("dump_date") == latest_date), latest_date
        )
    return history.current()


def universe_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows with a non-null symbol from the index list CSV files."""
    constituents = read_index_lists(spark, export_index_csvs(spark, data_dir)).filter(
        F.col("symbol").isNotNull()
    )
    return constituents.select(
        "list_name", "symbol", "company_name", "industry", "sector"
    )


def symbol_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the company, sector and industry of every symbol in every index list from the CSV files."""
    return universe.symbol_metadata(
        read_index_lists(spark, export_index_csvs(spark, data_dir))
    )


def token_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the broker token for each requested symbol and exchange, and report how it was matched."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return instruments.resolve_tokens(
        requests, read_table(spark, data_dir, "instruments")
    )


def fetch_windows(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Split each request into fetch windows, one per API call. Rejected requests are written to ``folder/run-N``."""
    rejected_path = next_run_folder(spark, folder or new_scratch_path(spark, "refused"))
    windows = plan_windows(read_table(spark, data_dir, "fetch_requests"), rejected_path)
    return windows.select("request_id", "window_no", "window_start", "window_end")


def candle_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each recorded fetch under the retry policy."""
    return fetching.fetch_outcomes(read_table(spark, data_dir, "broker_replies"))


def candle_union_distinct(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the distinct candles of each recorded fetch. Malformed responses are quarantined in ``folder``."""
    return parse_responses(
        read_table(spark, data_dir, "broker_replies"),
        folder or new_scratch_path(spark, "unreadable"),
    )
