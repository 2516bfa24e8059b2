"""Load minute bars for all constituents of an index."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import DateLike, DateRange
from barloom.jobs.instruments import refresh_instrument_master
from barloom.jobs.reports import report_counts, report_unresolved
from barloom.market import BROAD_LIST, DAYS_PER_REQUEST, HOME_EXCHANGE
from barloom.operators.bars import count_stored_bars
from barloom.operators.candles import (
    filter_accepted,
    as_equity_rows,
    validate_values,
    deduplicate_candles,
    filter_rejected,
)
from barloom.operators.fetching import split_request_windows
from barloom.operators.instruments import resolve_member_tokens
from barloom.operators.rows import get_latest_rows
from barloom.sources.broker import CandleSource, FetchError
from barloom.sources.folders import (
    append_new,
    is_folder,
    get_last_run_number,
    make_folder,
    write_folder,
)
from barloom.sources.index_lists import read_index_lists
from barloom.sources.warehouse import Load, Warehouse, exchange_now
from barloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_TABLE = "equity_1min"
_FINISHED = "finished"


@dataclass(frozen=True)
class EquityLoader:
    """Loads bars from ``source`` into the warehouse's equity table for the symbols in the ``list_paths`` CSV files.

    A load also refreshes ``instruments.csv``, appends invalid candles to ``quarantine/equity`` and writes reports
    to ``reports/LOAD_ID``. Only new or changed bars are appended. If some request windows fail, the successful ones
    are stored before the error is raised. To resume after a failure or interruption, rerun with the same start
    date: only the missing data is fetched and written.
    """

    warehouse: Warehouse
    list_paths: list[str]
    instrument_dump: str
    source: CandleSource
    exchange: str = HOME_EXCHANGE
    bar_interval: str = "minute"

    def catch_up(
        self, start_date: DateLike, end_date: DateLike | None = None
    ) -> DataFrame:
        """Run :meth:`backfill`, with ``end_date`` defaulting to today in the exchange's time zone."""
        return self.backfill(
            start_date, exchange_now().date() if end_date is None else end_date
        )

    def backfill(self, start_date: DateLike, end_date: DateLike) -> DataFrame:
        """Load an inclusive date range and return the row count reconciliation for every listed symbol.

        ``batch_count`` is the number of distinct valid candles fetched, and ``stored_count`` the number of bars in
        the range after the load. A ``mismatch`` is reported but doesn't fail the load.
        """
        date_range = DateRange.closed(start_date, end_date)
        if self.bar_interval not in DAYS_PER_REQUEST:
            raise ValueError(f"the broker has no interval {self.bar_interval!r}")
        load = self.warehouse.log_load(_TABLE, date_range)
        reports_dir = self.warehouse.reports(load)
        progress_dir = self._progress_folder(date_range)
        log.info(
            "load %d: equity bars from %s to %s",
            load.id,
            date_range.start,
            date_range.end,
        )

        tokens = self._resolve_tokens(reports_dir)
        request_params = {
            "bar_interval": self.bar_interval,
            "start_date": date_range.start,
            "end_date": date_range.end,
        }
        windows = split_request_windows(
            tokens.dropna().withColumns(
                {name: F.lit(value) for name, value in request_params.items()}
            )
        )
        try:
            bars = self._store(self.source.fetch(windows, progress_dir), load)
        except FetchError as error:
            if not error.delivered.isEmpty():
                self._store(error.delivered, load)
            raise
        make_folder(self.warehouse.spark, f"{progress_dir}/{_FINISHED}")

        batch_counts = bars.groupBy("symbol").agg(F.sum("candles").alias("batch_count"))
        stored_counts = count_stored_bars(self.warehouse.bars(_TABLE).rows(date_range))
        return report_counts(
            tokens.join(batch_counts, "symbol", "left").join(
                stored_counts, "symbol", "left"
            ),
            f"{reports_dir}/counts",
        )

    def _progress_folder(self, date_range: DateRange) -> str:
        """Return the last run's progress directory for this start date if it is unfinished, or else a new path."""
        spark = self.warehouse.spark
        base_dir = self.warehouse.folder("fetches", str(date_range.start))
        last_run = max(get_last_run_number(spark, base_dir), 1)
        return f"{base_dir}/run-{last_run + is_folder(spark, f'{base_dir}/run-{last_run}/{_FINISHED}')}"

    def _resolve_tokens(self, reports_dir: str) -> DataFrame:
        spark = self.warehouse.spark
        constituents, instrument_master = run_concurrently(
            spark,
            lambda: read_index_lists(spark, {BROAD_LIST: self.list_paths}),
            lambda: refresh_instrument_master(
                spark, self.instrument_dump, self.warehouse.folder("instruments.csv")
            ),
        )
        tokens = write_folder(
            resolve_member_tokens(constituents, instrument_master, self.exchange),
            f"{reports_dir}/tokens",
        )
        report_unresolved(tokens, f"{reports_dir}/unresolved")
        return tokens.select("symbol", "instrument_token")

    def _store(self, candles: DataFrame, load: Load) -> DataFrame:
        """Upsert valid candles and quarantine the rest. Return the bars, each with its ``candles`` count."""
        table = self.warehouse.bars(_TABLE)
        validated = materialize(validate_values(candles))
        batch = as_equity_rows(
            deduplicate_candles(filter_accepted(validated)), self.exchange
        )
        bars, _ = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(
                get_latest_rows(
                    batch, table.layout.key, "ingest_seq", F.count("*").alias("candles")
                )
            ),
            lambda: append_new(
                filter_rejected(validated),
                self.warehouse.folder("quarantine", "equity"),
            ),
        )
        table.upsert(bars.withColumn("load_id", F.lit(load.id)))
        return bars
