"""Load the stream of incoming candles into the bar tables.

Each micro-batch is a regular load, so its bars supersede those of earlier loads regardless of sequence number. Within
the stream, the highest ``candle_seq`` wins even if files arrive out of order. To enforce this, the stream keeps a
ledger of loaded candles, and each batch loads only those that no ledger entry supersedes.
"""

import datetime as dt
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import DateRange
from barloom.jobs.bar_load import (
    deduplicate_candles,
    get_latest_distinct_candles,
    load_bars,
)
from barloom.operators.bars import with_date
from barloom.operators.candles import (
    filter_accepted,
    as_equity_rows,
    as_rows,
    check_futures,
    check_options,
    validate_equity_candles,
    filter_rejected,
)
from barloom.operators.instruments import resolve_member_tokens
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.revisions import flag_count_mismatches
from barloom.operators.rows import collect_distinct_dates
from barloom.sources.folders import append_new
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.warehouse import BAR_TABLE_SPECS, Warehouse
from barloom.streaming.batches import process_available_batches
from barloom.workspace import materialize, run_concurrently

_EQUITY_TABLE = "equity_1min"

# Selects and validates the candles in a batch that belong to one bar table.
Validator = Callable[[DataFrame], DataFrame]


def build_equity_validators(
    members_df: DataFrame, instruments_df: DataFrame
) -> dict[str, Validator]:
    """Build the validator for the equity table, restricted to the symbols in an index list."""
    tokens_df = broadcast_if_small(
        resolve_member_tokens(members_df, instruments_df).select(
            "symbol", "instrument_token"
        )
    )
    return {
        _EQUITY_TABLE: lambda batch_df: validate_equity_candles(batch_df, tokens_df)
    }


def build_derivative_validators(instruments_df: DataFrame) -> dict[str, Validator]:
    """Build the validators for the futures and options tables, covering all contracts."""
    return {
        "futures_1min": lambda batch_df: check_futures(batch_df, instruments_df),
        "options_1min": lambda batch_df: check_options(batch_df, instruments_df),
    }


def _append_to_ledger(
    ledger: KeyedTable, batch_df: DataFrame, dates: Collection[dt.date], batch_id: int
) -> DataFrame:
    """Deduplicate a batch's candles, append them to the ledger, and return them.

    The result is read back to avoid recomputing it, unless an earlier attempt of this batch already wrote rows there.
    """
    deduplicated_df = deduplicate_candles(batch_df, ledger.layout)
    is_current_batch = F.col("load_id") == batch_id
    is_first_attempt = ledger.rows_on(dates).filter(is_current_batch).isEmpty()
    ledger.append(deduplicated_df.withColumn("load_id", F.lit(batch_id)))
    return (
        ledger.rows_on(dates).filter(is_current_batch).select(deduplicated_df.columns)
        if is_first_attempt
        else deduplicated_df
    )


@dataclass(frozen=True)
class CandleStream:
    """A streaming candle loader for a warehouse, with its checkpoint and ledgers under ``streams/NAME``."""

    warehouse: Warehouse
    name: str

    def load(self, stream_df: DataFrame, validators: Mapping[str, Validator]) -> None:
        """Load new candles since the last run into the tables named in ``validators``, and quarantine invalid ones."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            for table_name, validate in validators.items():
                self._load_batch(
                    table_name,
                    validate(batch_df),
                    batch_id,
                    f"{self.name}/{query_id}/{batch_id}",
                )

        process_available_batches(
            stream_df, self.warehouse.folder("streams", self.name), process_batch
        )

    def _ledger(self, table_name: str) -> KeyedTable:
        """Return a bar table's ledger, which shares its spec and stores each candle's batch ID as ``load_id``."""
        path = self.warehouse.folder("streams", self.name, table_name)
        return KeyedTable(self.warehouse.spark, path, BAR_TABLE_SPECS[table_name])

    def _load_batch(
        self, table_name: str, validated_df: DataFrame, batch_id: int, batch_name: str
    ) -> None:
        ledger, validated_df = self._ledger(table_name), materialize(validated_df)
        key_cols = list(ledger.layout.key)
        accepted_df = (as_equity_rows if table_name == _EQUITY_TABLE else as_rows)(
            filter_accepted(validated_df)
        )
        dates = collect_distinct_dates(with_date(accepted_df))
        bars_df = get_latest_distinct_candles(
            _append_to_ledger(ledger, accepted_df, dates, batch_id), ledger.layout
        )
        if batch_id > 0:
            history_df = ledger.rows_beside(accepted_df, dates).filter(
                F.col("load_id") < batch_id
            )
            joined_df = bars_df.join(
                history_df.groupBy(key_cols).agg(
                    F.max("ingest_seq").alias("known_seq")
                ),
                key_cols,
                "left",
            )
            bars_df = joined_df.filter(
                F.coalesce(F.col("ingest_seq") > F.col("known_seq"), F.lit(True))
            )
        quarantine_path = self.warehouse.folder(
            "quarantine", table_name.removesuffix("_1min")
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: load_bars(
                self.warehouse, table_name, materialize(bars_df), batch_name
            ),
            lambda: append_new(filter_rejected(validated_df), quarantine_path),
        )

    def reconcile(self, table_name: str) -> DataFrame:
        """Reconcile a bar table's row counts with everything the stream has loaded into it, across all batches.

        Per symbol, ``batch_count`` is the number of distinct candles. ``stored_count`` and ``stored_volume`` cover its
        current bars between its first and last loaded dates, including bars from other loads.
        """
        ledger = self._ledger(table_name)
        table = self.warehouse.bars(table_name)
        candles_df = (
            ledger.rows()
            .select(*ledger.layout.content, "date")
            .drop("instrument_token")
            .distinct()
        )
        date_range_aggs = F.min("date").alias("first_date"), F.max("date").alias(
            "last_date"
        )
        loaded_stats_df = materialize(
            candles_df.groupBy("symbol").agg(
                F.count("*").alias("batch_count"), *date_range_aggs
            )
        )
        bars_df = with_date(
            table.current(
                DateRange(
                    *loaded_stats_df.agg(
                        F.min("first_date"), F.max("last_date")
                    ).first()
                )
            )
        )
        in_range_df = join_lookup(bars_df, loaded_stats_df, ["symbol"]).filter(
            "date BETWEEN first_date AND last_date"
        )
        stored_aggs = F.count("*").alias("stored_count"), F.sum("volume").alias(
            "stored_volume"
        )
        stored_stats_df = in_range_df.groupBy("symbol").agg(*stored_aggs)
        return flag_count_mismatches(
            loaded_stats_df.select("symbol", "batch_count").join(
                stored_stats_df, "symbol", "left"
            )
        )
