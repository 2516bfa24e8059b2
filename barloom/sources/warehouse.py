"""The warehouse directory that the loaders write to: three bar tables, the load log, quarantine and reports."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.dates import DateRange
from barloom.market import HOME_TIME_ZONE
from barloom.sources.dataset import read_table, table_path
from barloom.sources.folders import (
    get_append_writer,
    next_run_folder,
    overwrite_folder,
    read_folder,
)
from barloom.sources.index_lists import read_index_lists
from barloom.sources.keyed_table import KeyedTable, TableSpec


def _build_bar_table_spec(
    schema: StructType, instrument_key: tuple[str, ...], *partition_cols: str
) -> TableSpec:
    return TableSpec(
        schema,
        key=(*instrument_key, "timestamp"),
        dated_by="timestamp",
        version="ingest_seq",
        partitions=partition_cols,
        audit=("load_id",),
    )


BAR_TABLE_SPECS = {
    "equity_1min": _build_bar_table_spec(
        schemas.EQUITY_BARS_SCHEMA, schemas.EQUITY_KEY, "yyyymm"
    ),
    "futures_1min": _build_bar_table_spec(
        schemas.FUTURES_BARS_SCHEMA, schemas.FUTURE_KEY, "yyyymm", "expiry"
    ),
    "options_1min": _build_bar_table_spec(
        schemas.OPTIONS_BARS_SCHEMA, schemas.OPTION_KEY, "yyyymm"
    ),
}

# In a warehouse, ``load_runs`` also records each load's target table and source micro-batch.
_LOAD_LOG_SCHEMA = StructType(
    [
        *schemas.LOAD_RUNS_SCHEMA,
        *schemas.schema(table_name=schemas.STRING, batch=schemas.STRING),
    ]
)


def exchange_now() -> dt.datetime:
    """Return the current time in the exchange's time zone."""
    return dt.datetime.now(ZoneInfo(HOME_TIME_ZONE))


def new_load_id() -> int:
    """Generate an increasing load ID from the current epoch time in milliseconds."""
    return int(exchange_now().timestamp() * 1000)


class Load(NamedTuple):
    """A load's ID, and whether an earlier attempt had already logged it."""

    id: int
    repeated: bool


@dataclass(frozen=True)
class Warehouse:
    """A warehouse with the same table names as a data directory, so queries can take ``root`` as ``data_dir``."""

    spark: SparkSession
    root: str

    def bars(self, table_name: str) -> KeyedTable:
        """Return one of the bar tables defined in :data:`BAR_TABLE_SPECS`."""
        return KeyedTable(
            self.spark, table_path(self.root, table_name), BAR_TABLE_SPECS[table_name]
        )

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def import_bars(self, data_dir: str, table_name: str) -> KeyedTable:
        """Import a bar table's history from a data directory, preserving its ingestion order."""
        table = self.bars(table_name)
        table.copy_in(read_table(self.spark, data_dir, table_name))
        return table

    def import_lists(self, paths_by_list: Mapping[str, Sequence[str]]) -> DataFrame:
        """Overwrite ``constituents`` with the index lists in the given CSV files, for queries that depend on them."""
        return overwrite_folder(
            read_index_lists(self.spark, paths_by_list),
            table_path(self.root, "constituents"),
        )

    def loads(self) -> DataFrame:
        """Read the load log."""
        return read_folder(
            self.spark, table_path(self.root, "load_runs"), _LOAD_LOG_SCHEMA
        )

    def log_load(
        self, table_name: str, date_range: DateRange, batch_name: str | None = None
    ) -> Load:
        """Log a bar table load under an ID higher than all others. Each ``batch_name`` is logged once per table."""
        is_same_batch = (F.col("table_name") == table_name) & (
            F.col("batch") == F.lit(batch_name)
        )
        max_id, existing_id = (
            self.loads()
            .agg(F.max("load_id"), F.max(F.when(is_same_batch, F.col("load_id"))))
            .first()
        )
        if existing_id is not None:
            return Load(existing_id, repeated=True)
        load_id = max(new_load_id(), (max_id or 0) + 1)
        values = (
            load_id,
            f"{exchange_now():%Y-%m-%d %H:%M:%S}",
            date_range.start,
            date_range.end,
            table_name,
            batch_name,
        )
        log_cols = [
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, _LOAD_LOG_SCHEMA)
        ]
        get_append_writer(
            self.spark.range(1, numPartitions=1).select(log_cols)
        ).parquet(table_path(self.root, "load_runs"))
        return Load(load_id, repeated=False)

    def reports(self, load: Load) -> str:
        """Return the report directory for a load. A retried load gets a new ``run-N`` subdirectory."""
        report_dir = self.folder("reports", str(load.id))
        return next_run_folder(self.spark, report_dir) if load.repeated else report_dir
