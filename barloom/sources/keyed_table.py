"""Month-partitioned Parquet tables with last-write-wins semantics per key.

Writes are append-only and reads select the highest version of each key, so a partial or retried write can
neither lose nor double-count a row. Each table supports only one writer at a time.
"""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.dates import ALL_DATES, DateRange, month_of, filter_by_dates
from barloom.functions.times import date_of, month_number, period_start
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.rows import (
    null_safe_anti_join,
    get_latest_rows,
    repartition_for_write,
)
from barloom.schemas import DATE, INT, schema
from barloom.sources.folders import get_append_writer, is_folder, read_month_partitions
from barloom.workspace import run_concurrently

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class TableSpec:
    """The schema, key, versioning and partitioning of a table.

    ``dated_by`` is the key column that determines a row's month partition. ``audit`` columns record lineage and are
    ignored in change detection. If the schema has a ``deleted`` flag, a row with it set is a tombstone for its key.
    """

    schema: StructType
    key: tuple[str, ...]
    dated_by: str
    version: str = "version"
    partitions: tuple[str, ...] = ("yyyymm",)
    audit: tuple[str, ...] = ()

    @property
    def content(self) -> list[str]:
        """The key and value columns."""
        return [
            name
            for name in self.schema.names
            if name not in (self.version, "deleted", *self.audit)
        ]

    @property
    def series(self) -> list[str]:
        """The key columns that identify a time series: all except ``dated_by``."""
        return [name for name in self.key if name != self.dated_by]

    @property
    def stored_schema(self) -> StructType:
        """The schema plus ``yyyymm`` and ``date``. Parquet filter pushdown works on dates, but not on TIMESTAMP_NTZ."""
        return schema(
            **{
                **{field.name: field.dataType for field in self.schema},
                "date": DATE,
                "yyyymm": INT,
            }
        )

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key in ``df``, with all columns."""
        return get_latest_rows(df, self.key, self.version)

    def current(self, df: DataFrame) -> DataFrame:
        """Return the key and value columns of each key's latest version in ``df``, excluding deleted keys."""
        latest_df = self.latest(df)
        if "deleted" in self.schema.names:
            latest_df = latest_df.filter(~F.col("deleted"))
        return latest_df.select(self.content)


@dataclass(frozen=True)
class KeyedTable:
    """A table defined by a :class:`TableSpec` and stored at ``path``."""

    spark: SparkSession
    path: str
    layout: TableSpec

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return is_folder(self.spark, self.path)

    def rows(self, date_range: DateRange = ALL_DATES) -> DataFrame:
        """Read all stored rows in the date range, including superseded versions."""
        return date_range.select(
            read_month_partitions(
                self.spark, self.path, self.layout.stored_schema, date_range.months
            )
        )

    def rows_on(self, dates: Collection[dt.date]) -> DataFrame:
        """Read all stored rows for the given dates, which need not be contiguous."""
        return filter_by_dates(
            read_month_partitions(
                self.spark,
                self.path,
                self.layout.stored_schema,
                set(map(month_of, dates)),
            ),
            dates,
        )

    def rows_beside(self, df: DataFrame, dates: Collection[dt.date]) -> DataFrame:
        """Read all stored rows that match ``df`` on series and date. ``dates`` must include every date in ``df``."""
        affected_keys_df = df.select(
            *self.layout.series, date_of(self.layout.dated_by).alias("date")
        ).distinct()
        return join_lookup(
            self.rows_on(dates),
            broadcast_if_small(affected_keys_df),
            affected_keys_df.columns,
            "left_semi",
        )

    def current(self, date_range: DateRange = ALL_DATES) -> DataFrame:
        """Return the table's current state in the date range, with one row per key."""
        return self.layout.current(self.rows(date_range))

    def append(self, df: DataFrame, disjoint_files: bool = False) -> None:
        """Append ``df`` with its versions unchanged, sorting each file by key.

        Rows are repartitioned by week and series bucket, so a read of a few days skips most of a month while a single
        day is still written by many tasks. With ``disjoint_files`` they are range-partitioned by key instead, so a
        read of a few symbols skips most files. That costs an extra pass to sample the keys.

        Files are compressed with Zstandard unless a codec is set on the session.
        """
        spec = self.layout
        sort_cols = list(dict.fromkeys([*spec.partitions, *spec.key, spec.version]))
        date_col = date_of(spec.dated_by)
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in spec.schema]
        )
        derived_cols = {"date": date_col, "yyyymm": month_number(date_col)}
        if disjoint_files:
            repartitioned_df = typed_df.withColumns(derived_cols).repartitionByRange(
                *sort_cols
            )
        else:
            repartitioned_df = repartition_for_write(
                typed_df, period_start(date_col, "week"), spec.series
            ).withColumns(derived_cols)
        writer = get_append_writer(
            repartitioned_df.sortWithinPartitions(*sort_cols)
        ).partitionBy(*spec.partitions)
        writer.parquet(
            self.path, compression=self.spark.conf.get(_CODEC_SETTING, "zstd")
        )

    def copy_in(self, df: DataFrame, disjoint_files: bool = False) -> None:
        """:meth:`append` the rows whose key and version aren't stored yet, so an interrupted copy can resume."""
        self.append(
            null_safe_anti_join(
                df, self.rows().select(*self.layout.key, self.layout.version)
            ),
            disjoint_files,
        )

    def add_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key isn't stored yet, as version 0. Rerunning this never reverts an upsert."""
        missing_df = null_safe_anti_join(df, self.rows().select(*self.layout.key))
        self.append(missing_df.withColumn(self.layout.version, F.lit(0)))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, writing only new or changed rows.

        Incoming versions keep their relative order and are offset as needed to exceed the stored versions.
        Only the dates in ``df`` are read, and only its series are compared, on dates that already have stored rows.
        ``df`` is evaluated several times, so materialize it first if it is expensive to compute.
        """
        spec = self.layout
        if spec.version not in df.columns:
            df = df.withColumn(spec.version, F.lit(0))
        if not self.exists():
            self.append(df)
            return

        dates, min_incoming_version = df.agg(
            F.collect_set(date_of(spec.dated_by)), F.min(spec.version)
        ).first()
        if not dates:
            return
        stats_df = self.rows_on(dates).agg(F.max(spec.version), F.collect_set("date"))
        stored_df, (max_stored_version, stored_dates) = run_concurrently(
            self.spark, lambda: self.rows_beside(df, dates), stats_df.first
        )
        version_offset = (
            0
            if max_stored_version is None
            else max(0, max_stored_version + 1 - min_incoming_version)
        )
        is_new_date = F.coalesce(
            date_of(spec.dated_by).isin(sorted(set(dates) - set(stored_dates))),
            F.lit(False),
        )
        changes_df = null_safe_anti_join(
            df.filter(~is_new_date), spec.current(stored_df)
        ).unionByName(df.filter(is_new_date))
        self.append(
            changes_df.withColumn(
                spec.version, F.col(spec.version).cast("long") + version_offset
            )
        )
