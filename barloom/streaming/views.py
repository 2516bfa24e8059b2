"""Materialized views over the bar streams. Each uses the same operator as its batch counterpart."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import ALL_DATES, DateRange
from barloom.jobs.publishing import publish_industry_snapshot
from barloom.operators.bars import with_date, filter_symbols
from barloom.operators.daily import daily_summary
from barloom.operators.futures import same_minute_basis
from barloom.operators.intraday import move_alerts
from barloom.operators.resample import resample_intraday
from barloom.operators.rows import null_safe_anti_join, diff_rows, repartition_by_key
from barloom.schemas import (
    OHLCV_FIELDS,
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from barloom.sources.folders import read_folder
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.sources.warehouse import Warehouse
from barloom.streaming.batches import (
    filter_before_batch,
    process_available_batches,
    tune_session_for_batch,
    make_affected_rows_reader,
    with_batch_version,
)
from barloom.workspace import run_concurrently

DAILY_METRICS_SPEC = TableSpec(
    schema(
        symbol=STRING,
        date=DATE,
        open_price=DOUBLE,
        close_price=DOUBLE,
        daily_return=DOUBLE,
        volatility=DOUBLE,
        bar_count=LONG,
        version=LONG,
    ),
    key=("symbol", "date"),
    dated_by="date",
)

FIVE_MINUTE_BARS_SPEC = TableSpec(
    schema(
        symbol=STRING,
        bucket_start=TIMESTAMP_NTZ,
        **OHLCV_FIELDS,
        bar_count=LONG,
        version=LONG,
    ),
    key=("symbol", "bucket_start"),
    dated_by="bucket_start",
)

MOVE_ALERTS_SPEC = TableSpec(
    schema(
        symbol=STRING,
        date=DATE,
        alert_at=TIMESTAMP_NTZ,
        open_price=DOUBLE,
        close=DOUBLE,
        move_pct=DOUBLE,
        version=LONG,
        deleted=BOOLEAN,
    ),
    key=("symbol", "date"),
    dated_by="date",
)

BASIS_PAIRS_SPEC = TableSpec(
    schema(
        symbol=STRING,
        expiry=DATE,
        timestamp=TIMESTAMP_NTZ,
        futures_close=DOUBLE,
        spot_close=DOUBLE,
        basis_pct=DOUBLE,
        version=LONG,
    ),
    key=("symbol", "expiry", "timestamp"),
    dated_by="timestamp",
)

INDUSTRY_TREE_SCHEMA = schema(
    level=INT,
    industry=STRING,
    symbol=STRING,
    date=DATE,
    weight=LONG,
    daily_return=DOUBLE,
)


class MaterializedView(KeyedTable):
    """A table that is incrementally maintained by a stream. Each batch appends at most one row per key."""

    def current(self, date_range: DateRange = ALL_DATES) -> DataFrame:
        """Return the view's current state in the date range, scaling the partition count with the row count.

        Keys have few versions, so map-side deduplication would only hold whole files in memory for little gain.
        """
        df = self.rows(date_range)
        return self.layout.current(repartition_by_key(df, self.layout.key, df.count()))


def maintain_view(
    streams: dict[str, DataFrame],
    transform: Callable[..., DataFrame],
    spec: TableSpec,
    job_dir: str,
) -> KeyedTable:
    """Maintain ``job_dir/view`` as ``transform`` applied to all rows so far. ``streams`` is keyed by bar table name.

    ``transform`` takes one DataFrame per stream and must process each (symbol, date) pair independently. Each batch
    is appended to the history tables, the affected pairs are recomputed, and only changes are appended to the view.
    """
    path = f"{job_dir}/view"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = tune_session_for_batch(batch_df)
        view = KeyedTable(spark, path, spec)
        history_tables = {
            name: Warehouse(spark, job_dir).bars(name) for name in streams
        }
        append_tasks = [
            partial(table.append, batch_df.filter(F.col("table") == name))
            for name, table in history_tables.items()
        ]
        read_affected_rows, *_ = run_concurrently(
            spark, lambda: make_affected_rows_reader(batch_df, batch_id), *append_tasks
        )
        recomputed_df = transform(
            *map(read_affected_rows, history_tables.values())
        ).select(spec.content)
        stored_df = spec.current(
            filter_before_batch(read_affected_rows(view), batch_id)
        )
        changes_df = (
            diff_rows(stored_df, recomputed_df, list(spec.key))
            if "deleted" in spec.schema.names
            else null_safe_anti_join(recomputed_df, stored_df)
        )
        view.append(with_batch_version(changes_df, batch_id))

    tagged_streams = [
        stream_df.withColumn("table", F.lit(name))
        for name, stream_df in streams.items()
    ]
    process_available_batches(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        ),
        job_dir,
        process_batch,
    )
    return MaterializedView(tagged_streams[0].sparkSession, path, spec)


def maintain_daily_metrics(stream_df: DataFrame, job_dir: str) -> KeyedTable:
    """Maintain the first and last close, return, volatility and bar count for each symbol and date."""
    return maintain_view(
        {"equity_1min": stream_df}, daily_summary, DAILY_METRICS_SPEC, job_dir
    )


def maintain_five_minute_bars(stream_df: DataFrame, job_dir: str) -> KeyedTable:
    """Maintain five-minute bars. Corrections can lower a high, and duplicates don't add volume."""
    return maintain_view(
        {"equity_1min": stream_df},
        partial(resample_intraday, widths=["5m"]),
        FIVE_MINUTE_BARS_SPEC,
        job_dir,
    )


def maintain_move_alerts(
    stream_df: DataFrame, job_dir: str, threshold_pct: float = 3
) -> KeyedTable:
    """Maintain one alert per symbol and date with a ``threshold_pct`` move from the day's first close.

    Corrections can update or retract an alert.
    """
    return maintain_view(
        {"equity_1min": stream_df},
        partial(move_alerts, threshold_pct=threshold_pct),
        MOVE_ALERTS_SPEC,
        job_dir,
    )


def maintain_basis(
    futures_stream_df: DataFrame, equity_stream_df: DataFrame, job_dir: str
) -> KeyedTable:
    """Maintain a same-minute join of futures and underlying equity bars, whichever side arrives or changes first."""
    streams = {"futures_1min": futures_stream_df, "equity_1min": equity_stream_df}
    return maintain_view(streams, same_minute_basis, BASIS_PAIRS_SPEC, job_dir)


def maintain_industry_snapshot(
    stream_df: DataFrame,
    symbols_df: DataFrame,
    classification_df: DataFrame,
    job_dir: str,
) -> DataFrame:
    """Maintain and return ``job_dir/snapshot``, the industry tree for the symbols in ``symbols_df`` on the latest date.

    Only each batch's latest date is stored, since older dates are never published. The snapshot date comes from the
    history table, so late data can't roll it back and a replay rebuilds the snapshot after an interrupted write.
    """
    spark = stream_df.sparkSession
    history_table = Warehouse(spark, job_dir).bars("equity_1min")
    path = f"{job_dir}/snapshot"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        filtered_df = with_date(filter_symbols(batch_df, symbols_df))
        (latest_date,) = filtered_df.agg(F.max("date")).first()
        if (
            latest_date is None
            or not history_table.rows(DateRange(start=latest_date))
            .filter(F.col("date") > latest_date)
            .isEmpty()
        ):
            return
        date_range = DateRange(latest_date, latest_date)
        history_table.append(date_range.select(filtered_df))
        publish_industry_snapshot(
            history_table.rows(date_range), classification_df, path
        )

    process_available_batches(stream_df, job_dir, process_batch)
    return read_folder(spark, path, INDUSTRY_TREE_SCHEMA)
