"""Incrementally refreshed table of daily returns and volatility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import DateLike, as_date, filter_by_dates
from barloom.functions.times import date_of
from barloom.operators.bars import with_date
from barloom.operators.daily import SYMBOL_DAY_KEY, daily_summary
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.rows import collect_distinct_dates
from barloom.schemas import DATE, DOUBLE, LONG, STRING, schema
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.workspace import materialize

DAILY_TABLE_LAYOUT = TableSpec(
    schema(
        symbol=STRING,
        date=DATE,
        daily_return=DOUBLE,
        volatility=DOUBLE,
        bar_count=LONG,
        action=STRING,
        version=LONG,
    ),
    key=("symbol", "date"),
    dated_by="date",
)


def mark_new_rows(
    df: DataFrame, load_runs: DataFrame, cutoff_date: DateLike
) -> DataFrame:
    """Add ``is_new``, which is false only for rows whose load is known to have started before ``cutoff_date``."""
    earlier_loads = load_runs.filter(
        date_of("started_at") < as_date(cutoff_date)
    ).select("load_id", F.lit(False).alias("is_new"))
    return df.join(earlier_loads, "load_id", "left").fillna(True, ["is_new"])


def _compute_daily_metrics(df: DataFrame) -> DataFrame:
    return daily_summary(df).select(
        *SYMBOL_DAY_KEY, "daily_return", "volatility", "bar_count"
    )


def build_daily_table(df: DataFrame, path: str) -> KeyedTable:
    """Insert metrics for the symbol-days in ``df`` that aren't stored yet, with ``action`` set to ``kept``."""
    table = KeyedTable(df.sparkSession, path, DAILY_TABLE_LAYOUT)
    table.add_missing(_compute_daily_metrics(df).withColumn("action", F.lit("kept")))
    return table


def refresh_daily_table(table: KeyedTable, flagged_df: DataFrame) -> None:
    """Recompute and upsert each symbol-day that has a new row, using all of its rows.

    ``action`` is ``updated`` if the symbol-day also has older rows, and ``inserted`` otherwise. It is derived from the
    input rather than the table state, so the refresh is idempotent. Affected keys are found by grouping only new rows
    in a narrow scan of ``flagged_df``, which may be pre-filtered to the dates of the new loads.
    """
    df = with_date(flagged_df)
    action = F.when(F.bool_and("is_new"), "inserted").when(
        F.bool_or("is_new"), "updated"
    )
    affected_keys = broadcast_if_small(
        df.filter("is_new").select(SYMBOL_DAY_KEY).distinct()
    )
    affected_rows = join_lookup(
        filter_by_dates(df, collect_distinct_dates(affected_keys)),
        affected_keys,
        SYMBOL_DAY_KEY,
        "left_semi",
    )
    actions = affected_rows.groupBy(SYMBOL_DAY_KEY).agg(action.alias("action"))
    table.upsert(
        materialize(_compute_daily_metrics(affected_rows).join(actions, SYMBOL_DAY_KEY))
    )
