"""Incrementally maintain a table of trading bursts. Unlike rows in the other views, a burst can span days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.dates import DateRange
from barloom.functions.times import date_sequence, seconds_interval
from barloom.operators.bursts import MAX_BURST_GAP, to_singleton_bursts, merge_bursts
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.rows import diff_rows, collect_distinct_dates
from barloom.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, schema
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.streaming.batches import (
    filter_before_batch,
    process_available_batches,
    make_affected_rows_reader,
    with_batch_version,
)
from barloom.workspace import materialize, run_concurrently

_EVENT_KEY = ["symbol", "timestamp"]

SEEN_TIMESTAMPS_SPEC = TableSpec(
    schema(symbol=STRING, timestamp=TIMESTAMP_NTZ, version=LONG),
    key=tuple(_EVENT_KEY),
    dated_by="timestamp",
)

# Partition by end time, so bursts that new bars could extend can be found without scanning older months.
BURSTS_SPEC = TableSpec(
    schema(
        symbol=STRING,
        burst_start=TIMESTAMP_NTZ,
        burst_end=TIMESTAMP_NTZ,
        bar_count=LONG,
        version=LONG,
        deleted=BOOLEAN,
    ),
    key=("symbol", "burst_start", "burst_end"),
    dated_by="burst_end",
)


def _read_nearby_bursts(
    bursts_table: KeyedTable, new_events_df: DataFrame
) -> DataFrame:
    """Read stored burst rows that overlap any date within ``MAX_BURST_GAP`` of a new event for the same symbol."""
    if not bursts_table.exists():
        return bursts_table.rows()
    event_time = F.col("timestamp")
    max_gap = seconds_interval(MAX_BURST_GAP)
    affected_keys_df = new_events_df.select(
        "symbol",
        F.explode(date_sequence(event_time - max_gap, event_time + max_gap)).alias(
            "date"
        ),
    )
    affected_keys_df = broadcast_if_small(affected_keys_df.distinct())
    candidates_df = bursts_table.rows(
        DateRange(start=min(collect_distinct_dates(affected_keys_df)))
    )
    exploded_df = candidates_df.withColumn(
        "date", F.explode(date_sequence("burst_start", "burst_end"))
    )
    return join_lookup(
        exploded_df, affected_keys_df, affected_keys_df.columns, "left_semi"
    )


def maintain_bursts(stream_df: DataFrame, job_dir: str) -> KeyedTable:
    """Incrementally update each symbol's bursts. A late bar can merge two bursts, which deletes the originals.

    Only previously unseen timestamps are merged with nearby stored bursts, so no bar is counted twice.
    """
    spark = stream_df.sparkSession
    seen_table = KeyedTable(spark, f"{job_dir}/seen", SEEN_TIMESTAMPS_SPEC)
    bursts_table = KeyedTable(spark, f"{job_dir}/view", BURSTS_SPEC)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        read_affected_rows = make_affected_rows_reader(batch_df, batch_id)
        seen_df = filter_before_batch(read_affected_rows(seen_table), batch_id)
        new_events_df = materialize(
            batch_df.select(_EVENT_KEY)
            .distinct()
            .join(seen_df, _EVENT_KEY, "left_anti")
        )
        if new_events_df.isEmpty():
            return
        stored_df = BURSTS_SPEC.current(
            filter_before_batch(
                _read_nearby_bursts(bursts_table, new_events_df), batch_id
            )
        )
        changes_df = diff_rows(
            stored_df,
            merge_bursts(stored_df.unionByName(to_singleton_bursts(new_events_df))),
            list(BURSTS_SPEC.key),
        )
        run_concurrently(
            spark,
            lambda: seen_table.append(with_batch_version(new_events_df, batch_id)),
            lambda: bursts_table.append(with_batch_version(changes_df, batch_id)),
        )

    process_available_batches(stream_df, job_dir, process_batch)
    return bursts_table
