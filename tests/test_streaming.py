"""Streaming queries must converge to the batch result regardless of arrival order or restarts."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barloom.operators.resample import resample_intraday
from barloom.operators.rows import ROWS_PER_TASK_SETTING
from barloom.plans import sql, streams
from barloom.sources.dataset import stream_table
from barloom.sources.keyed_table import KeyedTable
from barloom.streaming import views
from tests.builders import (
    parse_timestamp,
    make_bar,
    parse_date,
    get_final_plan,
    make_constituent,
    values,
)
from tests.comparison import assert_same_table, run_sql
from tests.landing import LandingZone, delete_last_commit
from tests.odd_market import write_market

STATEMENTS = {
    name: statement
    for name, statement in sql.load_statements().items()
    if name.startswith("stream_")
}
STREAMED_TABLES = ("equity_1min", "futures_1min", "candles")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "data").mkdir()
    return LandingZone(tmp_path / "data")


@pytest.fixture
def run(spark, landing, tmp_path):
    return lambda query: query(spark, str(landing.folder), folder=str(tmp_path / "job"))


@pytest.mark.parametrize("name", STATEMENTS)
def test_stream_matches_batch_with_out_of_order_data_restarts_and_replays(
    name, odd_market, landing, run, tmp_path
):
    for static_table in ("constituents", "instruments", "options_1min"):
        shutil.copy(f"{odd_market}/{static_table}.parquet", landing.folder)
    chunks = {}
    for streamed_table in STREAMED_TABLES:
        if name == "stream_load_reconcile" and streamed_table != "candles":
            shutil.copy(f"{odd_market}/{streamed_table}.parquet", landing.folder)
            continue
        rows = pq.read_table(f"{odd_market}/{streamed_table}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        chunks[streamed_table] = [
            rows.take(shuffled_indices[start::3]) for start in range(3)
        ]

    for step, chunk_indices in enumerate([[0], [1], [2, 0]]):
        for streamed_table in chunks:
            for chunk_index in chunk_indices:
                landing.land(streamed_table, chunks[streamed_table][chunk_index])
        result = run(getattr(streams, name))
        if step == 1:
            delete_last_commit(tmp_path / "job")
    assert_same_table(result.toArrow(), run_sql(STATEMENTS[name], odd_market))


@pytest.mark.parametrize("lost", ["view", "log"])
@pytest.mark.parametrize(
    "query", [streams.stream_trading_bursts, streams.stream_daily_metrics]
)
def test_recovers_from_partially_written_batch_without_data_loss(
    query, lost, landing, run, monkeypatch
):
    landing.land_bars(
        make_bar("A", "2024-01-02 09:15", 1), make_bar("A", "2024-01-02 09:25", 1)
    )
    run(query)
    landing.land_bars(make_bar("A", "2024-01-02 09:20", 1))
    original_append = KeyedTable.append

    def append_or_fail(table, df):
        if table.path.endswith("view") == (lost == "view"):
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "append", append_or_fail)
        run(query)
    assert values(run(query), "bar_count") == [(3,)]


def test_run_processes_multiple_batches_and_writes_only_changed_rows(
    spark, landing, tmp_path
):
    landing.land_bars(
        make_bar("A", "2024-01-02 09:15", 1),
        make_bar("A", "2024-01-02 09:20", 9),
        make_bar("B", "2024-01-02 09:15", 1),
    )
    landing.land_bars(
        make_bar("A", "2024-01-02 09:20", 2), make_bar("B", "2024-01-02 09:15", 1)
    )
    stream_df = stream_table(spark, str(landing.folder), "equity_1min", batch_bytes=1)
    view = views.maintain_five_minute_bars(stream_df, str(tmp_path / "job"))
    assert values(view.current(), "symbol", "high", "volume") == [
        ("A", 1, 10),
        ("A", 2, 10),
        ("B", 1, 10),
    ]
    assert values(view.rows(), "version") == [(0,), (0,), (0,), (1,)]


def test_large_batch_increases_parallelism_without_changing_session_conf(
    spark, landing, settings, tmp_path
):
    settings({ROWS_PER_TASK_SETTING: "5"})
    landing.land_bars(
        *[make_bar("A", f"2024-01-02 10:{minute:02}", 1) for minute in range(60)]
    )
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    observed = []
    original_conf = [spark.conf.get(key) for key in conf_keys]

    def record_and_resample(df):
        observed.append(
            (
                df.sparkSession.conf.get(conf_keys[0]),
                df.rdd.getNumPartitions() > len(df.inputFiles()),
            )
        )
        return resample_intraday(df, ["5m"])

    stream_df = stream_table(spark, str(landing.folder), "equity_1min")
    view = views.maintain_view(
        {"equity_1min": stream_df},
        record_and_resample,
        views.FIVE_MINUTE_BARS_SPEC,
        str(tmp_path / "job"),
    )
    assert values(view.current(), "bar_count") == [(5,)] * 12
    assert observed == [("12", True)]
    assert [spark.conf.get(key) for key in conf_keys] == original_conf


def test_large_view_is_repartitioned_before_aggregation(
    spark, landing, settings, tmp_path
):
    job_dir = str(tmp_path / "job")
    landing.land_bars(
        *[make_bar("A", f"2024-01-02 10:{minute:02}", 1) for minute in range(60)]
    )
    streams.stream_resample_5m(spark, str(landing.folder), folder=job_dir)
    landing.land_bars(make_bar("A", "2024-01-02 10:59", 2))
    view = views.maintain_five_minute_bars(
        stream_table(spark, str(landing.folder), "equity_1min"), job_dir
    )
    settings({ROWS_PER_TASK_SETTING: "1"})
    _, shuffle, before_shuffle = get_final_plan(view.current()).partition(
        ", 13), REPARTITION_BY_NUM"
    )
    assert shuffle and "Aggregate" not in before_shuffle
    assert values(view.current(), "close") == [(1,)] * 11 + [(2,)]


def test_file_with_old_modification_time_is_not_skipped(landing, run):
    landing.land_bars(make_bar("A", "2024-01-02 09:15", 1))
    run(streams.stream_daily_metrics)
    os.utime(landing.land_bars(make_bar("A", "2024-01-02 09:16", 1)), (1e9, 1e9))
    assert values(run(streams.stream_daily_metrics), "bar_count") == [(2,)]


def test_alerts_are_emitted_updated_and_retracted(landing, run):
    landing.land_bars(
        make_bar("A", "2024-01-02 09:15", 100), make_bar("A", "2024-01-02 10:00", 104)
    )
    assert values(run(streams.stream_move_alerts), "alert_at") == [
        (parse_timestamp("2024-01-02 10:00"),)
    ]
    landing.land_bars(make_bar("A", "2024-01-02 09:30", 103))
    assert values(run(streams.stream_move_alerts), "alert_at") == [
        (parse_timestamp("2024-01-02 09:30"),)
    ]
    landing.land_bars(make_bar("A", "2024-01-02 09:15", 102))
    assert values(run(streams.stream_move_alerts)) == []


def test_burst_can_span_multiple_days(landing, run):
    start = parse_timestamp("2024-01-30 23:58")
    timestamps = [
        start
        + step * (parse_timestamp("2024-01-01 00:05") - parse_timestamp("2024-01-01"))
        for step in range(900)
    ]
    landing.land_bars(
        *[
            make_bar("A", timestamp, 1)
            for timestamp in timestamps
            if timestamp != timestamps[400]
        ]
    )
    assert values(run(streams.stream_trading_bursts), "bar_count") == [(400,), (499,)]
    landing.land_bars(
        make_bar("A", timestamps[400], 1),
        make_bar("A", "2024-01-31 12:00:01", 1),
        make_bar("A", timestamps[7], 1),
    )
    assert values(run(streams.stream_trading_bursts)) == [
        ("A", start, timestamps[-1], 901)
    ]


def test_late_rows_do_not_roll_back_snapshot(landing, run, tmp_path):
    write_market(
        tmp_path, {"constituents": [make_constituent("A", list_name="narrow")]}
    )
    shutil.copy(tmp_path / "constituents.parquet", landing.folder)
    landing.land_bars(make_bar("A", "2024-02-01 09:15", 1))
    run(streams.stream_industry_snapshot)
    landing.land_bars(
        make_bar("A", "2024-01-31 09:15", 1),
        make_bar("UNLISTED", "2024-02-02 09:15", 1),
    )
    assert (
        values(run(streams.stream_industry_snapshot), "date")
        == [(parse_date("2024-02-01"),)] * 2
    )
