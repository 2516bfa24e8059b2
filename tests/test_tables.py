"""Tests for table storage: file layout, upserts, compaction and incremental refresh."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.dates import DateRange
from barloom.jobs import daily_table
from barloom.jobs.compaction import compact
from barloom.jobs.instruments import merge_dump, initialize_history
from barloom.operators.instruments import listing_history
from barloom.plans import broker, dashboard, derivatives, learning, loading
from barloom.plans.inputs import read_latest_day_equity_rows
from barloom.sources.dataset import read_table
from barloom.sources.warehouse import Warehouse
from tests.builders import (
    make_bar,
    parse_date,
    make_equity_df,
    count_scanned_rows,
    table,
    values,
)

JANUARY = "2024-01-31 09:15"
FEBRUARY = "2024-02-01 09:15"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def list_data_files(keyed_table) -> set[Path]:
    return set(Path(keyed_table.path).rglob("part-*.parquet"))


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.bars("options_1min").current().collect() == []


def test_files_are_partitioned_and_sorted_by_key(warehouse, small_market):
    futures_table = warehouse.import_bars(small_market, "futures_1min")
    for file in list_data_files(futures_table):
        month_partition = file.parent.parent.name
        expiry_partition = file.parent.name
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["symbol"], row["timestamp"], row["ingest_seq"]) for row in rows]
        assert keys == sorted(keys)
        assert {f"yyyymm={row['timestamp']:%Y%m}" for row in rows} == {month_partition}
        assert expiry_partition.startswith("expiry=")


@pytest.mark.parametrize(("named", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, warehouse, settings, named, used
):
    conf_key = "spark.sql.parquet.compression.codec"
    settings({conf_key: named or "none"})
    if named is None:
        spark.conf.unset(conf_key)
    bar_table = warehouse.bars("equity_1min")
    bar_table.append(make_equity_df(spark, make_bar("A", JANUARY, 1)))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(bar_table)
    } == {used}


def test_date_range_prunes_month_partitions(spark, warehouse):
    bar_table = warehouse.bars("equity_1min")
    bar_table.append(
        make_equity_df(spark, make_bar("A", JANUARY, 1), make_bar("A", FEBRUARY, 2))
    )

    # Deliberately corrupt file: the read fails unless this partition is pruned.
    Path(bar_table.path, "yyyymm=202401", "part-damaged.parquet").write_text(
        "not parquet"
    )
    assert values(bar_table.current(DateRange.of("2024-02-01", None)), "close") == [
        (2,)
    ]
    assert values(
        dashboard.daily_returns(spark, warehouse.root, start_date="2024-02-01"),
        "close_price",
    ) == [(2,)]


def test_upsert_supersedes_existing_rows_regardless_of_ingest_seq(spark, warehouse):
    bar_table = warehouse.bars("equity_1min")
    bar_table.append(make_equity_df(spark, make_bar("A", JANUARY, 1, ingest_seq=900)))
    bar_table.upsert(
        make_equity_df(
            spark,
            make_bar("A", JANUARY, 3, ingest_seq=-5),
            make_bar("A", JANUARY, 2, ingest_seq=-7),
        )
    )
    assert values(bar_table.current(), "close") == [(3,)]


def test_upsert_writes_only_changed_rows(spark, warehouse):
    bar_table = warehouse.bars("equity_1min")
    bar_table.upsert(
        make_equity_df(spark, make_bar("A", JANUARY, 1), make_bar("A", FEBRUARY, 2))
    )
    files_before = list_data_files(bar_table)
    for _ in range(2):
        bar_table.upsert(
            make_equity_df(
                spark,
                make_bar("A", JANUARY, 1, load_id=2),
                make_bar("A", FEBRUARY, 5, load_id=2),
            )
        )
    assert [file.parent.name for file in list_data_files(bar_table) - files_before] == [
        "yyyymm=202402"
    ]
    assert values(bar_table.rows(), "close") == [(1,), (2,), (5,)]


def test_files_staged_by_killed_job_are_not_committed(spark, warehouse):
    bar_table = warehouse.bars("equity_1min")
    bar_table.append(make_equity_df(spark, make_bar("A", JANUARY, 1)))
    (file,) = list_data_files(bar_table)
    staging_dir = Path(
        bar_table.path, "_temporary", "0", "task_1_0000_m_000000", file.parent.name
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(file, staging_dir / "part-staged.parquet")
    bar_table.append(make_equity_df(spark, make_bar("B", JANUARY, 2)))
    assert values(bar_table.rows(), "symbol") == [("A",), ("B",)]


def test_deduplication_preserves_distinct_contracts(spark, warehouse):
    contract = {
        "exchange": "NFO",
        "expiry": "2024-02-29",
        "strike": "100",
        "opt_type": "CE",
    }
    overrides = [
        {},
        {},
        {"exchange": "BFO"},
        {"expiry": "2024-03-28"},
        {"strike": "100.01"},
        {"opt_type": "ce"},
    ]
    bar_table = warehouse.bars("options_1min")
    bar_table.append(
        table(
            spark,
            "options_1min",
            [
                make_bar("A", JANUARY, 1, **contract | override)
                for override in overrides
            ],
        )
    )
    assert bar_table.current().count() == 5


def test_compaction_resumes_after_interruption_and_newer_inserts_take_precedence(
    spark, warehouse, small_market
):
    source_df = read_table(spark, small_market, "equity_1min")
    target = warehouse.bars("equity_1min")
    compact(source_df.filter("minute(timestamp) < 20"), target)
    for _ in range(2):
        compact(source_df, target)
    assert values(target.rows(), *target.layout.content) == values(
        target.layout.current(source_df)
    )

    existing = target.rows().first()
    late_rows = [
        make_bar(
            existing.symbol,
            existing.timestamp,
            -offset,
            ingest_seq=existing.ingest_seq + offset,
        )
        for offset in (1, -1)
    ]
    target.append(make_equity_df(spark, *late_rows))
    assert values(target.current().filter("abs(close) = 1"), "close") == [(-1,)]


def test_daily_table_refresh_is_incremental_and_idempotent(spark, tmp_path):
    loads = [{"started_at": "2024-02-01"}, {"started_at": "2024-03-01"}]
    old_rows = [
        make_bar("A", JANUARY, 1),
        make_bar("A", FEBRUARY, 1),
        make_bar("B", FEBRUARY, 1),
    ]
    new_rows = [
        make_bar("A", "2024-02-01 09:16", 2, load_id=2),
        make_bar("C", FEBRUARY, 1, load_id=77),
    ]
    bars_df = daily_table.mark_new_rows(
        make_equity_df(spark, *old_rows, *new_rows),
        table(spark, "load_runs", loads),
        "2024-03-01",
    )
    target = daily_table.build_daily_table(
        bars_df.filter("NOT is_new"), str(tmp_path / "daily")
    )
    daily_table.refresh_daily_table(target, bars_df.filter("symbol = 'C'"))
    for _ in range(2):
        daily_table.refresh_daily_table(target, bars_df)
    assert values(target.current(), "symbol", "daily_return", "action") == [
        ("A", 0, "kept"),
        ("A", 100, "updated"),
        ("B", 0, "kept"),
        ("C", 0, "inserted"),
    ]
    assert target.rows().count() == 5


def test_incremental_dump_merges_match_full_history(spark, odd_market, tmp_path):
    archive = read_table(spark, odd_market, "instrument_archive")
    dates = [date for (date,) in values(archive.select("dump_date").distinct())]
    history = initialize_history(
        archive.filter(archive.dump_date == dates[0]), str(tmp_path / "history")
    )
    for date in dates[1:]:
        merge_dump(history, archive.filter(archive.dump_date == date), date)
    assert values(history.current()) == values(listing_history(archive))

    files_before = list_data_files(history)
    merge_dump(history, archive.filter(archive.dump_date == dates[-1]), dates[-1])
    assert list_data_files(history) == files_before
    with pytest.raises(ValueError, match="after the dump"):
        merge_dump(history, archive.limit(0), parse_date("2024-06-01"))


def test_warehouse_queries_scan_only_required_dates(
    spark, warehouse, large_market, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    bar_table = warehouse.bars("equity_1min")
    bar_table.append(
        read_table(spark, large_market, "equity_1min").filter(
            "timestamp >= '2025-01-01'"
        )
    )
    one_day_row_count = count_scanned_rows(
        bar_table.rows(DateRange.of("2026-02-23", "2026-02-23"))
    )
    assert (
        one_day_row_count
        < count_scanned_rows(bar_table.rows(DateRange.of("2026-02-01", None))) * 0.7
    )
    assert (
        count_scanned_rows(
            dashboard.daily_returns(
                spark, warehouse.root, None, "2026-02-23", "2026-02-23"
            )
        )
        <= one_day_row_count
    )
    assert (
        0
        < count_scanned_rows(read_latest_day_equity_rows(spark, warehouse.root))
        <= one_day_row_count
    )


def test_upsert_reads_only_affected_dates(spark, warehouse):
    bar_table = warehouse.bars("equity_1min")
    timestamps = ["2023-02-01 09:15", JANUARY, FEBRUARY]
    bar_table.append(
        make_equity_df(
            spark,
            *[
                make_bar(symbol, timestamp, 1)
                for timestamp in timestamps
                for symbol in "AB"
            ],
        )
    )

    # Deliberately corrupt file: the read fails unless this partition is pruned.
    Path(bar_table.path, "yyyymm=202401", "part-damaged.parquet").write_text(
        "not parquet"
    )
    updates_df = make_equity_df(
        spark, make_bar("A", timestamps[0], 2), make_bar("A", FEBRUARY, 3)
    )
    dates = [parse_date("2023-02-01"), parse_date("2024-02-01")]
    bar_table.upsert(updates_df)
    assert values(bar_table.rows_beside(updates_df, dates), "symbol", "close") == [
        ("A", 1),
        ("A", 1),
        ("A", 2),
        ("A", 3),
    ]


def test_single_day_is_written_in_parallel_without_aqe(spark, warehouse, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    bar_table = warehouse.bars("equity_1min")
    bar_table.append(
        make_equity_df(
            spark, *[make_bar(f"S{i}", JANUARY, 1) for i in range(200)]
        ).coalesce(1)
    )
    assert len(list_data_files(bar_table)) >= 6


@pytest.mark.parametrize(
    ("query", "module", "second_step"),
    [
        (loading.daily_metrics_refresh, daily_table, "refresh_daily_table"),
        (broker.instrument_history, broker, "merge_dump"),
    ],
)
def test_rerun_is_idempotent_after_interruption(
    spark, odd_market, tmp_path, monkeypatch, query, module, second_step
):
    def interrupt(*args):
        raise InterruptedError

    table_dir = str(tmp_path / "table")
    expected_result = values(query(spark, odd_market, folder=table_dir))
    expected_rows = values(spark.read.parquet(table_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, second_step, interrupt)
        query(spark, odd_market, folder=table_dir)
    assert values(spark.read.parquet(table_dir)) == expected_rows
    assert values(query(spark, odd_market, folder=table_dir)) == expected_result
    assert values(spark.read.parquet(table_dir)) == expected_rows


@pytest.mark.parametrize("query", [broker.fetch_windows, learning.volatility_forecast])
def test_reports_and_models_can_reuse_output_directory(
    spark, small_market, tmp_path, query
):
    first_count, second_count = (
        query(spark, small_market, folder=str(tmp_path)).count() for _ in range(2)
    )
    assert first_count == second_count and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["run-1", "run-2"]


def test_incremental_daily_sketches_match_full_recompute(
    spark, warehouse, small_market, tmp_path
):
    options_df = read_table(spark, small_market, "options_1min")
    sketch_dir = str(tmp_path / "sketches")
    warehouse.bars("options_1min").append(
        options_df.filter("timestamp < '2024-03-01 12:00'")
    )
    derivatives.approx_active_contracts(spark, warehouse.root, folder=sketch_dir)
    incremental_df = derivatives.approx_active_contracts(
        spark, small_market, "2024-03-01", folder=sketch_dir
    )
    assert values(incremental_df) == values(
        derivatives.approx_active_contracts(spark, small_market)
    )
