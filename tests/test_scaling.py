"""Tests for the physical plan properties needed to scale to large and skewed tables."""

import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barloom import workspace
from barloom.operators.bars import get_current_bars
from barloom.operators.candles import check_futures, check_options
from barloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_lookup,
)
from barloom.operators.revisions import revision_history
from barloom.operators.rows import (
    ROWS_PER_TASK_SETTING,
    null_safe_anti_join,
    with_group_row_number,
)
from barloom.plans import sql
from barloom.plans.catalog import discover_queries
from barloom.sources.dataset import read_table
from barloom.sources.folders import read_folder
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.warehouse import Warehouse
from tests.builders import (
    make_bar,
    make_candle,
    make_equity_df,
    get_final_plan,
    make_equity_instrument,
    table,
    values,
)
from tests.comparison import assert_same_table, run_sql

QUERIES = discover_queries()

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def make_duplicate_bars(spark, count):
    return spark.range(count, numPartitions=8).selectExpr(
        "id AS ingest_seq",
        "1 AS load_id",
        "'A' AS symbol",
        "TIMESTAMP_NTZ '2024-01-02 09:15:00' AS timestamp",
        *[f"1 AS {name}" for name in ("open", "high", "low", "volume")],
        "if(id BETWEEN 65536 AND 200000, 2, 1) AS close",
    )


def test_daily_returns_prunes_columns_and_shuffles_only_daily_aggregates(
    spark, small_market
):
    plan = get_final_plan(
        QUERIES["daily_returns"](spark, small_market, start_date="2024-01-01")
    )
    assert (
        "ReadSchema: struct<ingest_seq:bigint,symbol:string,timestamp:timestamp_ntz,close:double>"
        in plan
    )
    assert "GreaterThanOrEqual(timestamp" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", plan) == [
        ("symbol", "date")
    ]


def test_small_symbol_list_filters_rows_before_aggregation(spark, small_market):
    plan = get_final_plan(QUERIES["equity_bars_scan"](spark, small_market))
    assert plan.index("partial_max_by") < plan.index("LeftSemi")
    assert re.search(r"PartitionFilters: \[[^\]]*>= 202401[^\]]*<= 202412", plan)


@pytest.mark.parametrize("name", ["rolling_price_bands", "max_drawdown", "minute_macd"])
def test_time_series_queries_scan_and_partition_bars_once(
    spark, small_market, settings, name
):
    settings(NO_BROADCAST_CONF)
    plan = get_final_plan(QUERIES[name](spark, small_market))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
    post_join_plan = plan[: plan.index("Join")]
    assert not re.search(r"Exchange hashpartitioning\(symbol#\d+, week", post_join_plan)


def test_all_resample_intervals_share_one_shuffle_of_bars(spark, small_market):
    assert (
        get_final_plan(QUERIES["resample_intraday"](spark, small_market)).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["resample_intraday", "breakout_backtest", "max_drawdown", "rolling_price_bands"],
)
def test_partition_count_scales_with_row_count_beyond_session_default(
    spark, odd_market, settings, name
):
    row_count = read_table(spark, odd_market, "equity_1min").count()
    settings({**NO_BROADCAST_CONF, ROWS_PER_TASK_SETTING: str(row_count // 20)})
    result = QUERIES[name](spark, odd_market)
    plan = get_final_plan(result)
    assert (
        f", {math.ceil(row_count / (row_count // 20))}), REPARTITION_BY_NUM" in plan
        and plan.count("FileScan") == 1
    )
    assert_same_table(
        result.toArrow(), run_sql(sql.load_statements()[name], odd_market)
    )


def test_top_movers_are_limited_before_shuffle(spark, small_market):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(QUERIES["top_movers"](spark, small_market)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "equity_backfill",
        "token_resolution",
        "returns_heatmap",
        "volatility_heatmap",
        "watchlist_symbols",
        "requested_volatility_heatmaps",
        "load_reconcile",
        "refetch_plan",
        "bar_token_audit",
        "futures_basis",
        "option_max_pain",
        "industry_peer_correlation",
    ],
)
def test_joins_work_without_broadcasts_or_cartesian_products(
    spark, odd_market, settings, name
):
    settings(NO_BROADCAST_CONF)
    result = QUERIES[name](spark, odd_market)
    assert not re.search(
        "CartesianProduct|NestedLoop|BroadcastExchange|BatchEvalPython",
        get_final_plan(result),
    )
    assert_same_table(
        result.toArrow(), run_sql(sql.load_statements()[name], odd_market)
    )


@pytest.mark.parametrize(
    "name", ["requested_volatility_heatmaps", "comovement_groups", "option_max_pain"]
)
def test_intermediate_results_survive_executor_loss(spark, odd_market, name):
    result = QUERIES[name](spark, odd_market)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_table(
        result.toArrow(), run_sql(sql.load_statements()[name], odd_market)
    )


def test_anti_join_against_missing_table_is_optimized_away(spark, tmp_path):
    df = spark.range(10)
    missing_df = read_folder(spark, str(tmp_path / "missing"), df.schema)
    assert (
        "Join"
        not in null_safe_anti_join(df, missing_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("check", "kind"), [(check_futures, "FUT"), (check_options, "CE")]
)
def test_small_contract_table_is_broadcast_without_shuffling_candles(
    spark, settings, check, kind
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    contracts_df = table(
        spark,
        "instruments",
        [
            make_equity_instrument(
                1, "A1", instrument_type=kind, name="A", expiry="2024-01-25"
            )
        ],
    )
    plan = get_final_plan(
        check(
            table(spark, "candles", [make_candle(1, "2024-01-02 09:15:00", 1, oi=1)]),
            contracts_df,
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_upsert_skips_anti_join_for_new_dates(spark, tmp_path, monkeypatch):
    bars_table = Warehouse(spark, str(tmp_path)).bars("equity_1min")
    appended_dfs = []
    unchanged_bar = make_bar("A", "2024-01-02 09:15", 1)
    bars_table.append(
        make_equity_df(spark, unchanged_bar, make_bar("A", "2024-01-02 09:16", 1))
    )
    monkeypatch.setattr(KeyedTable, "append", lambda _, df: appended_dfs.append(df))
    bars_table.upsert(
        make_equity_df(
            spark,
            unchanged_bar,
            make_bar("A", "2024-01-02 09:16", 2),
            make_bar("A", "2024-01-03 09:15", 3),
        )
    )
    plan = get_final_plan(appended_dfs[0])
    assert plan.index("Union") < plan.index("LeftAnti")
    assert values(appended_dfs[0], "close") == [(2,), (3,)]


def test_duplicate_bars_are_dropped_before_shuffle(spark):
    plan = get_final_plan(get_current_bars(make_duplicate_bars(spark, 1000)))
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_revision_history_detects_versions_across_ingest_blocks(spark):
    history_df = revision_history(make_duplicate_bars(spark, 300_000))
    assert values(history_df, "valid_from_seq", "valid_to_seq") == [
        (0, 65536),
        (65536, 200001),
        (200001, None),
    ]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    joined_df = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.sum("count").alias("rows"))
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.agg(F.sum("rows")).first()[0] == 90_000


@pytest.mark.parametrize("form", ["string", "array"])
@pytest.mark.parametrize(
    ("text_length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, settings, text_length, join, form
):
    settings({BROADCAST_LIMIT_SETTING: "10000"})
    lookup_df = spark.range(1).selectExpr(
        "explode(sequence(1L, 100L)) AS id",
        f"{form}(repeat('x', {text_length})) AS text",
    )
    assert join in get_final_plan(
        spark.range(1000).join(broadcast_if_small(lookup_df), "id")
    )


def test_group_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(5000)
        .selectExpr("if(id < 4000, -1, id div 10) AS team", "id")
        .repartition(5)
    )
    numbered_df = with_group_row_number(df, "team", "id", "number")
    assert values(numbered_df, "id", "number") == [
        (n, 1 + (n if n < 4000 else n % 10)) for n in range(5000)
    ]


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(5)
    for _ in range(7):
        df = workspace.materialize(df.join(df, "id").join(df, "id"))
    assert int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 2**63
    assert values(df) == [(number,) for number in range(5)]


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_use_shared_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "load").startswith(
        "hdfs:///shared/load-"
    )


def test_local_session_does_not_require_shared_checkpoint_dir():
    assert Path(
        workspace.get_checkpoint_dir(make_stub_session("local[2]", {}))
    ).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(make_stub_session(master, {}), "load")
