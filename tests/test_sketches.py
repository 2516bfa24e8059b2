"""Check sketch-based quantile and cardinality estimates against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.operators import sketches
from barloom.plans import dashboard, derivatives, loading, sql
from barloom.schemas import OPTION_KEY
from tests.comparison import query_to_pandas, run_sql


@pytest.fixture(params=["large_market", "odd_market"])
def market(request):
    return request.getfixturevalue(request.param)


def test_approx_return_quantiles_are_within_rank_error(spark, market):
    returns = query_to_pandas(
        """SELECT coalesce(industry, 'Other') AS industry, strftime(date, '%Y%m')::INT AS yyyymm,
               (close - open) / open * 100 AS pct
           FROM equity_bars LEFT JOIN broad USING (symbol) WHERE open > 0""",
        market,
    )
    exact = {
        key: np.sort(group)
        for key, group in returns.groupby(["industry", "yyyymm"]).pct
    }
    result = dashboard.approx_return_quantiles(spark, market).collect()
    assert {(row.industry, row.yyyymm): row.bar_count for row in result} == {
        key: len(exact[key]) for key in exact
    }
    for row in result:
        sorted_returns = exact[row.industry, row.yyyymm]
        count = row.bar_count
        for quantile, estimate in zip((0.01, 0.5, 0.99), (row.p01, row.p50, row.p99)):
            rank_bounds = np.clip(
                [
                    math.floor((quantile - 0.001) * count),
                    math.ceil((quantile + 0.001) * count),
                ],
                1,
                count,
            )
            assert (
                sorted_returns[rank_bounds[0] - 1]
                <= estimate
                <= sorted_returns[rank_bounds[1] - 1]
            )


def test_approx_active_contracts_are_within_tolerance(spark, market):
    exact = query_to_pandas(
        """SELECT period, count(*) AS row_count,
               count(DISTINCT (exchange, symbol, expiry, strike, opt_type)) AS contracts
           FROM (SELECT *, unnest([strftime(timestamp, '%Y-%m-%d'), strftime(timestamp, '%Y-%m'), 'all']) AS period
                 FROM options_1min)
           GROUP BY period ORDER BY period""",
        market,
    )
    result = (
        derivatives.approx_active_contracts(spark, market)
        .orderBy("period")
        .toArrow()
        .to_pandas()
    )
    assert result[["period", "row_count"]].equals(exact[["period", "row_count"]])
    assert (
        (result.contracts - exact.contracts).abs()
        <= np.maximum(2, 0.02 * exact.contracts)
    ).all()


def test_approx_replaced_rows_are_within_tolerance(spark, market):
    exact = run_sql(sql.load_statements()["bar_table_compaction"], market).to_pandas()
    result = (
        loading.approx_replaced_rows(spark, market)
        .toArrow()
        .to_pandas()
        .merge(exact, how="outer")
    )
    assert (result.row_count == result.rows_before).all()
    assert result.key_estimate.between(1, result.row_count).all()
    assert (
        (result.key_estimate - result.rows_after).abs()
        <= np.maximum(2, 0.02 * result.rows_after)
    ).all()
    assert (
        result.replaced_share
        == (result.row_count - result.key_estimate) / result.row_count
    ).all()


def test_daily_sketch_size_is_bounded(spark):
    contracts = spark.range(500_000).selectExpr(
        *[f"string(id) AS {name}" for name in OPTION_KEY],
        "TIMESTAMP_NTZ '2024-01-02' AS timestamp",
    )
    daily_sketches = sketches.daily_contract_sketches(contracts)
    assert daily_sketches.select(F.length("sketch")).first()[0] < 70_000
    assert sketches.estimate_active_contracts(
        daily_sketches
    ).first().contracts == pytest.approx(500_000, rel=0.02)
