"""Check peers, comovement groups, nearest neighbours and the market factor against brute-force references."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.models import correlation, neighbours
from barloom.models.tiles import score_tiles
from barloom.operators.components import connected_components
from barloom.operators.daily import daily_returns
from barloom.plans import learning, sql
from barloom.plans.inputs import read_broad_index, read_equity_rows
from barloom.schemas import LONG, schema
from tests.builders import values
from tests.comparison import assert_same_table, query_to_pandas, run_sql


def compute_reference_vectors(data_dir) -> pd.DataFrame:
    daily_pdf = query_to_pandas(
        "SELECT symbol, date, daily_return FROM equity_days", data_dir
    )
    returns = daily_pdf.pivot(index="symbol", columns="date", values="daily_return")
    returns = returns[(returns.count(axis=1) >= 20) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def verify_and_compute_recall(result: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Validate the reported similarities and ranks, and return recall@5 against the exact nearest neighbours."""
    scores = vectors.values @ vectors.values.T
    np.fill_diagonal(scores, -np.inf)
    result = result.sort_values(["symbol", "place"])
    row_idx = vectors.index.get_indexer(result.symbol)
    col_idx = vectors.index.get_indexer(result.neighbour)
    np.testing.assert_allclose(result.similarity, scores[row_idx, col_idx], atol=1e-9)
    assert not result.duplicated(["symbol", "neighbour"]).any()
    assert (
        result.place == result.groupby("symbol").cumcount() + 1
    ).all() and result.place.max() == 5
    assert not (result.groupby("symbol").similarity.diff() > 0).any()
    return (scores[row_idx, col_idx] >= np.sort(scores)[row_idx, -5] - 1e-12).sum() / (
        5 * len(vectors)
    )


def test_peers_are_independent_of_block_size(spark, large_market):
    returns = daily_returns(read_equity_rows(spark, large_market))
    peers = correlation.find_industry_peers(
        returns, read_broad_index(spark, large_market), block_size=4
    )
    assert_same_table(
        peers.toArrow(),
        run_sql(sql.load_statements()["industry_peer_correlation"], large_market),
    )


@pytest.mark.parametrize(
    ("market", "block_size"), [("large_market", 30), ("odd_market", 1)]
)
def test_groups_are_independent_of_block_size(spark, request, market, block_size):
    data_dir = request.getfixturevalue(market)
    groups = correlation.comovement_groups(
        daily_returns(read_equity_rows(spark, data_dir)), block_size=block_size
    )
    assert_same_table(
        groups.toArrow(), run_sql(sql.load_statements()["comovement_groups"], data_dir)
    )


def test_perfectly_correlated_symbols_form_one_group(spark):
    returns = spark.range(1500 * 25).select(
        F.format_string("S%04d", F.floor(F.col("id") / 25)).alias("symbol"),
        F.date_from_unix_date(F.col("id") % 25).alias("date"),
        (F.col("id") % 25 / 4).alias("daily_return"),
    )
    groups = (
        correlation.comovement_groups(returns, block_size=256).drop("symbol").distinct()
    )
    assert values(groups) == [("S0000", 1500, 1499)]


def test_connected_components_handles_long_chains(spark):
    nodes = np.random.default_rng(0).permutation(600).reshape(3, -1)
    edges = pa.table({"a": nodes[:, :-1].ravel(), "b": nodes[:, 1:].ravel()})
    expected = sorted(
        (node, chain.min()) for chain in nodes for node in chain if node != chain.min()
    )
    assert (
        values(connected_components(spark.createDataFrame(edges), "a", "b")) == expected
    )


@pytest.mark.parametrize(
    "market", ["small_market", "medium_market", "large_market", "odd_market"]
)
def test_approx_similar_symbols_meets_recall_target(spark, request, market):
    data_dir = request.getfixturevalue(market)
    result = learning.approx_similar_symbols(spark, data_dir).toArrow().to_pandas()
    assert (
        verify_and_compute_recall(result, compute_reference_vectors(data_dir)) >= 0.99
    )


def measure_search_recall(spark, kind, num_symbols):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(num_symbols, 40))
    if kind == "grouped":
        points += 1.5 * rng.normal(size=(50, 40))[rng.integers(50, size=len(points))]
    if kind == "copies":
        points[::3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = pd.DataFrame(points, [f"S{i}" for i in range(len(points))])
    vectors_df = spark.createDataFrame(
        pa.table({"symbol": vectors.index, "vector": points.tolist()})
    )
    return verify_and_compute_recall(
        neighbours.find_similar_symbols(vectors_df).toArrow().to_pandas(), vectors
    )


@pytest.mark.parametrize("kind", ["noise", "copies"])
def test_recall_is_at_least_90_percent_on_unclustered_data(spark, kind):
    assert measure_search_recall(spark, kind, 2500) >= 0.9


def test_comparison_count_scales_subquadratically(spark, monkeypatch):
    comparison_counts = []
    original_fn = neighbours._introductions

    def count_comparisons(groups, *args):
        comparison_counts[-1] += (
            groups.distinct()
            .groupBy("group")
            .count()
            .agg(F.sum(F.pow("count", 2)))
            .first()[0]
        )
        return original_fn(groups, *args)

    monkeypatch.setattr(neighbours, "_introductions", count_comparisons)
    for num_symbols in (625, 2500):
        comparison_counts.append(0)
        assert measure_search_recall(spark, "grouped", num_symbols) >= 0.9
    assert comparison_counts[1] < 4**1.3 * comparison_counts[0]


def test_each_pair_of_blocks_is_scored_once(spark):
    def count_pairs(left, right):
        return {
            "pairs": [
                (
                    len(left) * (len(left) - 1) // 2
                    if right is left
                    else len(left) * len(right)
                )
            ]
        }

    symbols = spark.range(100).selectExpr("0 AS cell", "string(id) AS symbol")
    tiles = values(score_tiles(symbols, count_pairs, schema(pairs=LONG), block_size=25))
    assert (len(tiles), sum(pair_count for (pair_count,) in tiles)) == (
        10,
        100 * 99 // 2,
    )


@pytest.mark.parametrize("market", ["large_market", "odd_market"])
def test_market_factor_is_the_leading_eigenvector(spark, request, market):
    data_dir = request.getfixturevalue(market)
    vectors = compute_reference_vectors(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.values @ vectors.values.T)
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    result = (
        learning.market_factor(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("symbol")
    )
    assert list(result.symbol) == list(vectors.index)
    np.testing.assert_allclose(result.loading, leading_eigenvector, atol=1e-9)
    np.testing.assert_allclose(
        result.explained_share, eigenvalues[-1] / len(vectors), rtol=1e-10
    )
