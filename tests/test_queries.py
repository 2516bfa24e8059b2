"""Tests that compare each built-in query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.plans import sql
from barloom.plans.catalog import discover_queries
from tests.comparison import assert_same_table, run_sql

QUERIES = discover_queries()
STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run the queries for the selected tests and yield a function that looks up their results.

    Queries run concurrently because each uses only one core on tables this small.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (case["name"], case["market"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["market"])
        )
        for case in selected_cases
    }
    yield lambda name, market: futures[name, market].result()
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_query():
    assert STATEMENTS.keys() <= QUERIES.keys()


@pytest.mark.parametrize("market", ["medium_market", "odd_market", "empty_market"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result_of, request, name, market):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(market))
    assert (
        expected.num_rows > 0 or market == "empty_market"
    ), "the tables give the query nothing to find"
    assert_same_table(result_of(name, market), expected)


@pytest.mark.parametrize("market", ["empty_market"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_empty_input_returns_empty_result(result_of, name, market):
    assert result_of(name, market).num_rows == 0
