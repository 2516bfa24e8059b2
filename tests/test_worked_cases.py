"""Hand-computed edge cases for each query, covering ties, zeros and boundary conditions."""

import json
from decimal import Decimal

import pytest

from barloom.plans import bars, dashboard, derivatives, equities, loading
from tests.builders import (
    parse_timestamp,
    make_bar,
    make_candle,
    parse_date,
    make_constituent,
    make_equity_instrument,
    values,
)
from tests.odd_market import write_market

MON, TUE, WED = map(parse_date, ["2024-01-01", "2024-01-02", "2024-01-03"])
NEAR, FAR = map(parse_date, ["2024-01-25", "2024-02-29"])


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_market(tmp_path, tables), *args
    )


def option(timestamp, opt_type, strike, close=1, oi=0, expiry=NEAR, **overrides):
    return make_bar(
        "A",
        timestamp,
        close,
        opt_type=opt_type,
        strike=str(strike),
        oi=oi,
        expiry=expiry,
        **overrides,
    )


def session(symbol, date, *closes, first_minute=15, **overrides):
    """Build one bar per close price at one-minute intervals."""
    times = (
        divmod(9 * 60 + first_minute + offset, 60) for offset in range(len(closes))
    )
    return [
        make_bar(symbol, f"{date} {h:02}:{m:02}", close, **overrides)
        for (h, m), close in zip(times, closes)
    ]


def test_max_pain_forward_fills_open_interest_and_breaks_ties_by_lower_strike(run):
    rows = [
        option(f"{MON} 10:00", "CE", 100, oi=5),
        option(f"{MON} 10:00", "PE", 120, oi=5),
    ]
    rows += [option(f"{TUE} 10:00", "PE", 120, oi=6), option(f"{TUE} 10:00", "CE", 110)]
    rows += [option(f"{WED} 10:00", "ce", 1)]
    result = run(derivatives.option_max_pain, options_1min=rows)
    assert values(result, "date", "strike_count", "max_pain_strike", "payout") == [
        (MON, 2, 100, 100),
        (TUE, 3, 120, 100),
    ]


def test_put_call_ratio_keeps_open_interest_through_expiry_and_is_null_for_zero_divisor(
    run,
):
    rows = [option(f"{MON} 10:00", "CE", 100, oi=8, expiry=TUE)]
    rows += [
        option(f"{date} 10:00", "PE", 100, oi=oi, volume=3)
        for date, oi in [(TUE, 2), (WED, 4)]
    ]
    assert values(
        run(derivatives.put_call_ratio, options_1min=rows).drop("exchange", "symbol")
    ) == [
        (MON, 10, 0, 8, 0, 0, 0),
        (TUE, 0, 3, 8, 2, None, 0.25),
        (WED, 0, 3, 0, 4, None, None),
    ]


def test_atm_straddle_requires_positive_closes_and_breaks_ties_by_lower_strike(run):
    closes_by_strike = {90: (12, 3), 100: (5, 0), 110: (2, 14)}
    rows = [
        option(f"{date} 10:00", opt_type, strike, close)
        for date in (MON, TUE, WED)
        for strike, leg_closes in closes_by_strike.items()
        for opt_type, close in zip(("CE", "PE"), leg_closes)
    ]
    equity_rows = session("A", MON, 7, 100) + session("A", TUE, 0)
    result = run(derivatives.atm_straddle, options_1min=rows, equity_1min=equity_rows)
    assert values(result, "date", "spot", "strike", "straddle", "implied_move_pct") == [
        (MON, 100, 90, 15, 15)
    ]


def test_option_chain_keeps_zero_closing_values_and_does_not_forward_fill(run):
    rows = [
        option(f"{MON} 10:00", "CE", 100, 5, oi=9),
        option(f"{MON} 11:00", "CE", 100, 0),
    ]
    rows += [option(f"{TUE} 10:00", "PE", 100, 2, oi=3)]
    assert values(
        run(derivatives.option_chain, options_1min=rows).drop(
            "exchange", "symbol", "expiry", "strike"
        )
    ) == [
        (MON, 0, 0, 20, None, None, 0),
        (TUE, None, None, 0, 2, 3, 10),
    ]


def test_continuous_futures_roll_after_expiry_using_last_date_with_both_prices(run):
    front_rows = session("A", MON, 100, expiry=TUE) + session("A", TUE, 80, expiry=TUE)
    next_rows = [
        make_bar("A", f"{date} 09:15", close, expiry=FAR)
        for date, close in [(MON, 150), (TUE, 0), (WED, 130)]
    ]
    result = run(derivatives.continuous_futures, futures_1min=front_rows + next_rows)
    assert values(result, "expiry", "close", "adjusted_close") == [
        (TUE, 80, 120),
        (TUE, 100, 150),
        (FAR, 130, 130),
    ]


def test_futures_basis_uses_same_minute_spot_and_ignores_prior_days(run):
    futures_rows = session("A", MON, 110, 110, 110, expiry=TUE) + session(
        "A", TUE, 110, 110, expiry=TUE
    )
    equity_rows = session("A", MON, 0, 100) + session("A", TUE, 88, first_minute=16)
    result = run(
        derivatives.futures_basis, futures_1min=futures_rows, equity_1min=equity_rows
    )
    assert [
        row[1:]
        for row in values(
            result, "timestamp", "spot_close", "basis_pct", "annualized_pct"
        )
    ] == [
        (0, None, None),
        (100, 10, 3650),
        (100, 10, 3650),
        (None, None, None),
        (88, 25, None),
    ]


def test_oi_buildup_classifies_all_types(run):
    close_oi_pairs = [(5, 5), (6, 6), (5, 7), (6, 6), (5, 0), (5, 3)]
    rows = [
        make_bar("A", f"2024-01-0{n} 10:00", close, oi=oi, expiry=NEAR)
        for n, (close, oi) in enumerate(close_oi_pairs, 1)
    ]
    result = values(
        run(derivatives.futures_oi_buildup, futures_1min=rows),
        "date",
        "buildup",
        "oi_share",
    )
    expected_types = [
        None,
        "long_buildup",
        "short_buildup",
        "short_covering",
        "long_unwinding",
        "flat",
    ]
    assert [row[1:] for row in result] == list(
        zip(expected_types, [1, 1, 1, 1, None, 1])
    )


def test_week_ends_on_sunday_and_can_span_year_boundary(run):
    rows = [
        make_bar("A", "2024-12-29 23:59", 1),
        make_bar("A", "2024-12-30 00:00", 5),
        make_bar("A", "2025-01-01 10:00", 0),
    ]
    result = run(bars.resample_calendar, ["w", "mo"], equity_1min=rows)
    assert values(
        result,
        "width",
        "period_start",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trading_days",
    ) == [
        ("mo", parse_date("2024-12-01"), 1, 5, 1, 5, 20, 2),
        ("mo", parse_date("2025-01-01"), 0, 0, 0, 0, 10, 1),
        ("w", parse_date("2024-12-23"), 1, 1, 1, 1, 10, 1),
        ("w", parse_date("2024-12-30"), 5, 5, 0, 0, 20, 2),
    ]


def test_futures_bucket_is_end_exclusive_and_keeps_last_open_interest(run):
    oi_by_time = {"09:15": 7, "09:29:59": 0, "09:30": 4}
    rows = [
        make_bar("A", f"{MON} {time}", 1, oi=oi, expiry=NEAR)
        for time, oi in oi_by_time.items()
    ]
    result = run(
        bars.resample_futures,
        futures_1min=[*rows, make_bar("A", f"{MON} 09:20", 1, expiry=FAR)],
    )
    assert values(result, "expiry", "bucket_start", "oi", "volume") == [
        (NEAR, parse_timestamp(f"{MON} 09:15"), 0, 20),
        (NEAR, parse_timestamp(f"{MON} 09:30"), 4, 10),
        (FAR, parse_timestamp(f"{MON} 09:15"), 100, 10),
    ]


def test_resample_options_groups_by_case_sensitive_option_type(run):
    rows = [
        option(f"{MON} 00:00", "CE", 100, 9, oi=5),
        option(f"{MON} 00:00", "CE", 100, 3, oi=5),
    ]
    rows += [
        option(f"{MON} 23:59", "CE", 100, 0),
        option(f"{MON} 12:00", "ce", 100, 7, oi=2),
    ]
    result = run(bars.resample_options, options_1min=rows)
    assert values(
        result, "opt_type", "strike", "open", "high", "close", "oi", "bar_count"
    ) == [
        ("CE", Decimal(100), 3, 3, 0, 0, 2),
        ("ce", Decimal(100), 7, 7, 7, 2, 1),
    ]


def test_beta_requires_twenty_days_and_fit_is_null_for_constant_returns(run):
    rows = []
    for day in range(1, 21):
        date, price_change = f"2024-01-{day:02}", day % 3
        rows += session("MARKET", date, 100, 100 + price_change) + session(
            "TWICE", date, 100, 101 + 2 * price_change
        )
        rows += session("FLAT", date, 100) + session(
            "YOUNG", date, 100 * (day > 1), 100 + price_change
        )
    result = run(
        equities.market_beta,
        equity_1min=rows,
        constituents=[make_constituent("MARKET", list_name="narrow")] * 2,
    )
    expected = [
        ("FLAT", 20, 0, 0, None),
        ("MARKET", 20, 1, 0, 1),
        ("TWICE", 20, 2, 1, 1),
    ]
    assert values(result) == [pytest.approx(row, abs=1e-9) for row in expected]


def test_breadth_index_deduplicates_constituents_and_compounds_returns(run):
    rows = (
        session("A", MON, 100, 130)
        + session("B", MON, 100, 100.004)
        + session("C", MON, 0, 5)
    )
    rows += session("A", TUE, 10, 8) + session("B", TUE, 10, 8)
    result = run(
        equities.market_breadth_index,
        equity_1min=rows,
        constituents=[make_constituent(symbol) for symbol in "AABC"],
    )
    expected = [(1, 0, 1, 15, 1, 115), (0, 2, 0, -20, -1, 92)]
    assert [row[2:] for row in values(result)] == list(map(pytest.approx, expected))


def test_sector_tree_weights_by_turnover_unless_turnover_is_zero(run):
    rows = session("A", MON, 10, 20, volume=3) + session("B", MON, 15, 15, volume=1)
    rows += session("C", MON, 10, 9, volume=0)
    constituents = [
        make_constituent(
            symbol,
            "Banks",
            sector="Finance",
            file_columns=("Symbol", "Industry", "Sector"),
        )
        for symbol in "AB"
    ]
    assert values(
        run(
            dashboard.sector_return_tree, equity_1min=rows, constituents=constituents
        ).filter("level = 2")
    ) == [
        (2, "Finance", None, None, 2, 120, 50, 75),
        (2, "Other", None, None, 1, 0, -10, None),
    ]


def test_price_grid_forward_fills_from_strictly_earlier_same_day_bars(run):
    rows = [
        make_bar("A", f"{MON} 08:00", 1),
        make_bar("A", f"{MON} 09:25", 0),
        make_bar("A", f"{TUE} 15:30", 3),
    ]
    closes = [
        close
        for _, close in values(
            run(bars.filled_price_grid, equity_1min=rows), "mark", "close"
        )
    ]
    assert closes == [1] * 2 + [0] * 73 + [None] * 75


def heatmap_requests(heatmap_type):
    requests = [
        (" a,A,\tb", MON, TUE),
        (" ", TUE, TUE),
        (",", MON, TUE),
        ("a", None, TUE),
        ("a", TUE, MON),
    ]
    rows = (
        session("A", MON, 100, 50)
        + session("A", TUE, 100, 110)
        + session("B", TUE, 0)
        + session("A", WED, 1, 9)
    )
    return {
        "heatmap_requests": [
            {
                "heatmap_type": heatmap_type,
                "symbols_raw": symbols_raw,
                "start_date": start,
                "end_date": end,
            }
            for symbols_raw, start, end in requests
        ],
        "equity_1min": rows,
        "constituents": [make_constituent("B", "Banks", list_name="narrow")],
    }


def test_returns_heatmaps_use_per_request_symbols_dates_and_scale(run):
    assert values(
        run(dashboard.requested_returns_heatmaps, **heatmap_requests("returns"))
    ) == [
        (1, "A", -20, "Other", 20),
        (1, "B", None, "Banks", 20),
        (2, "B", None, "Banks", 1),
    ]


def test_volatility_heatmaps_index_rows_and_columns_per_request(run):
    assert values(
        run(dashboard.requested_volatility_heatmaps, **heatmap_requests(None))
    ) == [
        (1, "A", MON, 33.33, 1, 1),
        (1, "A", TUE, 4.76, 1, 2),
        (1, "B", TUE, None, 2, 2),
        (2, "B", TUE, None, 1, 1),
    ]


def test_queries_filter_by_symbol_and_date(spark, tmp_path):
    rows = [
        row
        for symbol in "AB"
        for date in (MON, TUE, WED)
        for row in session(symbol, date, 10, 11)
    ][:-2]
    data_dir = write_market(tmp_path, {"equity_1min": rows})
    filters = {"symbols": ["B"], "start_date": TUE}
    assert values(bars.stored_bar_count(spark, data_dir, **filters)) == [("B", 2)]
    for query in (
        dashboard.latest_snapshot,
        dashboard.daily_records_export,
        equities.overnight_gaps,
    ):
        assert values(query(spark, data_dir, **filters), "symbol", "date") == [
            ("B", TUE)
        ]
    assert values(
        bars.resample_intraday(spark, data_dir, ["5m"], **filters), "bucket_start"
    ) == [(parse_timestamp(f"{TUE} 09:15"),)]
    assert (
        values(
            dashboard.industry_snapshot(spark, data_dir, MON, WED, symbols=["B"]),
            "date",
        )
        == [(TUE,)] * 2
    )


def test_backtest_enters_and_exits_one_bar_after_signal(run):
    rows = session("A", MON, 10, 12, 12, 13, 20, 10, 9, 5, 30, first_minute=28)
    rows += session("A", TUE, 10, 0, 9, 8, 10, 6, first_minute=29) + [
        make_bar("A", f"{TUE} 15:30", 1)
    ]
    rows += session("A", WED, 10, 11, first_minute=29)
    result = run(equities.breakout_backtest, equity_1min=rows).drop("symbol", "date")
    assert values(result) == [
        (
            15,
            "long",
            parse_timestamp(f"{MON} 09:32"),
            20,
            parse_timestamp(f"{MON} 09:35"),
            5,
            -75,
            -75,
        ),
        (
            15,
            "short",
            parse_timestamp(f"{TUE} 09:32"),
            8,
            parse_timestamp(f"{TUE} 09:34"),
            6,
            25,
            -50,
        ),
    ]


def test_hourly_bucket_spanning_midnight_includes_only_requested_dates(spark, tmp_path):
    rows = [
        make_bar("A", f"{MON} 23:30", 1),
        make_bar("A", f"{TUE} 00:10", 2),
        make_bar("A", f"{TUE} 00:15", 3),
    ]
    data_dir = write_market(
        tmp_path,
        {"equity_1min": [*rows, make_bar("A", f"{TUE} 00:15", 4, exchange="BSE")]},
    )
    for start, expected in [(MON, (1, 2, 2)), (TUE, (2, 2, 1))]:
        result = bars.requested_price_history(
            spark, data_dir, ["B", "A"], "NSE", "hour", start, TUE
        )
        assert values(result.drop("high", "low", "volume")) == [
            (1, parse_timestamp(f"{MON} 23:15"), *expected)
        ]


def test_price_adjustment_rerun_recomputes_from_raw_bars(spark, tmp_path):
    rows = session("A", MON, 100, 0) + session("A", TUE, 40) + session("B", MON, 7)
    action = {"symbol": "A", "ex_date": TUE, "cancelled": False}
    split = {**action, "action_id": 1, "action_type": "split", "ratio": 2}
    dividend = {**action, "action_id": 2, "action_type": "dividend", "amount": 25}

    def run_adjustment(raw_bars, *corporate_actions):
        data_dir = write_market(
            tmp_path, {"equity_1min": raw_bars, "corporate_actions": corporate_actions}
        )
        return values(
            bars.adjusted_price_history(
                spark, data_dir, folder=str(tmp_path / "table")
            ),
            "close",
            "volume",
        )

    assert run_adjustment(rows, split, dividend) == [
        (0, 20),
        (7, 10),
        (37.5, 20),
        (40, 10),
    ]
    assert run_adjustment(
        rows[:-1], split, dividend, dividend | {"cancelled": True}
    ) == [(0, 20), (40, 10), (50, 20)]


def test_failed_fetch_does_not_affect_other_fetches(spark, tmp_path):
    def make_reply(fetch_id, *candles, token=1, **overrides):
        return {
            "fetch_id": fetch_id,
            "attempt": 1,
            "instrument_token": token,
            "body": json.dumps(candles),
            **overrides,
        }

    original, revised = (
        make_candle(None, f"{MON} 09:15:00", close) for close in (1, 2)
    )
    # The errors and the malformed JSON body are synthetic test data.
    replies = [
        make_reply(1, original, revised, original, original | {"close": "3"}),
        make_reply(2, original),
        make_reply(2, body="[{"),
    ]
    replies += [
        make_reply(3, original),
        make_reply(3, error_type="TokenException"),
        make_reply(4, original, token=9),
    ]
    data_dir = write_market(
        tmp_path,
        {"broker_replies": replies, "instruments": [make_equity_instrument(1, "A")]},
    )
    for _ in range(2):
        assert values(
            loading.partial_fetch_load(spark, data_dir, folder=f"{tmp_path}/load"),
            "close",
        ) == [(2,)]
    output_names = ("bars", "quarantine", "run-2/repeat", "run-2/counts")
    outputs = {
        name: spark.read.parquet(f"{tmp_path}/load/{name}") for name in output_names
    }
    assert outputs["bars"].count() == 1
    assert values(outputs["quarantine"], "fetch_id", "reason") == [
        (1, "bad_price"),
        (4, "no_instrument"),
    ]
    assert values(outputs["run-2/repeat"], "fetch_id", "reason") == [
        (2, "unreadable"),
        (3, "failed"),
    ]
    assert values(outputs["run-2/counts"]) == [(1, 2, 1, True)]
