"""Tests for loading from landed candles and from a broker, using fake brokers and synthetic candles."""

import datetime as dt
import math
import time
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom import cli
from barloom.jobs import equity_load
from barloom.jobs.equity_load import EquityLoader
from barloom.jobs.fetching import fetch_requested, plan_windows, parse_responses
from barloom.jobs.landed_candles import load_options, accept_or_quarantine_candles
from barloom.operators.instruments import resolve_tokens
from barloom.plans import audits
from barloom.schemas import CANDLES_SCHEMA
from barloom.sources.broker import FetchError, LandedCandleSource, LiveBroker, RateLimit
from barloom.sources.dataset import read_table, stream_table
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.warehouse import Warehouse
from barloom.streaming.loads import CandleStream, build_equity_validators
from tests.builders import (
    make_arrow_table,
    parse_timestamp,
    make_bar,
    make_candle,
    parse_date,
    make_equity_df,
    assign_sequence_numbers,
    make_constituent,
    make_equity_instrument,
    table,
    values,
)
from tests.landing import LandingZone, delete_last_commit

THROTTLE_ERROR = ("NetworkException", "Too many requests")

CANDLES_SENT = [
    make_candle(1, "2024-01-31 09:15:00+05:30", 10),
    make_candle(1, "2024-01-31 09:15:00+05:30", 11),
    make_candle(1, "2024-01-31T09:15:00+0530", 10),
    make_candle(2, "2024-03-01 23:59:00+05:30", 20),
    make_candle(2, "2024-03-02 00:00:00+05:30", 21),
    make_candle(2, "2024-02-01 09:15:00+05:30", math.nan),
    make_candle(2, "n/a", 22),
    make_candle(3, "n/a", 30),
]


@pytest.fixture
def loader_for(spark, tmp_path):
    (tmp_path / "list.csv").write_text("Symbol\nAAA\nBBB\nAAA\nGONE\n")
    header = "instrument_token,exchange,tradingsymbol,instrument_type\n"
    (tmp_path / "dump.csv").write_text(
        f"{header}1,NSE,AAA,EQ\n2,NSE,BBB-BE,EQ\n3,NSE,UNLISTED,EQ\n"
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    return lambda source: EquityLoader(
        warehouse, [str(tmp_path / "list.csv")], str(tmp_path / "dump.csv"), source
    )


@pytest.fixture
def loader(spark, loader_for):
    return loader_for(LandedCandleSource(table(spark, "candles", CANDLES_SENT)))


def make_fetch_request(from_date, to_date, symbol="AAA", bar_interval="minute"):
    params = {"bar_interval": bar_interval, "from_date": from_date, "to_date": to_date}
    return {
        **params,
        "symbol": symbol,
        "exchange": "NSE",
        "requested_at": "2024-03-01 18:00",
    }


def make_scripted_broker(log_path: Path, errors, rate_limit=None) -> LiveBroker:
    """Build a fake broker that logs its calls and waits to ``log_path``.

    For each window, it raises the ``(type, message)`` errors in order, then returns one candle per day.
    """

    def append_log(line):
        with log_path.open("a") as file:
            file.write(f"{line}\n")

    def connect():
        pending_errors = {}

        def fetch_history(token, start_date, end_date, interval):
            append_log(f"call {time.time()}")
            for error_type, message in pending_errors.setdefault(
                (token, start_date), iter(errors)
            ):
                raise type(error_type, (Exception,), {})(message)
            tz = dt.timezone(dt.timedelta(hours=5, minutes=30))
            days = [
                start_date + dt.timedelta(offset)
                for offset in range((end_date - start_date).days + 1)
            ]
            ohlcv = {"open": 1, "high": 2, "low": 1, "close": token, "volume": 5}
            return [
                {"date": dt.datetime.combine(day, dt.time(9, 15), tz), **ohlcv}
                for day in days
            ]

        return fetch_history

    return LiveBroker(
        connect,
        rate_limit
        or RateLimit(1e6, lanes=2, sleep=lambda seconds: append_log(f"wait {seconds}")),
    )


def read_logged_times(log_path: Path, event_type: str) -> list[float]:
    return [
        float(line.split()[1])
        for line in log_path.read_text().splitlines()
        if line.startswith(event_type)
    ]


def test_exact_match_takes_precedence_and_fallback_is_unanchored(spark):
    instruments = [
        make_equity_instrument(10, "AAA", "BSE"),
        make_equity_instrument(11, "AAA-BE"),
        make_equity_instrument(12, "AAA"),
        make_equity_instrument(13, "XBBB-BE"),
        make_equity_instrument(14, "BBB-BE"),
    ]
    instruments += [
        make_equity_instrument(15, "CCC", instrument_type="FUT"),
        make_equity_instrument(0, "DDD"),
        make_equity_instrument(16, "DDD"),
        make_equity_instrument(17, "ExE-BE"),
    ]
    requests_df = table(
        spark,
        "fetch_requests",
        [
            make_fetch_request("", "", symbol)
            for symbol in ("AAA", "BBB", "CCC", "DDD", "E.E")
        ],
    )
    assert values(
        resolve_tokens(requests_df, table(spark, "instruments", instruments)).drop(
            "exchange"
        )
    ) == [
        ("AAA", "exact", "AAA", 12),
        ("BBB", "fallback", "XBBB-BE", 13),
        ("CCC", "none", None, None),
        ("DDD", "exact", "DDD", None),
        ("E.E", "none", None, None),
    ]


def test_fallback_matches_only_substrings_before_a_hyphen_at_any_length(spark):
    names = [
        "AB-X",
        "A-B-C",
        "--",
        "PLAIN",
        "𝐀é-BE",
        "-".join(f"{number:x}" for number in range(5000)),
    ]
    symbols = {
        name[start:end]
        for name in names
        for end in range(7)
        for start in range(end + 1)
    }
    symbols |= {"1386", "1387", names[-1][9000:-5]}
    instruments_df = table(
        spark,
        "instruments",
        [make_equity_instrument(token, name) for token, name in enumerate(names, 1)],
    )
    resolved_df = resolve_tokens(
        table(
            spark,
            "fetch_requests",
            [make_fetch_request("", "", symbol) for symbol in symbols],
        ),
        instruments_df,
    )
    for symbol, matched in values(resolved_df, "symbol", "matched_symbol"):
        assert matched == (
            symbol
            if symbol in names
            else next((name for name in names if f"{symbol}-" in name), None)
        )
    assert len(names[-1]) > 20_000


def test_windows_share_boundaries_and_rejected_requests_are_reported(spark, tmp_path):
    requests = [
        make_fetch_request("2024-01-01", None),
        make_fetch_request("2024-01-02", "2024-01-01"),
        make_fetch_request("1/1/24", ""),
    ]
    requests += [make_fetch_request("2024-01-01", "", bar_interval="Minute")]
    windows_df = plan_windows(
        table(spark, "fetch_requests", requests), str(tmp_path / "refused")
    )
    assert values(windows_df, "window_start", "window_end") == [
        (parse_date("2024-01-01"), parse_date("2024-01-31")),
        (parse_date("2024-01-31"), parse_date("2024-03-01")),
        (parse_date("2024-03-01"), parse_date("2024-03-01")),
    ]
    rejected = values(
        spark.read.parquet(str(tmp_path / "refused")), "request_id", "refusal"
    )
    assert rejected == [
        (2, "start_after_end"),
        (3, "bad_date"),
        (4, "unknown_interval"),
    ]


def test_backfill(spark, loader, caplog):
    warehouse = loader.warehouse
    bars_table = loader.warehouse.bars("equity_1min")
    bars_table.append(
        make_equity_df(
            spark,
            make_bar("AAA", "2024-01-31 09:15", 9, exchange="BSE", ingest_seq=500),
        )
    )
    for _ in range(2):
        report_df = loader.backfill("2024-01-01", "2024-03-01")
        assert values(report_df) == [
            ("AAA", 1, 2, 1, True),
            ("BBB", 2, 1, 1, False),
            ("GONE", None, 0, 0, False),
        ]
        assert values(bars_table.current(), "symbol", "exchange", "close") == [
            ("AAA", "NSE", 11),
            ("BBB", "NSE", 20),
        ]
        assert bars_table.rows().count() == 3
        quarantined_df = spark.read.parquet(warehouse.folder("quarantine", "equity"))
        assert values(quarantined_df, "candle_seq", "reason") == [
            (6, "bad_price"),
            (7, "bad_date"),
        ]
    assert "1 symbols have no token" in caplog.text
    assert "1 symbols have other counts" in caplog.text
    assert spark.read.csv(warehouse.folder("instruments.csv"), header=True).count() == 3
    reconciliation_df = audits.load_reconcile(spark, warehouse.root)
    assert values(reconciliation_df, "symbol", "mismatch") == [
        ("AAA", False),
        ("BBB", False),
    ]


def test_unresolved_symbols_are_reported_before_fetching(loader_for, caplog):
    class UnreachableSource:
        def fetch(self, windows, folder):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        loader_for(UnreachableSource()).backfill("2024-01-01", "2024-03-01")
    assert "1 symbols have no token" in caplog.text


def test_restart_after_partial_write_does_not_lose_or_duplicate_bars(
    loader, monkeypatch
):
    original_append = KeyedTable.append

    def fail_after_partial_write(bars_table, df):
        original_append(bars_table, df.filter("symbol = 'AAA'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "append", fail_after_partial_write)
        loader.backfill("2024-01-01", "2024-03-01")
    loader.backfill("2024-01-01", "2024-03-01")
    assert values(loader.warehouse.bars("equity_1min").rows(), "symbol", "close") == [
        ("AAA", 11),
        ("BBB", 20),
    ]


def test_catch_up_end_date_defaults_to_today(loader, monkeypatch):
    monkeypatch.setattr(
        equity_load, "exchange_now", lambda: parse_timestamp("2024-03-01 08:00")
    )
    loader.catch_up("2024-02-01")
    assert values(loader.warehouse.bars("equity_1min").current(), "close") == [(20,)]


def test_backfill_from_broker(loader_for, tmp_path):
    loader = loader_for(make_scripted_broker(tmp_path / "log", [THROTTLE_ERROR]))
    report_df = loader.backfill("2024-01-01", "2024-03-01")
    assert values(report_df)[:2] == [
        ("AAA", 1, 61, 61, False),
        ("BBB", 2, 61, 61, False),
    ]
    assert values(loader.warehouse.bars("equity_1min").current(), "timestamp")[0] == (
        parse_timestamp("2024-01-01 09:15"),
    )
    assert len(read_logged_times(tmp_path / "log", "call")) == 2 * 3 * 2


def test_failed_fetch_aborts_load_before_writing(loader_for, tmp_path):
    loader = loader_for(
        make_scripted_broker(
            tmp_path / "log", [("TokenException", "Session has ended")]
        )
    )
    with pytest.raises(FetchError, match="2 failed with TokenException"):
        loader.backfill("2020-01-01", "2024-01-02")
    assert not loader.warehouse.bars("equity_1min").exists()
    assert (
        len(read_logged_times(tmp_path / "log", "call")) == 2
    ), "each of the two lanes gives up at its first failure"


def test_backfill_keeps_successful_windows_and_refetches_only_failed_window(
    loader_for, tmp_path
):
    log_path = tmp_path / "log"
    outage_flag_path = tmp_path / "outage"
    connect = make_scripted_broker(log_path, []).connect

    def fetch_history(token, start_date, end_date, interval):
        candles = connect()(token, start_date, end_date, interval)
        if (token, start_date.month) == (2, 11) and outage_flag_path.read_text():
            raise ConnectionError
        return candles

    loader = loader_for(
        LiveBroker(
            lambda: fetch_history, RateLimit(1e6, lanes=2), windows_per_commit=10
        )
    )
    bars_table = loader.warehouse.bars("equity_1min")
    outage_flag_path.write_text("on")
    with pytest.raises(FetchError, match="1 failed with ConnectionError"):
        loader.backfill("2024-01-01", "2024-12-31")
    assert (len(read_logged_times(log_path, "call")), bars_table.current().count()) == (
        26,
        2 * 366 - 29,
    )
    outage_flag_path.write_text("")
    assert values(loader.backfill("2024-01-01", "2024-12-31"))[1] == (
        "BBB",
        2,
        366,
        366,
        False,
    )
    assert (len(read_logged_times(log_path, "call")), bars_table.rows().count()) == (
        27,
        2 * 366,
    )
    loader.catch_up("2024-01-01", "2024-12-31")
    assert len(read_logged_times(log_path, "call")) == 27 + 26


@pytest.mark.parametrize(("seconds", "commits"), [(3600, 2), (0, 9)])
def test_commit_size_grows_only_while_broker_responds_within_time_budget(
    spark, tmp_path, seconds, commits
):
    date_exprs = [f"DATE '2024-01-02' AS window_{bound}" for bound in ("start", "end")]
    windows_df = spark.range(1800).selectExpr(
        "id AS instrument_token", "'day' AS bar_interval", *date_exprs
    )
    rate_limit = RateLimit(1e6, lanes=1, sleep=lambda seconds: None)
    broker = LiveBroker(
        lambda: lambda *request: [],
        rate_limit,
        windows_per_commit=200,
        seconds_per_commit=seconds,
    )
    responses_df = broker.replies(
        windows_df, str(tmp_path / "replies"), keep_going=False
    )
    assert values(responses_df, "instrument_token") == [
        (token,) for token in range(1800)
    ]
    files = list((tmp_path / "replies").glob("part-*"))
    assert (len(files), sum(pq.read_metadata(file).num_rows for file in files)) == (
        commits,
        1800,
    )


def test_throttling_error_subclass_is_retried(spark, tmp_path):
    def fetch_history(*request):
        raise type("Busy", (type(THROTTLE_ERROR[0], (Exception,), {}),), {})(
            THROTTLE_ERROR[1]
        )

    broker = LiveBroker(
        lambda: fetch_history, RateLimit(1e6, sleep=lambda seconds: None)
    )
    requests_df = table(
        spark, "fetch_requests", [make_fetch_request("2024-01-01", "2024-01-02")]
    )
    outcomes_df = fetch_requested(
        requests_df,
        table(spark, "instruments", [make_equity_instrument(1, "AAA")]),
        broker,
        str(tmp_path),
    )
    assert values(outcomes_df, "outcome", "attempts") == [("exhausted", 5)]


def test_last_write_wins_across_backfills_and_streams(spark, loader_for, tmp_path):
    loader = loader_for(make_scripted_broker(tmp_path / "log", []))
    landing = LandingZone(tmp_path / "data")
    warehouse = loader.warehouse
    bars_table = loader.warehouse.bars("equity_1min")
    validators = build_equity_validators(
        table(spark, "constituents", [make_constituent("AAA")]),
        table(spark, "instruments", [make_equity_instrument(1, "AAA")]),
    )

    def run_stream(*corrections):
        for seq, close in corrections:
            landing.land(
                "candles",
                make_arrow_table(
                    CANDLES_SCHEMA,
                    [make_candle(1, "2024-02-20 09:15:00", close, candle_seq=seq)],
                ),
            )
        CandleStream(warehouse, "equity").load(
            stream_table(spark, str(landing.folder), "candles"), validators
        )

    def get_current_close():
        return (
            bars_table.current()
            .filter("symbol = 'AAA' AND timestamp = '2024-02-20 09:15'")
            .first()
            .close
        )

    loader.backfill("2024-01-01", "2024-03-01")
    run_stream((5, 99))
    assert get_current_close() == 99
    loader.catch_up("2024-02-01", "2024-03-01")
    assert get_current_close() == 1
    delete_last_commit(Path(warehouse.root))
    run_stream()
    assert (
        get_current_close(),
        bars_table.rows().count(),
        warehouse.loads().count(),
    ) == (1, 2 * 61 + 2, 3)
    run_stream((7, 98))
    run_stream((6, 97))
    assert get_current_close() == 98
    stream_loads_df = audits.load_reconcile(spark, warehouse.root).join(
        warehouse.loads().dropna(), "load_id"
    )
    assert (
        values(stream_loads_df, "start_date", "batch_count", "stored_count")
        == [(parse_date("2024-02-20"), 1, 1)] * 2
    )


def test_client_numeric_types_are_accepted_and_only_nan_candles_are_quarantined(
    spark, loader_for
):
    valid_candle = make_candle(
        None,
        dt.datetime(2024, 1, 2, 9, 15),
        Decimal("1.5"),
        high=np.float32(2),
        volume=np.int64(2**40),
    )
    candles = [valid_candle, {**valid_candle, "close": math.nan}]
    loader = loader_for(LiveBroker(lambda: lambda *request: candles, RateLimit(1e6)))
    loader.backfill("2024-01-02", "2024-01-02")
    assert (
        values(
            loader.warehouse.bars("equity_1min").current(), "close", "high", "volume"
        )
        == [(1.5, 2, 2**40)] * 2
    )
    assert (
        values(
            spark.read.parquet(loader.warehouse.folder("quarantine", "equity")),
            "reason",
        )
        == [("bad_price",)] * 2
    )


@pytest.mark.parametrize(
    ("errors", "result", "waits"),
    [
        ([THROTTLE_ERROR] * 2, (2, "ok", 3, 30), [10, 20]),
        ([THROTTLE_ERROR] * 9, (None, "exhausted", 5, 310), [10, 20, 40, 80, 160]),
        (
            [THROTTLE_ERROR, ("NetworkException", "Gateway timed out")],
            (None, "failed", 2, 10),
            [10],
        ),
        ([("InputException", "Too many requests")], (None, "failed", 1, 0), []),
    ],
)
def test_retry_policy(spark, tmp_path, errors, result, waits):
    requests_df = table(
        spark, "fetch_requests", [make_fetch_request("2024-01-01", "2024-01-02")] * 3
    )
    broker = make_scripted_broker(tmp_path / "log", errors)
    outcomes_df = fetch_requested(
        requests_df,
        table(spark, "instruments", [make_equity_instrument(1, "AAA")]),
        broker,
        str(tmp_path),
    )
    assert values(
        outcomes_df, "candle_count", "outcome", "attempts", "wait_seconds"
    ) == [result]
    assert [
        wait for wait in read_logged_times(tmp_path / "log", "wait") if wait > 1
    ] == waits
    assert len(read_logged_times(tmp_path / "log", "call")) == result[2]


def test_rate_limit_lanes_use_distinct_time_slots():
    call_times = []
    for lane, call_seconds in enumerate([0, 0.3, 2.5]):
        now = [100.1]

        def sleep(seconds, now=now):
            now[0] += seconds

        slots = RateLimit(4, lanes=3, clock=lambda now=now: now[0], sleep=sleep).turns(
            lane
        )
        for _ in range(30):
            next(slots)
            call_times.append(now[0])
            sleep(call_seconds)
    call_times.sort()
    assert min(
        later - earlier for earlier, later in zip(call_times, call_times[1:])
    ) == pytest.approx(0.25)


def test_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    broker = make_scripted_broker(
        tmp_path / "log", [], RateLimit(calls_per_second=10, lanes=4)
    )
    requests_df = table(
        spark, "fetch_requests", [make_fetch_request("2022-01-01", "2023-12-31")]
    )
    fetch_requested(
        requests_df,
        table(spark, "instruments", [make_equity_instrument(1, "AAA")]),
        broker,
        str(tmp_path),
    )
    call_times = read_logged_times(tmp_path / "log", "call")
    assert len(call_times) == 25
    assert max(call_times) - min(call_times) > 2.3
    assert spark.read.parquet(str(tmp_path / "run-1" / "candles")).count() == 730


def test_malformed_responses_are_quarantined_in_full(spark, tmp_path):
    # These response bodies are intentionally malformed.
    malformed_bodies = [
        '[{"close":1},{"close":',
        "[{'close':1}]",
        '[{"close":"NaN"}]',
        f'[{{"volume":{2**63}}}]',
        "[]]}",
    ]
    malformed_bodies += [
        '[{"date":{"a":1}}]',
        '[{"date":"fine"},{"date":true}]',
        '[{"date":20260216}]',
    ]
    valid_bodies = ["[]", '[{"close":2,"new":0},{"close":2,"date":null}]']
    responses = [
        {"fetch_id": 1, "attempt": 1, "body": body}
        for body in malformed_bodies + valid_bodies
    ]
    candles_df = parse_responses(
        table(spark, "broker_replies", responses), str(tmp_path / "unreadable")
    )
    assert values(candles_df, "close", "first_reply_id", "copies") == [
        (2, len(responses), 2)
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "unreadable")), "reply_id", "body"
    ) == list(enumerate(malformed_bodies, 1))


def test_every_candle_is_accepted_or_rejected_once(spark, odd_market, tmp_path):
    candles_df = read_table(spark, odd_market, "candles")
    instruments_df = read_table(spark, odd_market, "instruments")
    for _ in range(2):
        rejected_df = accept_or_quarantine_candles(
            candles_df, instruments_df, str(tmp_path / "good"), str(tmp_path / "bad")
        )
    accepted_df = spark.read.parquet(str(tmp_path / "good"))
    assert accepted_df.filter("timestamp IS NULL").isEmpty()
    assert values(
        accepted_df.drop("timestamp").unionByName(rejected_df.drop("reason"))
    ) == values(candles_df.distinct())


def test_option_load_rounds_strikes_and_quarantines_invalid_candles(spark, tmp_path):
    contract_fields = {"instrument_type": "CE", "name": "AAA", "expiry": "2024-02-29"}
    instruments = [
        make_equity_instrument(1, "A", strike=2.675, **contract_fields),
        make_equity_instrument(2, "B", strike=1e8, **contract_fields),
        make_equity_instrument(3, "AAA"),
    ]
    candles = [
        make_candle(token, "2024-01-02 09:15:00", 5, oi=oi)
        for token, oi in [(1, 0), (1, None), (2, 0), (3, None)]
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        options_table = load_options(
            warehouse,
            table(spark, "candles", candles),
            table(spark, "instruments", instruments),
        )
    assert [str(row.strike) for row in options_table.rows().collect()] == ["2.68"]
    quarantined_df = spark.read.parquet(warehouse.folder("quarantine", "options"))
    assert values(quarantined_df, "candle_seq", "reason") == [
        (2, "bad_oi"),
        (3, "bad_instrument"),
    ]
    assert (
        values(warehouse.loads(), "table_name", "end_date")
        == [("options_1min", parse_date("2024-01-02"))] * 2
    )
    assert (
        values(spark.read.parquet(warehouse.folder("reports", "*", "counts")))
        == [("AAA", 1, 1, False)] * 2
    )


def test_cli_loads_compacts_and_queries(spark, loader, tmp_path, capsys):
    pq.write_table(
        make_arrow_table(
            CANDLES_SCHEMA, assign_sequence_numbers("candles", CANDLES_SENT)
        ),
        tmp_path / "candles.parquet",
    )
    root = loader.warehouse.root
    compacted_dir = str(tmp_path / "compacted")
    input_args = [
        "--warehouse",
        root,
        "--instruments",
        loader.instrument_dump,
        "--candles",
        f"{tmp_path}/candles.parquet",
    ]
    cli.main(
        [
            "backfill",
            "2024-01-01",
            "2024-03-01",
            "--list",
            loader.list_paths[0],
            *input_args,
        ]
    )
    cli.main(["compact", "equity_1min", "--warehouse", root, "--target", compacted_dir])
    capsys.readouterr()
    cli.main(["query", "daily_returns", compacted_dir, "--symbols", "BBB,CCC"])
    stdout = capsys.readouterr().out
    assert "2024-03-01" in stdout and "AAA" not in stdout


def test_cli_sets_up_warehouse_for_heatmaps(spark, odd_market, tmp_path):
    (tmp_path / "list.csv").write_text("Symbol,Industry\nAAA,Tech\n")
    root = str(tmp_path / "warehouse")
    list_path = str(tmp_path / "list.csv")
    for _ in range(2):
        cli.main(["import-bars", "equity_1min", odd_market, "--warehouse", root])
    assert (
        read_table(spark, root, "equity_1min").count()
        == read_table(spark, odd_market, "equity_1min").count()
    )
    cli.main(
        [
            "import-lists",
            "--broad",
            list_path,
            "--narrow",
            list_path,
            "--warehouse",
            root,
        ]
    )
    cli.main(["query", "returns_heatmap", root, "--output", str(tmp_path / "tiles")])
    assert values(spark.read.parquet(str(tmp_path / "tiles")), "symbol", "sector") == [
        ("AAA", "Tech")
    ]

    input_args = [
        "--candles",
        f"{odd_market}/candles.parquet",
        "--instruments",
        f"{odd_market}/instruments.parquet",
    ]
    cli.main(["load-derivatives", "--warehouse", root, *input_args])
    assert not any(
        read_table(spark, root, name).isEmpty()
        for name in ("futures_1min", "options_1min")
    )


@pytest.mark.parametrize(
    "dates",
    [
        ["2024-01-01"],
        ["2024-01-01", "today"],
        ["2024-01-01", "2024-01-02", "2024-01-03"],
    ],
)
def test_cli_backfill_requires_exactly_two_dates(dates):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "backfill",
                *dates,
                "--warehouse",
                "w",
                "--list",
                "l",
                "--instruments",
                "i",
                "--candles",
                "c",
            ]
        )
