"""Generate a small synthetic market dataset covering the edge cases that the column types allow.

Includes bars around midnight, New Year and a daylight saving gap, fractional-second timestamps, zero and negative
prices, symbols that differ only in case or whitespace, malformed dates and JSON, and out-of-order sequence numbers.
"""

import datetime as dt
import json
import random
from itertools import chain
from pathlib import Path

import pyarrow.parquet as pq

from barloom.schemas import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    make_bar,
    make_candle,
    assign_sequence_numbers,
    make_constituent,
    make_equity_instrument,
)

SYMBOLS = [
    "AAA",
    "AAA ",
    "aaa",
    "B&B",
    "C.C",
    "D-D",
    "STRASSE",
    "",
    "Ｚ",
    "𝐀",
    "O'Q\"",
    "FLAT",
    "ZERO",
    "RARE",
]
INDUSTRIES = ["Oil, Gas", "oil, gas", 'Tea "Café"\nGoods', "", None]
EXPIRIES = ["2023-12-28", "2024-01-25", "2024-02-29", "2024-03-12", "2026-02-26"]

_DATE_RANGES = [
    ("2023-12-27", 45),
    ("2024-02-24", 32),
    ("2024-12-29", 5),
    ("2026-02-18", 5),
]
DAYS = [
    dt.date.fromisoformat(start) + dt.timedelta(offset)
    for start, count in _DATE_RANGES
    for offset in range(count)
]

_TIMES = [
    *[
        "00:00:00",
        "00:04:00",
        "00:05:00",
        "02:30:00",
        "09:14:59.999999",
        "09:15:00",
        "09:15:00.5",
        "09:16:00",
    ],
    *[
        "09:19:59",
        "09:20:00",
        "09:25:00",
        "09:30:00.000001",
        "12:00:00",
        "13:15:00",
        "15:29:00",
        "15:29:59.9",
    ],
    *["15:30:00", "21:15:00", "23:55:00", "23:59:00"],
]
_BAD_DATES = [
    None,
    "",
    "n/a",
    "2026-02-30",
    "2026-2-3",
    " 2026-02-20",
    "2026-02-20\n",
    "0000-01-01",
    "2026-02",
]
_BAD_MINUTES = [
    None,
    "",
    "2026-02-20",
    "2026-02-20 24:00:00",
    "2026-02-20 09:15:60",
    "2026-02-29 09:15:00+05:30",
]
_BAD_BODIES = [
    None,
    "",
    "null",
    "<html>",
    '{"open":1}',
    '[{"open":1}',
    "[1]",
    "[null]",
    '[{"open":1}] x',
]
_BAD_BODIES += [
    '[{"open":1},{"open":"x"}]',
    '[{"volume":1.5}]',
    '[{"open":1}],[{"open":2}]',
    '[[{"open":1}]]',
]


def _generate_intraday_bars(rng, symbol, day, level, drift=0.0, most=12, **contract):
    times = sorted(rng.sample(_TIMES, rng.randint(1, most)))
    for i, time in enumerate(times):
        close = round(
            level * (1 + drift * i / max(1, len(times) - 1) + rng.gauss(0, 0.003)), 2
        )
        bar = make_bar(
            symbol,
            f"{day} {time}",
            close,
            high=close + 1,
            open=round(close + rng.gauss(0, 0.5), 2),
        )
        bar |= {
            "volume": rng.choice([0, 1, 1, 5, 40, 900, 2**33]),
            "oi": rng.choice([0, 5, 5, 70, 2**40]),
        }
        bar |= {"instrument_token": rng.choice([1, 2, 3, 4, 99]), **contract}
        yield bar
        while rng.random() < 0.25:
            bad_close = (
                rng.choice([0.0, -0.0, -close, 10 * close])
                if symbol in SYMBOLS[6:11]
                else close
            )
            yield bar | {"close": rng.choice([close, close, close + 0.05, bad_close])}


def _add_ingest_metadata(rng, rows):
    rows = list(rows)
    sequence_numbers = rng.sample(range(-(2**24), 2**24), len(rows))
    return [
        {**row, "ingest_seq": seq, "load_id": rng.randint(1, 6)}
        for seq, row in zip(sequence_numbers, rows)
    ]


def _generate_equity_bars(rng):
    for day in DAYS:
        drifts = [rng.gauss(0, 0.02) for _ in range(3)]
        for i, symbol in enumerate(SYMBOLS):
            if rng.random() < (0.1 if symbol == "RARE" else 0.9):
                base_price = 50 if symbol == "B&B" and day > DAYS[30] else 100
                for row in _generate_intraday_bars(
                    rng, symbol, day, base_price, drifts[i % 3]
                ):
                    close = {"FLAT": 0.1, "ZERO": 0.0}.get(symbol, row["close"])
                    yield row | {
                        "close": close,
                        "exchange": rng.choice(["NSE", "NSE", "BSE", "nse"]),
                    }


def _generate_futures_bars(rng):
    for day in DAYS:
        for symbol in ("AAA", "STRASSE", "NO SHARE"):
            for expiry in rng.sample(
                EXPIRIES, rng.randint(0, 1 if symbol == "NO SHARE" else 3)
            ):
                yield from _generate_intraday_bars(
                    rng, symbol, day, 101, most=3, expiry=expiry
                )


def _generate_option_bars(rng):
    for day in DAYS[::6]:
        for _ in range(60):
            contract = {
                "exchange": rng.choice(["NFO", "NFO", "BFO"]),
                "expiry": rng.choice(EXPIRIES[1:3]),
                "strike": rng.choice(
                    ["-5", "0", "97.50", "100", "102.50", "99999999.99"]
                ),
                "opt_type": rng.choice(["CE", "CE", "PE", "PE", "ce", ""]),
            }
            symbol = rng.choice(["AAA", "AAA", "STRASSE", "ZERO", "NO SHARE"])
            yield from _generate_intraday_bars(rng, symbol, day, 4, most=3, **contract)


def _generate_instruments(rng):
    overrides = {"name": ' Made "Up", Ltd.\\ \nउद्योग', "lot_size": 1}
    rows = [
        make_equity_instrument(1, "AAA-BE", **overrides),
        make_equity_instrument(2, "AAA", name=""),
        make_equity_instrument(3, "AAA"),
        make_equity_instrument(4, "XB&B-BE"),
    ]
    rows += [
        make_equity_instrument(5, "B&B-SM"),
        make_equity_instrument(6, "CxC-BE"),
        make_equity_instrument(7, "D-D-BE"),
        make_equity_instrument(0, "STRASSE"),
        make_equity_instrument(8, "STRASSE"),
    ]
    rows += [
        make_equity_instrument(9, "aaa", "BSE"),
        make_equity_instrument(10, None),
        make_equity_instrument(11, "FLAT", None),
        make_equity_instrument(7, "ZERO"),
        make_equity_instrument(12, "𝐀-BE"),
    ]
    for token in range(20, 40):
        contract = {
            "instrument_type": rng.choice(["FUT", "FUT", "CE", "PE", "ce", None]),
            "name": rng.choice(["AAA", "AAA", "AAA", "", None]),
            "expiry": rng.choice(EXPIRIES[-1:] * 30 + _BAD_DATES),
            "strike": rng.choice([100.0, 100.004, 102.505, 0.0, 1e8, None]),
        }
        rows.append(
            make_equity_instrument(
                min(token, 37),
                f"D{token}",
                rng.choice(["NFO", "NFO", "MCX", None]),
                **contract,
            )
        )
    return rows


def _generate_instrument_archive(rng):
    for dump_date in (
        "2024-01-01",
        "2024-01-20",
        "2024-02-01",
        "2024-03-10",
        "2024-12-31",
        "2026-02-20",
    ):
        yield make_equity_instrument(4, None, dump_date=dump_date)
        for _ in range(0 if dump_date == "2024-02-01" else 9):
            overrides = {
                "name": rng.choice([None, None, None, "A"]),
                "lot_size": rng.choice([None, None, None, 5]),
            }
            symbol = rng.choice(["AAA", "AAA-BE", "aaa", "B&B", "-X"])
            yield make_equity_instrument(
                rng.choice([1, 1, 1, 2, 3]), symbol, dump_date=dump_date, **overrides
            )


def _generate_candles(rng):
    for seq in rng.sample(range(-(2**30), 2**10), 1200):
        day = rng.choice(
            [
                "2026-02-15",
                "2026-02-19",
                "2026-02-20",
                "2026-03-18",
                "2026-03-31",
                "2026-04-01",
            ]
        )
        timestamp = (
            day + rng.choice(" T") + rng.choice(["00:00:00", "09:15:00", "23:59:00"])
        )
        timestamp += rng.choice(["+05:30", "+0530", "-08:00", "", ".5Z"])
        row = make_candle(
            rng.randint(0, 38),
            timestamp,
            rng.choice([7.0, 8.0, 0.0]),
            oi=rng.choice([None, 0, 3, 3]),
        )
        if rng.random() < 0.25:
            invalid_fields = [
                {"low": None},
                {"volume": -1},
                {"volume": None},
                {"oi": -1},
            ]
            row |= rng.choice(
                [*invalid_fields, *[{"date": text} for text in _BAD_MINUTES]]
            )
        yield from [{**row, "candle_seq": seq, "landed_at": "2026-04-02"}] * rng.choice(
            [1, 1, 2]
        )


def _generate_replies(rng):
    errors = [("NetworkException", "429 Too many requests!")] * 6 + [
        ("NetworkException", "too many requests")
    ]
    errors += [
        ("NetworkException", None),
        ("InputException", "Too many requests"),
        ("", None),
    ]
    reply_ids = iter(rng.sample(range(10_000), 2000))
    for fetch_id in range(80):
        for attempt in rng.sample(range(-1, 9), rng.randint(1, 7)):
            for _ in range(rng.randint(1, 3)):
                fields = {
                    "date": "2024-01-01T09:15:00",
                    "open": 1,
                    "close": 2.5,
                    "oi": None,
                    "volume": 3,
                    "x": {},
                }
                candles = [
                    dict(rng.sample(sorted(fields.items()), 5))
                    for _ in range(rng.randint(0, 5))
                ]
                error_type, message = (
                    rng.choice(errors) if rng.random() < 0.55 else (None, None)
                )
                row = {
                    "reply_id": next(reply_ids),
                    "fetch_id": fetch_id,
                    "attempt": attempt,
                    "instrument_token": 1,
                }
                row |= {
                    "from_date": DAYS[0],
                    "to_date": DAYS[9],
                    "error_type": error_type,
                    "error_message": message,
                }
                row["body"] = (
                    rng.choice(_BAD_BODIES)
                    if rng.random() < 0.5
                    else json.dumps(candles, indent=1)
                )
                yield from [row] * rng.choice([1, 1, 2])


def _generate_replies_with_complete_candles(rng):
    invalid_fields = [
        {"close": "7"},
        {"volume": 1.5},
        {"volume": -1},
        {"date": 20240101},
        {"low": None},
        {"oi": "many"},
    ]
    for reply_id in rng.sample(range(10_000, 11_000), 150):
        timestamps = [
            f"2024-01-01{rng.choice(' T')}09:1{rng.randint(5, 9)}:00"
            for _ in range(rng.randint(0, 6))
        ]
        candles = [
            make_candle(None, timestamp, rng.choice([7, 7.0, 8.05]))
            for timestamp in timestamps
        ]
        body = json.dumps(
            [candle | rng.choice([{}] * 20 + invalid_fields) for candle in candles]
        )
        fetch_id = rng.randrange(100, 170)
        row = {
            "reply_id": reply_id,
            "fetch_id": fetch_id,
            "attempt": 1,
            "instrument_token": fetch_id % 39,
        }
        yield row | {
            "from_date": DAYS[0],
            "to_date": DAYS[9],
            "body": rng.choice([body] * 99 + _BAD_BODIES),
        }


def _generate_constituents(rng):
    headers = {
        "broad": [["Company Name", "Industry", "Symbol", "Sector"]],
        "narrow": [["Industry", "Symbol"]],
        "a/b *": [["Symbol"], ["Sector", "Symbol"], ["Symbol", "Industry"]],
    }
    for list_name, header_variants in headers.items():
        for symbol in rng.choices(
            [*SYMBOLS, "NO BARS", None], k=40 if list_name == "broad" else 16
        ):
            header = rng.choice(header_variants)
            yield make_constituent(
                symbol,
                (
                    rng.choice(INDUSTRIES[:1] * 4 + INDUSTRIES)
                    if "Industry" in header
                    else None
                ),
                list_name,
                header,
                company_name=(
                    rng.choice([None, " A, \\B ", "#1"])
                    if "Company Name" in header
                    else None
                ),
                sector=(
                    rng.choice([None, "Other", "Energy"])
                    if "Sector" in header
                    else None
                ),
            )


def _generate_load_runs():
    day_ranges = [(0, 50), (40, 40), (60, 10), (0, -1), (30, 80)]
    start_times = [
        "2024-01-01",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2026-03-01",
        "2023-01-01",
    ]
    return [
        {"started_at": ts, "start_date": DAYS[start], "end_date": DAYS[end]}
        for ts, (start, end) in zip(start_times, day_ranges)
    ]


def _generate_fetch_requests(rng):
    for _ in range(150):
        yield {
            "requested_at": "2024-03-10 23:59:00",
            "symbol": rng.choice([*SYMBOLS, "B", "D", "BE", None]),
            "exchange": rng.choice(["NSE", "NSE", "BSE", "nse", None]),
            "bar_interval": rng.choice(
                ["minute", "minute", "5minute", "hour", "day", "Minute", None]
            ),
            "from_date": rng.choice([str(day) for day in DAYS[::3]] + _BAD_DATES),
            "to_date": rng.choice([str(day) for day in DAYS[::3]] + _BAD_DATES),
        }


def _generate_heatmap_requests(rng):
    symbols = [*SYMBOLS, "straße", "\tb&b ", "　", "a a", "UNKNOWN"]
    empty_inputs = [None, "", " \t \n", ",", " , "] * 3
    for symbols_raw in empty_inputs + [
        ",".join(rng.choices(symbols, k=rng.randint(1, 6))) for _ in range(60)
    ]:
        dates = [
            *DAYS[::4],
            dt.date(2020, 1, 1),
            dt.date(2025, 6, 1),
            dt.date(2030, 1, 1),
        ]
        start, end = sorted(rng.choices(dates, k=2), reverse=rng.random() < 0.1)
        yield {
            "requested_at": "2026-03-01",
            "heatmap_type": rng.choice(["returns", "returns", "Returns", None]),
            "start_date": rng.choice([start] * 9 + [None]),
            "end_date": rng.choice([end] * 9 + [None]),
            "symbols_raw": symbols_raw,
        }


def _generate_corporate_actions(rng):
    ex_dates = [
        *DAYS[::9],
        None,
        dt.date(2020, 1, 1),
        dt.date(2025, 6, 1),
        dt.date(2026, 3, 31),
        dt.date(2026, 4, 1),
    ]
    for _ in range(220):
        yield {
            "action_id": rng.randrange(150),
            "symbol": rng.choice([*SYMBOLS, None, "UNKNOWN"]),
            "action_type": rng.choice(
                ["split", "dividend", "split", "dividend", "Split", None]
            ),
            "ex_date": rng.choice(ex_dates),
            "ratio": rng.choice([2.0, 3.0, 0.1, 0.0, -2.0, None]),
            "amount": rng.choice([0.5, 3.0, 0.0, 1e6, None]),
            "cancelled": rng.random() < 0.15,
        }


def write_market(data_dir: Path, tables: dict) -> str:
    """Write each market table to a Parquet file in `data_dir`. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(
                schema, assign_sequence_numbers(name, tables.get(name, []))
            ),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_empty_market(data_dir: Path) -> str:
    return write_market(data_dir, {})


def write_edge_case_market(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {
        "equity_1min": _add_ingest_metadata(rng, _generate_equity_bars(rng)),
        "futures_1min": _add_ingest_metadata(rng, _generate_futures_bars(rng)),
        "options_1min": _add_ingest_metadata(rng, _generate_option_bars(rng)),
        "candles": _generate_candles(rng),
        "broker_replies": chain(
            _generate_replies(rng),
            _generate_replies_with_complete_candles(random.Random(seed)),
        ),
        "instruments": _generate_instruments(rng),
        "instrument_archive": _generate_instrument_archive(rng),
        "constituents": _generate_constituents(rng),
        "load_runs": _generate_load_runs(),
        "fetch_requests": _generate_fetch_requests(rng),
        "heatmap_requests": _generate_heatmap_requests(rng),
        "corporate_actions": _generate_corporate_actions(rng),
    }
    return write_market(data_dir, tables)
