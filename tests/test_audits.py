from barloom.operators import quality
from tests.builders import make_bar, parse_date, make_equity_df, values


def make_two_day_bars(symbol, closes, second_day="2024-01-08"):
    times = [
        "2024-01-05 09:15",
        "2024-01-05 15:29",
        f"{second_day} 09:15",
        f"{second_day} 15:29",
    ]
    return [make_bar(symbol, time, close) for time, close in zip(times, closes)]


def test_split_detection_ignores_bad_prints_crashes_and_long_gaps(spark):
    bars_df = make_equity_df(
        spark,
        *make_two_day_bars("SPLIT", [1000, 1010, 200, 205]),
        *make_two_day_bars("MERGED", [1, 1, 10.2, 10]),
        *make_two_day_bars("BAD CLOSE", [100, 1000, 100, 100]),
        *make_two_day_bars("BAD OPEN", [100, 100, 1000, 100]),
        *make_two_day_bars("CRASH", [100, 100, 62, 60]),
        *make_two_day_bars("LONG BREAK", [100, 100, 50, 50], "2024-06-03"),
    )
    assert values(quality.find_suspected_splits(bars_df), "symbol", "price_factor") == [
        ("MERGED", 10),
        ("SPLIT", 0.2),
    ]


def test_calendar_reports_partial_coverage_on_saturday(spark):
    bars_df = make_equity_df(
        spark,
        *make_two_day_bars("A", [1] * 4, "2024-01-06"),
        *make_two_day_bars("B", [1] * 2) * 2,
    )
    assert values(
        quality.trading_calendar(bars_df), "date", "bar_count", "weekend", "coverage"
    ) == [
        (parse_date("2024-01-05"), 4, False, 1.0),
        (parse_date("2024-01-06"), 2, True, 0.5),
    ]
