"""Tests for returns, volatility and heatmaps, using a dataset small enough to verify by hand."""

import json

import pytest

from barloom.plans import bars, dashboard
from tests.builders import (
    parse_timestamp,
    make_bar,
    parse_date,
    make_constituent,
    values,
)
from tests.odd_market import write_market

FIRST, LAST = "2024-01-31", "2024-02-01"


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    rows = [
        make_bar("AAA", f"{FIRST} 09:15", 100),
        make_bar("AAA", f"{FIRST} 09:16", 102),
        make_bar("AAA", f"{FIRST} 15:29", 999),
        make_bar("AAA", f"{FIRST} 15:29", 104),
        make_bar("AAA", f"{LAST} 09:15", 200),
        make_bar("AAA", f"{LAST} 23:59", 198),
        make_bar("AAA", "2024-02-02 00:00:31", 1),
        make_bar("BBB", f"{FIRST} 09:15", 50),
        make_bar("CCC", f"{LAST} 09:15", 80),
        make_bar("CCC", f"{LAST} 09:16", 81),
        make_bar("CCC", f"{LAST} 09:16", 84, exchange="BSE"),
        make_bar("CCC", "2024-02-02 09:15", 0),
        make_bar("ZZZ", f"{LAST} 09:15", 800),
        make_bar("ZZZ", f"{LAST} 09:16", 801),
    ]
    industries = {"AAA": "Tech", "BBB": "Energy", "CCC": "Tech"}
    constituents = [
        make_constituent(symbol, industry, name)
        for name in ("broad", "narrow")
        for symbol, industry in industries.items()
    ]
    return write_market(
        tmp_path_factory.mktemp("market"),
        {"equity_1min": rows, "constituents": constituents},
    )


def test_daily_returns_are_sorted(spark, market):
    result = dashboard.daily_returns(spark, market, None, FIRST, LAST).collect()
    assert [tuple(row) for row in result] == [
        ("AAA", parse_date(FIRST), 100, 104, 4.0),
        ("AAA", parse_date(LAST), 200, 198, -1.0),
        ("BBB", parse_date(FIRST), 50, 50, 0.0),
        ("CCC", parse_date(LAST), 80, 84, 5.0),
        ("ZZZ", parse_date(LAST), 800, 801, 0.12),
    ]


def test_daily_volatility_is_sorted(spark, market):
    result = dashboard.daily_volatility(spark, market, None, FIRST, LAST).collect()
    assert [row.volatility for row in result] == [1.6, 0.5, 0.0, 2.44, 0.06]


def test_symbol_filter_matches_exactly_and_prevents_sql_injection(spark, market):
    result = dashboard.daily_returns(
        spark, market, ["BBB", "BBB", "aaa", "x') OR ('1'='1"]
    )
    assert values(result, "symbol") == [("BBB",)]
    assert dashboard.daily_volatility(spark, market, []).collect() == []


def test_symbol_filter_rejects_bare_string(spark, market):
    with pytest.raises(TypeError):
        dashboard.daily_returns(spark, market, "AAA")


def test_returns_heatmap_tiles(spark, market):
    assert values(
        dashboard.returns_heatmap(spark, market, " aaa,ccc ,,zzz,BBB,AAA", FIRST, LAST)
    ) == [
        ("AAA", 1.5, "Tech", "AAA<br>+1.50%", 1, 5.0),
        ("BBB", 0.0, "Energy", "BBB<br>+0.00%", 1, 5.0),
        ("CCC", 5.0, "Tech", "CCC<br>+5.00%", 1, 5.0),
        ("ZZZ", 0.12, "Other", "ZZZ<br>+0.12%", 1, 5.0),
    ]


def test_heatmap_scale_is_one_when_all_returns_are_zero(spark, market):
    assert values(dashboard.returns_heatmap(spark, market, "BBB"), "max_abs") == [
        (1.0,)
    ]


@pytest.mark.parametrize(
    ("typed", "count"), [(None, 3), (" \t", 3), (",", 0), (["zzz"], 1)]
)
def test_blank_symbols_default_to_narrow_list(spark, market, typed, count):
    assert dashboard.returns_heatmap(spark, market, typed).count() == count


def test_volatility_grid_is_output_in_long_and_wide_formats(spark, market, tmp_path):
    long_df = dashboard.volatility_heatmap(
        spark, market, "", FIRST, LAST, folder=str(tmp_path)
    )
    assert values(long_df.filter("symbol = 'BBB'")) == [
        ("BBB", FIRST, 0.0),
        ("BBB", LAST, None),
    ]
    for wide_df in (
        spark.read.parquet(f"{tmp_path}/grid"),
        dashboard.volatility_matrix(spark, market, "", FIRST, LAST),
    ):
        assert wide_df.columns == ["symbol", FIRST, LAST]
        assert [tuple(row) for row in wide_df.collect()] == [
            ("AAA", 1.6, 0.5),
            ("BBB", 0.0, None),
            ("CCC", None, 2.44),
        ]


@pytest.mark.parametrize(
    "heatmap", [dashboard.returns_heatmap, dashboard.volatility_heatmap]
)
def test_heatmap_is_empty_when_no_bars_in_range(spark, market, heatmap):
    assert heatmap(spark, market, "", LAST, FIRST).collect() == []


def test_snapshot_uses_global_latest_date_and_overwrites_previous_output(
    spark, market, tmp_path
):
    dashboard.industry_snapshot(spark, market, FIRST, FIRST, folder=str(tmp_path))
    assert values(
        dashboard.industry_snapshot(spark, market, FIRST, LAST, folder=str(tmp_path))
    ) == [
        (0, "Tech", "AAA", parse_date(LAST), 1, -1.0),
        (0, "Tech", "CCC", parse_date(LAST), 1, 5.0),
        (1, "Tech", None, parse_date(LAST), 2, 2.0),
    ]


def test_export_keys_records_by_column_name_and_is_idempotent(spark, market, tmp_path):
    for _ in range(2):
        dashboard.daily_records_export(spark, market, folder=str(tmp_path))
    files = tmp_path.glob("daily.json/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(records) == 6
    zero_price_fields = {
        "open_price": 0.0,
        "close_price": 0.0,
        "daily_return": None,
        "volatility": None,
    }
    assert {"symbol": "CCC", "date": "2024-02-02", **zero_price_fields} in records


def test_export_does_not_overwrite_unrelated_files(spark, market, tmp_path):
    (tmp_path / "daily.json").mkdir()
    (tmp_path / "daily.json" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        dashboard.daily_records_export(spark, market, folder=str(tmp_path))
    assert (tmp_path / "daily.json" / "notes.txt").exists()


def test_resample_supports_sub_minute_widths(spark, market):
    result = bars.resample_intraday(spark, market, ["s", "30s"]).filter("close = 1")
    bucket_starts = dict(values(result, "width", "bucket_start"))
    assert bucket_starts == {
        "s": parse_timestamp("2024-02-02 00:00:31"),
        "30s": parse_timestamp("2024-02-02 00:00:30"),
    }


@pytest.mark.parametrize("widths", [["2m"], ["d"], [], "m"])
def test_resample_rejects_invalid_widths(spark, market, widths):
    with pytest.raises(ValueError, match="widths"):
        bars.resample_intraday(spark, market, widths)
