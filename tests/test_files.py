"""Tests for index lists, instrument dumps and the instrument master snapshot."""

import datetime as dt
import json

import pytest

from barloom.operators.instruments import normalize_instruments
from barloom.operators.universe import symbol_metadata
from barloom.plans import broker, sql
from barloom.sources.index_lists import read_index_list
from barloom.sources.instrument_files import (
    read_instrument_dump,
    read_snapshot,
    write_snapshot,
)
from tests.builders import make_equity_instrument, table, values
from tests.comparison import assert_same_table, run_sql


def test_index_list_maps_columns_by_header_and_keeps_last_duplicate(spark, tmp_path):
    csv_path = tmp_path / "my list.csv"
    csv_path.write_text(
        'Industry,Series,Symbol\r\nOld,EQ,AAA\r\n"Oil, Gas",EQ,BBB\r\n,EQ,AAA\r\nNew,EQ,\r\n',
        "utf-8-sig",
    )
    assert values(symbol_metadata(read_index_list(spark, str(csv_path), "mine"))) == [
        ("mine", "AAA", "AAA", "Other", None),
        ("mine", "BBB", "BBB", "Other", "Oil, Gas"),
    ]


def test_industry_defaults_to_sector(spark, tmp_path):
    csv_path = tmp_path / "list.csv"
    csv_path.write_text("Symbol,Sector,Company Name\nAAA,Money,A Ltd.\n")
    assert values(symbol_metadata(read_index_list(spark, str(csv_path), "x"))) == [
        ("x", "AAA", "A Ltd.", "Money", "Money")
    ]


def test_rows_are_ordered_by_file_name_then_line(spark, tmp_path):
    symbols = []
    for part, size in enumerate([3, 400, 1, 50]):
        chunk = [f"S{part}-{i}" for i in reversed(range(size))]
        (tmp_path / f"part {part}.csv").write_text("\n".join(["Symbol", *chunk]))
        symbols += chunk
    assert [
        row.symbol
        for row in read_index_list(spark, str(tmp_path), "x").orderBy("pos").collect()
    ] == symbols


@pytest.mark.parametrize(
    ("name", "content"),
    [
        (
            "dump.csv",
            "tradingsymbol,tick_size,instrument_token\nBBB,0.05,4294967295\nAAA,0.05,7\n",
        ),
        (
            "dump.json",
            json.dumps(
                [
                    {"tradingsymbol": "BBB", "instrument_token": 4294967295, "x": 1},
                    make_equity_instrument(7, "AAA"),
                ]
            ),
        ),
    ],
)
def test_dump_reader_preserves_row_order_and_types(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    rows = read_instrument_dump(spark, str(tmp_path / name)).orderBy("pos").collect()
    assert [(row.tradingsymbol, row.instrument_token, row.strike) for row in rows] == [
        ("BBB", 4294967295, None),
        ("AAA", 7, None),
    ]


def test_dump_reader_rejects_unsupported_formats(spark):
    with pytest.raises(ValueError, match="must end in"):
        read_instrument_dump(spark, "dump.xlsx")


def test_snapshot_round_trip_preserves_all_values(spark, tmp_path):
    names = [
        'A, "B" Ltd.',
        "",
        None,
        " padded ",
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
    ]
    names += ["उद्योग", "#", "null", '""']
    dump_df = table(
        spark,
        "instruments",
        [
            make_equity_instrument(1, name, name=name, strike=0.1 + 0.2)
            for name in names
        ],
    )
    master_df = normalize_instruments(
        dump_df, dt.datetime(2024, 11, 3, 5, 30, 0, 123456, dt.UTC)
    )
    for _ in range(2):
        write_snapshot(master_df, str(tmp_path))
    assert values(read_snapshot(spark, str(tmp_path))) == values(master_df)


@pytest.mark.parametrize("market", ["medium_market", "odd_market"])
def test_master_refresh_matches_reference_sql(spark, request, market):
    data_dir = request.getfixturevalue(market)
    started_at = dt.datetime.now(dt.UTC)
    master = broker.instrument_master_refresh(spark, data_dir).toArrow()
    (fetched_at,) = set(master["fetched_at"].to_pylist())
    assert started_at <= fetched_at <= dt.datetime.now(dt.UTC)
    assert_same_table(
        master.drop_columns("fetched_at"),
        run_sql(sql.prepend_common_sql("SELECT * FROM master"), data_dir),
    )
