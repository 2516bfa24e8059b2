import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barloom.dates import DateRange, as_date
from barloom.functions import arrays, numbers, text, times
from barloom.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, schema
from tests.builders import parse_timestamp, parse_date, make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, inputs):
        df = make_df(spark, schema(x=data_type), [{"x": value} for value in inputs])
        return [row[0] for row in df.select(column_fn("x")).collect()]

    return evaluate


def test_rounding_is_binary_and_half_to_even(apply):
    assert apply(numbers.round_to_hundredths, DOUBLE, [0.125, 0.375, 1.015, None]) == [
        0.12,
        0.38,
        1.01,
        None,
    ]


def test_rounding_does_not_return_negative_zero(apply):
    (rounded,) = apply(numbers.round_to_hundredths, DOUBLE, [-0.001])
    assert math.copysign(1, rounded) == 1


def test_percent_change_from_zero_is_null(apply):
    assert apply(
        lambda x: numbers.percent_change(F.lit(3.0), x), DOUBLE, [0.0, -0.0, 2.0]
    ) == [None, None, 50.0]


def test_is_finite_is_false_for_nan_infinity_and_null(apply):
    inputs = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.is_finite, DOUBLE, inputs) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_signed_percent_matches_python_formatting(apply):
    inputs = [
        0.125,
        2.675,
        -0.001,
        0.0,
        123456.785,
        *[n / 200 for n in range(-2000, 2000)],
    ]
    assert apply(text.signed_percent, DOUBLE, inputs) == [
        f"{value:+.2f}%" for value in inputs
    ]


def test_symbol_input_is_normalized_and_deduplicated(apply):
    inputs = [" aaa, ,Bbb,aaa", "\tstraße ,'x',a b", ",", "", None]
    assert apply(text.typed_symbols, STRING, inputs) == [
        ["AAA", "BBB"],
        ["STRASSE", "'X'", "A B"],
        [],
        [],
        None,
    ]


def test_null_empty_and_whitespace_strings_are_blank(apply):
    assert apply(text.is_blank, STRING, [None, "", " \t\n　", ","]) == [
        True,
        True,
        True,
        False,
    ]


def test_malformed_or_invalid_dates_parse_to_null(apply):
    invalid_dates = [
        "2023-02-29",
        "2024-2-3",
        "2024-02",
        " 2024-02-03",
        "2024-02-03\n",
        "2024-02-03 09:15",
        "",
        None,
    ]
    assert apply(times.parse_date, STRING, ["2024-02-29", *invalid_dates]) == [
        parse_date("2024-02-29"),
        *[None] * len(invalid_dates),
    ]


def test_wall_clock_ignores_utc_offset_and_daylight_saving(apply):
    inputs = [
        "2024-03-10 02:30:00+05:30",
        "2024-03-10T02:30:00-0800",
        "2024-03-10 02:30:00.9Z",
    ]
    assert (
        apply(times.parse_wall_clock, STRING, inputs)
        == [parse_timestamp("2024-03-10 02:30")] * 3
    )


def test_invalid_timestamps_parse_to_null(apply):
    inputs = [
        "2024-01-02 24:00:00",
        "2024-01-02 09:15:60",
        "2024-02-30 09:15:00",
        "2024-01-02 09:15",
        "n/a",
        None,
    ]
    assert apply(times.parse_wall_clock, STRING, inputs) == [None] * len(inputs)


def test_buckets_align_to_market_open_and_can_span_midnight(apply):
    inputs = [
        "2024-01-02 09:15",
        "2024-01-02 09:14:59.9",
        "2024-01-02 00:10",
        "1969-12-31 13:14:59.5",
    ]
    starts = [
        "2024-01-02 09:15",
        "2024-01-02 05:15",
        "2024-01-01 21:15",
        "1969-12-31 09:15",
    ]
    assert apply(lambda x: times.bucket_start(x, 4 * 3600), TIMESTAMP_NTZ, inputs) == [
        parse_timestamp(start) for start in starts
    ]


@pytest.mark.parametrize(
    ("present", "runs"),
    [([], [(0, 4)]), ([3, 0], [(1, 2), (4, 4)]), ([0, 1, 2, 3, 4], [])],
)
def test_find_missing_ranges(spark, present, runs):
    gaps = (
        spark.range(1)
        .select(arrays.find_missing_ranges(F.lit(present).cast("array<int>"), 5))
        .first()[0]
    )
    assert [tuple(gap) for gap in gaps] == runs


@pytest.mark.parametrize(
    ("items", "median"), [([], None), ([4], 4.0), ([1, 2], 1.5), ([1, 2, 9], 2.0)]
)
def test_median_of_sorted(spark, items, median):
    assert (
        spark.range(1)
        .select(arrays.median_of_sorted(F.lit(items).cast("array<long>")))
        .first()[0]
        == median
    )


@pytest.mark.parametrize(
    "value",
    ["20240101", "2024-02-30", "2024-01-01' OR 1=1", dt.datetime(2024, 1, 1), None, 5],
)
def test_as_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        as_date(value)


def test_closed_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after"):
        DateRange.closed("2024-01-02", "2024-01-01")
