"""Builders for small test tables. Dates and timestamps may be given as ISO strings."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barloom import schemas

_PARSERS_BY_TYPE = {
    schemas.DATE: dt.date.fromisoformat,
    schemas.TIMESTAMP_NTZ: dt.datetime.fromisoformat,
    schemas.STRIKE: Decimal,
}

parse_date = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def make_arrow_table(schema, records) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with nulls."""

    def parse_field(field, record):
        value = record.get(field.name)
        return (
            _PARSERS_BY_TYPE[field.dataType](value)
            if isinstance(value, str) and field.dataType in _PARSERS_BY_TYPE
            else value
        )

    rows = [
        {field.name: parse_field(field, record) for field in schema}
        for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_prices(close):
    return dict.fromkeys(schemas.PRICE_COLUMNS, close)


def make_bar(symbol, timestamp, close, **overrides):
    """Build a record for any bar table. All four OHLC prices default to ``close``."""
    defaults = {
        "load_id": 1,
        "instrument_token": 1,
        "exchange": "NSE",
        "volume": 10,
        "oi": 100,
    }
    return {
        **defaults,
        "symbol": symbol,
        "timestamp": timestamp,
        **make_prices(close),
        **overrides,
    }


def make_candle(token, date, close, **overrides):
    return {
        "instrument_token": token,
        "date": date,
        **make_prices(close),
        "volume": 10,
        **overrides,
    }


def make_equity_instrument(token, tradingsymbol, exchange="NSE", **overrides):
    defaults = {"instrument_type": "EQ", "expiry": ""}
    return {
        **defaults,
        "instrument_token": token,
        "exchange": exchange,
        "tradingsymbol": tradingsymbol,
        **overrides,
    }


def make_constituent(
    symbol,
    industry=None,
    list_name="broad",
    file_columns=("Symbol", "Industry"),
    **overrides
):
    file_metadata = {"list_name": list_name, "file_columns": list(file_columns)}
    return {**file_metadata, "symbol": symbol, "industry": industry, **overrides}


def assign_sequence_numbers(table_name, records, start=1):
    """Fill the input table's first column with sequence numbers, unless a record already sets it."""
    first_column = schemas.TABLE_SCHEMAS[table_name].names[0]
    return [{first_column: seq, **record} for seq, record in enumerate(records, start)]


def table(spark, table_name, records) -> DataFrame:
    return make_df(
        spark,
        schemas.TABLE_SCHEMAS[table_name],
        assign_sequence_numbers(table_name, records),
    )


def make_equity_df(spark, *rows) -> DataFrame:
    return table(spark, "equity_1min", rows)


def values(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan as a string."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows read by its Parquet scans after data skipping."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.toArrow()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
