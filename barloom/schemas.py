"""Schemas and keys of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRIKE = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_FIELDS = {**dict.fromkeys(PRICE_COLUMNS, DOUBLE), "volume": LONG}

# Columns that identify an instrument in each bar table. Together with ``timestamp`` they form the deduplication
# key. The equity key does not include the exchange.
EQUITY_KEY = ("symbol",)
FUTURE_KEY = ("symbol", "expiry")
OPTION_KEY = ("exchange", "symbol", "expiry", "strike", "opt_type")

EQUITY_BARS_SCHEMA = schema(
    ingest_seq=LONG,
    load_id=LONG,
    symbol=STRING,
    instrument_token=LONG,
    exchange=STRING,
    timestamp=TIMESTAMP_NTZ,
    **OHLCV_FIELDS,
)

FUTURES_BARS_SCHEMA = schema(
    ingest_seq=LONG,
    load_id=LONG,
    symbol=STRING,
    instrument_token=LONG,
    expiry=DATE,
    timestamp=TIMESTAMP_NTZ,
    **OHLCV_FIELDS,
    oi=LONG,
)

OPTIONS_BARS_SCHEMA = schema(
    ingest_seq=LONG,
    load_id=LONG,
    exchange=STRING,
    symbol=STRING,
    instrument_token=LONG,
    expiry=DATE,
    strike=STRIKE,
    opt_type=STRING,
    timestamp=TIMESTAMP_NTZ,
    **OHLCV_FIELDS,
    oi=LONG,
)

# Fields of a raw broker candle. ``date`` is the minute timestamp as a string with a UTC offset.
CANDLE_FIELDS = {"date": STRING, **OHLCV_FIELDS, "oi": LONG}

CANDLES_SCHEMA = schema(
    candle_seq=LONG, landed_at=TIMESTAMP_NTZ, instrument_token=LONG, **CANDLE_FIELDS
)

BROKER_REPLIES_SCHEMA = schema(
    reply_id=LONG,
    fetch_id=LONG,
    attempt=INT,
    instrument_token=LONG,
    from_date=DATE,
    to_date=DATE,
    error_type=STRING,
    error_message=STRING,
    body=STRING,
)

INSTRUMENT_FIELDS = {
    "instrument_token": LONG,
    "exchange": STRING,
    "tradingsymbol": STRING,
    "name": STRING,
    "instrument_type": STRING,
    "expiry": STRING,
    "strike": DOUBLE,
    "lot_size": INT,
}

INSTRUMENTS_SCHEMA = schema(pos=LONG, **INSTRUMENT_FIELDS)

INSTRUMENT_ARCHIVE_SCHEMA = schema(pos=LONG, dump_date=DATE, **INSTRUMENT_FIELDS)

CONSTITUENTS_SCHEMA = schema(
    pos=LONG,
    list_name=STRING,
    file_columns=ArrayType(STRING),
    symbol=STRING,
    company_name=STRING,
    industry=STRING,
    sector=STRING,
)

LOAD_RUNS_SCHEMA = schema(
    load_id=LONG, started_at=TIMESTAMP_NTZ, start_date=DATE, end_date=DATE
)

CORPORATE_ACTIONS_SCHEMA = schema(
    notice_id=LONG,
    action_id=LONG,
    symbol=STRING,
    action_type=STRING,
    ex_date=DATE,
    ratio=DOUBLE,
    amount=DOUBLE,
    cancelled=BOOLEAN,
)

FETCH_REQUESTS_SCHEMA = schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    symbol=STRING,
    exchange=STRING,
    bar_interval=STRING,
    from_date=STRING,
    to_date=STRING,
)

HEATMAP_REQUESTS_SCHEMA = schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    heatmap_type=STRING,
    start_date=DATE,
    end_date=DATE,
    symbols_raw=STRING,
)

TABLE_SCHEMAS = {
    "equity_1min": EQUITY_BARS_SCHEMA,
    "futures_1min": FUTURES_BARS_SCHEMA,
    "options_1min": OPTIONS_BARS_SCHEMA,
    "candles": CANDLES_SCHEMA,
    "broker_replies": BROKER_REPLIES_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "instrument_archive": INSTRUMENT_ARCHIVE_SCHEMA,
    "constituents": CONSTITUENTS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "fetch_requests": FETCH_REQUESTS_SCHEMA,
    "heatmap_requests": HEATMAP_REQUESTS_SCHEMA,
    "corporate_actions": CORPORATE_ACTIONS_SCHEMA,
}
