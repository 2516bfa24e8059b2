"""Validate broker candles and convert them to bar table rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import is_non_negative, is_finite
from barloom.functions.times import parse_date, parse_wall_clock
from barloom.market import CALL, FUTURE, HOME_EXCHANGE, PUT
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.rows import first_by_position
from barloom.schemas import (
    OHLCV_FIELDS,
    CANDLE_FIELDS,
    EQUITY_BARS_SCHEMA,
    PRICE_COLUMNS,
    STRIKE,
)

_TOKEN_KEY = ["instrument_token"]


def _with_rejection_reason(
    validated: DataFrame, is_invalid: Column, reason: str
) -> DataFrame:
    return validated.withColumn(
        "reason", F.coalesce("reason", F.when(is_invalid, reason))
    )


def validate_values(candles: DataFrame) -> DataFrame:
    """Add the wall-clock ``timestamp`` and a rejection ``reason``, which is null for valid candles.

    Only the types are validated. Zero or inconsistent prices are stored as received and flagged by the quality reports.
    """
    reason = (
        F.when(F.col("timestamp").isNull(), "bad_date")
        .when(~reduce(and_, map(is_finite, PRICE_COLUMNS)), "bad_price")
        .when(~is_non_negative("volume"), "bad_volume")
    )
    return candles.withColumn("timestamp", parse_wall_clock("date")).withColumn(
        "reason", reason
    )


def validate_landed_candles(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Apply :func:`validate_values` to candles of any type. Tokens must be known, and derivatives need valid ``oi``."""
    instrument_types = first_by_position(
        instruments, _TOKEN_KEY, "pos", "instrument_type"
    )
    validated = validate_values(
        join_lookup(candles, instrument_types, _TOKEN_KEY, "left")
    )
    validated = _with_rejection_reason(
        validated,
        F.col("instrument_type").isin(FUTURE, CALL, PUT) & ~is_non_negative("oi"),
        "bad_oi",
    )
    reason = F.when(F.col("pos").isNull(), "unknown_token").otherwise(F.col("reason"))
    return validated.select(*candles.columns, "timestamp", reason.alias("reason"))


def validate_equity_candles(candles: DataFrame, tokens: DataFrame) -> DataFrame:
    """Validate the candles of the resolved ``tokens``, returning each once per ``symbol`` that its token maps to."""
    matched = join_lookup(candles, tokens.select("symbol", *_TOKEN_KEY), _TOKEN_KEY)
    return validate_values(
        matched.select("symbol", *_TOKEN_KEY, "candle_seq", *CANDLE_FIELDS)
    )


def _validate_derivative_candles(
    candles: DataFrame,
    instruments: DataFrame,
    instrument_types: list[str],
    **contract_columns: Column
) -> DataFrame:
    instrument_details = first_by_position(
        instruments,
        _TOKEN_KEY,
        "instrument_type",
        "exchange",
        "name",
        "expiry",
        "strike",
    )
    contracts = instrument_details.filter(
        F.col("instrument_type").isin(instrument_types)
    )
    contracts = contracts.select(
        "instrument_token",
        *[column.alias(name) for name, column in contract_columns.items()]
    )
    validated = validate_values(
        join_lookup(candles, broadcast_if_small(contracts), _TOKEN_KEY)
    )
    validated = _with_rejection_reason(validated, ~is_non_negative("oi"), "bad_oi")
    return _with_rejection_reason(
        validated,
        ~reduce(and_, [F.col(name).isNotNull() for name in contract_columns]),
        "bad_instrument",
    )


def check_futures(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Select and validate futures candles, adding their contract's underlying ``symbol`` and ``expiry``."""
    return _validate_derivative_candles(
        candles,
        instruments,
        [FUTURE],
        symbol=F.col("name"),
        expiry=parse_date("expiry"),
    )


def check_options(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Select and validate option candles, adding their contract's key columns."""
    return _validate_derivative_candles(
        candles,
        instruments,
        [CALL, PUT],
        exchange=F.col("exchange"),
        symbol=F.col("name"),
        expiry=parse_date("expiry"),
        strike=F.col("strike").try_cast(STRIKE),
        opt_type=F.col("instrument_type"),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the candles that passed validation, with their ``timestamp``."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the candles that failed validation, with their rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull()).drop("timestamp")


def deduplicate_candles(candles: DataFrame) -> DataFrame:
    """Keep the first of a symbol's accepted candles with identical timestamp and OHLCV. Revisions are preserved."""
    grouped = candles.groupBy("symbol", "instrument_token", "timestamp", *OHLCV_FIELDS)
    return grouped.agg(F.min("candle_seq").alias("candle_seq"))


def as_rows(candles: DataFrame) -> DataFrame:
    """Convert accepted candles to bar table rows, without ``load_id``. Arrival order becomes ingestion order."""
    return candles.withColumnRenamed("candle_seq", "ingest_seq")


def as_equity_rows(candles: DataFrame, exchange: str = HOME_EXCHANGE) -> DataFrame:
    """Apply :func:`as_rows` to candles that have a ``symbol``, selecting only the equity table's columns."""
    columns = [name for name in EQUITY_BARS_SCHEMA.names if name != "load_id"]
    return as_rows(candles).withColumn("exchange", F.lit(exchange)).select(columns)
