"""Plan broker API requests and parse the replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from barloom.functions.text import map_lookup
from barloom.functions.times import date_of, parse_date
from barloom.market import (
    DAYS_PER_REQUEST,
    INITIAL_BACKOFF_SECONDS,
    MAX_ATTEMPTS,
    THROTTLE_ERROR_TYPE,
    THROTTLE_MESSAGE,
)
from barloom.operators.joins import join_lookup
from barloom.operators.rows import top_n_per_key
from barloom.schemas import CANDLE_FIELDS, DOUBLE, BOOLEAN, LONG, STRING, schema

# Parse the date as a variant to preserve its JSON type; a string field would accept any JSON value.
_TYPED_CANDLE_SCHEMA = schema(**{**CANDLE_FIELDS, "date": VariantType()})
_VARIANT_CANDLE_SCHEMA = schema(**dict.fromkeys(CANDLE_FIELDS, VariantType()))
# Variant types that are compatible with each candle field type.
_JSON_TYPE_PATTERNS = {
    STRING: "^STRING",
    DOUBLE: "^(BIGINT|DECIMAL|DOUBLE)",
    LONG: "^BIGINT",
}
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def checked_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, adding ``start_date``, ``end_date`` and ``refusal``, which is null for valid requests.

    A missing end date defaults to the date of ``requested_at``.
    """
    is_open_ended = F.coalesce("to_date", F.lit("")) == ""
    end_date = F.when(is_open_ended, date_of("requested_at")).otherwise(
        parse_date("to_date")
    )
    reason = (
        F.when(
            map_lookup(DAYS_PER_REQUEST, "bar_interval").isNull(), "unknown_interval"
        )
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), "bad_date")
        .when(F.col("start_date") > F.col("end_date"), "start_after_end")
    )
    return requests.withColumns(
        {"start_date": parse_date("from_date"), "end_date": end_date}
    ).withColumn("refusal", reason)


def split_request_windows(ranges: DataFrame) -> DataFrame:
    """Split each ``start_date`` to ``end_date`` range into windows within the broker's limit for its ``bar_interval``.

    Adds ``window_no``, ``window_start`` and ``window_end``. Adjacent windows share a boundary date to avoid gaps.
    An unknown interval or a start after the end produces no windows.
    """
    window_days = map_lookup(DAYS_PER_REQUEST, "bar_interval")
    range_days = F.datediff("end_date", "start_date")
    window_numbers = F.when(
        range_days >= 0,
        F.sequence(F.lit(0), F.floor(range_days / window_days).cast("int")),
    )
    return (
        ranges.withColumn("window_no", F.explode(window_numbers))
        .withColumn(
            "window_start", F.date_add("start_date", F.col("window_no") * window_days)
        )
        .withColumn(
            "window_end", F.least(F.date_add("window_start", window_days), "end_date")
        )
    )


def attempts_within_retry_limit(replies: DataFrame) -> DataFrame:
    """Return each fetch's first five attempts, with their rank (``place``), first ``error_type`` and ``throttled``."""
    error_reply_id = F.when(F.col("error_type").isNotNull(), F.col("reply_id"))
    is_throttled = (F.col("error_type") == THROTTLE_ERROR_TYPE) & F.col(
        "error_message"
    ).contains(THROTTLE_MESSAGE)
    attempts = replies.groupBy("fetch_id", "attempt").agg(
        F.min_by("error_type", error_reply_id).alias("error_type"),
        F.coalesce(F.min_by(is_throttled, error_reply_id), F.lit(False)).alias(
            "throttled"
        ),
    )
    return top_n_per_key(attempts, ["fetch_id"], [F.col("attempt")], MAX_ATTEMPTS)


def fetch_outcomes(replies: DataFrame) -> DataFrame:
    """Return each fetch's outcome, attempt count and total backoff time under the retry policy.

    The first unthrottled attempt is terminal, with outcome ``ok`` or ``failed``. If every attempt was throttled, the
    fetch is ``exhausted`` after five attempts and ``unfinished`` otherwise.
    """
    unthrottled_rank = F.when(~F.col("throttled"), F.col("place"))
    attempt = F.struct("place", "throttled", "error_type")
    last_attempt = F.coalesce(
        F.min_by(attempt, unthrottled_rank), F.max_by(attempt, "place")
    )
    last_attempts = (
        attempts_within_retry_limit(replies)
        .groupBy("fetch_id")
        .agg(last_attempt.alias("last"))
        .select("fetch_id", "last.*")
    )
    outcome = (
        F.when(F.col("error_type").isNull(), "ok")
        .when(~F.col("throttled"), "failed")
        .when(F.col("place") == MAX_ATTEMPTS, "exhausted")
        .otherwise("unfinished")
    )
    backoff_count = F.col("place") - (~F.col("throttled")).cast("int")
    return last_attempts.select(
        "fetch_id",
        outcome.alias("outcome"),
        F.col("place").alias("attempts"),
        (INITIAL_BACKOFF_SECONDS * (F.pow(2, backoff_count) - 1))
        .cast("int")
        .alias("wait_seconds"),
        "error_type",
    )


def successful_replies(replies: DataFrame) -> DataFrame:
    """Return the deduplicated replies from each fetch's first successful attempt."""
    successful_attempts = attempts_within_retry_limit(replies).filter(
        F.col("error_type").isNull()
    )
    first_successes = successful_attempts.groupBy("fetch_id").agg(
        F.min("attempt").alias("attempt")
    )
    matched_replies = join_lookup(
        replies, first_successes, ["fetch_id", "attempt"], "left_semi"
    )
    return matched_replies.dropDuplicates(["reply_id"]).select(replies.columns)


def _is_one_array_of_objects(envelope: Column) -> Column:
    is_well_formed = (
        envelope["ended"]
        & envelope["damage"].isNull()
        & (F.size(envelope["bodies"]) == 1)
    )
    return is_well_formed & F.forall(
        F.get(envelope["bodies"], 0), lambda candle: candle.isNotNull()
    )


def _parse_object_array(replies: DataFrame, element_schema: StructType) -> DataFrame:
    """Add ``candles``, which is null unless ``body`` is a complete JSON array of objects matching ``element_schema``.

    On its own, ``from_json`` accepts a single object as an array, ignores trailing text and nulls fields of the wrong
    type. Wrapping the body in an envelope exposes these cases as a corrupt record, a second body or a missing end
    marker.
    """
    wrapped = F.concat(F.lit('{"bodies":['), "body", F.lit('],"ended":true}'))
    envelope_schema = schema(
        bodies=ArrayType(ArrayType(element_schema)), ended=BOOLEAN, damage=STRING
    )
    envelope = F.col("envelope")
    return (
        replies.withColumn(
            "envelope", F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "candles",
            F.when(_is_one_array_of_objects(envelope), F.get(envelope["bodies"], 0)),
        )
        .drop("envelope")
    )


def _cast_if_compatible(value: Column, data_type: DataType) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(_JSON_TYPE_PATTERNS[data_type]),
        value.try_cast(data_type),
    )


def parse_candles(replies: DataFrame) -> DataFrame:
    """Parse ``body`` into ``candles``, which is null unless the body is a complete array of well-typed candles."""

    def has_string_or_null_date(candle: Column) -> Column:
        return candle["date"].isNull() | F.schema_of_variant(candle["date"]).isin(
            "STRING", "VOID"
        )

    candles = F.transform(
        "candles", lambda candle: candle.withField("date", candle["date"].cast(STRING))
    )
    parsed = _parse_object_array(replies, _TYPED_CANDLE_SCHEMA)
    return parsed.withColumn(
        "candles", F.when(F.forall("candles", has_string_or_null_date), candles)
    )


def parse_candles_permissive(replies: DataFrame) -> DataFrame:
    """Parse like :func:`parse_candles`, but set fields of the wrong type to null instead of rejecting the reply."""

    def cast_fields(candle: Column) -> Column:
        return F.struct(
            *[
                _cast_if_compatible(candle[name], data_type).alias(name)
                for name, data_type in CANDLE_FIELDS.items()
            ]
        )

    return _parse_object_array(replies, _VARIANT_CANDLE_SCHEMA).withColumn(
        "candles", F.transform("candles", cast_fields)
    )


def explode_candles(parsed_replies: DataFrame, *reply_columns: str) -> DataFrame:
    """Explode parsed replies into one row per candle, with ``reply_columns`` and its ``position`` in the reply."""
    candles = parsed_replies.select(
        *reply_columns, F.posexplode("candles").alias("position", "candle")
    )
    return candles.select(*reply_columns, "position", "candle.*")


def deduplicate_fetched_candles(parsed_replies: DataFrame) -> DataFrame:
    """Return each fetch's distinct candles, with their first reply ID and occurrence count."""
    return (
        explode_candles(parsed_replies, "fetch_id", "reply_id")
        .groupBy("fetch_id", *CANDLE_FIELDS)
        .agg(F.min("reply_id").alias("first_reply_id"), F.count("*").alias("copies"))
    )
