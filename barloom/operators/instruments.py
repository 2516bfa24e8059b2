"""Instrument master normalization, token resolution and listing history."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.text import map_lookup
from barloom.functions.times import parse_date
from barloom.market import HOME_EXCHANGE, EQUITY, TICKER_SUFFIXES
from barloom.operators.joins import join_lookup
from barloom.operators.rows import (
    null_safe_anti_join,
    distinct_dates_array,
    first_by_position,
)

LISTING_KEY = ["exchange", "tradingsymbol"]
LISTING_ATTRIBUTES = ["instrument_token", "name", "lot_size"]


def normalize_instruments(
    dump: DataFrame, fetched_at: dt.datetime | None = None
) -> DataFrame:
    """Parse ``expiry``, and add ``id``, the public ``ticker`` and ``fetched_at``, which defaults to now."""
    return dump.withColumns(
        {
            "expiry": parse_date("expiry"),
            "id": F.concat("exchange", F.lit(":"), "tradingsymbol"),
            "ticker": F.concat(
                "tradingsymbol", map_lookup(TICKER_SUFFIXES, "exchange")
            ),
            "fetched_at": F.lit(fetched_at or dt.datetime.now(dt.UTC)),
        }
    )


def filter_equity_instruments(instruments: DataFrame) -> DataFrame:
    """Return only the equity instruments."""
    return instruments.filter(F.col("instrument_type") == EQUITY)


def _fallback_positions(equities: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find the first ``pos`` whose trading symbol contains ``symbol + '-'``, per symbol and ``exchange``.

    Equities are keyed by the substrings that end just before each hyphen, which turns the substring search into an
    equi-join. Only lengths found in ``symbols`` are extracted, one per row, so long trading symbols need no extra
    memory.
    """
    lengths = symbols.select(F.collect_set(F.octet_length("symbol"))).scalar()
    hyphenated = equities.filter(F.col("tradingsymbol").contains("-"))
    encoded = hyphenated.select(
        "exchange", "pos", F.col("tradingsymbol").cast("binary").alias("bytes")
    )
    offsets = encoded.withColumn("lengths", lengths).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("bytes")))
    )
    offset, length = F.col("at"), F.col("length")
    hyphens = offsets.filter(
        F.substr("bytes", offset, F.lit(1)) == F.lit(b"-")
    ).withColumn("length", F.explode("lengths"))
    candidates = hyphens.filter(length < offset).withColumn(
        "symbol", F.substr("bytes", offset - length, length).cast("string")
    )
    return candidates.groupBy("symbol", "exchange").agg(
        F.min("pos").alias("fallback_pos")
    )


def resolve_tokens(symbols: DataFrame, instruments: DataFrame) -> DataFrame:
    """Resolve each distinct ``symbol`` and ``exchange`` to an equity instrument token.

    ``match_kind`` is ``exact`` for the first equity with that trading symbol. Without an exact match it is ``fallback``
    for the first whose trading symbol contains ``symbol + '-'``, which covers series suffixes such as ``-BE`` but can
    produce false positives. Otherwise it is ``none``. A token of 0 is a placeholder and is returned as null.
    """
    key = ["symbol", "exchange"]
    equities = filter_equity_instruments(instruments)
    exact = equities.groupBy(F.col("tradingsymbol").alias("symbol"), "exchange").agg(
        F.min("pos").alias("exact_pos")
    )
    requested = symbols.select(key).dropna().distinct().join(exact, key, "left")
    candidates = requested.join(
        _fallback_positions(equities, requested.filter(F.isnull("exact_pos"))),
        key,
        "left",
    )
    kind = (
        F.when(F.isnotnull("exact_pos"), "exact")
        .when(F.isnotnull("fallback_pos"), "fallback")
        .otherwise("none")
    )
    token = F.nullifzero("instrument_token").alias("instrument_token")
    token_lookup = equities.select(
        "pos", F.col("tradingsymbol").alias("matched_symbol"), token
    )
    resolved = candidates.select(
        *key,
        kind.alias("match_kind"),
        F.coalesce("exact_pos", "fallback_pos").alias("pos")
    )
    return join_lookup(resolved, token_lookup, ["pos"], "left").drop("pos")


def resolve_member_tokens(
    members: DataFrame, instruments: DataFrame, exchange: str = HOME_EXCHANGE
) -> DataFrame:
    """Apply :func:`resolve_tokens` to the members of an index on one exchange."""
    return resolve_tokens(members.withColumn("exchange", F.lit(exchange)), instruments)


def _deduplicate_listings(archive: DataFrame) -> DataFrame:
    return first_by_position(
        archive.dropna(subset=LISTING_KEY),
        [*LISTING_KEY, "dump_date"],
        *LISTING_ATTRIBUTES
    )


def listing_history(archive: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each listing.

    Each row covers a run of consecutive dumps with the same token, name and lot size. ``valid_from`` is the date of
    the run's first dump. ``valid_to`` is the date of the first dump after the run, or null if the row is current.
    """
    # There is at most one dump per day, regardless of the number of instruments.
    dumps = archive.select(F.sort_array(F.collect_set("dump_date")).alias("dates"))
    dumps = dumps.select("dates", F.posexplode("dates").alias("dump_no", "dump_date"))
    dumps = dumps.select(
        "dump_date", "dump_no", F.get("dates", F.col("dump_no") + 1).alias("next_dump")
    )
    version_window = Window.partitionBy(*LISTING_KEY, *LISTING_ATTRIBUTES).orderBy(
        "dump_no"
    )
    return (
        _deduplicate_listings(archive)
        .join(F.broadcast(dumps), "dump_date")
        .withColumn("run", F.col("dump_no") - F.row_number().over(version_window))
        .groupBy(*LISTING_KEY, *LISTING_ATTRIBUTES, "run")
        .agg(
            F.min("dump_date").alias("valid_from"),
            F.max_by("next_dump", "dump_no").alias("valid_to"),
        )
        .select(*LISTING_KEY, "valid_from", "valid_to", *LISTING_ATTRIBUTES)
    )


def listing_changes(
    history: DataFrame, dump: DataFrame, dump_date: dt.date
) -> DataFrame:
    """Return the history rows that the latest dump closes or opens. Empty if ``history`` is already up to date."""
    incoming = _deduplicate_listings(
        dump.withColumn("dump_date", F.lit(dump_date))
    ).select(*LISTING_KEY, *LISTING_ATTRIBUTES)
    current = history.filter(F.col("valid_to").isNull())
    closed = null_safe_anti_join(current, incoming).withColumn(
        "valid_to", F.lit(dump_date)
    )
    opened = null_safe_anti_join(incoming, current.select(incoming.columns)).withColumn(
        "valid_from", F.lit(dump_date)
    )
    return closed.unionByName(opened, allowMissingColumns=True)


def audit_tokens(bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Validate the tokens of current ``bars`` against the latest dump as of each bar's date.

    ``status`` indicates whether that dump maps the token to the bar's symbol (``exact``), to the symbol with a series
    suffix (``suffix``) or to another symbol (``other``), or does not contain it (``unknown_token``). Bars that predate
    every dump get ``no_dump``.
    """
    daily_counts = bars.groupBy("symbol", "instrument_token", "date").agg(
        F.count("*").alias("bars")
    )
    as_of_date = F.array_max(
        F.filter("dumps", lambda dump_date: dump_date <= F.col("date"))
    )
    daily_counts = daily_counts.withColumn(
        "dumps", distinct_dates_array(archive, "dump_date")
    ).withColumn("dump_date", as_of_date)
    tokens = first_by_position(
        archive, ["dump_date", "instrument_token"], "pos", "tradingsymbol"
    )
    trading_symbol = F.col("tradingsymbol")
    status = (
        F.when(F.col("dump_date").isNull(), "no_dump")
        .when(F.col("pos").isNull(), "unknown_token")
        .when(trading_symbol == F.col("symbol"), "exact")
        .when(trading_symbol.startswith(F.concat("symbol", F.lit("-"))), "suffix")
        .otherwise("other")
    )
    return (
        join_lookup(daily_counts, tokens, ["dump_date", "instrument_token"], "left")
        .groupBy("symbol", "instrument_token", status.alias("status"))
        .agg(
            F.sum("bars").alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
