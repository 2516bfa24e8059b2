"""Option chains and their daily metrics. Only the option types ``CE`` and ``PE`` are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName, as_column
from barloom.market import CALL, PUT
from barloom.operators.bars import with_date, latest_bar_value
from barloom.operators.daily import SYMBOL_DAY_KEY, daily_open_close
from barloom.operators.joins import broadcast_if_small, join_lookup
from barloom.operators.resample import daily_bars
from barloom.schemas import OPTION_KEY
from barloom.workspace import materialize

CHAIN_KEY = ["exchange", "symbol", "expiry"]
_SIDES = {"call": CALL, "put": PUT}

# Strikes have two decimal places, so a band of this width contains at most 50,000 strikes.
_STRIKE_BAND_WIDTH = 500


def filter_calls_and_puts(rows: DataFrame) -> DataFrame:
    """Keep only rows whose ``opt_type`` is exactly ``CE`` or ``PE``."""
    return rows.filter(F.col("opt_type").isin(CALL, PUT))


def _of(opt_type: str, value: ColumnOrName) -> Column:
    return F.when(F.col("opt_type") == opt_type, as_column(value))


def _sum_for_option_type(opt_type: str, value: ColumnOrName) -> Column:
    return F.zeroifnull(F.sum(_of(opt_type, value)))


def _daily_closing_values(rows: DataFrame, name: str) -> DataFrame:
    return (
        with_date(filter_calls_and_puts(rows))
        .groupBy(*OPTION_KEY, "date")
        .agg(latest_bar_value(name).alias(name))
    )


def _next_traded_date() -> Column:
    return F.lead("date").over(Window.partitionBy(*OPTION_KEY).orderBy("date"))


def option_chain(rows: DataFrame) -> DataFrame:
    """Pivot calls and puts to one row per chain, day and strike. A side with no trades has nulls and volume 0."""
    aggregates = []
    for side, opt_type in _SIDES.items():
        aggregates += [
            F.max(_of(opt_type, name)).alias(f"{side}_{name}")
            for name in ("close", "oi")
        ]
        aggregates += [_sum_for_option_type(opt_type, "volume").alias(f"{side}_volume")]
    return (
        daily_bars(filter_calls_and_puts(rows), OPTION_KEY)
        .groupBy(*CHAIN_KEY, "date", "strike")
        .agg(*aggregates)
    )


def put_call_ratio(rows: DataFrame) -> DataFrame:
    """Compute put/call ratios by volume and by open interest for each underlying and traded day.

    A contract's open interest carries forward until it trades again or has expired. Each value emits a positive delta
    when it takes effect and a negative one when it ends, so a running total gives the open interest on any day.
    """
    day, expiry = F.col("date"), F.col("expiry")
    daily = daily_bars(filter_calls_and_puts(rows), OPTION_KEY)
    daily = daily.withColumn(
        "ends", F.least(_next_traded_date(), F.date_add(expiry, 1))
    )
    active_oi = F.when(day <= expiry, F.col("oi"))
    deltas = F.array(
        F.struct(day, F.col("volume"), active_oi.alias("oi")),
        F.struct(
            F.col("ends").alias("date"),
            F.lit(None).cast("long").alias("volume"),
            (-active_oi).alias("oi"),
        ),
    )
    totals = [
        _sum_for_option_type(opt_type, name).alias(f"{side}_{name}")
        for name in ("volume", "oi")
        for side, opt_type in _SIDES.items()
    ]
    running_window = Window.partitionBy("exchange", "symbol").orderBy(day)
    return (
        daily.select("exchange", "symbol", "opt_type", F.inline(deltas))
        .groupBy("exchange", "symbol", day)
        .agg(*totals, (F.count("volume") > 0).alias("traded"))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("call_oi", "put_oi")}
        )
        .filter("traded")
        .drop("traded")
        .withColumn("volume_ratio", F.try_divide("put_volume", "call_volume"))
        .withColumn("oi_ratio", F.try_divide("put_oi", "call_oi"))
    )


def _open_interest_by_strike(rows: DataFrame) -> DataFrame:
    """Return forward-filled total ``oi`` and ``put_oi`` per chain, traded day and strike quoted up to that day."""
    daily_oi = materialize(_daily_closing_values(rows, "oi"))
    chain_dates = daily_oi.groupBy(CHAIN_KEY).agg(
        F.collect_set("date").alias("chain_dates")
    )
    valid_to = F.col("until")
    fill_dates = F.filter(
        "chain_dates",
        lambda day: (day >= F.col("date")) & (valid_to.isNull() | (day < valid_to)),
    )
    return (
        join_lookup(
            daily_oi.withColumn("until", _next_traded_date()), chain_dates, CHAIN_KEY
        )
        .select(
            *OPTION_KEY,
            F.col("oi").cast("decimal(19,0)"),
            F.explode(fill_dates).alias("date"),
        )
        .groupBy(*CHAIN_KEY, "date", "strike")
        .agg(F.sum("oi").alias("oi"), _sum_for_option_type(PUT, "oi").alias("put_oi"))
    )


def _with_payouts(strike_oi: DataFrame) -> DataFrame:
    """Add the chain's total ``payout`` if it settles at the row's strike.

    A put's payoff equals that of a call at the same strike, plus strike minus price. The payout is therefore
    ``price * slope - level``, where each term is a running total over ascending strikes minus a total over all puts.
    Running totals are computed within strike bands and offset by the totals of the lower bands, so no task has to
    process all of a chain's strikes.
    """
    strike = F.col("strike")
    oi = F.col("oi")
    put_oi = F.col("put_oi")
    terms = {"slope": (oi, put_oi), "level": (oi * strike, put_oi * strike)}
    band_key = [*CHAIN_KEY, "date", "band"]
    strike_oi = materialize(
        strike_oi.withColumn(
            "band", F.floor(strike.cast("double") / _STRIKE_BAND_WIDTH)
        )
    )

    lower_bands = (
        Window.partitionBy(*CHAIN_KEY, "date")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_bands = lower_bands.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [
        (
            F.zeroifnull(F.sum(F.sum(term)).over(lower_bands))
            - F.sum(F.sum(put_term)).over(all_bands)
        ).alias(name)
        for name, (term, put_term) in terms.items()
    ]
    running_window = Window.partitionBy(band_key).orderBy(strike)
    slope, level = (
        F.col(name) + F.sum(term).over(running_window)
        for name, (term, _) in terms.items()
    )
    band_offsets = strike_oi.groupBy(band_key).agg(*offsets).hint("merge")
    return strike_oi.join(band_offsets, band_key).withColumn(
        "payout", (strike * slope - level).cast("decimal(38,2)")
    )


def max_pain(rows: DataFrame) -> DataFrame:
    """Find the settlement strike that minimizes the payout to holders, and that payout, per chain and traded day.

    Each contract uses its latest open interest. Amounts are exact decimals, and ties go to the lower strike.
    """
    minimum = F.min(F.struct("payout", "strike"))
    chain_days = _with_payouts(_open_interest_by_strike(rows)).groupBy(
        *CHAIN_KEY, "date"
    )
    return chain_days.agg(
        F.count("*").alias("strike_count"),
        minimum["strike"].alias("max_pain_strike"),
        minimum["payout"].alias("payout"),
    )


def atm_straddle(option_rows: DataFrame, equity_rows: DataFrame) -> DataFrame:
    """Compute the at-the-money straddle price per chain and day, and its percentage of the underlying's close.

    Uses the strike nearest that close among those whose call and put both closed above 0. Ties go to the lower strike.
    """
    straddles = (
        _daily_closing_values(option_rows, "close")
        .filter(F.col("close") > 0)
        .groupBy(*CHAIN_KEY, "date", "strike")
        .agg((F.max(_of(CALL, "close")) + F.max(_of(PUT, "close"))).alias("straddle"))
        .filter(F.col("straddle").isNotNull())
    )
    spot = F.col("spot")
    underlyings = join_lookup(
        equity_rows,
        broadcast_if_small(option_rows.select("symbol").distinct()),
        ["symbol"],
        "semi",
    )
    spots = (
        daily_open_close(underlyings)
        .select(*SYMBOL_DAY_KEY, F.col("close_price").alias("spot"))
        .filter(spot > 0)
    )
    nearest = F.min(
        F.struct(F.abs(F.col("strike").cast("double") - spot), "strike", "straddle")
    )
    return (
        straddles.join(spots, SYMBOL_DAY_KEY)
        .groupBy(*CHAIN_KEY, "date", spot)
        .agg(nearest["strike"].alias("strike"), nearest["straddle"].alias("straddle"))
        .withColumn("implied_move_pct", F.col("straddle") / spot * 100)
    )
