"""Futures: basis, continuous series and open interest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import percent_change
from barloom.operators.bars import get_current_bars, with_date, latest_bar_value
from barloom.operators.daily import SYMBOL_DAY_KEY
from barloom.operators.joins import join_lookup
from barloom.operators.spot import SYMBOL_TIMESTAMP_KEY, spot_prices
from barloom.schemas import FUTURE_KEY
from barloom.workspace import materialize


def _futures_closes(rows: DataFrame) -> DataFrame:
    return get_current_bars(rows, FUTURE_KEY).select(
        *FUTURE_KEY, "timestamp", "date", F.col("close").alias("futures_close")
    )


def _daily_contract_closes(rows: DataFrame) -> DataFrame:
    closing_values = [latest_bar_value(name).alias(name) for name in ("close", "oi")]
    return with_date(rows).groupBy(*FUTURE_KEY, "date").agg(*closing_values)


def basis(futures_rows: DataFrame, share_rows: DataFrame) -> DataFrame:
    """Compute each futures bar's premium over the latest same-day spot close, in percent and annualized to expiry."""
    premium = percent_change("futures_close", "spot_close")
    days_to_expiry = F.datediff("expiry", "date")
    joined = _futures_closes(futures_rows).join(
        spot_prices(futures_rows, share_rows), SYMBOL_TIMESTAMP_KEY, "left"
    )
    return joined.select(
        *FUTURE_KEY,
        "timestamp",
        "futures_close",
        "spot_timestamp",
        "spot_close",
        premium.alias("basis_pct"),
        F.when(days_to_expiry > 0, premium * 365 / days_to_expiry).alias(
            "annualized_pct"
        ),
    )


def same_minute_basis(futures_rows: DataFrame, share_rows: DataFrame) -> DataFrame:
    """Compute the basis for futures bars whose underlying share has a bar with the same timestamp."""
    spot_closes = get_current_bars(share_rows).select(
        *SYMBOL_TIMESTAMP_KEY, F.col("close").alias("spot_close")
    )
    joined = _futures_closes(futures_rows).join(spot_closes, SYMBOL_TIMESTAMP_KEY)
    premium = percent_change("futures_close", "spot_close")
    return joined.select(
        *FUTURE_KEY,
        "timestamp",
        "futures_close",
        "spot_close",
        premium.alias("basis_pct"),
    )


def continuous_series(rows: DataFrame) -> DataFrame:
    """Build each symbol's continuous front-contract series, back-adjusted by ratio to remove price gaps at rolls.

    The front contract is the one that expires next. Its roll ratio is the next contract's daily close divided by its
    own, on the last date when both were positive. The latest contract in the series is left unadjusted.
    """
    daily_closes = materialize(_daily_contract_closes(rows).drop("oi"))
    expiry_window = Window.partitionBy("symbol").orderBy("expiry")
    same_day_window = Window.partitionBy(SYMBOL_DAY_KEY).orderBy("expiry")
    contracts = daily_closes.select(*FUTURE_KEY).distinct()
    contracts = contracts.withColumns(
        {
            "previous_expiry": F.lag("expiry").over(expiry_window),
            "next_expiry": F.lead("expiry").over(expiry_window),
        }
    )
    paired_closes = daily_closes.withColumn(
        "later", F.lead(F.struct("expiry", "close")).over(same_day_window)
    ).join(contracts, [*FUTURE_KEY])

    day = F.col("date")
    previous_expiry = F.col("previous_expiry")
    is_front = (day <= F.col("expiry")) & (
        previous_expiry.isNull() | (day > previous_expiry)
    )
    can_roll = (
        (F.col("later.expiry") == F.col("next_expiry"))
        & (F.col("close") > 0)
        & (F.col("later.close") > 0)
    )
    rolls = paired_closes.groupBy(*FUTURE_KEY, previous_expiry).agg(
        F.max_by(F.try_divide("later.close", "close"), F.when(can_roll, day)).alias(
            "ratio"
        ),
        F.bool_or(is_front).alias("in_series"),
    )
    latest_expiry = F.max(F.when(F.col("in_series"), F.col("expiry"))).over(
        Window.partitionBy("symbol")
    )
    reverse_expiry_window = Window.partitionBy("symbol").orderBy(F.desc("expiry"))
    factors = rolls.withColumn(
        "ratio", F.when(F.col("expiry") < latest_expiry, F.col("ratio"))
    ).select(
        *FUTURE_KEY,
        previous_expiry,
        F.coalesce(F.product("ratio").over(reverse_expiry_window), F.lit(1.0)).alias(
            "factor"
        ),
    )
    front_bars = join_lookup(
        get_current_bars(rows, FUTURE_KEY), factors, FUTURE_KEY
    ).filter(is_front)
    return front_bars.select(
        *SYMBOL_TIMESTAMP_KEY,
        "expiry",
        "close",
        (F.col("close") * F.col("factor")).alias("adjusted_close"),
    )


def open_interest_buildup(rows: DataFrame) -> DataFrame:
    """Classify each contract's daily buildup by the change in close and open interest since its previous traded day."""
    contract_window = Window.partitionBy(*FUTURE_KEY).orderBy("date")
    price_change = F.col("price_change")
    oi_change = F.col("oi_change")
    buildup = (
        F.when((price_change == 0) | (oi_change == 0), "flat")
        .when(
            oi_change > 0,
            F.when(price_change > 0, "long_buildup").otherwise("short_buildup"),
        )
        .when(
            oi_change < 0,
            F.when(price_change > 0, "short_covering").otherwise("long_unwinding"),
        )
    )
    symbol_total_oi = F.sum(F.col("oi").cast("double")).over(
        Window.partitionBy(SYMBOL_DAY_KEY)
    )
    return (
        _daily_contract_closes(rows)
        .withColumn(
            "price_change", F.col("close") - F.lag("close").over(contract_window)
        )
        .withColumn("oi_change", F.col("oi") - F.lag("oi").over(contract_window))
        .withColumns(
            {"buildup": buildup, "oi_share": F.try_divide("oi", symbol_total_oi)}
        )
    )
