"""Technical indicators over a symbol's full history of minute bars.

Bars are partitioned by symbol and week, so no task processes a full history. State from earlier weeks is carried over
through small weekly summaries. The results match those of a single pass over the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.times import start_of_day, period_start
from barloom.operators.bars import get_current_bars
from barloom.operators.rows import repartition_by_key, top_n_per_key

_SYMBOL_WEEK_KEY = ["symbol", "week"]

# Exponential weights are computed within blocks of this many bars to avoid floating-point overflow and underflow.
_BARS_PER_BLOCK = 512


def _partition_closes_by_week(df: DataFrame) -> DataFrame:
    """Return close prices partitioned by symbol and week, scaling the partition count with the row count of ``df``.

    All consumers of the result reuse the same shuffle. Exchange reuse requires identical plans, so the not-null filter
    that a join would infer for one consumer is applied explicitly for all.
    """
    bars = get_current_bars(df).select(
        "symbol", period_start("date", "week").alias("week"), "timestamp", "close"
    )
    return repartition_by_key(
        bars.filter(F.col("symbol").isNotNull() & F.col("week").isNotNull()),
        _SYMBOL_WEEK_KEY,
        df.count(),
    )


def _join_carryover_state(bars: DataFrame, state: DataFrame) -> DataFrame:
    """Join each bar to the state carried over into its week. A sort-merge join preserves the bars' partitioning."""
    return bars.join(state.hint("merge"), _SYMBOL_WEEK_KEY)


def price_bands(
    df: DataFrame, window_size: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute Bollinger Bands: the moving average of closes, plus and minus ``num_stddevs`` population standard deviations.

    The average and bands are null until a symbol has ``window_size`` bars.
    """
    if window_size < 2:
        raise ValueError(f"a band needs at least 2 bars, got {window_size}")
    lookback = window_size - 1
    closes = _partition_closes_by_week(df)

    # Every week has at least one bar, so its N lookback bars are among the last N bars of each of the previous N weeks.
    tail = F.sort_array(F.collect_list(F.struct("timestamp", "close"))).alias("tail")
    weekly_tails = (
        top_n_per_key(closes, _SYMBOL_WEEK_KEY, [F.desc("timestamp")], lookback)
        .groupBy(_SYMBOL_WEEK_KEY)
        .agg(tail)
    )
    prior_weeks_window = (
        Window.partitionBy("symbol").orderBy("week").rowsBetween(-lookback, -1)
    )
    prior_bars_desc = F.reverse(
        F.flatten(F.collect_list("tail").over(prior_weeks_window))
    )
    lookback_state = weekly_tails.select(
        *_SYMBOL_WEEK_KEY,
        F.slice(prior_bars_desc, 1, lookback).alias("lead_in"),
        F.array_max("tail.timestamp").alias("last_at"),
    )

    # Attach the lookback bars to the week's last bar and explode them, which preserves the partitioning.
    current_bar = F.array(F.struct("timestamp", "close"))
    with_lookback = F.when(
        F.col("timestamp") == F.col("last_at"), F.concat(current_bar, "lead_in")
    ).otherwise(current_bar)
    rolling_window = (
        Window.partitionBy(_SYMBOL_WEEK_KEY)
        .orderBy("timestamp")
        .rowsBetween(-lookback, 0)
    )
    aggregates = {
        "bars": F.count("*"),
        "mean": F.avg("close"),
        "spread": F.stddev_pop("close"),
    }
    rolling_stats = (
        _join_carryover_state(closes, lookback_state)
        .select(*_SYMBOL_WEEK_KEY, F.inline(with_lookback))
        .withColumns(
            {name: agg.over(rolling_window) for name, agg in aggregates.items()}
        )
    )

    # Averaging identical closes can introduce floating-point error, so use the close itself in that case.
    mean = F.when(F.col("spread") == 0, F.col("close")).otherwise(F.col("mean"))
    middle_band = F.when(F.col("bars") == window_size, mean).alias("moving_average")
    offset = num_stddevs * F.col("spread")
    bands = [
        middle_band,
        (middle_band + offset).alias("upper_band"),
        (middle_band - offset).alias("lower_band"),
    ]
    return rolling_stats.filter(F.col("timestamp") >= start_of_day("week")).select(
        "symbol", "timestamp", "close", *bands
    )


def max_drawdown(df: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in percent, with its peak, trough and recovery timestamps.

    Non-positive closes are excluded. Ties resolve to the earliest timestamp. A symbol with no drawdown gets 0 and null
    timestamps.
    """
    close = F.col("close")
    timestamp = F.col("timestamp")
    closes = _partition_closes_by_week(df).filter(close > 0)

    # The minimum of this struct is the highest close, at the earliest timestamp it was reached.
    peak_key = F.struct((-close).alias("negated"), timestamp.alias("at"))
    week_window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, -1
    )
    weekly_peaks = closes.groupBy(_SYMBOL_WEEK_KEY).agg(F.min(peak_key).alias("top"))
    prior_peaks = weekly_peaks.select(
        *_SYMBOL_WEEK_KEY,
        F.min("top").over(week_window.orderBy("week")).alias("earlier_top"),
    )

    # A drawdown ends at the next bar whose close equals the running peak.
    bar_window = Window.partitionBy(_SYMBOL_WEEK_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    peak = -F.col("top.negated")
    time_if_at_peak = F.when(close == peak, timestamp)
    drawdown = F.struct(
        ((close - peak) / peak * 100).alias("change"),
        timestamp.alias("trough_at"),
        F.col("top.at").alias("peak_at"),
        "over_at",
    )
    weekly_drawdowns = (
        _join_carryover_state(closes, prior_peaks)
        .withColumn(
            "top",
            F.least("earlier_top", F.min(peak_key).over(bar_window.orderBy(timestamp))),
        )
        .withColumn(
            "over_at", F.min(time_if_at_peak).over(bar_window.orderBy(timestamp.desc()))
        )
        .groupBy(_SYMBOL_WEEK_KEY)
        .agg(
            F.min(drawdown).alias("fall"), F.min(time_if_at_peak).alias("first_at_peak")
        )
        .withColumn(
            "over_at",
            F.coalesce(
                "fall.over_at",
                F.min("first_at_peak").over(week_window.orderBy(F.desc("week"))),
            ),
        )
    )
    worst = F.min("fall")
    time_cols = {
        "peak_at": worst["peak_at"],
        "trough_at": worst["trough_at"],
        "recovered_at": F.min_by("over_at", "fall"),
    }
    return weekly_drawdowns.groupBy("symbol").agg(
        F.abs(worst["change"]).alias("max_drawdown"),
        *[
            F.when(worst["change"] < 0, time_col).alias(name)
            for name, time_col in time_cols.items()
        ],
    )


def _smoothing_factor(span: int) -> float:
    return 2 / (span + 1)


def _with_ema_coefficients(closes: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add each bar's ``block`` in its week, its ``step`` in that block, and the cumulative EMA coefficients ``effect``.

    An EMA is a linear recurrence. For each span, its value after any run of bars is ``initial * decay + input``, where
    ``input`` is a weighted sum of the run's closes and neither coefficient depends on the initial value.
    """
    index = (
        F.row_number().over(Window.partitionBy(_SYMBOL_WEEK_KEY).orderBy("timestamp"))
        - 1
    )
    running_window = (
        Window.partitionBy(*_SYMBOL_WEEK_KEY, "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    decays = {n: F.col(f"decay_{n}") for n in spans}
    inputs = [
        (_smoothing_factor(n) * decay * F.col(f"sum_{n}")).alias(f"input_{n}")
        for n, decay in decays.items()
    ]
    return (
        closes.withColumn("index", index)
        .withColumns(
            {
                "block": (F.col("index") / _BARS_PER_BLOCK).cast("int"),
                "step": F.col("index") % _BARS_PER_BLOCK + 1,
            }
        )
        .withColumns(
            {f"decay_{n}": F.pow(1 - _smoothing_factor(n), "step") for n in spans}
        )
        .withColumns(
            {
                f"sum_{n}": F.sum(F.col("close") / decay).over(running_window)
                for n, decay in decays.items()
            }
        )
        .withColumn("effect", F.struct(*decays.values(), *inputs))
    )


def _apply_ema_coefficients(
    initial_emas: Column, coefficients: Column, span: int
) -> Column:
    return (
        initial_emas[f"ema_{span}"] * coefficients[f"decay_{span}"]
        + coefficients[f"input_{span}"]
    )


def _initial_block_emas(bars: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return a ``starts`` array per symbol and week, with each block's initial EMAs and its index in the full history."""
    blocks = bars.groupBy(*_SYMBOL_WEEK_KEY, "block").agg(
        F.min_by("close", "step").alias("first_close"),
        F.max_by("effect", "step").alias("effect"),
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("week", "block", "first_close", "effect"))
    )
    seed_emas = F.struct(
        *[F.col("blocks")[0]["first_close"].alias(f"ema_{n}") for n in spans]
    )

    def append_next_emas(acc: Column, block: Column) -> Column:
        emas = [
            _apply_ema_coefficients(F.element_at(acc, -1), block["effect"], n).alias(
                f"ema_{n}"
            )
            for n in spans
        ]
        return F.concat(acc, F.array(F.struct(*emas)))

    return (
        blocks.groupBy("symbol")
        .agg(sorted_blocks.alias("blocks"))
        .withColumn(
            "starts", F.aggregate("blocks", F.array(seed_emas), append_next_emas)
        )
        .select(
            "symbol",
            F.posexplode(F.arrays_zip("blocks", "starts")).alias("block_no", "pair"),
        )
        .groupBy("symbol", F.col("pair.blocks.week").alias("week"))
        .agg(
            F.sort_array(F.collect_list(F.struct("block_no", "pair.starts.*"))).alias(
                "starts"
            )
        )
    )


def exponential_averages(df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute an ``ema_N`` column per span: the exponential moving average of closes, seeded with the first close."""
    spans = sorted(set(spans))
    if not spans or spans[0] < 2:
        raise ValueError(f"spans must be 2 or more, got {spans}")
    bars = _with_ema_coefficients(_partition_closes_by_week(df), spans)
    initial_emas = F.get("starts", "block")
    first_close = F.when(
        (initial_emas["block_no"] == 0) & (F.col("step") == 1), F.col("close")
    )
    emas = [
        first_close.otherwise(
            _apply_ema_coefficients(initial_emas, F.col("effect"), n)
        ).alias(f"ema_{n}")
        for n in spans
    ]
    return _join_carryover_state(bars, _initial_block_emas(bars, spans)).select(
        "symbol", "timestamp", *emas
    )


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs, their difference ``macd``, and its EMA ``signal``.

    An EMA of an EMA is a fixed linear combination of the two single EMAs (by partial fractions), so the signal line
    needs no second pass over the history. This requires three distinct spans.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError(
            f"the three spans must differ, got {fast}, {slow} and {signal}"
        )

    def compute_signal_term(span: int) -> Column:
        weight = (
            _smoothing_factor(signal)
            * (1 - _smoothing_factor(span))
            / (_smoothing_factor(signal) - _smoothing_factor(span))
        )
        return weight * (F.col(f"ema_{span}") - F.col(f"ema_{signal}"))

    return exponential_averages(df, [fast, slow, signal]).select(
        "symbol",
        "timestamp",
        f"ema_{fast}",
        f"ema_{slow}",
        (F.col(f"ema_{fast}") - F.col(f"ema_{slow}")).alias("macd"),
        (compute_signal_term(fast) - compute_signal_term(slow)).alias("signal"),
    )
