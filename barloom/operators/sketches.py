"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import percent_change
from barloom.functions.times import month_number
from barloom.market import UNCLASSIFIED
from barloom.operators.bars import get_current_bars, with_date
from barloom.operators.universe import with_classification
from barloom.schemas import OPTION_KEY

# HyperLogLog sketches have 2**16 registers: at most 64 kB, with a standard error of 0.4%.
_REGISTER_BITS = 16

# Quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def return_quantiles(df: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of the bars' open-to-close returns per industry and month."""
    returns = get_current_bars(df).filter(F.col("open") > 0)
    returns = returns.withColumns(
        {"yyyymm": month_number("date"), "pct": percent_change("close", "open")}
    )
    quantiles = F.percentile_approx(
        "pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_classification(returns, members, "industry", default=UNCLASSIFIED)
        .groupBy("industry", "yyyymm")
        .agg(
            F.count("*").alias("bar_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def daily_contract_sketches(option_rows: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of the option contracts for each date."""
    sketch = F.hll_sketch_agg(F.xxhash64(*OPTION_KEY), _REGISTER_BITS)
    return (
        with_date(option_rows)
        .groupBy("date")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_active_contracts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate the number of distinct ``contracts`` per day, per month and overall."""
    day = F.col("date").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("contracts"))
    )


def replaced_share(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Estimate, per month, the distinct key count and the fraction of rows that compaction would remove.

    Only one sketch per task and month is shuffled.
    """
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*key_cols), _REGISTER_BITS)
    )
    monthly_counts = df.groupBy(month_number("timestamp").alias("yyyymm")).agg(
        F.count("*").alias("row_count"),
        F.least(estimate, F.count("*")).alias("key_estimate"),
    )
    return monthly_counts.withColumn(
        "replaced_share",
        (F.col("row_count") - F.col("key_estimate")) / F.col("row_count"),
    )
