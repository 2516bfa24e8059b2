"""Heatmap datasets built from daily metrics rather than minute bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import exact_mean
from barloom.functions.text import signed_percent
from barloom.market import UNCLASSIFIED
from barloom.operators.rows import distinct_dates_array, collect_distinct_dates
from barloom.operators.universe import with_classification, with_tile_sector


def average_returns(returns: DataFrame) -> DataFrame:
    """Compute ``avg_return`` per symbol as the mean of its rounded daily returns, ignoring nulls."""
    return returns.groupBy("symbol").agg(exact_mean("daily_return").alias("avg_return"))


def colour_scale() -> Column:
    """Return the ``max_abs`` aggregate bounding a zero-centred colour scale, or 1 if no ``avg_return`` is nonzero."""
    return F.coalesce(F.nullifzero(F.max(F.abs("avg_return"))), F.lit(1.0)).alias(
        "max_abs"
    )


def return_tiles(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Build one equally weighted tile per symbol with its average return, sector, label and the shared colour scale."""
    avg_returns = average_returns(returns)
    return with_tile_sector(avg_returns, members).withColumns(
        {
            "label": F.concat("symbol", F.lit("<br>"), signed_percent("avg_return")),
            "weight": F.lit(1),
            "max_abs": avg_returns.select(colour_scale()).scalar(),
        }
    )


def volatility_cells(volatility: DataFrame) -> DataFrame:
    """Return a dense grid with one row per symbol and date (as a string). Missing values are null, never 0."""
    per_symbol = volatility.groupBy("symbol").agg(
        F.collect_list(F.struct("date", "volatility")).alias("cells")
    )
    per_symbol = per_symbol.withColumn(
        "gaps", F.array_except(distinct_dates_array(volatility), "cells.date")
    )
    null_cells = F.transform(
        "gaps",
        lambda day: F.struct(
            day.alias("date"), F.lit(None).cast("double").alias("volatility")
        ),
    )
    cells = per_symbol.select("symbol", F.inline(F.concat("cells", null_cells)))
    return cells.withColumn("date", F.col("date").cast("string"))


def volatility_matrix(volatility: DataFrame) -> DataFrame:
    """Pivot volatility to one row per symbol and one column per date, both in ascending order."""
    formatted = volatility.withColumn("date", F.col("date").cast("string"))
    date_columns = sorted(collect_distinct_dates(formatted))
    return (
        formatted.groupBy("symbol")
        .pivot("date", date_columns)
        .agg(F.first("volatility"))
        .orderBy("symbol")
    )


def industry_tree(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Roll up each date's returns into a hierarchy of symbols (level 0) and industries (level 1).

    Each symbol has weight 1. An industry has the total weight and mean return of its symbols. Symbols with a null
    industry form their own group.
    """
    leaf_key = ["date", "industry", "symbol"]
    nodes = with_classification(returns, members, "industry").groupingSets(
        [leaf_key, leaf_key[:2]], *leaf_key
    )
    return nodes.agg(
        F.grouping("symbol").cast("int").alias("level"),
        F.count("*").alias("weight"),
        exact_mean("daily_return").alias("daily_return"),
    ).select("level", "industry", "symbol", "date", "weight", "daily_return")


def sector_tree(summary: DataFrame, members: DataFrame) -> DataFrame:
    """Compute simple and turnover-weighted average returns by symbol (level 0), industry (1) and sector (2)."""
    leaves = (
        summary.groupBy("symbol")
        .agg(
            exact_mean("daily_return").alias("leaf_return"),
            F.sum("turnover").alias("leaf_turnover"),
        )
        .filter(F.col("leaf_return").isNotNull())
    )
    leaves = with_classification(
        leaves, members, "sector", "industry", default=UNCLASSIFIED
    )
    hierarchy = ["sector", "industry", "symbol"]
    turnover = F.sum("leaf_turnover")
    nodes = leaves.groupingSets(
        [hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy
    ).agg(
        (F.grouping("industry") + F.grouping("symbol")).cast("int").alias("level"),
        F.count("*").alias("weight"),
        turnover.alias("turnover"),
        F.avg("leaf_return").alias("avg_return"),
        F.try_divide(
            F.sum(F.col("leaf_return") * F.col("leaf_turnover")), turnover
        ).alias("weighted_return"),
    )
    return nodes.select(
        "level", *hierarchy, "weight", "turnover", "avg_return", "weighted_return"
    )
