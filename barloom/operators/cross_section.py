"""Cross-sectional analytics that compare symbols on the same day. These operators take non-null daily returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import exact_mean
from barloom.operators.bars import filter_symbols
from barloom.operators.rows import top_n_per_key
from barloom.operators.universe import with_classification
from barloom.workspace import materialize


def top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each date. Ties are broken by symbol in ascending order."""
    daily_return = F.col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    ranked = top_n_per_key(
        movers, ["date", "side"], [F.abs(daily_return).desc(), F.col("symbol")], top_n
    )
    return ranked.select("date", "side", "place", "symbol", daily_return)


def industry_returns(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each industry's daily mean return, its rank on that date, and its best and worst symbol."""
    daily_return = F.col("daily_return")
    industries = (
        with_classification(returns, members, "industry")
        .groupBy("date", "industry")
        .agg(
            F.count("*").alias("symbols"),
            exact_mean(daily_return).alias("mean_return"),
            F.min(F.struct(-daily_return, "symbol"))["symbol"].alias("best_symbol"),
            F.min(F.struct(daily_return, "symbol"))["symbol"].alias("worst_symbol"),
        )
    )
    rank_window = Window.partitionBy("date").orderBy(F.desc("mean_return"))
    return industries.withColumn("industry_rank", F.rank().over(rank_window))


def market_breadth(returns: DataFrame, constituents: DataFrame) -> DataFrame:
    """Compute advance/decline counts per list and date, and an equal-weight index that compounds from 100."""
    daily_return = F.col("daily_return")
    daily_breadth = (
        returns.join(constituents.select("list_name", "symbol").distinct(), "symbol")
        .groupBy("list_name", "date")
        .agg(
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.count_if(daily_return == 0).alias("unchanged"),
            exact_mean(daily_return).alias("mean_return"),
        )
    )
    cumulative_window = Window.partitionBy("list_name").orderBy("date")
    return daily_breadth.withColumns(
        {
            "advance_decline_line": F.sum(F.col("advancers") - F.col("decliners")).over(
                cumulative_window
            ),
            "index_level": 100
            * F.product(1 + F.col("mean_return") / 100).over(cumulative_window),
        }
    )


def market_beta(
    returns: DataFrame, members: DataFrame, min_days: int = 20
) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily return on the mean return of ``members``."""

    def variance_unless_constant(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.var_pop(name))

    returns = materialize(returns)
    market_returns = (
        filter_symbols(returns, members)
        .groupBy("date")
        .agg(exact_mean("daily_return").alias("market"))
    )
    covariance = F.covar_pop("daily_return", "market")
    beta = F.try_divide(covariance, variance_unless_constant("market"))

    # Safe to broadcast: market returns have one row per date, regardless of the number of symbols.
    joined = returns.join(F.broadcast(market_returns), "date")
    regressions = joined.groupBy("symbol").agg(
        F.count("*").alias("days"),
        beta.alias("beta"),
        (F.avg("daily_return") - beta * F.avg("market")).alias("alpha"),
        F.try_divide(beta * covariance, variance_unless_constant("daily_return")).alias(
            "r_squared"
        ),
    )
    return regressions.filter(F.col("days") >= min_days)
