"""Nearest-centroid classification of a symbol's industry from its daily returns.

Symbols in the same industry remain correlated after the market return is removed. Each industry's centroid is its
mean residual return per date, and a symbol is assigned to the industry with the most similar centroid.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import clamp
from barloom.operators.joins import join_lookup
from barloom.operators.rows import with_group_row_number
from barloom.operators.universe import with_classification
from barloom.workspace import materialize

HOLDOUT_INTERVAL = 5

# Clip returns at this multiple of the symbol's median absolute return, so that one bad print can't dominate.
_MAX_MOVE = 3.0


def label_symbols(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Label every symbol with its ``listed_industry`` and flag every fifth symbol per industry as ``held_out``."""
    symbols = with_classification(
        returns.select("symbol").distinct(), members, "industry"
    )
    symbols = materialize(symbols.withColumnRenamed("industry", "listed_industry"))
    has_industry = F.col("listed_industry").isNotNull()
    numbered = with_group_row_number(
        symbols.filter(has_industry), "listed_industry", "symbol", "number"
    )
    all_symbols = numbered.unionByName(
        symbols.filter(~has_industry), allowMissingColumns=True
    )
    return all_symbols.withColumn(
        "held_out", has_industry & (F.col("number") % HOLDOUT_INTERVAL == 0)
    ).drop("number")


def relative_moves(returns: DataFrame) -> DataFrame:
    """Compute ``move``: each return scaled by its symbol's median non-zero absolute return, then demeaned by date."""
    daily_return = F.col("daily_return")
    median_abs_return = F.percentile_approx(
        F.nullifzero(F.abs(daily_return)), 0.5
    ).over(Window.partitionBy("symbol"))
    scaled = returns.select(
        "symbol", "date", (daily_return / median_abs_return).alias("move")
    ).dropna()
    moves = scaled.withColumn("move", clamp("move", -_MAX_MOVE, _MAX_MOVE))

    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market_means = F.broadcast(moves.groupBy("date").agg(F.avg("move").alias("market")))
    return moves.join(market_means, "date").select(
        "symbol", "date", (F.col("move") - F.col("market")).alias("move")
    )


def train_industry_model(moves: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the L2-normalized centroids of the training symbols' moves, as a ``weight`` per ``industry`` and date."""
    training = labels.filter(F.col("listed_industry").isNotNull() & ~F.col("held_out"))
    totals = (
        moves.join(training, "symbol")
        .groupBy(F.col("listed_industry").alias("industry"), "date")
        .agg(F.sum("move").alias("total"))
    )
    norm = F.sqrt(
        F.sum(F.col("total") * F.col("total")).over(Window.partitionBy("industry"))
    )
    return totals.select(
        "industry", "date", F.try_divide("total", norm).alias("weight")
    )


def predict_industries(
    model: DataFrame, moves: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add ``predicted_industry`` to ``labels``. Symbols without valid moves get the most common training industry."""
    weights = model.groupBy("date").agg(
        F.collect_list(F.struct("industry", "weight")).alias("weights")
    )
    best_matches = (
        join_lookup(moves, weights, ["date"])
        .select("symbol", "move", F.inline("weights"))
        .groupBy("symbol", "industry")
        .agg(F.sum(F.col("move") * F.col("weight")).alias("likeness"))
        .groupBy("symbol")
        .agg(F.max(F.struct("likeness", "industry"))["industry"].alias("closest"))
    )
    industry_counts = (
        labels.filter(~F.col("held_out")).dropna().groupBy("listed_industry").count()
    )
    majority_class = industry_counts.select(
        F.max(F.struct("count", "listed_industry"))["listed_industry"]
    ).scalar()
    predicted = F.coalesce("closest", majority_class).alias("predicted_industry")
    return labels.join(best_matches, "symbol", "left").select(
        "symbol", "listed_industry", "held_out", predicted
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out symbols and the prediction accuracy on them."""
    is_correct = (F.col("predicted_industry") == F.col("listed_industry")).cast(
        "double"
    )
    return predictions.filter("held_out").agg(
        F.count("*").alias("held_out_symbols"), F.avg(is_correct).alias("accuracy")
    )
