"""Approximate nearest neighbour search over unit vectors using NN-Descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from a few small random groups. Each iteration then compares every symbol's neighbours
with one another, since a neighbour's neighbour is likely to be a neighbour too, until the lists converge. Every
iteration covers all symbols at a constant cost per symbol, and the same algorithm is used for any input size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.models.arrays import top_k_per_row, to_matrix
from barloom.operators.joins import join_lookup
from barloom.operators.rows import top_n_per_key
from barloom.schemas import DOUBLE, STRING, schema
from barloom.workspace import materialize

# Number of random groups each symbol is initially assigned to.
_INITIAL_GROUPINGS = 2
# The search has converged once an iteration replaces at most this fraction of the neighbour list entries.
_CONVERGENCE_THRESHOLD = 0.02
# A candidate must exceed a list's lowest similarity by more than rounding error, so ties can't prevent convergence.
_MIN_IMPROVEMENT = 1e-12

_PAIR_SCHEMA = schema(symbol=STRING, neighbour=STRING, similarity=DOUBLE)


def _assign_initial_groups(vectors: DataFrame, group_size: int) -> DataFrame:
    num_groups = max(1, vectors.count() // group_size)
    draws = vectors.select(
        "symbol",
        F.explode(F.sequence(F.lit(1), F.lit(_INITIAL_GROUPINGS))).alias("draw"),
    )
    bucket = F.pmod(F.xxhash64("symbol", "draw"), F.lit(num_groups))
    return draws.select("symbol", F.xxhash64("draw", bucket).alias("group"))


def _build_candidate_groups(neighbours: DataFrame, list_size: int) -> DataFrame:
    """Group each symbol with its neighbours and its reverse neighbours (the symbols that list it as a neighbour).

    To limit skew, a symbol with many reverse neighbours has them split across several salted groups.
    """
    reverse_edges = neighbours.select(F.col("neighbour").alias("hub"), "symbol")
    salt_counts = reverse_edges.groupBy("hub").agg(
        F.ceil(F.count("*") / (2 * list_size)).alias("parts")
    )
    forward_edges = neighbours.select(
        F.col("symbol").alias("hub"),
        F.explode(F.array("symbol", "neighbour")).alias("symbol"),
    )
    members = reverse_edges.withColumn("admires", F.lit(True)).unionByName(
        forward_edges.distinct(), allowMissingColumns=True
    )
    joined = join_lookup(members, salt_counts, ["hub"], "left").fillna(1, ["parts"])
    hashed_salt = F.array(F.pmod(F.xxhash64("hub", "symbol"), "parts"))
    salts = F.when(F.col("admires"), hashed_salt).otherwise(
        F.sequence(F.lit(0), F.col("parts") - 1)
    )
    return joined.withColumn("part", F.explode(salts)).select(
        "symbol", F.xxhash64("hub", "part").alias("group")
    )


def _introductions(groups: DataFrame, symbols: DataFrame, list_size: int) -> DataFrame:
    """Return each symbol's top ``list_size`` candidates per group that exceed its similarity threshold, ``bar``."""

    def score_group(group: pa.Table) -> pa.Table:
        vectors = to_matrix(group["vector"])
        scores = vectors @ vectors.T
        scores[scores <= group["bar"].to_numpy()[:, None] + _MIN_IMPROVEMENT] = -np.inf
        np.fill_diagonal(scores, -np.inf)
        rows, columns = top_k_per_row(scores, list_size)
        names = group["symbol"]
        return pa.table(
            [names.take(rows), names.take(columns), scores[rows, columns]],
            _PAIR_SCHEMA.names,
        )

    return (
        join_lookup(groups.distinct(), symbols, ["symbol"])
        .groupBy("group")
        .applyInArrow(score_group, _PAIR_SCHEMA)
    )


def find_similar_symbols(
    vectors: DataFrame, count: int = 5, list_size: int = 20
) -> DataFrame:
    """Return each symbol's ``count`` approximate nearest neighbours, with the exact dot product as ``similarity``.

    The search keeps ``list_size`` neighbours per symbol. Larger values improve recall at a higher cost.
    """
    list_size = max(list_size, count)
    sort_order = [F.desc("similarity"), F.col("neighbour")]
    vectors = materialize(vectors.select("symbol", "vector"))
    initial_symbols = vectors.withColumn("bar", F.lit(-np.inf))
    candidates = _introductions(
        _assign_initial_groups(vectors, 2 * list_size), initial_symbols, list_size
    ).withColumn("new", F.lit(True))
    while True:
        pairs = candidates.groupBy("symbol", "neighbour").agg(
            *[F.min(name).alias(name) for name in ("similarity", "new")]
        )
        neighbours = materialize(
            top_n_per_key(pairs, ["symbol"], sort_order, list_size)
        )
        if neighbours.agg(
            F.count_if("new") <= _CONVERGENCE_THRESHOLD * F.count("*")
        ).first()[0]:
            return neighbours.filter(F.col("place") <= count).select(
                "symbol", "place", "neighbour", "similarity"
            )
        thresholds = neighbours.filter(F.col("place") == list_size).select(
            "symbol", F.col("similarity").alias("bar")
        )
        symbols = vectors.join(thresholds, "symbol", "left").fillna(-np.inf, ["bar"])
        new_candidates = _introductions(
            _build_candidate_groups(neighbours, list_size), symbols, list_size
        )
        candidates = new_candidates.withColumn("new", F.lit(True)).unionByName(
            neighbours.drop("place").withColumn("new", F.lit(False))
        )
