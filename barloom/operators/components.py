"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, the number of
iterations is logarithmic in the component size, and a node's neighbours are only ever aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.joins import join_lookup
from barloom.workspace import materialize


def _normalize_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return ordered.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return _normalize_edges(
        joined.withColumn("end", F.explode(F.array("node", "root"))), "end", "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("has_root").alias("has_root")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted."""
    edges = materialize(_normalize_edges(pairs, src_col, dst_col))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges
