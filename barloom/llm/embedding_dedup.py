"""Exact near-duplicate search over embeddings, using dual-tree traversal of a cover tree.

Spark builds the upper tree level by level until every cell fits in one task, then traverses node pairs with joins. A
pair is pruned if its bounding balls are too far apart for any link, and fully linked if they are so close that every
vector pair meets the threshold. The cost of a group of near-duplicates is therefore linear in its size. Unresolved
cell pairs are sent to tasks, which continue the traversal down to individual vectors.

Pruning depends on the data. Unstructured high-dimensional vectors require a blockwise all-pairs comparison.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import cover_tree
from barloom.llm.arrays import from_lists, mix64, to_list_array
from barloom.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions, uniform
from barloom.operators.components import connected_components
from barloom.operators.joins import join_lookup

_SAMPLE_SIZE = 256
_MAX_CHILDREN = 32


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_lists(column)[0].reshape(len(column), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    return _l2_norm(F.zip_with(left_col, right_col, lambda a, b: a - b))


def _prepare_points(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, the normalised ``unit`` vector and its initial ``node``: the root for its label and dimension."""
    non_null = embeddings.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")
    ).dropna()
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = non_null.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    deduped = (
        valid.groupBy("vec_id")
        .agg(F.max(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )
    # Scale by the largest absolute component first so that the squares don't overflow or underflow.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    for divisor in (max_abs, _l2_norm(F.col("embedding"))):
        divisors = F.array_repeat(divisor, F.size("embedding"))
        deduped = deduped.withColumn(
            "embedding", F.zip_with("embedding", divisors, lambda x, scale: x / scale)
        )
    root = F.xxhash64("label", F.size("embedding"))
    return deduped.select(
        "vec_id", F.col("embedding").alias("unit"), root.alias("node")
    )


def _build_root_nodes(points: DataFrame) -> DataFrame:
    """Build root nodes of radius 2, which covers all unit vectors. A node's ``path`` runs from its root to itself."""
    roots = points.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("vec_id").alias("first_id"),
        F.min_by("unit", "vec_id").alias("centre"),
    )
    return roots.withColumns(
        {
            "radius": F.lit(2.0),
            "parent": F.lit(None).cast("long"),
            "path": F.array("node"),
        }
    )


def _choose_child_centres(sample: pa.Table, cell_size: int) -> pa.Table:
    """Choose a node's children. The last holds outliers the sample missed, keeping the other bounding balls tight."""
    sample = sample.sort_by("draw")
    parent = sample["node"][0].as_py()
    target_children = -(-3 * sample["size"][0].as_py() // (2 * cell_size))
    centres, radius = cover_tree.choose_centres(
        _to_matrix(sample["unit"]), min(target_children, _MAX_CHILDREN)
    )
    child_ids = mix64(
        mix64(np.arange(1, len(centres) + 2)).view(np.int64) ^ parent
    ).view(np.int64)
    padded = np.concatenate([centres, centres[:1]])
    return pa.table(
        {
            "node": [parent],
            "children": [child_ids],
            "centres": [padded.tolist()],
            "reach": [radius],
        }
    )


def _assign_to_children(points: pa.Table, plan: pa.Table) -> pa.Table:
    """Assign one shard of a node's points to its children."""
    (plan,) = plan.to_pylist()
    child_ids = np.array(plan["children"])
    centres = np.array(plan["centres"])
    vectors = from_lists(points["unit"])[0].reshape(len(points), centres.shape[1])
    assignments = cover_tree.assign_to_centres(
        points["vec_id"].to_numpy(), vectors, centres[:-1], plan["reach"], plan["node"]
    )
    reassigned = points.select(["vec_id", "unit"]).append_column(
        "node", pa.array(child_ids[assignments])
    )
    return reassigned.append_column(
        "offset", pa.array(np.linalg.norm(vectors - centres[assignments], axis=1))
    )


def _split_oversized_nodes(
    points: DataFrame, oversized: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the ``oversized`` nodes, returning their reassigned points and the new child nodes."""
    node_sizes = oversized.select(
        "node", "size", F.ceil(F.col("size") / cell_size).alias("shares")
    )
    node_points = join_lookup(points, node_sizes, ["node"]).withColumn(
        "draw", uniform("vec_id", "node")
    )
    sample = node_points.filter(F.col("draw") * F.col("size") < _SAMPLE_SIZE).select(
        "node", "size", "draw", "unit"
    )
    schema = (
        "node long, children array<long>, centres array<array<double>>, reach double"
    )
    plans = checkpoint_with_cleanup(
        sample.groupBy("node").applyInArrow(
            lambda group: _choose_child_centres(group, cell_size), schema
        )
    )

    shards = node_points.select(
        "vec_id",
        "unit",
        "node",
        F.floor(F.col("draw") * F.col("shares")).alias("share"),
    )
    replicated_plans = plans.join(node_sizes, "node").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    reassigned = shards.groupBy("node", "share").cogroup(
        replicated_plans.groupBy("node", "share")
    )
    reassigned = checkpoint_with_cleanup(
        reassigned.applyInArrow(
            _assign_to_children,
            "vec_id long, unit array<double>, node long, offset double",
        )
    )

    child_stats = reassigned.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("vec_id").alias("first_id"),
        F.max("offset").alias("radius"),
    )
    child_cols = F.inline(F.arrays_zip("children", "centres")).alias("node", "centre")
    hierarchy = plans.join(oversized.select("node", "path"), "node").select(
        F.col("node").alias("parent"), "path", child_cols
    )
    children = child_stats.join(hierarchy, "node").withColumn(
        "path", F.array_append("path", F.col("node"))
    )
    return reassigned.drop("offset"), checkpoint_with_cleanup(children)


def _build_upper_tree(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each point with its final cell and that cell's ``path``, along with the nodes of each level."""
    levels = [checkpoint_with_cleanup(_build_root_nodes(points))]
    assigned_points = []
    while True:
        cells = levels[-1].filter(F.col("size") <= cell_size)
        assigned_points.append(
            join_lookup(points, cells.select("node", "path"), ["node"])
        )
        oversized = levels[-1].filter(F.col("size") > cell_size)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned_points), levels
        points, children = _split_oversized_nodes(points, oversized, cell_size)
        levels.append(children)


def _find_node_pairs(levels: list[DataFrame], min_cosine: float) -> DataFrame:
    """Return the node pairs (``a``, ``b``) that are fully linked (``whole``), and the unresolved cell pairs."""
    max_distance = float(cover_tree.distance(min_cosine))
    ball = F.struct("node", "size", "first_id", "centre", "radius")
    pairs = levels[0].select(
        ball.alias("a"), ball.alias("b"), F.lit(False).alias("whole")
    )
    linked_pairs = []
    for nodes in levels[1:]:
        children = nodes.select("parent", ball.alias("child"))
        expanded = pairs.withColumn("same", F.col("a.node") == F.col("b.node"))
        for side in ("a", "b"):
            expanded = join_lookup(
                expanded.withColumn("parent", F.col(f"{side}.node")),
                children,
                ["parent"],
                "left",
            )
            expanded = expanded.withColumn(side, F.coalesce("child", side)).drop(
                "parent", "child"
            )
        deduped = expanded.filter(~F.col("same") | (F.col("a.node") <= F.col("b.node")))
        distance = _euclidean_distance("a.centre", "b.centre")
        slack = F.col("a.radius") + F.col("b.radius") + cover_tree.MARGIN
        candidates = checkpoint_with_cleanup(
            deduped.filter(distance - slack <= max_distance).select(
                "a", "b", (distance + slack <= max_distance).alias("whole")
            )
        )
        linked_pairs.append(candidates.filter("whole"))
        pairs = candidates.filter("NOT whole")
    return reduce(DataFrame.unionByName, linked_pairs, pairs)


def _compute_node_links(points: DataFrame, linked_pairs: DataFrame) -> DataFrame:
    """Return the links that points inherit from fully linked ancestors, as ``vec_id``, ``links`` and ``reaches``."""
    symmetric_pairs = linked_pairs.unionByName(
        linked_pairs.filter("a.node != b.node").toDF("b", "a", "whole")
    )
    num_neighbours = F.col("b.size") - (F.col("a.node") == F.col("b.node")).cast("long")
    node_links = symmetric_pairs.groupBy(
        "a.node", F.col("a.first_id").alias("reaches")
    ).agg(F.sum(num_neighbours).alias("links"))
    point_links = join_lookup(
        points.select("vec_id", F.explode("path").alias("node")), node_links, ["node"]
    ).drop("node")
    return point_links.unionByName(
        linked_pairs.selectExpr(
            "a.first_id AS vec_id", "b.first_id AS reaches", "0L AS links"
        )
    )


def _pack_cell(points: pa.Table) -> pa.Table:
    points = points.sort_by("vec_id")
    vectors = _to_matrix(points["unit"])
    fields = {
        "ids": points["vec_id"].to_numpy(),
        "vectors": vectors,
        "tree": cover_tree.build_tree(vectors),
    }
    return pa.table(
        {
            "node": points["node"][:1],
            **{
                name: _matrix_to_list_array(array.reshape(1, -1))
                for name, array in fields.items()
            },
        }
    )


def _compare_cells(cells: pa.Table, min_cosine: float) -> pa.Table:
    """Find the links between two cells, or within a single cell."""
    cell_indices = (0, len(cells) - 1)
    ids = [cells["ids"][i].values.to_numpy() for i in cell_indices]
    vectors = [
        cells["vectors"][i].values.to_numpy().reshape(len(vec_ids), -1)
        for i, vec_ids in zip(cell_indices, ids)
    ]
    trees = [
        cells["tree"][i].values.to_numpy().reshape(-1, len(vec_ids))
        for i, vec_ids in zip(cell_indices, ids)
    ]
    link_counts, roots = cover_tree.traverse_dual_tree(
        vectors, trees, min_cosine, same=len(cells) == 1
    )
    ids, has_links = np.concatenate(ids), link_counts > 0
    return pa.table(
        {
            "vec_id": ids[has_links],
            "links": link_counts[has_links],
            "reaches": ids[roots[has_links]],
        }
    )


def _compute_cell_links(
    points: DataFrame, unresolved_pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Find the links within unresolved cell pairs. Each cell's tree is built once and shuffled as a single row."""
    num_partitions = get_shuffle_partitions(points)
    cells = (
        points.select("node", "vec_id", "unit")
        .repartition(num_partitions, "node")
        .groupBy("node")
    )
    packed = cells.applyInArrow(
        _pack_cell,
        "node long, ids array<long>, vectors array<double>, tree array<long>",
    )
    pair_key = F.array_distinct(F.array("a.node", "b.node"))
    pair_nodes = unresolved_pairs.select(
        pair_key.alias("pair"), F.explode(pair_key).alias("node")
    )
    cell_pairs = (
        packed.join(pair_nodes.hint("shuffle_hash"), "node")
        .repartition(num_partitions, "pair")
        .groupBy("pair")
    )
    return cell_pairs.applyInArrow(
        lambda pair: _compare_cells(pair, min_cosine),
        "vec_id long, links long, reaches long",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.93, cell_size: int = 2048
) -> DataFrame:
    """Link same-label ``embeddings`` (integer ``vec_id``, ``embedding``, ``label``) by cosine similarity.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other vectors linked to it), ``component_id`` (the
    lowest id in its connected component) and ``kept`` (whether that id is its own). Similarity is computed in double
    precision, and ``min_cosine`` is inclusive. A row has no links if its id or label is null, or if its vector is null,
    empty or zero or has a null or non-finite component. Vectors of different dimensions never link. Rows that share an
    id are treated as one vector, the greatest by label and embedding. Other columns are ignored. Empty input returns
    no rows. ``cell_size`` controls task size and does not affect the result.
    """
    points, levels = _build_upper_tree(
        checkpoint_with_cleanup(_prepare_points(embeddings)), cell_size
    )
    pairs = _find_node_pairs(levels, min_cosine)
    edges = _compute_cell_links(points, pairs.filter("NOT whole"), min_cosine)
    edges = checkpoint_with_cleanup(
        edges.unionByName(_compute_node_links(points, pairs.filter("whole")))
    )
    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(edges, "vec_id", "reaches").withColumnRenamed(
        "node", "vec_id"
    )
    joined = (
        embeddings.select(F.col("vec_id").cast("long"))
        .join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
    )
    return joined.select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )
