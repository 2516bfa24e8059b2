import numpy as np
import pytest

from barloom.llm import cover_tree, embedding_dedup
from barloom.llm.arrays import connected_components
from barloom.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import with_text_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors in clusters of varying spread, including exact duplicates and outliers."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))
    cluster_ids = rng.integers(0, 6, count)
    spread = np.array([0, 0.02, 0.15, 0.27, 0.4, 9])[cluster_ids, None]
    vectors = centres[cluster_ids] + spread * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors, labels):
    return spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_tree_traversal_matches_brute_force(dimensions):
    left, right = np.split(generate_clustered_vectors(1, 700, dimensions), [300])
    trees = cover_tree.build_tree(left), cover_tree.build_tree(right)
    adjacency = left @ right.T >= 0.93
    degrees, roots = cover_tree.traverse_dual_tree(
        (left, right), trees, 0.93, same=False
    )
    assert degrees.tolist() == [*adjacency.sum(1), *adjacency.sum(0)]
    assert (
        roots.tolist()
        == connected_components(
            700, adjacency.nonzero()[0], 300 + adjacency.nonzero()[1]
        ).tolist()
    )
    degrees, _ = cover_tree.traverse_dual_tree(
        (left, left), trees[:1] * 2, 0.93, same=True
    )
    assert (degrees[:300] + degrees[300:]).tolist() == (
        (left @ left.T >= 0.93).sum(1) - 1
    ).tolist()


def test_tree_levels_are_nested_and_radii_halve():
    vectors = generate_clustered_vectors(2, 400, 3)
    tree = cover_tree.build_tree(vectors)
    for depth, (parent_level, child_level) in enumerate(zip(tree, tree[1:]), 1):
        assert (parent_level[child_level] == parent_level).all() and (
            child_level[parent_level] == parent_level
        ).all()
        assert (
            np.linalg.norm(vectors - vectors[child_level], axis=1).max() <= 2 / 2**depth
        )


@pytest.mark.parametrize("dimensions, cell_size", [(3, 60), (32, 90), (32, 2048)])
def test_degrees_and_components_match_brute_force(spark, dimensions, cell_size):
    vectors = generate_clustered_vectors(3, 900, dimensions)
    labels = np.arange(900) % 4 // 3
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    roots = connected_components(900, *adjacency.nonzero())
    result_df = find_near_duplicate_vectors(
        table(spark, vectors * np.arange(1, 901)[:, None], labels), cell_size=cell_size
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        zip(range(900), adjacency.sum(1), roots, roots == np.arange(900))
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    vectors = 1 + 0.01 * np.random.default_rng(4).normal(size=(1500, 16))
    _, levels = embedding_dedup._build_upper_tree(
        embedding_dedup._prepare_points(table(spark, vectors, np.zeros(1500, int))), 300
    )
    pairs = embedding_dedup._find_node_pairs(levels, 0.93).collect()
    assert pairs and all(pair.whole for pair in pairs)


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        (10 + i, vector, 1)
        for i, vector in enumerate(edge_case_vectors + edge_case_vectors[:-1])
    ]
    rows += [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], 2),
        (None, [1.0, 1.0], 1),
    ]
    embeddings_df = with_text_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "node", "root", "links", "unit"
    )
    expected = [
        (
            (vec_id, 2, 1, vec_id == 1)
            if vec_id in (1, 2, 3)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, *_ in rows
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(embeddings_df).collect()), key=str
    ) == sorted(expected, key=str)
