"""Task-local operations on cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006).

Distances are Euclidean. Two unit vectors with cosine similarity c are ``sqrt(2 - 2c)`` apart.
"""

from typing import NamedTuple

import numpy as np

from barloom.llm.arrays import GOLDEN_GAMMA, connected_components, mix64

# A distance derived from a dot product can be off by about 1e-8. Distance bounds must clear the threshold by this
# margin; borderline pairs are decided directly by their cosine similarity.
MARGIN = 1e-6
# Number of times the radius halves below a cell's root. A final leaf level holds the individual vectors.
_HALVINGS = 5
_TIE_BREAK = 1e-13


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _covering_radius(distances: np.ndarray) -> float:
    """Round the maximum distance up to a power of two."""
    return 2.0 ** np.ceil(np.log2(max(distances.max(), MARGIN)))


def _build_greedy_net(adjacency: np.ndarray) -> np.ndarray:
    """Return each point's centre. A point becomes a centre if it is not adjacent to an earlier centre."""
    centres = np.arange(len(adjacency))
    unassigned = adjacency.sum(1) > 1
    for point in np.flatnonzero(unassigned):
        if unassigned[point]:
            covered = adjacency[point] & unassigned
            centres[covered], unassigned[covered] = point, False
    return centres


def choose_centres(sample: np.ndarray, max_centres: int) -> tuple[np.ndarray, float]:
    """Return up to ``max_centres`` sample points separated by half the covering radius, and the covering radius."""
    distances = distance(sample @ sample.T)
    radius = _covering_radius(distances[0])
    centres = np.unique(_build_greedy_net(distances <= radius / 2))
    # No radius separates identical vectors. They get duplicate centres, among which ties are broken at random.
    return (sample[centres] if len(centres) > 1 else sample)[:max_centres], radius


def assign_to_centres(
    ids: np.ndarray, vectors: np.ndarray, centres: np.ndarray, radius: float, seed: int
) -> np.ndarray:
    """Return the index of each vector's nearest centre, or ``len(centres)`` if none is within ``radius``."""
    jitter = mix64(
        mix64(ids ^ seed)[:, None]
        + GOLDEN_GAMMA * np.arange(len(centres), dtype=np.uint64)
    )
    cosines = vectors @ centres.T + jitter * (_TIE_BREAK / 2.0**64)
    return np.where(distance(cosines.max(1)) <= radius, cosines.argmax(1), len(centres))


class TreeLevel(NamedTuple):
    """One tree level: each point's ``node`` index, and each node's centre point, covering radius and point count."""

    node: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray


def build_tree(vectors: np.ndarray) -> np.ndarray:
    """Build a cover tree, represented as each point's centre index at every level from the root down."""
    cosines = vectors @ vectors.T
    radius = _covering_radius(distance(cosines[0]))
    levels = [np.zeros(len(vectors), np.int64)]
    for _ in range(_HALVINGS):
        radius /= 2
        levels.append(
            _build_greedy_net(
                (cosines >= 1 - radius**2 / 2) & (levels[-1][:, None] == levels[-1])
            )
        )
    return np.stack([*levels, np.arange(len(vectors))])


def _build_level(vectors: np.ndarray, point_centres: np.ndarray) -> TreeLevel:
    centres, point_nodes, sizes = np.unique(
        point_centres, return_inverse=True, return_counts=True
    )
    radii = np.zeros(len(centres))
    np.maximum.at(
        radii, point_nodes, np.linalg.norm(vectors - vectors[point_centres], axis=1)
    )
    return TreeLevel(point_nodes, centres, radii, sizes)


def traverse_dual_tree(
    vectors: tuple[np.ndarray, np.ndarray],
    trees: tuple[np.ndarray, np.ndarray],
    min_cosine: float,
    same: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's link count and the lowest index in its component, with the left tree's points first.

    A node pair is pruned if its bounding balls are too far apart, and fully linked if all its point pairs must meet the
    threshold. Only the remaining pairs are expanded. For a self-join (``same``), each unordered pair is visited once.
    """
    (left_vectors, right_vectors), max_distance = vectors, distance(min_cosine)
    link_counts = np.zeros(len(left_vectors) + len(right_vectors), np.int64)
    edges = [np.zeros((2, 0), np.int64)]
    unresolved = np.ones((1, 1), bool)
    parents = (trees[0][0], trees[1][0])
    for depth, (left_centres, right_centres) in enumerate(zip(*trees)):
        left = _build_level(left_vectors, left_centres)
        right = _build_level(right_vectors, right_centres)
        rows = np.flatnonzero(unresolved.any(1)[parents[0][left.centres]])
        columns = np.flatnonzero(unresolved.any(0)[parents[1][right.centres]])
        candidates = unresolved[parents[0][left.centres[rows]]][
            :, parents[1][right.centres[columns]]
        ]
        if same:
            siblings = (
                parents[0][left.centres[rows], None]
                == parents[1][right.centres[columns]]
            )
            candidates &= ~siblings | (rows[:, None] <= columns)
        cosines = (
            left_vectors[left.centres[rows]] @ right_vectors[right.centres[columns]].T
        )
        prune_bound = left.radii[rows, None] + (
            right.radii[columns] + max_distance + MARGIN
        )
        near_rows, near_columns = np.nonzero(
            candidates & (2 - 2 * cosines <= prune_bound * prune_bound)
        )
        cosines = cosines[near_rows, near_columns]
        a = rows[near_rows]
        b = columns[near_columns]
        if depth < len(trees[0]) - 1:
            fully_linked = (
                distance(cosines) + left.radii[a] + right.radii[b]
                <= max_distance - MARGIN
            )
        else:
            fully_linked = cosines >= min_cosine
        unresolved = np.zeros((len(left.centres), len(right.centres)), bool)
        parents = (left.node, right.node)
        unresolved[a[~fully_linked], b[~fully_linked]] = True

        a, b = a[fully_linked], b[fully_linked]
        is_self_pair = same & (a == b)
        new_link_counts = np.concatenate(
            [
                np.bincount(a, right.sizes[b] - is_self_pair, len(left.centres))[
                    left.node
                ],
                np.bincount(b, left.sizes[a] * ~is_self_pair, len(right.centres))[
                    right.node
                ],
            ]
        ).astype(np.int64)
        link_counts += new_link_counts
        linked = np.flatnonzero(new_link_counts)
        edges.append(
            np.stack(
                [
                    linked,
                    np.concatenate([left_centres, len(left_vectors) + right_centres])[
                        linked
                    ],
                ]
            )
        )
        edges.append(np.stack([left.centres[a], len(left_vectors) + right.centres[b]]))
    return link_counts, connected_components(
        len(link_counts), *np.concatenate(edges, 1)
    )
