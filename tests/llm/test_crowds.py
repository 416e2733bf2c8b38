import numpy as np
import pytest

from tallymill.llm.components import union_pairs
from tallymill.llm.crowds import count_edges, build_spanning_forest
from tallymill.llm.neighbours import NeighbourDescent
from tests.support import assert_same_rows, collect_rows


def make_clustered_vectors(seed: int, clusters: list[tuple[int, float]]) -> np.ndarray:
    """Generate unit vectors around a random centre for each (size, noise) in ``clusters``."""
    rng = np.random.default_rng(seed)
    samples = [
        rng.normal(rng.normal(size=16), noise, (size, 16)) for size, noise in clusters
    ]
    vectors = np.concatenate(samples)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(unit_vectors: np.ndarray) -> np.ndarray:
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        labels
        != (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("block_rows", [1, 40, 1000])
def test_count_edges_preserves_degrees_and_components_with_bounded_output(
    frame, block_rows
):
    vectors = make_clustered_vectors(1, [(80, 0.02), (50, 0.15), (10, 9)])
    copy_counts = np.arange(len(vectors)) % 3 + 1
    adjacency = build_adjacency_matrix(vectors)
    rows = [
        (0, i, vector.tolist(), int(copy_counts[i])) for i, vector in enumerate(vectors)
    ]
    members_df = frame(rows, "group long, node long, vector array<double>, count long")
    src, dst, edge_counts = np.array(
        collect_rows(count_edges(members_df, 0.98, block_rows))
    ).T
    assert (
        np.bincount(src, edge_counts, len(vectors)).tolist()
        == (adjacency @ copy_counts).tolist()
    )
    assert union_pairs(
        np.arange(len(vectors)), src, dst
    ).tolist() == find_connected_components(adjacency)
    assert len(src) <= len(vectors) * -(-len(vectors) // block_rows)


def test_spanning_forest_keeps_bridge_between_dense_clusters():
    adjacency = np.zeros((42, 42), bool)
    adjacency[:20, :20] = adjacency[20:40, 20:40] = adjacency[19, 39] = adjacency[
        7, 40
    ] = True
    adjacency = (adjacency | adjacency.T) & ~np.eye(42, dtype=bool)
    is_dense = np.arange(42) < 40
    forest = build_spanning_forest(adjacency, is_dense)
    assert find_connected_components(forest | forest.T) == [0] * 41 + [41]
    assert forest.any(axis=1).tolist() == is_dense.tolist()
    assert forest.sum() < 2 * 41


def test_dense_clusters_and_border_points_match_brute_force(frame):
    vectors = make_clustered_vectors(
        2, [(700, 0.02), (400, 0.12), (30, 0.05), (300, 9)]
    )
    vectors = np.concatenate([vectors, vectors[::50]])
    adjacency = build_adjacency_matrix(vectors)
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    vectors_df = frame(rows, "vec_id long, embedding array<double>, label int")
    result_df = NeighbourDescent(crowd_rows=300).near_duplicates(vectors_df)
    expected = zip(
        range(len(vectors)),
        adjacency.sum(axis=1).tolist(),
        find_connected_components(adjacency),
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links", "component_id"), list(expected)
    )
