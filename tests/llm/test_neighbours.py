import numpy as np
import pytest

from tallymill.llm import duckdb_sql, queries
from tallymill.llm.neighbours import NeighbourDescent
from tests.llm.corpus import find_connected_components
from tests.llm.sql import rows_from_sql
from tests.support import assert_same_rows, collect_rows

EMBEDDINGS_SCHEMA = queries.SCHEMAS["embeddings"]


def make_synthetic_vectors():
    """Generate unrelated vectors, close pairs, a chain, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, 32))
    angles = np.arange(12)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    pairs = base[:100] + rng.normal(size=(100, 32)) * 0.18
    cluster = base[100] + rng.normal(size=(200, 32)) * 0.13
    return np.vstack([base, pairs, chain, cluster, [base[0]] * 400]).astype(np.float32)


def brute_force(vectors):
    unit_vectors = (
        vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return adjacency.sum(axis=1), find_connected_components(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )


def test_embedding_duplicates_match_duckdb(spark, frame, tmp_path):
    vectors = make_synthetic_vectors()[:1100]
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    frame(rows, EMBEDDINGS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = rows_from_sql(tmp_path, "embeddings", duckdb_sql.EMBEDDING_COMPONENTS)
    assert sum(not is_kept for *_, is_kept in expected) > 100
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)


def test_descent_and_audits_recover_from_poor_initial_neighbours(frame):
    vectors = make_synthetic_vectors()
    vectors_df = frame(
        [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], EMBEDDINGS_SCHEMA
    )
    actual = sorted(
        collect_rows(
            NeighbourDescent(trees=2, block_rows=32).near_duplicates(vectors_df)
        )
    )
    _, degrees, component_ids, _, recalls = map(np.array, zip(*actual))
    expected_degrees, expected_ids = brute_force(vectors)
    assert (degrees <= expected_degrees).all()
    assert (degrees == expected_degrees)[expected_degrees > 0].mean() > 0.97
    assert (component_ids == expected_ids).mean() > 0.99
    assert recalls.min() >= 0.98


def test_invalid_vectors_and_mismatched_labels_have_no_edges(frame):
    shared_vector = [1.0, 2.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, shared_vector, None),
        (21, shared_vector, None),
        (22, shared_vector, 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    connected_rows = [
        (31, shared_vector, 1),
        (31, shared_vector, 1),
        (None, [2e30, 4e30], 1),
        (30, [1e-30, 2.1e-30], 1),
    ]
    vectors_df = frame(isolated_rows + connected_rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "'x' AS node", "'x' AS count"
    )
    expected = [(vec_id, 0, vec_id, True, 1.0) for vec_id, _, _ in isolated_rows]
    expected += [(vec_id, 3, 30, vec_id == 30, 1.0) for vec_id, _, _ in connected_rows]
    assert_same_rows(NeighbourDescent().near_duplicates(vectors_df), expected)


def test_low_recall_raises_error(frame):
    rows = [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(make_synthetic_vectors()[:1000])
    ]
    low_recall_index = NeighbourDescent(neighbours=1, trees=1, block_rows=2, attempts=1)
    with pytest.raises(RuntimeError, match="Recall"):
        low_recall_index.near_duplicates(frame(rows, EMBEDDINGS_SCHEMA))


class IndexExcludingLabelOne(NeighbourDescent):
    """An index that excludes label 1 from its trees, so only an audit can find those edges."""

    def _plant_trees(self, nodes, seed):
        return super()._plant_trees(nodes.filter("label != 1"), seed)


@pytest.mark.parametrize("noise", [9, 0.01], ids=["unrelated", "crowded"])
def test_audit_finds_isolated_pair_missed_by_index(frame, noise):
    background_vectors = np.random.default_rng(1).normal(1, noise, (118, 32))
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(background_vectors)]
    rows += [(200, [1.0, 2.0], 1), (201, [1.0, 2.1], 1)]
    result_df = IndexExcludingLabelOne(audit_nodes=30).near_duplicates(
        frame(rows, EMBEDDINGS_SCHEMA)
    )
    expected = [(200, 1, 200, True, 1.0), (201, 1, 200, False, 1.0)]
    assert_same_rows(result_df.filter("vec_id >= 200"), expected)


def test_recall_is_null_without_true_edges(frame):
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(np.eye(4))]
    result_df = NeighbourDescent().near_duplicates(frame(rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(result_df, [(i, 0, i, True, None) for i in range(4)])


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_rows(NeighbourDescent().near_duplicates(frame([], EMBEDDINGS_SCHEMA)))
        == []
    )
