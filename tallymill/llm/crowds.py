"""Exact similarity edges within dense vector clusters that have too many pairs to materialize.

A cluster of m distinct vectors can have O(m^2) edges. Tasks compare vectors tile by tile and emit
one row per node and tile, with a neighbor count and a representative, instead of individual pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import flatten_with_offsets, rebatch_by_group
from tallymill.llm.components import union_pairs
from tallymill.llm.tiles import TILE_KEY, assign_tiles
from tallymill.operators.spreading import task_count

MAX_CHUNK_ELEMENTS = 1 << 20


def count_edges(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return (node, other, partners) rows for distinct nodes given as (group, node, vector, count).

    A node's ``partners`` values sum to the total ``count`` of its neighbors: the other nodes in its
    group with cosine similarity of at least ``threshold``. The (node, other) pairs form the same
    connected components as the full similarity graph. Each task holds two blocks of about
    ``block_rows`` vectors in memory at a time.
    """
    tiles = assign_tiles(nodes, block_rows).repartition(task_count(nodes), *TILE_KEY)
    edge_counts = tiles.sortWithinPartitions(*TILE_KEY).mapInArrow(
        partial(_count_edges_in_tiles, threshold),
        "node long, other long, partners long",
    )
    return edge_counts.filter(F.col("partners") > 0)


def build_spanning_forest(adjacency: np.ndarray, is_dense: np.ndarray) -> np.ndarray:
    """Build a spanning forest of the edges with at least one ``is_dense`` endpoint.

    ``adjacency`` must be symmetric. Forest edges are marked in the rows of their dense endpoints.
    """
    is_edge = adjacency & (is_dense[:, None] | is_dense)
    forest = np.zeros_like(is_edge)
    unvisited = np.ones(len(is_dense), bool)
    while len(frontier := np.flatnonzero(unvisited & is_dense)[:1]):
        while len(frontier):
            unvisited[frontier] = False
            frontier_edges = is_edge[frontier] & unvisited
            next_frontier = np.flatnonzero(frontier_edges.any(axis=0))
            forest[
                frontier[frontier_edges.argmax(axis=0)[next_frontier]], next_frontier
            ] = True
            frontier = next_frontier
    return (forest | forest.T) & is_dense[:, None]


def normalize_vectors(
    values: np.ndarray, starts: np.ndarray, dimension: int
) -> np.ndarray:
    """L2-normalize the vectors at offsets ``starts`` in float64. Vectors must be non-zero."""
    vectors = np.lib.stride_tricks.sliding_window_view(values, dimension)[
        starts
    ].astype(np.float64)
    # Scale first to avoid overflow or underflow when squaring extreme components.
    vectors /= np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _count_edges_in_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, TILE_KEY):
        for start, stop in zip(offsets, offsets[1:]):
            yield _count_edges_in_tile(batch[start:stop], threshold)


def _count_edges_in_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Count edges and find local roots across a tile's two blocks, or within its only block."""
    values, offsets = flatten_with_offsets(tile["vector"])
    unit_vectors = normalize_vectors(values, offsets[:-1], offsets[1])
    node_ids, weights, block, other_block = (
        tile[name].to_numpy() for name in ("node", "count", "block", "partner")
    )
    left = np.flatnonzero(block <= other_block)
    right = np.flatnonzero(block >= other_block)
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_vectors = unit_vectors[right].T
    chunk_size = max(1, MAX_CHUNK_ELEMENTS // len(tile))
    for start in range(0, len(left), chunk_size):
        rows = left[start : start + chunk_size]
        is_edge = unit_vectors[rows] @ right_vectors >= threshold
        if block[0] == other_block[0]:
            is_edge &= rows[:, None] < right
        degrees[rows] += is_edge @ weights[right]
        degrees[right] += np.einsum("i,ij->j", weights[rows], is_edge)
        # Merging one edge per row and column at least halves the components left to merge.
        while (is_edge := is_edge & (roots[rows, None] != roots[right])).any():
            row_has_edge = is_edge.any(axis=1)
            col_has_edge = is_edge.any(axis=0)
            roots = union_pairs(
                roots, rows[row_has_edge], right[is_edge.argmax(axis=1)[row_has_edge]]
            )
            roots = union_pairs(
                roots, rows[is_edge.argmax(axis=0)[col_has_edge]], right[col_has_edge]
            )
    return pa.record_batch(
        {"node": node_ids, "other": node_ids[roots], "partners": degrees}
    )
