"""Near-duplicate detection for embeddings using NN-descent.

Follows Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). Identical vectors are deduplicated into one node, and a *link* is an edge whose
cosine similarity meets the threshold. Random projection trees initialize each node's neighbour
list, then local joins compare each node's neighbours pairwise until no new link is found. A list
that contains only links is *saturated* and grows to hold every link. Saturated lists with the same
minimum node id are grouped, so a dense cluster is compared once rather than once per member. Recall
is audited against an exact search for a sample of nodes.

A clique of distinct vectors has a quadratic number of links, too many to store in neighbour lists.
A node whose list exceeds a limit is a *hub* (the ``crowded`` column) and is excluded from the
descent. It keeps a few spanning edges (the ``tie`` column) to nearby nodes, and ``crowds`` counts
the links in each such dense region exactly without materializing them. This keeps the graph linear
in the number of nodes without losing any links.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import flatten_with_offsets, group_offsets, rebatch_by_group
from tallymill.llm.components import with_component_ids, with_component_roots
from tallymill.llm.crowds import (
    MAX_CHUNK_ELEMENTS,
    count_edges,
    build_spanning_forest,
    normalize_vectors,
)
from tallymill.llm.sampling import draw
from tallymill.llm.tiles import TILE_KEY, assign_tiles
from tallymill.llm.workspace import Materializer, workspace
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.records import from_records

log = logging.getLogger(__name__)

_GROUP_KEYS = ("label", "dimension")
_EDGES_SCHEMA = "node long, other long, cosine double, tie boolean"
_EXACT_EDGES_SCHEMA = "node long, other long, cosine double, links long"
_COSINE_SENTINEL = -2.0


class _VectorBlock(NamedTuple):
    """Nodes that share a label and dimension. A node with no region uses its own id as one."""

    nodes: np.ndarray
    regions: np.ndarray
    unit: np.ndarray


class _RecallAudit(NamedTuple):
    """The number of sampled nodes with a true link, their summed recall, and the missed edges."""

    linked: int
    found: float
    missed: DataFrame

    @property
    def recall(self) -> float | None:
        return self.found / self.linked if self.linked else None


@dataclass(frozen=True)
class NeighbourDescent:
    """Finds vector pairs with the same label and a cosine similarity of at least ``threshold``.

    ``neighbours`` is the size of an unsaturated neighbour list. A node with more links than
    ``longest_list`` is a hub, and its dense region is compared in blocks of ``crowd_rows`` nodes.

    Each attempt builds ``trees`` trees with leaves of ``block_rows`` nodes, runs NN-descent, and
    audits new samples of about ``audit_nodes`` nodes, the only data that is collected or broadcast.
    One sample comes from the dense regions. Outside them, sampling continues until
    ``audit_evidence`` nodes have a true link or no nodes remain, so the audit approaches an
    all-pairs comparison as links get rarer. The search retries until recall reaches ``min_recall``
    both inside and outside the regions, and raises ``RuntimeError`` if ``attempts`` is exhausted.
    """

    threshold: float = 0.98
    neighbours: int = 8
    trees: int = 8
    block_rows: int = 256
    audit_nodes: int = 2000
    min_recall: float = 0.98
    attempts: int = 12
    longest_list: int = 64
    crowd_rows: int = 8192
    audit_evidence: int = 300

    def near_duplicates(self, vectors: DataFrame) -> DataFrame:
        """Return the link count and connected component of each (vec_id, embedding, label) row.

        ``n_links`` counts the other rows linked to the row, including duplicates. ``component_id``
        is the minimum id in its component, ``kept`` is true if that is the row's own id, and
        ``audited_recall`` is the last audit's recall outside dense regions, or null if no node
        there has a link. A row has no links if its label is null or its vector is null, empty, zero
        or has a null or non-finite element. Vectors of different dimensions are never linked.
        ``component_id`` is null only if every id in the component is null.
        """
        vector = F.col("embedding")
        is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
        is_valid = (
            F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        rows = vectors.select(
            "vec_id", "label", F.when(is_valid, vector).alias("vector")
        )
        vector_counts = rows.dropna(subset="vector").groupBy("label", "vector").count()
        node_cols = {
            "node": F.monotonically_increasing_id(),
            "dimension": F.size("vector"),
        }
        with workspace(vectors.sparkSession) as materialize:
            nodes = materialize(vector_counts.withColumns(node_cols))
            links, recall = self._find_links(nodes, materialize)
            degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
            n_links = F.col("count") - 1 + F.coalesce("partners", F.lit(0))
            link_counts = nodes.join(degrees, "node", "left").select(
                "label", "vector", "node", n_links.alias("n_links")
            )
            members = lookup_join(rows, link_counts, ["label", "vector"], "left")
            with_roots = with_component_roots(
                materialize(members.select("vec_id", "node", "n_links")), links
            )
        return with_component_ids(with_roots, "vec_id").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )

    @property
    def _reach(self) -> float:
        """The minimum cosine similarity of two vectors that are both linked to a third."""
        return 2 * max(self.threshold, 0) ** 2 - 1

    def _find_links(
        self, nodes: DataFrame, materialize: Materializer
    ) -> tuple[DataFrame, float | None]:
        """Return rows in the :func:`count_edges` format for all nodes, and the audited recall."""
        vectors = nodes.drop("count")
        graph = missed = None
        for attempt in range(self.attempts):
            candidates = self._plant_trees(vectors, attempt)
            if missed is not None:
                candidates = candidates.unionByName(
                    missed.withColumn("tie", F.lit(False))
                )
            graph = self._descend(
                vectors, materialize(self._merge(candidates, graph)), materialize
            )
            links = graph.filter(F.col("cosine") >= self.threshold).select(
                "node", "other"
            )
            with_regions = self._with_regions(nodes, graph, materialize)
            sample_hash = F.xxhash64(F.lit(attempt), "label", "vector")
            region_sample = draw(
                with_regions.dropna(subset="region"), self.audit_nodes, sample_hash
            )
            inside = self._audit(region_sample, with_regions, links, materialize)
            outside = self._audit_outside_regions(
                with_regions, links, sample_hash, materialize
            )
            missed, recalls = inside.missed.union(outside.missed), (
                inside.recall,
                outside.recall,
            )
            log.info(
                "Attempt %d has a recall of %s in regions, %s outside",
                attempt + 1,
                *recalls,
            )
            if all(recall is None or recall >= self.min_recall for recall in recalls):
                known_links = links.union(missed.select("node", "other"))
                return (
                    materialize(self._count_partners(with_regions, known_links)),
                    outside.recall,
                )
        raise RuntimeError(
            f"Recall stays below {self.min_recall}; use more trees or neighbours"
        )

    def _descend(
        self, nodes: DataFrame, graph: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Repeat the local join until no non-hub node gains a link."""
        is_new_link = (
            (F.col("cosine") >= self.threshold) & F.col("fresh") & ~F.col("crowded")
        )
        while True:
            graph = materialize(
                self._merge(self._introduce(nodes, graph, materialize), graph)
            )
            if graph.filter(is_new_link).isEmpty():
                return graph

    def _with_regions(
        self, nodes: DataFrame, graph: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Add ``region`` for nodes connected to a hub by links or close edges; null otherwise."""
        hubs = graph.filter("crowded AND rank = 1").select("node")
        if hubs.isEmpty():
            return nodes.withColumn("region", F.lit(None).cast("long"))
        close_edges = graph.filter(F.col("cosine") >= self._reach)
        is_hub_or_link = F.col("crowded") | (F.col("cosine") >= self.threshold)
        edges_to_hubs = lookup_join(
            close_edges.filter(~is_hub_or_link),
            hubs.toDF("other"),
            "other",
            "left_semi",
        )
        with_roots = with_component_roots(
            nodes.select("node"),
            close_edges.filter(is_hub_or_link).unionByName(edges_to_hubs),
        )
        hub_roots = with_roots.join(hubs, "node").select(
            "root", F.col("root").alias("region")
        )
        regions = lookup_join(with_roots, hub_roots.distinct(), "root").drop("root")
        return materialize(nodes.join(regions, "node", "left"))

    def _count_partners(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Count intra-region links tile by tile, and all other links from the neighbour lists."""
        src_nodes = nodes.select("node", "region")
        dst_nodes = nodes.select("node", "region", "count").toDF(
            "other", "far_region", "partners"
        )
        symmetric_links = links.union(links.select("other", "node")).distinct()
        joined = symmetric_links.join(src_nodes, "node").join(dst_nodes, "other")
        other_links = joined.filter("(region = far_region) IS NOT TRUE")
        members = nodes.dropna(subset="region").select(
            F.col("region").alias("group"), "node", "vector", "count"
        )
        intra_region = count_edges(members, self.threshold, self.crowd_rows)
        return intra_region.union(other_links.select(*intra_region.columns))

    def _plant_trees(self, nodes: DataFrame, seed: int) -> DataFrame:
        """Generate candidate edges within the leaves of random projection trees.

        A leaf is a run of consecutive nodes, sorted by their sides of the random hyperplanes.
        """

        @F.arrow_udf("array<long>")
        def compute_tree_paths(vectors: pa.Array) -> pa.Array:
            values, offsets = flatten_with_offsets(vectors)
            codes = np.zeros((len(vectors), self.trees), np.int64)
            for dimension in np.unique(np.diff(offsets)):
                rows = np.flatnonzero(np.diff(offsets) == dimension)
                unit_vectors = normalize_vectors(values, offsets[rows], dimension)
                for tree in range(self.trees):
                    planes = np.random.default_rng([seed, tree]).normal(
                        size=(dimension, 64)
                    )
                    codes[rows, tree] = np.packbits(
                        unit_vectors @ planes > 0, axis=1
                    ).view(">i8")[:, 0]
            return pa.array(list(codes), pa.list_(pa.int64()))

        def compare_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf_starts = np.arange(0, len(batch), self.block_rows)
                offsets = np.union1d(
                    group_offsets(batch, ["tree", *_GROUP_KEYS]), leaf_starts
                )
                yield from self._compare(batch, offsets)

        sort_keys = ["tree", *_GROUP_KEYS, "path", "node"]
        with_paths = nodes.select(
            "*", F.posexplode(compute_tree_paths("vector")).alias("tree", "path")
        )
        initial_state = {
            "bar": F.lit(_COSINE_SENTINEL),
            "fresh": F.lit(True),
            "block": F.lit(0),
        }
        leaves = with_paths.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return leaves.withColumns(initial_state).mapInArrow(
            compare_leaves, _EDGES_SCHEMA
        )

    def _merge(self, candidates: DataFrame, graph: DataFrame | None) -> DataFrame:
        """Merge candidate edges into the neighbour lists.

        ``fresh`` flags entries added by this merge; ``bar`` is the similarity cutoff for new ones.
        """
        edges = candidates.withColumn("fresh", F.lit(True))
        if graph is not None:
            edges = edges.union(graph.select(*candidates.columns, F.lit(False)))
        pairs = edges.repartition("node").groupBy("node", "other")
        deduplicated = pairs.agg(
            *(F.max(name).alias(name) for name in ("cosine", "tie")),
            F.min("fresh").alias("fresh"),
        )
        is_link = F.col("cosine") >= self.threshold
        node_window = Window.partitionBy("node")
        rank = F.row_number().over(node_window.orderBy(F.desc("cosine"), "other"))
        neighbour_lists = deduplicated.withColumn("rank", rank).filter(
            (F.col("rank") <= self.neighbours) | is_link | F.col("tie")
        )
        is_full = F.count("*").over(node_window) >= self.neighbours
        cutoff = F.when(is_full, F.min("cosine").over(node_window)).otherwise(
            _COSINE_SENTINEL
        )
        group_id = F.least(
            "node", F.when(cutoff >= self.threshold, F.min("other").over(node_window))
        )
        is_hub = F.max("tie").over(node_window) | (
            F.count_if(is_link).over(node_window) > self.longest_list
        )
        return neighbour_lists.withColumns(
            {"bar": cutoff, "group": group_id, "crowded": is_hub}
        )

    def _introduce(
        self, nodes: DataFrame, graph: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Run the local join over each node's neighbours and nearest reverse neighbours."""
        active_edges = graph.filter(~F.col("crowded"))
        active_nodes = active_edges.filter("rank = 1").select("node", "group", "bar")
        incoming = active_edges.select("node", "other", "cosine", "fresh")
        nearest = top_k_per_group(
            incoming, ["other"], self.neighbours, [F.desc("cosine"), "node"]
        )
        reverse_edges = nearest.join(
            active_nodes.select(F.col("node").alias("other"), "group"), "other"
        )
        candidates = (
            reverse_edges.select("group", "node", "fresh")
            .union(active_edges.select("group", "other", "fresh"))
            .union(active_nodes.select("group", "node", F.lit(False)))
        )
        members = materialize(
            candidates.groupBy("group", "node").agg(F.max("fresh").alias("fresh"))
        )
        node_attributes = materialize(
            nodes.join(active_nodes, "node").select("node", "vector", "bar")
        )
        tiles = assign_tiles(members, self.block_rows).join(node_attributes, "node")

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in rebatch_by_group(batches, TILE_KEY):
                yield from self._compare(batch, offsets)

        partitioned = tiles.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
        return partitioned.mapInArrow(compare_tiles, _EDGES_SCHEMA)

    def _compare(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each group's links or spanning edges, and top-k pairs that improve a neighbour list."""
        values, vector_offsets = flatten_with_offsets(batch["vector"])
        node_ids, cutoffs, is_new, block_ids = (
            batch[name].to_numpy(False) for name in ("node", "bar", "fresh", "block")
        )
        for rows, dimension in _groups_by_shape(offsets, np.diff(vector_offsets)):
            unit_vectors = normalize_vectors(values, vector_offsets[rows], dimension)
            left, right = rows[:, :, None], rows[:, None, :]
            is_cross_block = block_ids[left] != block_ids[right]
            should_compare = is_cross_block | ~is_cross_block.any(
                axis=(1, 2), keepdims=True
            )
            should_compare &= (is_new[left] | is_new[right]) & (left != right)
            cosine = np.where(
                should_compare,
                unit_vectors @ unit_vectors.transpose(0, 2, 1),
                _COSINE_SENTINEL,
            )
            kth = -min(self.neighbours, rows.shape[1])
            is_top_k = cosine >= np.partition(cosine, kth, axis=2)[:, :, kth, None]
            is_link = cosine >= self.threshold
            is_hub = is_link.sum(axis=2) > self.longest_list
            is_spanning = np.zeros_like(is_link)
            for group in np.flatnonzero(is_hub.any(axis=1)):
                is_spanning[group] = build_spanning_forest(
                    cosine[group] >= self._reach, is_hub[group]
                )
            mask = (
                is_link & ~is_hub[:, :, None]
                | is_spanning
                | is_top_k & (cosine > cutoffs[left])
            )
            group, src, dst = np.nonzero(mask)
            edges = [
                node_ids[rows[group, src]],
                node_ids[rows[group, dst]],
                cosine[mask],
                is_spanning[mask],
            ]
            yield pa.record_batch(edges, names=["node", "other", "cosine", "tie"])

    def _audit_outside_regions(
        self,
        nodes: DataFrame,
        links: DataFrame,
        sample_hash: Column,
        materialize: Materializer,
    ) -> _RecallAudit:
        """Audit disjoint samples until enough nodes have a true link or all have been sampled."""
        outside_nodes = nodes.filter(F.isnull("region"))
        num_buckets = max(1, -(-outside_nodes.count() // self.audit_nodes))
        num_linked, recall_sum, missed = 0, 0.0, []
        for bucket in range(num_buckets):
            audit = self._audit(
                outside_nodes.filter(F.pmod(sample_hash, num_buckets) == bucket),
                nodes,
                links,
                materialize,
            )
            num_linked = num_linked + audit.linked
            recall_sum = recall_sum + audit.found
            if audit.found < audit.linked or not missed:
                missed.append(audit.missed)
            if num_linked >= self.audit_evidence:
                break
        return _RecallAudit(num_linked, recall_sum, reduce(DataFrame.union, missed))

    def _audit(
        self,
        sample: DataFrame,
        nodes: DataFrame,
        links: DataFrame,
        materialize: Materializer,
    ) -> _RecallAudit:
        """Measure the recall of ``links`` for ``sample`` against an exact search of all ``nodes``."""
        sorted_sample = sample.toArrow().sort_by(
            [(name, "ascending") for name in _GROUP_KEYS]
        )
        if not len(sorted_sample):
            return _RecallAudit(
                0, 0.0, from_records(nodes.sparkSession, [], _EDGES_SCHEMA).drop("tie")
            )
        query_blocks = chain.from_iterable(
            map(_iter_vector_blocks, sorted_sample.combine_chunks().to_batches())
        )
        queries_by_key = {key: tuple(block) for key, block in query_blocks}
        broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries_by_key)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunk_size = max(1, MAX_CHUNK_ELEMENTS // self.audit_nodes)
            chunks = (
                batch[i : i + chunk_size]
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            )
            for key, block in chain.from_iterable(map(_iter_vector_blocks, chunks)):
                if key in broadcast_queries.value:
                    yield _find_exact_edges(
                        _VectorBlock(*broadcast_queries.value[key]),
                        block,
                        self.threshold,
                    )

        ground_truth = nodes.sortWithinPartitions(*_GROUP_KEYS).mapInArrow(
            search, _EXACT_EDGES_SCHEMA
        )
        found_links = links.withColumn("listed", F.lit(True))
        compared = materialize(
            ground_truth.join(found_links, ["node", "other"], "left")
        )
        broadcast_queries.destroy()
        is_missed = F.isnull("listed") & (F.col("node") != F.col("other"))
        recall = 1 - F.count_if(is_missed) / F.sum("links")
        node_recalls = compared.groupBy("node").agg(recall.alias("share"))
        num_linked, recall_sum = node_recalls.agg(F.count("*"), F.sum("share")).first()
        missed = compared.filter(is_missed).select("node", "other", "cosine")
        return _RecallAudit(num_linked, recall_sum or 0.0, missed)


def _find_exact_edges(
    queries: _VectorBlock, candidates: _VectorBlock, threshold: float
) -> pa.RecordBatch:
    """Return one row per link, aggregating each query's intra-region links into one self-loop."""
    cosine = queries.unit @ candidates.unit.T
    is_link = (cosine >= threshold) & (queries.nodes[:, None] != candidates.nodes)
    is_intra_region = is_link & (queries.regions[:, None] == candidates.regions)
    src, dst = np.nonzero(is_link & ~is_intra_region)
    counts = is_intra_region.sum(axis=1)
    self_loop_nodes = queries.nodes[counts > 0]
    columns = {
        "node": [queries.nodes[src], self_loop_nodes],
        "other": [candidates.nodes[dst], self_loop_nodes],
        "cosine": [cosine[src, dst], np.ones(len(self_loop_nodes))],
        "links": [np.ones_like(src), counts[counts > 0]],
    }
    return pa.record_batch(
        {name: np.concatenate(parts) for name, parts in columns.items()}
    )


def _groups_by_shape(
    offsets: np.ndarray, dimensions: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Batch groups of equal size and dimension into index matrices with one group per row."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    for size, dimension in sorted(
        set(zip(sizes.tolist(), dimensions[starts].tolist()))
    ):
        matching_starts = starts[(sizes == size) & (dimensions[starts] == dimension)]
        chunk_size = max(1, MAX_CHUNK_ELEMENTS // (size * max(size, dimension)))
        for i in range(0, len(matching_starts), chunk_size):
            yield matching_starts[i : i + chunk_size, None] + np.arange(size), dimension


def _iter_vector_blocks(batch: pa.RecordBatch) -> Iterator[tuple[tuple, _VectorBlock]]:
    """Yield ``((label, dimension), block)`` for each run of consecutive rows sharing that key."""
    values, vector_offsets = flatten_with_offsets(batch["vector"])
    offsets = group_offsets(batch, _GROUP_KEYS)
    nodes = batch["node"].to_numpy()
    regions = batch["region"].fill_null(batch["node"]).to_numpy()
    for start, stop in zip(offsets, offsets[1:]):
        label, dimension = (batch[name][start].as_py() for name in _GROUP_KEYS)
        unit_vectors = normalize_vectors(values, vector_offsets[start:stop], dimension)
        yield (label, dimension), _VectorBlock(
            nodes[start:stop], regions[start:stop], unit_vectors
        )
