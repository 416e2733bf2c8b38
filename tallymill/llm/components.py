"""Connected components of an edge list, using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a path of n nodes converges in about log n iterations.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.workspace import workspace
from tallymill.operators.joins import lookup_join
from tallymill.sources.scratch import materialize


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the minimum ``node`` in each row's component, given ``edges`` (node, other)."""
    with workspace(nodes.sparkSession) as checkpoint:
        endpoints = [
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("root"),
        ]
        directed_edges = (
            edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
        )
        star_edges = checkpoint(directed_edges.withColumn("moved", F.lit(True)))
        while not star_edges.filter("moved").isEmpty():
            star_edges = checkpoint(_small_star(_large_star(star_edges)))
        joined = lookup_join(nodes, star_edges.drop("moved"), "node", "left")
        return materialize(
            joined.withColumn("root", F.coalesce("root", "node")), "components"
        )


def with_component_ids(nodes: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum id per ``root``, or the row's id if ``root`` is null."""
    grouped = nodes.filter(F.col("root").isNotNull()).groupBy("root")
    components = grouped.agg(
        F.min(id_column).alias("component_id"), F.count("*").alias("members")
    )
    joined = lookup_join(
        nodes, components.filter("members > 1").drop("members"), "root", "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", id_column))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find with full path compression, returning each node's root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    parents = (
        edges.groupBy("node").agg(F.min("root").alias("parent")).toDF("root", "parent")
    )
    return lookup_join(edges.drop("moved"), parents, "root", "left").select(
        "node",
        F.coalesce("parent", "root").alias("root"),
        F.col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    is_min = F.col("root") == F.col("least")
    new_edges = edges.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    ).select(
        F.when(is_min, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | ~is_min).alias("moved"),
    )
    return new_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
