"""Distribute the pairwise comparisons of oversized groups across tasks, covering every pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join

TILE_KEY = ("group", "tile")


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``, ``partner`` (the paired block) and ``tile`` to distinct (group, node) rows.

    Each group is hash-partitioned into blocks of about ``block_rows`` nodes. Each pair of blocks
    forms a tile, and rows are replicated to every tile that includes their block. Most groups have
    a single block and a single tile.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    joined = lookup_join(
        members, block_counts.filter("blocks > 1"), "group", "left"
    ).fillna({"blocks": 1})
    replicated = joined.select(
        "*",
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    tile_id = F.least("block", "partner") * F.col("blocks") + F.greatest(
        "block", "partner"
    )
    return replicated.withColumn("tile", tile_id).drop("blocks")
