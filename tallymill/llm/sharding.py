"""Stratified sharding that preserves the corpus's source mix by proportional interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import number_rows
from tallymill.sources.folders import replace_output


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous row index within each shard.

    Rows in each stratum are shuffled by a seeded hash of ``doc_id``, and row i of n gets the
    fractional rank (i + 1/2) / n. Sorting by this rank spreads each stratum evenly, so every shard
    and every range of slots matches the overall distribution. Shard sizes differ by at most one row.

    Null is treated as its own stratum, and rank ties are broken by stratum. Rows with duplicate or
    null ids each get a slot, but their relative order is nondeterministic. Both sorts are
    distributed across all tasks regardless of stratum skew. They shuffle every column, so select
    only the columns you need.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    hashed = docs.select(
        F.col(stratify_by).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.struct("*").alias("row"),
    )
    shuffled = number_rows(hashed, "number", ["stratum", "draw"], start=0)
    # Wrap the join key in a struct to make it null-safe, so the null stratum also matches.
    keyed = shuffled.withColumn("key", F.struct("stratum"))
    strata = keyed.groupBy("key").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    fraction = (F.col("number") - F.col("first") + 0.5) / F.col("size")
    ranked = lookup_join(keyed, strata, "key").select(
        fraction.alias("fraction"), "number", "row"
    )
    interleaved = number_rows(ranked, "place", ["fraction", "number"], start=0)
    num_rows = max(1, shuffled.count())
    sharded = interleaved.withColumn(
        "shard", F.expr(f"place * {num_shards} div {num_rows}L")
    )
    slot = F.col("place") - F.expr(
        f"(shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
    )
    input_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return sharded.select(*input_cols, F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    stratify_by: str = "source",
) -> None:
    """Write Parquet partitioned by shard (``shard=<n>``), with a range of slots in each file."""
    sharded = assign_shards(docs, num_shards, seed, stratify_by)
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    replace_output(sorted_df, path, partition_by="shard")
