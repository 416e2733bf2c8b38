"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every value."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

_MERGE_GROUPS = 1024
# The Theta sketch for distinct counts retains the 2 ** 14 smallest hashes.
_DISTINCT_PRECISION = 14


def group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group ``df`` by ``keys`` and a bucket of input partitions, for a partial sketch merge.

    A sketch takes a few hundred kilobytes. With a million partitions, merging all of a key's
    sketches in one task would bottleneck the job, so they are merged in two stages.
    """
    return df.groupBy(
        *keys, (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
    )


def estimate_distinct(
    df: DataFrame, keys: Sequence[str], count_col: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Return the exact row count and approximate distinct non-null counts, grouped by ``keys``.

    ``distinct_cols`` maps output names to input columns. Estimates are exact up to 16,384 values,
    have a standard error of 0.8% above that, and are unaffected by row order and duplicates.
    """
    # The sketch ignores empty strings, so hash each value first.
    hashes = {
        name: F.when(F.isnotnull(col), F.xxhash64(col))
        for name, col in distinct_cols.items()
    }
    partial_df = group_for_partial_merge(df, *keys).agg(
        F.count("*").alias(count_col),
        *(
            F.theta_sketch_agg(hashes[name], _DISTINCT_PRECISION).alias(name)
            for name in distinct_cols
        ),
    )
    merged_sketches = {
        name: F.theta_union_agg(name, _DISTINCT_PRECISION) for name in distinct_cols
    }
    return partial_df.groupBy(*keys).agg(
        F.zeroifnull(F.sum(count_col)).alias(count_col),
        *(
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in merged_sketches.items()
        ),
    )


def frequent_items(
    df: DataFrame, column: str, min_support: float, max_error: float
) -> DataFrame:
    """Find the values of ``column`` with a relative frequency of at least ``min_support``.

    Returns ``item``, ``estimate`` and the exact ``total``, with no false negatives. An estimate
    never undercounts, and overcounts by at most ``max_error * total``, so a value with a frequency
    below ``min_support - max_error`` is never reported.
    """
    if not 0 < max_error < min_support <= 1:
        raise ValueError("Expected 0 < error < share <= 1")
    # A frequent-items sketch with n slots has an error bound of 3.5 / n of the total, and only
    # reports values whose count is guaranteed to exceed that bound.
    tolerance = min(max_error, min_support / 4)
    sketch_size = math.ceil(3.5 / tolerance)
    max_candidates = math.ceil(1 / (min_support - tolerance))
    items_df = df.select(F.col(column).alias("item")).filter(F.col("item").isNotNull())
    partial_df = group_for_partial_merge(items_df).agg(
        F.expr(f"approx_top_k_accumulate(item, {sketch_size})").alias("sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return merged_df.select(estimates.alias("item", "estimate"), "total").filter(
        F.col("estimate") / F.col("total") >= min_support
    )
