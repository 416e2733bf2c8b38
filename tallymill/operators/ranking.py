"""Global row numbering and ranking without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.spreading import sort_evenly
from tallymill.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_POSITION_COL = "_place"
# monotonically_increasing_id puts the row index in this many low bits and the partition ID above.
_ROW_BITS = 33


def top_k(
    df: DataFrame, k: int, order_by: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked from 1. Each task emits only its top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: SortOrder,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark keeps only ``k`` rows per group and task before the shuffle, as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def number_rows(
    df: DataFrame, output_col: str, order_by: SortOrder = (), start: int = 1
) -> DataFrame:
    """Prepend consecutive row numbers to ``df`` as ``output_col``.

    Rows are range-partitioned, sorted, indexed within each partition and materialized, so numbers
    are stable across task retries. Per-partition counts then give each partition's starting offset.
    Without ``order_by``, the order is arbitrary and the rows are not shuffled.
    """
    sorted_df = sort_evenly(df, *order_by) if order_by else df
    indexed_df = materialize(
        sorted_df.withColumn(_POSITION_COL, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(_POSITION_COL, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    # One string literal is cheap to plan even with a million partitions, unlike one literal each.
    partition_offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )[partition_id]
    local_index = F.col(_POSITION_COL).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.select(
        (partition_offset + local_index).alias(output_col), "*"
    ).drop(_POSITION_COL)


def number_rows_per_group(
    df: DataFrame, key: str, output_col: str, order_by: SortOrder = ()
) -> DataFrame:
    """Add ``output_col``, a 0-based row number within each non-null ``key``, sorted by ``order_by``.

    Unlike a window function, this distributes a hot key across multiple tasks.
    """
    # A materialized row ID breaks all ties, so even identical rows can span range partitions.
    indexed_df = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "unnumbered"
    )
    numbered = number_rows(indexed_df, output_col, [key, *order_by, "_serial"])
    group_stats = numbered.groupBy(key).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("_rows")
    )
    joined = lookup_join(
        numbered, group_stats.filter("_rows > 1").drop("_rows"), key, "left"
    )
    return joined.select(
        *df.columns,
        (F.col(output_col) - F.coalesce("_first", output_col)).alias(output_col)
    )


def rank_descending(
    df: DataFrame, score_col: str, output_col: str = "rank"
) -> DataFrame:
    """Rank rows by descending ``score_col``, like SQL ``RANK``. Scores must not be null."""
    numbered = number_rows(df, output_col, [F.desc(score_col)])
    score_ranks = numbered.groupBy(score_col).agg(F.min(output_col).alias(output_col))
    return lookup_join(numbered.drop(output_col), score_ranks, score_col).select(
        *df.columns, output_col
    )


def value_counts(
    df: DataFrame, keys: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Count rows per distinct combination of ``keys``, treating null as a distinct value."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))
