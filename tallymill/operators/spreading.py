"""Partition sizing and salting to balance skewed data across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType

_SALT_COL = "_spread"
_MIN_BYTES_PER_TASK = 256 << 10
# A table with a small size estimate may still contain many highly compressed rows.
_MIN_TASKS = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(df: DataFrame) -> int:
    """Return a task count for the estimated size of ``df``, capped at the shuffle partitions."""
    size_based_tasks = max(estimated_bytes(df) // _MIN_BYTES_PER_TASK, _MIN_TASKS)
    return min(size_based_tasks, shuffle_partitions(df.sparkSession))


def row_salt(df: DataFrame) -> Column:
    """Return a salt that separates rows with the same key, and duplicates in different partitions.

    The salt hashes the row with its partition ID. Unlike a random salt it does not depend on row
    order, so a retried task sends every row to the same partition as the first attempt. Floats
    are excluded for the same reason: a sum's last digits can change when it is recomputed.
    """
    deterministic_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FloatType | DoubleType)
    ]
    return F.xxhash64(F.spark_partition_id(), *deterministic_cols)


def sort_evenly(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort ``df`` globally into evenly sized partitions, salting hot keys across several."""
    # Set the partition count explicitly: AQE coalesces partitions by compressed size, and would
    # put the duplicates of a hot row, which compress to almost nothing, back into one task.
    num_partitions = task_count(df)
    salted_df = df.withColumn(_SALT_COL, row_salt(df)).repartitionByRange(
        num_partitions, *sort_cols, _SALT_COL
    )
    return salted_df.drop(_SALT_COL).sortWithinPartitions(*sort_cols)
