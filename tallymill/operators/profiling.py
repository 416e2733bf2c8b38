"""Column profiling. Each profile scans the table once and returns one row per column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallymill.functions.numbers import measurement
from tallymill.operators.sketches import group_for_partial_merge
from tallymill.sources.records import from_records

# This size keeps the normalized rank error within 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute ``non_null``, ``distinct_values``, ``top_value`` and ``top_count`` per string column.

    Distinct counts are exact. Ties for the most frequent value resolve to the smallest.
    """
    columns = _columns_of_type(df, StringType)
    unpivoted = _with_null_placeholders(
        df.unpivot([], columns, "column_name", "value"), columns
    )
    counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("value").alias("rows")
    )
    most_frequent = F.min(F.struct((-F.col("rows")).alias("rarity"), "value"))
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("non_null"),
        F.count("value").alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        F.max(F.nullifzero("rows")).alias("top_count"),
    )


def summarize_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and approximate quartiles per numeric column.

    Nulls and NaNs are ignored. Quartiles are actual column values with a rank error well under
    0.1%, and may differ between runs. All other statistics are exact.
    """
    columns = _columns_of_type(df, NumericType)
    numeric_df = df.select(*(measurement(name).alias(name) for name in columns))
    unpivoted = _with_null_placeholders(
        numeric_df.unpivot([], columns, "column_name", "value"), columns
    )
    partial_stats = group_for_partial_merge(unpivoted, "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("part_mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    # Partial sums of squared deviations are additive once re-centered on the overall column mean.
    n = F.col("n")
    column_window = Window.partitionBy("column_name")
    total = F.sum(n * F.col("part_mean")).over(column_window)
    partial_stats = partial_stats.withColumn(
        "mean", F.try_divide(total, F.sum(n).over(column_window))
    )
    sum_of_squares = F.sum(
        n * (F.col("variance") + (F.col("part_mean") - F.col("mean")) ** 2)
    )
    sketch = F.when(
        F.sum(n) > 0, F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    )
    return partial_stats.groupBy("column_name").agg(
        F.sum(n).alias("value_count"),
        F.max("mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev"),
        F.min("min").alias("min"),
        *(
            F.kll_sketch_get_quantile_double(sketch, F.lit(percentile / 100)).alias(
                f"p{percentile}"
            )
            for percentile in (25, 50, 75)
        ),
        F.max("max").alias("max"),
    )


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _with_null_placeholders(df: DataFrame, columns: list[str]) -> DataFrame:
    """Append a null value for each column so that empty input still produces profile rows."""
    placeholders = [(name, None) for name in columns]
    return df.union(from_records(df.sparkSession, placeholders, df.schema.toNullable()))
