"""Filters on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but evaluate each referenced column only once.

    Predicate pushdown inlines the expression of every referenced column, which repeats the whole
    parse for a parsed column. Exploding zero or one element keeps the same rows and is not pushed
    down. Use a regular filter for stored columns.
    """
    singleton_if_matched = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_if_matched)).drop("_kept")
