"""One-hot encoding with category lists that can be saved and reused."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each string column to its categories, in indicator order. None represents null.
Categories = dict[str, list[str | None]]


def find_categories(df: DataFrame, *columns: str) -> Categories:
    """Return the distinct values of each string column, sorted by code point with null first.

    Each value becomes a column, so exceeding ``spark.sql.pivotMaxValues`` raises ``ValueError``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.unpivot([], list(columns), "column", "value")
        .distinct()
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(
            f"{columns} have more than spark.sql.pivotMaxValues ({max_values}) categories"
        )
    rows.sort(key=lambda row: (row.value is not None, row.value or ""))
    return {name: [row.value for row in rows if row.column == name] for name in columns}


def encode(df: DataFrame, key: str, categories: Categories) -> DataFrame:
    """Return one row per ``key`` with ``<column>_flags`` arrays holding 1 for each category present.

    Values not in ``categories`` are ignored.
    """
    flags = [
        _flags(name, values).alias(f"{name}_flags")
        for name, values in categories.items()
    ]
    return df.groupBy(key).agg(*flags)


def one_hot_column_names(column: str, values: list[str | None]) -> list[str]:
    """Build a column name per category. The index disambiguates values that differ only in case."""
    slugs = (re.sub(r"\W+", "_", str(value)).strip("_").lower() for value in values)
    return [f"{column}_{index}_{slug}" for index, slug in enumerate(slugs)]


def expand_one_hot_columns(encoded_df: DataFrame, categories: Categories) -> DataFrame:
    """Replace each flag array from :func:`encode` with one column per category."""
    indicators = [
        f"`{column}_flags`[{index}] AS `{name}`"
        for column, values in categories.items()
        for index, name in enumerate(one_hot_column_names(column, values))
    ]
    return encoded_df.selectExpr("*", *indicators).drop(
        *(f"{name}_flags" for name in categories)
    )


def _flags(column: str, values: list[str | None]) -> Column:
    categories = F.lit(values).cast("array<string>")
    observed = F.collect_set(
        F.when(F.array_contains(categories, F.col(column)), F.col(column))
    )
    has_null = F.bool_or(F.col(column).isNull())
    return F.transform(
        categories,
        lambda value: F.coalesce(F.array_contains(observed, value), has_null).cast(
            "int"
        ),
    )
