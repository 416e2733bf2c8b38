"""User-supplied SQL queries over DataFrames."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import quote_identifier


def run_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: dict[str, Any] | None = None,
) -> DataFrame:
    """Run ``query`` against the named ``tables``, binding ``parameters`` to ``:name`` markers.

    Tables are exposed as query-scoped CTEs, so no session views are replaced or left behind.
    """
    if not tables:
        return spark.sql(query, parameters)
    dfs_by_placeholder = {
        f"table{index}": df for index, df in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{_escape_braces(quote_identifier(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs_by_placeholder, strict=True)
    )
    body = _escape_braces(query).rstrip().removesuffix(";")
    return spark.sql(f"WITH {ctes} (\n{body}\n)", parameters, **dfs_by_placeholder)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
