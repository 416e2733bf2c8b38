"""Quote counts and traded volume per option."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import measurement
from tallymill.session import run_concurrently
from tallymill.sources.catalog import Database
from tallymill.sources.scratch import materialize

TOTALS_SCHEMA = "option_symbol string, counts bigint, volume double"
# Maps each result table to the name and data type of its metric column.
RESULT_TABLES = {
    "option_counts": ("counts", "bigint"),
    "option_volumes": ("volume", "double"),
}


def compute_contributions(quotes: DataFrame) -> DataFrame:
    """Return each quote's contribution to its option's count and volume totals."""
    unit_count = F.lit(1).cast("bigint").alias("counts")
    return quotes.select(
        "option_symbol", unit_count, measurement("volume").alias("volume")
    )


def add_up(parts: DataFrame) -> DataFrame:
    """Aggregate per-quote contributions, previous totals or both into one row per option."""
    return parts.groupBy("option_symbol").agg(
        F.sum("counts").alias("counts"), F.sum("volume").alias("volume")
    )


def store_totals(database: Database, quotes_table: str) -> DataFrame:
    """Rebuild both result tables from one scan of ``quotes_table`` and return them joined."""
    totals = materialize(
        add_up(compute_contributions(database.spark.table(quotes_table))), "totals"
    )

    def rebuild_table(table: str) -> DataFrame:
        metric_col, dtype = RESULT_TABLES[table]
        schema = f"option_symbol string, {metric_col} {dtype}"
        database.rebuild(table, schema, totals.select("option_symbol", metric_col))
        return database.read(table)

    rebuild_tasks = (partial(rebuild_table, table) for table in RESULT_TABLES)
    counts, volumes = run_concurrently(database.spark, *rebuild_tasks)
    join_condition = counts["option_symbol"].eqNullSafe(volumes["option_symbol"])
    return counts.join(volumes, join_condition).drop(volumes["option_symbol"])
