"""Cell table operations. A cell is a ``value`` keyed by ``row_key``, ``family`` and ``qualifier``.

Its ``version`` is the timestamp of the put that wrote it, or null if it came from a bulk load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.scratch import unique_name
from tallymill.sources.tables import CELL_PUTS_SCHEMA

CELL_KEY = ("row_key", "family", "qualifier")


def current_cells(writes: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest write for each cell, by highest version, then ``tie_breakers``, then value.

    Puts take precedence over bulk-loaded values. Duplicates and arrival order have no effect.
    """
    latest = F.max(F.struct("version", *tie_breakers, "value")).alias("winner")
    return (
        writes.groupBy(*CELL_KEY)
        .agg(latest)
        .select(*CELL_KEY, "winner.value", "winner.version")
    )


def open_cell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the cell table at ``path``, sorted by row key so that lookups skip most files."""
    return KeyedTable(spark, path, CELL_PUTS_SCHEMA, current_cells, sort_by=CELL_KEY)


def merge_puts(table: KeyedTable, puts_df: DataFrame) -> None:
    """Upsert ``puts_df`` into ``table``. The operation is atomic and idempotent."""
    table.upsert(puts_df, unique_name("puts"))


def get_rows(cells_df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """Return all cells for ``row_keys``."""
    return cells_df.filter(F.col("row_key").isin(list(row_keys)))


def scan_rows(cells_df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Pivot cells to one row per row key, with a column for each family's unqualified cell."""
    return cells_df.groupBy("row_key").agg(*_family_columns(families))


def scan_where(
    cells_df: DataFrame,
    families: Sequence[str],
    family: str,
    qualifier: str,
    value: str,
    keep_missing: bool = True,
) -> DataFrame:
    """Return the rows of :func:`scan_rows` whose ``family:qualifier`` cell equals ``value``.

    Rows without that cell are also included, unless ``keep_missing`` is False.
    """
    filter_col = _cell_value(family, qualifier).alias("_tested")
    pivoted_df = cells_df.groupBy("row_key").agg(*_family_columns(families), filter_col)
    return pivoted_df.filter(
        F.coalesce(F.col("_tested") == value, F.lit(keep_missing))
    ).drop("_tested")


def scan_cells_where(
    cells_df: DataFrame,
    family: str,
    qualifier: str,
    value: str,
    keep_missing: bool = True,
) -> DataFrame:
    """Return all cells, across families and qualifiers, for the rows :func:`scan_where` selects."""
    filter_cells_df = cells_df.filter(
        (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    is_match = F.col("value") == value
    keys_df = filter_cells_df.filter(~is_match if keep_missing else is_match).select(
        "row_key"
    )
    return lookup_join(
        cells_df, keys_df, "row_key", "left_anti" if keep_missing else "left_semi"
    )


def _family_columns(families: Sequence[str]) -> list[Column]:
    return [_cell_value(family, "").alias(family) for family in families]


def _cell_value(family: str, qualifier: str) -> Column:
    is_target_cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max(F.when(is_target_cell, F.col("value")))
