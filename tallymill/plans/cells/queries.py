"""Jobs and lookups for the geography cell table that run on a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.cells.bulk_load import GEOGRAPHY_LAYOUT, bulk_load
from tallymill.plans.cells.table import (
    open_cell_table,
    scan_cells_where,
    get_rows,
    merge_puts,
    scan_rows,
    scan_where,
)
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.scratch import new_scratch_folder
from tallymill.sources.tables import read_table


def cells_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography lines into a new cell table."""
    return _load_cell_table(spark, data_dir).read().drop("version")


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography lines into a new cell table, then upsert all puts."""
    table = _load_cell_table(spark, data_dir)
    merge_puts(table, read_table(spark, data_dir, "cell_puts"))
    return table.read()


def cells_get(
    spark: SparkSession, data_dir: str, row_keys: Sequence[str] = ("9",)
) -> DataFrame:
    """Return the current cells for ``row_keys``."""
    return get_rows(cells_upsert(spark, data_dir), row_keys)


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the table, pivoted to one column per family."""
    return scan_rows(cells_upsert(spark, data_dir), GEOGRAPHY_LAYOUT.columns)


def cells_scan_filter(
    spark: SparkSession, data_dir: str, city: str = "Vestomir"
) -> DataFrame:
    """Return the pivoted rows whose city equals ``city`` or is missing."""
    return scan_where(
        cells_upsert(spark, data_dir), GEOGRAPHY_LAYOUT.columns, "city", "", city
    )


def cell_table_session(
    spark: SparkSession,
    data_dir: str,
    row_keys: Sequence[str] = ("9",),
    city: str = "Vestomir",
) -> DataFrame:
    """Return cells from a get and a filtered scan of the stored table, before and after puts."""
    table = _load_cell_table(spark, data_dir)

    def run_get_and_scan(phase: str) -> DataFrame:
        cells_df = table.read()
        get_df = get_rows(cells_df, row_keys).withColumn("request", F.lit("get"))
        scan_df = scan_cells_where(cells_df, "city", "", city).withColumn(
            "request", F.lit("scan")
        )
        return get_df.unionByName(scan_df).select(
            F.lit(phase).alias("phase"), "request", *cells_df.columns
        )

    before_puts_df = run_get_and_scan("loaded")
    merge_puts(table, read_table(spark, data_dir, "cell_puts"))
    return before_puts_df.union(run_get_and_scan("updated"))


def _read_geo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_lines").filter(F.col("folder") == "geo")


def _load_cell_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    folder = new_scratch_folder(spark, "geography")
    table = open_cell_table(spark, f"{folder}/cells")
    bulk_load(
        table, _read_geo_lines(spark, data_dir), GEOGRAPHY_LAYOUT, f"{folder}/bad_lines"
    )
    return table
