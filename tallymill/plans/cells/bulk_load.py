"""Bulk loading of delimited lines into a cell table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import literal_pattern
from tallymill.operators.filters import filter_computed
from tallymill.plans.cells.table import current_cells
from tallymill.session import run_concurrently
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.scratch import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineLayout:
    """The layout of a delimited line: a row key followed by one field per entry in ``columns``.

    Each entry is ``family`` or ``family:qualifier``. Quotes are treated as literal characters.
    Missing trailing fields produce no cells.
    """

    columns: tuple[str, ...]
    separator: str = ","

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Split each line into ``fields`` and flag valid lines with ``is_good``.

        A valid line has a non-empty row key, at least one value and no extra fields.
        """
        fields = F.col("fields")
        is_valid = (fields[0] != "") & F.size(fields).between(2, len(self.columns) + 1)
        split_df = lines_df.withColumn(
            "fields", F.split("line", literal_pattern(self.separator))
        )
        return split_df.withColumn("is_good", is_valid)


GEOGRAPHY_LAYOUT = LineLayout(
    ("city", "provcode", "provname", "regcode", "regname", "postcode", "salekey", "ip")
)


def parse_cells(lines_df: DataFrame, layout: LineLayout) -> DataFrame:
    """Parse valid lines into cells, keeping each cell's last value by file name and line number."""

    def build_cell(index: int, column: str) -> Column:
        family, _, qualifier = column.partition(":")
        value = F.get("fields", index)
        sort_key = F.when(value.isNotNull(), F.struct("file_name", "line_no"))
        return F.struct(
            F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"),
            F.max_by(value, sort_key).alias("value"),
        )

    # Aggregate lines before exploding them into cells, so each row key is shuffled once.
    valid_df = filter_computed(layout.split(lines_df), F.col("is_good"))
    cells = F.array(
        *(build_cell(i, column) for i, column in enumerate(layout.columns, start=1))
    )
    grouped_df = valid_df.groupBy(F.col("fields")[0].alias("row_key")).agg(
        cells.alias("cells")
    )
    cells_df = grouped_df.select(
        "row_key", F.inline("cells"), F.lit(None).cast("bigint").alias("version")
    )
    return cells_df.dropna(subset="value")


def bulk_load(
    table: KeyedTable, lines_df: DataFrame, layout: LineLayout, quarantine_path: str
) -> int:
    """Load ``lines_df`` into ``table``, quarantine invalid lines and return the invalid count.

    Loaded cells overwrite those from previous loads, but never those written by a put.
    """
    cells_df = parse_cells(lines_df, layout)
    if not table.is_new():
        existing_df = table.read().withColumn("load", F.lit(0))
        cells_df = current_cells(
            existing_df.unionByName(cells_df.withColumn("load", F.lit(1))), "load"
        )
    invalid_df = filter_computed(layout.split(lines_df), ~F.col("is_good")).select(
        *lines_df.columns
    )
    _, invalid_count = run_concurrently(
        table.spark,
        lambda: table.replace(cells_df, "load"),
        lambda: write_table(invalid_df, quarantine_path).count(),
    )
    logger.info("Set %d bad lines aside in %s", invalid_count, quarantine_path)
    return invalid_count
