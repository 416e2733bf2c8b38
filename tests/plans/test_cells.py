import pytest

from tallymill.plans.cells.bulk_load import LineLayout, bulk_load
from tallymill.plans.cells.table import (
    open_cell_table,
    get_rows,
    merge_puts,
    scan_where,
)
from tests.support import assert_same_rows

LAYOUT = LineLayout(("city", "geo:zip"), separator="|")


@pytest.fixture
def cells(spark, tmp_path):
    return open_cell_table(spark, str(tmp_path / "cells"))


@pytest.fixture
def load(cells, table, tmp_path):
    def load_lines(*lines):
        lines_df = table(
            "flat_lines", [("geo", "f", *entry) for entry in enumerate(lines, 1)]
        )
        return bulk_load(cells, lines_df, LAYOUT, str(tmp_path / "bad"))

    return load_lines


def test_malformed_lines_are_counted_and_quarantined(spark, cells, load, tmp_path):
    malformed = ["|no key", "no separator", "1|too|many|fields"]
    assert load("1|a,b|7", "1|", *malformed) == 3
    assert_same_rows(
        cells.read(), [("1", "city", "", "", None), ("1", "geo", "zip", "7", None)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("line"), list(zip(malformed))
    )


def test_bulk_load_overwrites_earlier_loads_but_not_puts(cells, load, table):
    put = ("1", "city", "", "Put", 5)
    load("1|Old|9")
    for _ in range(2):
        merge_puts(cells, table("cell_puts", [put]))
        load("1|Reloaded|1")
        assert_same_rows(cells.read(), [put, ("1", "geo", "zip", "1", None)])


def test_lookups_and_scans(table):
    records = [
        ("9", "city", "", "A", 1),
        ("90", "city", "", "", 1),
        ("09", "ip", "", "x", 1),
    ]
    cells = table("cell_puts", records)
    assert_same_rows(get_rows(cells, ["9", "9", "unknown"]), records[:1])
    assert_same_rows(
        scan_where(cells, ["ip"], "city", "", "A"), [("9", None), ("09", "x")]
    )
    assert_same_rows(
        scan_where(cells, ["ip"], "city", "", "A", keep_missing=False), [("9", None)]
    )
