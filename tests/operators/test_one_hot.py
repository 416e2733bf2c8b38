import pytest

from tallymill.operators import one_hot
from tests.support import assert_same_rows

SCHEMA = "ticker string, sector string"
ROWS = [("A", "b.c"), ("A", "B c"), ("A", "b.c"), ("N", None), ("E", "")]


def test_sorts_categories_by_code_point_with_nulls_first(frame):
    df = frame(ROWS, SCHEMA)
    categories = one_hot.find_categories(df, "sector")
    assert categories == {"sector": [None, "", "B c", "b.c"]}
    assert_same_rows(
        one_hot.encode(df, "ticker", categories),
        [("A", (0, 0, 1, 1)), ("N", (1, 0, 0, 0)), ("E", (0, 1, 0, 0))],
    )


def test_ignores_unseen_categories_and_generates_unique_column_names(frame):
    categories = {"sector": ["B c", "b.c"]}
    encoded_df = one_hot.encode(
        frame([("A", "b.c"), ("Z", "new")], SCHEMA), "ticker", categories
    )
    wide_df = one_hot.expand_one_hot_columns(encoded_df, categories)
    assert wide_df.columns == ["ticker", "sector_0_b_c", "sector_1_b_c"]
    assert_same_rows(wide_df, [("A", 0, 1), ("Z", 0, 0)])


def test_too_many_categories_raises_instead_of_truncating(frame, setting):
    setting("spark.sql.pivotMaxValues", "3")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        one_hot.find_categories(frame(ROWS, SCHEMA), "sector")
