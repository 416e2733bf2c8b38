import pytest

from tallymill.operators.nested import flatten_structs, find_populated_paths, unnest
from tests.support import assert_same_rows, collect_rows


def test_flattens_structs_one_level_and_appends_fields(frame):
    df = frame(
        [((1, (2,)), [3], "x"), (None, None, "y")],
        "s struct<`a.b`: int, t: struct<c: int>>, numbers array<int>, `odd.name` string",
    )
    flattened_df = flatten_structs(df)
    assert flattened_df.columns == ["numbers", "odd.name", "s_a.b", "s_t"]
    assert collect_rows(flattened_df) == [((3,), "x", 1, (2,)), (None, "y", None, None)]
    assert flatten_structs(df, "p").columns == ["numbers", "odd.name", "p_a.b", "p_t"]


@pytest.mark.parametrize(
    ("schema", "prefix"),
    [("S_A int, s struct<a: int>", None), ("s struct<a: int>, t struct<a: int>", "s")],
)
def test_rejects_column_name_collisions(frame, schema, prefix):
    with pytest.raises(ValueError, match="s_a"):
        flatten_structs(frame([], schema), prefix)


def test_unnesting_two_arrays_returns_cartesian_product(frame):
    df = frame([([1, 2], [3, 4]), ([], [5]), ([6], None)], "a array<int>, b array<int>")
    assert_same_rows(unnest(df, "a", "b"), [(1, 3), (1, 4), (2, 3), (2, 4)])


def test_populated_paths_exclude_always_null_or_empty_fields(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"n": null, "none": [], "o": {}, "deep": [[{"x": "1", "y": null}]]}\n{"count": 2}\n'
    )
    populated_paths = find_populated_paths(spark.read.json(str(tmp_path)))
    assert_same_rows(populated_paths, [("count", "bigint"), ("deep[][].x", "string")])
