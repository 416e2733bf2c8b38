import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import join_config_table, lookup_join, salted_join
from tallymill.operators.nested_lookup import nest_matches
from tests.support import assert_same_rows, max_partition_fraction, physical_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 0 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 6000, numPartitions=6).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(frame):
    """Return a lookup table with skewed join keys.

    Key 0 is hot on both sides. Key 7 is hot only here, due to duplicate rows. Nulls never match.
    """
    hot_key_rows = [
        *((0, f"v{i}") for i in range(60)),
        *[(7, "copy"), (None, "null")] * 200,
    ]
    return frame(
        [*hot_key_rows, *((key, "v") for key in range(300))], "key bigint, value string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert_same_rows(
        salted_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, "key", "full")


@pytest.mark.parametrize("hot_side", ["facts", "lookup"])
def test_distributes_hot_and_null_keys_across_partitions(
    spark, facts, setting, hot_side
):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.enabled", "false")
    uniform_df = spark.range(500).toDF("key")
    left_df, right_df = (
        (facts, uniform_df) if hot_side == "facts" else (uniform_df, facts)
    )
    assert max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup_join(left_df, right_df, "key", "left")) < 0.12


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_handles_single_row_lookup(facts, frame, how):
    lookup_df = frame([(0,)], "key bigint")
    assert_same_rows(
        salted_join(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_broadcasts_small_lookup_without_shuffling_facts(facts, lookup):
    plan = physical_plan(lookup_join(facts, lookup, "key", "left"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_broadcasts_overestimated_lookup_based_on_actual_size(spark, facts, setting):
    setting(BROADCAST_THRESHOLD_KEY, "20000")
    key_counts_df = spark.range(500_000).groupBy((F.col("id") % 3).alias("key")).count()
    assert "SortMergeJoin" in physical_plan(facts.join(key_counts_df, "key", "left"))
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(facts, key_counts_df, "key", "left")
    )


def test_broadcasts_config_table_only_when_small(spark, facts, lookup, setting):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    oversized_df = spark.range(5_000_000).toDF("key")
    assert "SortMergeJoin" not in physical_plan(join_config_table(facts, lookup, "key"))
    assert "SortMergeJoin" in physical_plan(
        join_config_table(facts, oversized_df, "key")
    )


def test_nest_matches_sorts_children_and_preserves_duplicates(frame):
    parents_df = frame(
        [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, id int"
    )
    matched = ((1, "c", None), (1, "b", "y"), (1, "b", "y"), (1, "a", "z"))
    unmatched = [(None, "n", "n"), (9, "u", "u")]
    children_df = frame(
        [*reversed(matched), *unmatched], "id int, note string, title string"
    )
    assert_same_rows(
        nest_matches(parents_df, children_df, "id", "children", ["title"]),
        [("a", 1, matched), ("a", 1, matched), ("b", 2, ()), ("c", None, ())],
    )
