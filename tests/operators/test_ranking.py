import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallymill.operators import ranking
from tallymill.operators.spreading import sort_evenly
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def values(spark):
    """Return a skewed DataFrame where half of the rows have the same value."""
    df = spark.range(0, 300_000, numPartitions=32)
    return df.selectExpr("if(id % 2 = 0, 5000, id * 7919 % 10007) AS value")


def test_row_numbers_are_consecutive_in_sort_order(values):
    expected = list(
        enumerate(sorted((value for (value,) in collect_rows(values)), reverse=True), 1)
    )
    assert (
        sorted(collect_rows(ranking.number_rows(values, "seq", [F.desc("value")])))
        == expected
    )


def test_row_numbering_skips_empty_partitions(spark):
    sparse_df = spark.range(0, 1000, numPartitions=10).filter(
        "id BETWEEN 250 AND 260 OR id > 990"
    )
    numbered_df = ranking.number_rows(sparse_df, "idx", start=0).select("idx")
    assert sorted(collect_rows(numbered_df)) == [(i,) for i in range(20)]


def test_row_numbering_is_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    flaky_df = spark.range(0, 1000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    numbered_df = ranking.number_rows(flaky_df, "idx", ["id"], start=0)
    assert_same_rows(numbered_df, [(i, i) for i in range(1000)])


def test_sort_evenly_distributes_duplicates_across_partitions(values):
    assert max_partition_fraction(sort_evenly(values, "value")) < 0.25


def test_numbers_rows_within_each_group(frame):
    expected = [("hot", -i, i) for i in range(2500)] + [
        ("", 0, 0),
        ("", 0, 1),
        ("x", 7, 0),
    ]
    df = frame([row[:2] for row in expected], "key string, n int")
    assert_same_rows(
        ranking.number_rows_per_group(df, "key", "copy", [F.desc("n")]), expected
    )


def test_group_numbering_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.files.maxPartitionBytes", "4m")
    numbered_df = ranking.number_rows_per_group(
        spark.range(2_000_000).selectExpr("1 AS n"), "n", "copy"
    )
    summary_df = numbered_df.agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert collect_rows(summary_df) == [(2_000_000, 2_000_000, 0, 1_999_999)]
    assert max_partition_fraction(numbered_df) < 0.2


def test_ties_share_a_rank_and_leave_a_gap(frame):
    scores_df = frame(
        [("a", 5), ("b", 9), ("c", 9), ("d", 1)], "name string, score int"
    )
    ranked_df = ranking.rank_descending(scores_df, "score")
    assert_same_rows(ranked_df, [("b", 9, 1), ("c", 9, 1), ("a", 5, 3), ("d", 1, 4)])


def test_top_k_avoids_global_sort(values):
    top_df = ranking.top_k(values, 2, [F.desc("value")])
    assert "TakeOrderedAndProject" in physical_plan(top_df)
    assert collect_rows(top_df) == [(1, 10006), (2, 10006)]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = ranking.top_k_per_group(df, ["key"], 1, [F.desc("id")])
    assert "row_number(), 1, Partial" in physical_plan(top_df)
    assert_same_rows(top_df, [(0, 98, 1), (1, 99, 1)])
