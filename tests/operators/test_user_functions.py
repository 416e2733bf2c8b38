import math

from pyspark.sql import functions as F

from tallymill.operators.map_reduce import Step, map_records, reduce_groups, run_steps
from tallymill.operators.row_functions import RowFunction, apply_row_functions
from tests.support import assert_same_rows


def test_row_functions_receive_none_for_null_and_nan(frame):
    df = frame([(0.5, 2**60 + 1), (math.nan, None), (None, 1)], "x float, n bigint")
    result_df = apply_row_functions(
        df,
        RowFunction(lambda x, n: repr((x, n)), ["x", "n"], "seen string"),
        RowFunction(
            lambda n: n and (n + 1, [n]), ["n"], "next bigint, alone array<bigint>"
        ),
    )
    assert_same_rows(
        result_df.drop("x", "n"),
        [
            (f"(0.5, {2**60 + 1})", 2**60 + 2, (2**60 + 1,)),
            ("(None, None)", None, None),
            ("(None, 1)", 2, (1,)),
        ],
    )


def test_each_step_reads_previous_step_output(frame):
    inverted_index_step = Step(
        mapper=lambda page, text: ((word, page) for word in text.split()),
        pairs="word string, page int",
        reducer=lambda word, pages: [(word, sorted(pages))],
        results="word string, pages array<int>",
    )
    group_by_pages_step = Step(
        mapper=lambda word, pages: [(pages, word)],
        pairs="pages array<int>, word string",
        reducer=lambda pages, words: [(" ".join(sorted(words)),)],
        results="words string",
    )
    pages_df = frame(
        [(1, "a b c"), (2, "b a"), (3, "")], "page int, text string"
    ).repartition(3)
    assert_same_rows(
        run_steps(pages_df, inverted_index_step, group_by_pages_step),
        [("a b",), ("c",)],
    )


def test_reducer_is_called_once_per_key_across_batches(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1D WHEN 1 THEN double('NaN') END AS key"
    pairs_df = spark.range(90_000).selectExpr(key_expr, "1 AS value")
    counts_df = reduce_groups(
        pairs_df, lambda key, values: [(str(key), sum(values))], "key string, n int"
    )
    assert_same_rows(counts_df, [("1.0", 30_000), ("nan", 30_000), ("None", 30_000)])


def test_reducer_can_stop_early_or_yield_nothing(spark):
    def emit_first_for_odd_key(key, values):
        if key % 2:
            yield key, next(values)

    pairs_df = spark.range(100).selectExpr("id % 4 AS key", "'v' AS value")
    assert_same_rows(
        reduce_groups(pairs_df, emit_first_for_odd_key, "key int, v string"),
        [(1, "v"), (3, "v")],
    )


def test_combiner_emits_one_pair_per_task_for_hot_key(spark):
    pairs_df = map_records(
        spark.range(0, 100_000, numPartitions=4),
        lambda _number: [("hot", 1)],
        "key string, n bigint",
        combiner=lambda _key, counts: [sum(counts)],
    )
    assert_same_rows(pairs_df.agg(F.count("*"), F.sum("n")), [(4, 100_000)])
