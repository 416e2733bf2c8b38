"""Check that approximate reports stay within their documented error bounds."""

import bisect
import statistics

import pytest
from pyspark.sql import functions as F

from tallymill.operators.profiling import summarize_numeric_columns
from tallymill.operators.sketches import estimate_distinct
from tallymill.plans.corpus import queries as corpus
from tallymill.plans.corpus.duckdb_sql import WORD_COUNTS
from tallymill.plans.logs import queries as logs
from tallymill.plans.logs.duckdb_sql import EXACT_DAILY_ACTIVE_USERS
from tallymill.plans.markets import queries as markets
from tallymill.plans.markets.duckdb_sql import EXACT_DISTINCT_COUNTS
from tests.support import assert_matches_sql, collect_rows, sql_rows


def test_small_distinct_counts_are_exact(spark, data_dir):
    active_users_df = logs.approx_daily_active_users(spark, data_dir)
    assert_matches_sql(active_users_df, data_dir, EXACT_DAILY_ACTIVE_USERS)
    indicators_df = markets.approx_market_indicators(spark, data_dir)
    assert_matches_sql(indicators_df, data_dir, EXACT_DISTINCT_COUNTS)


def test_large_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_counts(df):
        return tuple(estimate_distinct(df, [], "rows", {"ids": "id"}).first())

    ids_df = spark.range(0, 400_000, numPartitions=1).select(F.col("id").cast("string"))
    row_count, distinct_count = estimate_counts(ids_df)
    assert (row_count, distinct_count) == (400_000, pytest.approx(400_000, rel=0.03))
    assert estimate_counts(ids_df.union(ids_df).repartition(7)) == (
        800_000,
        distinct_count,
    )


def test_all_frequent_words_are_returned_with_counts_within_tolerance(spark, data_dir):
    exact_counts = dict(sql_rows(data_dir, WORD_COUNTS))
    total = sum(exact_counts.values())
    estimates = collect_rows(corpus.approx_frequent_words(spark, data_dir))
    frequent_words = {
        word for word, count in exact_counts.items() if count >= total / 1000
    }
    assert frequent_words <= {row[0] for row in estimates}
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= total / 2000
        assert 0 <= estimate - exact_counts[word] <= total / 2000


def test_summary_stats_are_exact_except_for_approximate_quartiles(spark, data_dir):
    summaries = collect_rows(markets.quote_summary_stats(spark, data_dir))
    assert len(summaries) == 15
    for column, count, mean, stddev, min_value, *quartiles, max_value in summaries:
        query = f"SELECT {column}::DOUBLE AS v FROM option_quotes WHERE NOT isnan(v) ORDER BY v"
        values = [value for (value,) in sql_rows(data_dir, query)]
        assert count == len(values)
        if not values:
            assert {mean, stddev, min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values[0], values[-1])
        assert (mean, stddev) == pytest.approx(
            (statistics.fmean(values), statistics.stdev(values))
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect.bisect_left(values, quartile) + 1
            max_rank = bisect.bisect(values, quartile)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_quartiles_are_within_tolerance_when_input_exceeds_sketch_size(spark):
    count = 3_000_000
    values_df = spark.range(0, count, numPartitions=16).selectExpr(
        f"id * 7919 % {count} AS value"
    )
    summary = summarize_numeric_columns(values_df).first()
    quartiles = summary.p25, summary.p50, summary.p75
    assert quartiles == pytest.approx(
        (0.25 * count, 0.5 * count, 0.75 * count), abs=count / 1000
    )
    assert summary.stddev == pytest.approx((count * (count + 1) / 12) ** 0.5, rel=1e-9)
