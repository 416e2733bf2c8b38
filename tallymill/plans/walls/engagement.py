"""Engagement reports over flattened posts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import split_at_spaces
from tallymill.functions.times import utc_day
from tallymill.operators.ranking import number_rows, top_k, value_counts
from tallymill.plans.walls.dumps import COUNTERS


def get_top_posts(posts_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` posts for each counter, breaking ties by earliest post."""
    tiebreakers = [
        F.asc_nulls_last("posted_at"),
        F.asc_nulls_last("text"),
        *map(F.desc, COUNTERS),
    ]

    def rank_by_metric(metric: str) -> DataFrame:
        # Drop nulls after ranking so all three rankings share one scan and one shuffle.
        ranked_df = top_k(posts_df, limit, [F.desc(metric), *tiebreakers]).dropna(
            subset=metric
        )
        return ranked_df.select(F.lit(metric).alias("metric"), "*")

    return reduce(DataFrame.union, map(rank_by_metric, COUNTERS))


def build_time_series(posts_df: DataFrame) -> DataFrame:
    """Return each post's counters with a chronological row number, ``seq``."""
    columns = ["posted_at", "likes", "reposts", "comments"]
    return number_rows(posts_df.select(*columns), "seq", columns)


def sum_by_weekday(posts_df: DataFrame) -> DataFrame:
    """Sum each counter by UTC weekday (1 = Sunday, 7 = Saturday)."""
    weekday = F.dayofweek(utc_day(F.col("posted_at"))).alias("weekday")
    return posts_df.groupBy(weekday).agg(
        *(F.sum(name).alias(name) for name in COUNTERS)
    )


def compute_correlation_with_likes(posts_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of likes with reposts and with comments.

    The correlation is null if either column is constant.
    """
    structs = [
        F.struct(
            F.lit(name).alias("counter"),
            F.regr_count(name, "likes").alias("posts"),
            # In ANSI mode, Spark's built-in corr raises an error if either column is constant.
            F.try_divide(
                F.regr_sxy(name, "likes"),
                F.sqrt(F.regr_sxx(name, "likes") * F.regr_syy(name, "likes")),
            ).alias("correlation"),
        )
        for name in ("reposts", "comments")
    ]
    return posts_df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def compute_word_frequencies(
    posts_df: DataFrame, min_length: int = 4, min_count: int = 50, max_count: int = 1000
) -> DataFrame:
    """Count words for a word cloud, filtering by minimum length and frequency range."""
    words_df = posts_df.select(F.explode(split_at_spaces(F.col("text"))).alias("word"))
    counts_df = value_counts(
        words_df.filter(F.length("word") >= min_length), ["word"], "occurrences"
    )
    return counts_df.filter(F.col("occurrences").between(min_count, max_count))
