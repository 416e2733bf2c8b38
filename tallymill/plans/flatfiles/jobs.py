"""Count and top-N jobs. Inputs are lines without headers; ``output_path`` is overwritten."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.functions.text import empty_to_null
from tallymill.operators.ranking import top_k, value_counts
from tallymill.plans.flatfiles import records
from tallymill.sources.scratch import write_table
from tallymill.sources.text_files import read_key_values, write_key_values

logger = logging.getLogger(__name__)


def write_rating_histogram(lines: DataFrame, output_path: str) -> DataFrame:
    """Write and return the number of reviews per rating."""
    return _write_counts(records.reviews(lines), "rating", "reviews", output_path)


def write_games_per_platform(lines: DataFrame, output_path: str) -> DataFrame:
    """Write and return the number of games per platform."""
    return _write_counts(records.games(lines), "platform", "games", output_path)


def write_top_games_in_japan(
    lines: DataFrame, output_path: str, limit: int = 5
) -> DataFrame:
    """Write and return the top game records by sales in Japan."""
    order_by = [
        F.desc("jp_sales"),
        F.asc_nulls_last("name"),
        F.asc_nulls_last("platform"),
    ]
    return write_table(
        top_k(records.games(lines), limit, order_by).dropna(subset="jp_sales"),
        output_path,
    )


def top_coins(lines: DataFrame, output_path: str, limit: int = 10) -> DataFrame:
    """Write and return the top coin records by volume, logging the count of invalid volumes."""
    skip_metrics = Observation()
    coins = records.coins(lines).select("coin", "volume")
    coins = coins.observe(skip_metrics, F.count_if(F.isnull("volume")).alias("lines"))
    top_records = top_k(coins, limit, [F.desc("volume"), F.desc("coin")]).dropna(
        subset="volume"
    )
    result = write_table(top_records, output_path)
    logger.info(
        "Skipped %d lines whose volume is not a number", skip_metrics.get["lines"]
    )
    return result


def count_bad_coin_volumes(lines: DataFrame) -> DataFrame:
    """Count total coin records and records with a non-numeric volume per file."""
    return (
        records.coins(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("volume")).alias("bad_lines"),
        )
    )


def _write_counts(
    df: DataFrame, key_col: str, count_col: str, output_path: str
) -> DataFrame:
    write_key_values(value_counts(df, [key_col], count_col), output_path)
    counts = read_key_values(df.sparkSession, output_path)
    return counts.select(
        empty_to_null(F.col("key")).alias(key_col), F.col("value").alias(count_col)
    )
