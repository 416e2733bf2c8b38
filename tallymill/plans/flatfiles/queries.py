"""Flat-file queries over a directory of input tables.

Any output is written to a new directory in the shared scratch space.
"""

import heapq
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.filters import filter_computed
from tallymill.operators.map_reduce import reduce_groups
from tallymill.plans.flatfiles import jobs, records
from tallymill.sources.scratch import new_scratch_folder
from tallymill.sources.tables import read_table

_Trade = tuple[float, str]


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hotel reviews per rating."""
    return jobs.write_rating_histogram(
        _read_data_lines(spark, data_dir, "reviews"),
        new_scratch_folder(spark, "ratings"),
    )


def games_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count video games per platform."""
    return jobs.write_games_per_platform(
        _read_data_lines(spark, data_dir, "games"),
        new_scratch_folder(spark, "platforms"),
    )


def top_games_japan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling games in Japan."""
    return jobs.write_top_games_in_japan(
        _read_data_lines(spark, data_dir, "games"),
        new_scratch_folder(spark, "top_games"),
    )


def top_coins_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coin records by 24-hour volume."""
    return jobs.top_coins(
        _read_data_lines(spark, data_dir, "coins"),
        new_scratch_folder(spark, "top_coins"),
    )


def coin_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coin records with a non-numeric volume per file."""
    return jobs.count_bad_coin_volumes(_read_data_lines(spark, data_dir, "coins"))


def custom_group_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coin volumes per day, using a Python reducer that yields multiple rows."""
    coins = filter_computed(
        records.coins(_read_data_lines(spark, data_dir, "coins")), F.isnotnull("volume")
    )
    return reduce_groups(
        coins.select("date", F.struct("volume", "coin").alias("trade")),
        _rank_trades,
        "date string, rank int, coin string, volume double",
        combiner=_top_ten_trades,
    )


def _top_ten_trades(_date: str | None, trades: Iterable[_Trade]) -> list[_Trade]:
    return heapq.nlargest(10, trades)


def _rank_trades(date: str | None, trades: Iterable[_Trade]) -> Iterator[tuple]:
    for rank, (volume, coin) in enumerate(_top_ten_trades(date, trades), start=1):
        yield date, rank, coin, volume


def _read_data_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    lines = read_table(spark, data_dir, "flat_lines").filter(F.col("folder") == folder)
    return records.drop_headers(lines)
