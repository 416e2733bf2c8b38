"""Corpus reports that run on a directory of input tables."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.map_reduce import Step, run_steps
from tallymill.plans.corpus.word_counts import find_frequent_words
from tallymill.sources.scratch import new_scratch_folder
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import read_key_values, write_key_values

_WORD = re.compile(r"[^ \t\n\r\f]+")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the corpus, with estimated counts."""
    return find_frequent_words(_read_texts(spark, data_dir))


def custom_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency using a two-step Python MapReduce job."""
    word_schema = "word string, occurrences bigint"
    frequency_schema = "occurrences bigint, words bigint"
    frequencies_df = run_steps(
        _read_texts(spark, data_dir),
        Step(
            _map_words,
            word_schema,
            _reduce_counts,
            word_schema,
            combiner=_combine_counts,
        ),
        Step(
            _map_frequency,
            frequency_schema,
            _reduce_counts,
            frequency_schema,
            combiner=_combine_counts,
        ),
    )
    output_dir = new_scratch_folder(spark, "frequencies")
    write_key_values(frequencies_df, output_dir)
    output_df = read_key_values(spark, output_dir)
    return output_df.select(F.col("key").cast("bigint"), "value").toDF(
        *frequencies_df.columns
    )


def _map_words(text: str | None) -> Iterable[tuple[str, int]]:
    return zip(_WORD.findall(text or ""), repeat(1))


def _map_frequency(_word: str, occurrences: int) -> Iterator[tuple[int, int]]:
    yield occurrences, 1


def _combine_counts(_key: str | int, counts: Iterable[int]) -> Iterator[int]:
    yield sum(counts)


def _reduce_counts(
    key: str | int, counts: Iterable[int]
) -> Iterator[tuple[str | int, int]]:
    yield key, sum(counts)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("text")
