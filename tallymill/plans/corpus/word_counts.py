"""Word count jobs. Tokens retain punctuation, so ``data`` and ``data,`` are counted separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import ascii_tokens, tokens
from tallymill.operators.ranking import value_counts
from tallymill.operators.sketches import frequent_items
from tallymill.sources.text_files import read_key_values, read_lines, write_key_values


def words(df: DataFrame, lowercase: bool = False) -> DataFrame:
    """Tokenize the ``text`` column and return one ``word`` row per token.

    By default, case is preserved and text is split on ASCII whitespace. With ``lowercase``, text
    is lowercased and split on any Unicode whitespace.
    """
    text = F.col("text")
    word_tokens = tokens(F.lower(text)) if lowercase else ascii_tokens(text)
    return df.select(F.explode(word_tokens).alias("word"))


def count_words(
    spark: SparkSession, input_path: str, output_dir: str, lowercase: bool = False
) -> DataFrame:
    """Count the words in a directory or glob of text files.

    Overwrites ``output_dir`` with ``word<TAB>count`` lines and returns the counts.
    """
    counts_df = value_counts(
        words(read_lines(spark, input_path), lowercase), ["word"], "occurrences"
    )
    write_key_values(counts_df, output_dir)
    return read_key_values(spark, output_dir).toDF(*counts_df.columns)


def sum_counts(spark: SparkSession, input_path: str) -> DataFrame:
    """Sum ``word<TAB>count`` lines by word, for example to merge the outputs of several jobs."""
    counts_df = read_key_values(spark, input_path)
    return counts_df.groupBy(F.col("key").alias("word")).agg(
        F.sum("value").alias("occurrences")
    )


def find_frequent_words(
    df: DataFrame, min_support: float = 0.001, max_error: float = 0.0005
) -> DataFrame:
    """Find the words with a relative frequency of at least ``min_support``.

    Uses a sketch to avoid shuffling the vocabulary. Each count is accurate to within
    ``max_error`` times the total word count.
    """
    frequent_df = frequent_items(words(df), "word", min_support, max_error)
    return frequent_df.toDF("word", "estimated_occurrences", "total_words")
