"""Whole-word search in a text column, as a filter that needs no index and no shuffle.

The search text is normalized with the same expressions as the column, which Spark constant-folds.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.russian import stem_names
from tallymill.functions.text import normalize_text, split_at_spaces
from tallymill.operators.filters import filter_computed


def search_words(df: DataFrame, column: str, search_text: str) -> DataFrame:
    """Return rows where ``column`` contains any word in ``search_text``, ignoring case."""
    return df.filter(
        F.arrays_overlap(_words(F.col(column)), _words(F.lit(search_text)))
    )


def search_russian_names(df: DataFrame, column: str, search_text: str) -> DataFrame:
    """Return rows where ``column`` contains any name in ``search_text``, matching by stem.

    Names match in any grammatical case or gender, and Russian stop words are ignored. Adds
    ``matched_terms``, the number of search terms found.
    """
    stop_words = _words(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("russian")))
    )
    names = F.array_join(F.array_except(_words(F.lit(search_text)), stop_words), " ")
    matches = F.array_intersect(
        _extract_stems(normalize_text(F.col(column))), _extract_stems(names)
    )
    scored_df = df.withColumn("matched_terms", F.array_size(matches))
    return filter_computed(scored_df, F.col("matched_terms") > 0)


def _words(text: Column) -> Column:
    return split_at_spaces(normalize_text(text))


def _extract_stems(normalized_text: Column) -> Column:
    return split_at_spaces(stem_names(normalized_text))
