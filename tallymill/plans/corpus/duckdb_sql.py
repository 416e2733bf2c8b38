"""DuckDB reference SQL for the corpus queries, over views named after the input tables."""

WORD_COUNTS = r"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
    GROUP BY word
"""

WORDS_PER_FREQUENCY = (
    f"SELECT occurrences, count(*) AS words FROM ({WORD_COUNTS}) GROUP BY ALL"
)
