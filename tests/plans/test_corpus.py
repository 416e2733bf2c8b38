import pytest

from tallymill.plans.corpus.duckdb_sql import WORD_COUNTS
from tallymill.plans.corpus.word_counts import count_words
from tallymill.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows


def test_word_counts_from_text_files_match_reference_sql(spark, data_dir, tmp_path):
    input_dir = str(tmp_path / "texts")
    read_table(spark, data_dir, "documents").select("text").repartition(3).write.text(
        input_dir
    )
    assert_matches_sql(
        count_words(spark, input_dir, str(tmp_path / "counts")), data_dir, WORD_COUNTS
    )


@pytest.mark.parametrize(
    ("lower", "expected"),
    [
        (False, {"Data": 1, "data,": 1, "DATA\xa0data": 1, "ΟΔΟΣ": 1}),
        (True, {"data": 3, "data,": 1, "οδος": 1}),
    ],
)
def test_word_count_overwrites_output_with_sorted_lines(
    spark, tmp_path, lower, expected
):
    input_file = tmp_path / "book.txt"
    output_dir = tmp_path / "counts"
    for text in ("earlier", "Data  data,\r\nDATA\xa0data ΟΔΟΣ"):
        input_file.write_text(text, encoding="utf-8")
        counts_df = count_words(spark, str(input_file), str(output_dir), lower)
    assert_same_rows(counts_df, list(expected.items()))
    lines = "".join(
        part.read_text(encoding="utf-8") for part in output_dir.glob("part-*")
    ).splitlines()
    assert lines == sorted(f"{word}\t{count}" for word, count in expected.items())
