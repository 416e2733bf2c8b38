import math
import re
import time
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import duckdb_sql, queries
from tallymill.llm.quality import score_quality, fit_log_ratios, with_text_statistics
from tallymill.sources.scratch import materialize
from tests.llm.corpus import generate_text
from tests.llm.sql import rows_from_sql
from tests.support import assert_same_rows, physical_plan, collect_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_query_matches_duckdb_without_python_udfs_or_shuffles(spark, generated_dir):
    scored_df = queries.document_quality(spark, generated_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(scored_df))
    expected = rows_from_sql(generated_dir, "documents", duckdb_sql.TEXT_STATISTICS)
    assert_same_rows(scored_df.drop("kept", "score"), expected)


def test_text_statistics_match_hand_computed_values(frame):
    expected = [
        (None, 0, 0, 0, 0, 0),
        ("a b", 2, 2, 0, 0, 0),
        ("a a a a", 4, 4, 0, 0, 4),
        ("a b c x\x0ba b\tc y", 8, 8, 0, 0, 6),
        ("<é😀>\n \n \n<é😀>\n<é😀> \na b", 4, 15, 6, 1, 0),
    ]
    texts_df = frame([row[:1] for row in expected], "text string")
    assert_same_rows(with_text_statistics(texts_df), expected)


def test_score_equals_mean_log_ratio(frame):
    rows = [(1, "good words, good"), (2, "bad ## words"), (3, "bad ## bad")]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w ]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    trusted_counts = Counter(extract_ngrams(rows[0][1]))
    raw_counts = Counter(g for _, t in rows for g in extract_ngrams(t))
    scale = trusted_counts.total() / raw_counts.total()
    docs_df = frame(rows, "doc_id long, text string")
    log_ratios = fit_log_ratios(
        docs_df, frame([(1,), (1,), (None,), (9,)], "doc_id long"), smoothing=1
    )
    for text, score in collect_rows(
        score_quality(docs_df, log_ratios).select("text", "score")
    ):
        ngram_scores = [
            math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in extract_ngrams(text)
        ]
        assert score == pytest.approx(np.mean(ngram_scores), abs=1e-4)


def test_predictions_match_held_out_labels(spark, generated_dir):
    docs_df = spark.read.parquet(f"{generated_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{generated_dir}/labels.parquet")
    log_ratios = fit_log_ratios(
        docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    scored_df = score_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), log_ratios
    )
    predictions = collect_rows(scored_df.select("quality", "base_failed", "kept"))
    assert not any(kept for _, failed, kept in predictions if failed)
    assert (
        np.mean([kept for label, failed, kept in predictions if label and not failed])
        > 0.99
    )
    assert np.mean([kept for label, _, kept in predictions if not label]) < 0.1


def test_scores_edge_case_rows(awkward, tmp_path):
    scored_df = score_quality(
        awkward, fit_log_ratios(awkward, awkward.where("doc_id = 7"))
    )
    awkward.write.parquet(f"{tmp_path}/documents.parquet")
    numbered_subquery = "(SELECT row_number() OVER () AS doc_id, text FROM documents)"
    sql = duckdb_sql.TEXT_STATISTICS.replace(
        "FROM documents", f"FROM {numbered_subquery}"
    )
    expected = [row[1:] for row in rows_from_sql(tmp_path, "documents", sql)]
    assert_same_rows(scored_df.select(*COUNT_COLUMNS, "base_failed"), expected)
    assert None not in dict(collect_rows(scored_df.select("kept", "score")))


def test_quality_filter_does_not_retokenize_text_per_word(frame):
    rows = [(1, generate_text(1, 20_000)), (2, f"{generate_text(2, 100)} " * 200)]
    docs_df = materialize(frame(rows, "doc_id long, text string"))
    start_time = time.monotonic()
    assert collect_rows(
        score_quality(docs_df, [0.0]).where("kept").select("doc_id")
    ) == [(1,)]
    assert time.monotonic() - start_time < 30


def test_falls_back_to_rules_without_trusted_documents(awkward, no_documents):
    log_ratios = fit_log_ratios(awkward, no_documents)
    assert set(log_ratios) == set(fit_log_ratios(no_documents, awkward)) == {0.0}
    predictions = collect_rows(
        score_quality(awkward, log_ratios).select("kept", "base_failed")
    )
    assert all(kept != failed for kept, failed in predictions)
    assert collect_rows(score_quality(no_documents, log_ratios)) == []
