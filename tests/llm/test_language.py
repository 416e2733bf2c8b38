import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.language import (
    identify_language,
    filter_by_language_score,
    fit_language_filters,
)
from tests.llm.corpus import generate_text
from tests.llm.sql import rows_from_sql
from tests.support import assert_same_rows, collect_rows


def test_held_out_accuracy(spark, generated_dir):
    labels = dict(
        rows_from_sql(generated_dir, "documents", "SELECT doc_id, lang FROM documents")
    )
    predictions = collect_rows(queries.document_languages(spark, generated_dir))
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in predictions
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    relabelled_df = docs_df.withColumn(
        "lang", F.when(held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            queries.document_languages(spark, str(path))
            for path in (tmp_path, small_dir)
        )
    )


def test_supports_more_than_eight_languages(frame):
    def shift_code_points(text, lang_index):
        return "".join(
            c if c == " " else chr(0x4E00 + 200 * lang_index + ord(c)) for c in text
        )

    def make_corpus(seed, num_words):
        rows = [
            (f"l{n:02}", shift_code_points(generate_text(seed, num_words), n))
            for n in range(11)
        ]
        return frame(rows, "lang string, text string")

    predictions_df = identify_language(
        make_corpus(1, 20), fit_language_filters(make_corpus(2, 2000))
    )
    assert all(
        lang == predicted for lang, _, predicted, _ in collect_rows(predictions_df)
    )


@pytest.mark.parametrize("letters, skew", [(400_000, 1), (600_000, 1), (2_000_000, 0)])
def test_large_alphabet_passes_filter_regardless_of_corpus_size(frame, letters, skew):
    # Synthetic texts drawn from a 4,000-character alphabet with a Zipf or uniform distribution.
    weights = 1 / np.arange(1, 4001) ** skew
    samples = np.random.default_rng(0).choice(
        4000, (letters // 100, 100), p=weights / weights.sum()
    )
    rows = [("zh", "".join(map(chr, 0x4E00 + offsets))) for offsets in samples]
    rows += [("en", generate_text(seed, 100)) for seed in range(50)]
    docs_df = frame(
        [*rows, (None, generate_text(1, 100, "ru"))], "lang string, text string"
    )
    filters = fit_language_filters(docs_df)
    filtered_df = identify_language(filter_by_language_score(docs_df, filters), filters)
    summary_df = filtered_df.groupBy("lang", "lang_pred").agg(
        F.count("*"), F.avg("score") > 0.5
    )
    assert_same_rows(
        summary_df, [("zh", "zh", len(samples), True), ("en", "en", 50, True)]
    )


def test_score_threshold_scales_with_language_coverage(frame):
    # One word makes up three fifths of this text; all its other n-grams are rare.
    rare_chars = "".join(map(chr, range(0x4E00, 0x4E00 + 400)))
    rows = [("a", "word " * 150 + rare_chars), ("b", "item")]
    filters = fit_language_filters(
        frame(rows, "lang string, text string"), min_share=0.01
    )
    docs_df = frame(
        [(f"{word} ωψωψ ωψωψ ωψωψ",) for word in ("word", "item")], "text string"
    )
    assert collect_rows(filter_by_language_score(docs_df, filters)) == [
        ("word ωψωψ ωψωψ ωψωψ",)
    ]


def test_scores_are_corrected_for_false_positives(frame):
    rows = [("en", generate_text(1, 5000)), ("de", generate_text(2, 20, "de"))]
    undersized_filters = fit_language_filters(
        frame(rows, "lang string, text string"), slot_bits=11
    )
    assert undersized_filters.false_positive_rates[1] > 0.3
    shares, _ = undersized_filters.shares(
        [generate_text(3, 3000, "ru"), generate_text(4, 3000)]
    )
    assert shares[0].max() < 0.2 and shares[1, 1] > 0.95


def test_handles_edge_case_rows(awkward):
    filters = fit_language_filters(awkward)
    predictions = dict(
        collect_rows(identify_language(awkward, filters).select("doc_id", "lang_pred"))
    )
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 4)] == ["und"] * 4
    assert [predictions[doc_id] for doc_id in (7, 9, 11, 12, None)] == [
        "en",
        "de",
        "en",
        "ru",
        "en",
    ]
    filtered_df = filter_by_language_score(awkward, filters)
    assert filtered_df.columns == awkward.columns
    assert {doc_id for (doc_id,) in collect_rows(filtered_df.select("doc_id"))} == set(
        predictions
    ) - {1, 2, 3, 4}


def test_ties_and_unknown_scripts_resolve_to_first_language(frame):
    docs_df = frame(
        [("b", "same words"), ("a", "same words"), (None, "ωψ")],
        "lang string, text string",
    )
    predictions_df = identify_language(docs_df, fit_language_filters(docs_df)).select(
        "lang_pred", "score"
    )
    assert_same_rows(predictions_df, [("a", 1.0), ("a", 1.0), ("a", 0.0)])
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_filters(docs_df, max_languages=1)


def test_handles_empty_training_set(no_documents, frame):
    filters = fit_language_filters(no_documents)
    assert collect_rows(identify_language(no_documents, filters)) == []
    assert collect_rows(identify_language(frame([("a",)], "text string"), filters)) == [
        ("a", "und", 0.0)
    ]
