import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.repeats import find_repeats, remove_repeats
from tallymill.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import edge_case_texts, generate_text
from tests.support import assert_same_rows, collect_rows


def brute_force(texts, width=200):
    """Yield each text's UTF-8 bytes, repeated spans and remaining segments."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))
        yield data, spans, [
            data[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        ]


def expected_spans(rows, width=200):
    results = brute_force([text for _, text in rows], width)
    return [(doc_id, spans) for (doc_id, _), (_, spans, _) in zip(rows, results)]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), st.integers(1, 300))
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"x" + b"".join(pattern * count for pattern, count in runs)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), 100
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_bucket_size_is_bounded_when_all_bytes_are_equal():
    buckets = SuffixSorter(np.zeros(50_000, np.uint8)).buckets(np.arange(50_000), 1000)
    assert max(map(len, buckets)) < 2000


def test_query_matches_brute_force(spark, small_dir, small_texts):
    expected = []
    for (doc_id, _), (data, spans, segments) in zip(
        small_texts, brute_force(dict(small_texts).values())
    ):
        deduplicated = b"".join(segments)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_edge_case_rows_match_brute_force(awkward):
    repeats_df = find_repeats(awkward)
    assert repeats_df.columns == [*awkward.columns, "repeats"]
    assert_same_rows(
        repeats_df.select("doc_id", "repeats"), expected_spans(edge_case_texts())
    )


def test_removal_preserves_character_boundaries_and_nulls(awkward):
    rows = edge_case_texts()
    expected = [
        (
            doc_id,
            text and "".join(segment.decode(errors="ignore") for segment in segments),
        )
        for (doc_id, text), (_, _, segments) in zip(
            rows, brute_force([text for _, text in rows])
        )
    ]
    assert_same_rows(remove_repeats(awkward).select("doc_id", "text"), expected)


def test_repeat_requires_min_length_within_one_document(frame):
    passage = generate_text(1, 100)[:200]
    other = generate_text(2, 100)[:200]
    texts = [
        f"<{passage}>",
        f"({passage})",
        other,
        other[:199],
        other[:100],
        other[100:],
    ]
    repeats_df = find_repeats(
        frame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    )
    spans = dict(collect_rows(repeats_df.select("doc_id", "repeats")))
    assert spans == {0: ((1, 201),), 1: ((1, 201),), 2: (), 3: (), 4: (), 5: ()}


@pytest.mark.parametrize("width", [1, 24])
def test_splitting_skewed_anchors_preserves_results(frame, width):
    boilerplate = "All rights reserved by nobody"
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {boilerplate[n % 9 :]} {generate_text(-n - 1, 6)}{chr(33 + n)}",
        )
        for n in range(90)
    ]
    repeats_df = find_repeats(
        frame(rows, "doc_id long, text string"), width, 300, bucket_size=64
    )
    assert_same_rows(
        repeats_df.select("doc_id", "repeats"), expected_spans(rows, width)
    )


def test_empty_input(no_documents):
    assert collect_rows(remove_repeats(no_documents)) == []
