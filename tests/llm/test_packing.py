import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.pack_patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from tallymill.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tallymill.llm.tokenizing import TextTokenizer
from tests.llm.corpus import edge_case_texts
from tests.support import assert_same_rows, collect_rows


def brute_force_pieces(rows, tokenizer_path):
    """Return the expected (doc_id, piece, start, length, checksum) for each chunk."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = sorted({0, *range(len(ids), 0, -1024)})
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            chunks.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return chunks


def count_sequences(packed_df):
    """Assert that no sequence has gaps or overflows, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 1024
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def make_length_histogram(kind, capacity=128):
    rng = np.random.default_rng(0)
    lengths = {
        "long tail": rng.lognormal(4.5, 1, 50_000).astype(int) % capacity + 1,
        "short": rng.integers(1, 9, 50_000),
        "thirds": rng.integers(33, 53, 50_000),
        "one length": np.full(1000, 32),
        "few": rng.integers(1, capacity, 5),
        "none": np.zeros(0, int),
    }
    return np.bincount(lengths[kind], minlength=capacity + 1)


@pytest.mark.parametrize(
    "kind", ["long tail", "short", "thirds", "one length", "few", "none"]
)
def test_plan_assigns_each_chunk_once_with_low_padding(kind):
    histogram = make_length_histogram(kind)
    assigned_counts = Counter()
    plan = plan_sequences(histogram)
    for lengths, count in plan.items():
        assert sum(lengths) <= 128
        assigned_counts.update(
            {length: lengths.count(length) * count for length in lengths}
        )
    assert [assigned_counts[length] for length in range(129)] == histogram.tolist()
    assert plan.total() <= 1.01 * (histogram @ np.arange(129)) / 128 + 2


def test_pattern_packing_beats_best_fit_on_lengths_near_one_third_capacity():
    histogram = make_length_histogram("thirds")
    assert (
        plan_sequences(histogram).total()
        < 0.95 * best_fit_decreasing(histogram).total()
    )


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = make_length_histogram("long tail")
    patterns = enumerate_full_patterns(histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=129)[1:] for pattern in patterns]
    ).T
    repeat_counts = fit_repeat_counts(patterns, histogram)
    gradient = matrix.T @ (histogram[1:] - matrix @ repeat_counts)
    assert repeat_counts.min() >= 0 and np.count_nonzero(repeat_counts) <= 128
    assert gradient.max() < 0.25 and np.abs(gradient[repeat_counts > 0]).max() < 1e-4


def test_query_packs_expected_chunks_no_worse_than_best_fit(
    spark, small_dir, small_texts, vocabulary
):
    packed_df = queries.packed_sequences(spark, small_dir)
    expected_chunks = brute_force_pieces(small_texts, vocabulary("byte_bpe_50k.json"))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_chunks)
    histogram = np.bincount([chunk[3] for chunk in expected_chunks], minlength=1025)
    assert count_sequences(packed_df) <= best_fit_decreasing(histogram).total()


def test_edge_case_rows_round_trip_through_packing(spark, awkward, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    packed_df = pack_chunks(
        chunk_documents(awkward, TextTokenizer.load(spark, path, 2), 1024), 1024
    )
    expected_chunks = brute_force_pieces(edge_case_texts(), path)
    assert_same_rows(packed_df.drop("ids", "sequence_id", "offset"), expected_chunks)
    sequences = collect_rows(assemble_sequences(packed_df))
    assert len(sequences) == count_sequences(packed_df)
    actual = [
        (doc_id, zlib.crc32(chunk_tokens))
        for _, ids, doc_ids, offsets in sequences
        for doc_id, chunk_tokens in zip(
            doc_ids, np.split(np.array(ids, "<u4"), offsets[1:])
        )
    ]
    assert_same_rows(actual, [(chunk[0], chunk[4]) for chunk in expected_chunks])


def test_rejects_oversized_and_null_length_chunks(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            frame([(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"), 8
        )


def test_empty_input(no_documents, vocabulary):
    assert collect_rows(queries.packing_manifest(no_documents)) == []
