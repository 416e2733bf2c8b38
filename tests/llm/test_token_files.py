import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.range_coder import decode_ids, encode_ids
from tallymill.llm.token_files import (
    decode_block,
    encode_block,
    read_tokens,
    write_tokens,
)
from tallymill.llm.tokenizing import TextTokenizer
from tests.llm.corpus import edge_case_texts
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer(spark, vocabulary):
    return TextTokenizer.load(spark, vocabulary("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    reference = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: (*reference.encode(text or "", add_special_tokens=False).ids, 1)


def bits_per_id(ids, vocabulary):
    encoded = encode_ids(ids, vocabulary)
    assert np.array_equal(decode_ids(encoded, len(ids), vocabulary), ids)
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize("vocabulary_size", [1, 2, 50_000, 300_000])
@pytest.mark.parametrize("count", [1, 513, 60_000])
def test_random_ids_round_trip(count, vocabulary_size):
    bits_per_id(
        np.random.default_rng(count).integers(vocabulary_size, size=count),
        vocabulary_size,
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.integers(16, size=200_000)
    order1_ids = np.tile(rng.permutation(1000), 200)
    order2_ids = [0, 1]
    while len(order2_ids) < 200_000:
        order2_ids.append((order2_ids[-1] + 3 * order2_ids[-2]) % 43)
    assert bits_per_id(order0_ids, 50_000) < 4.6
    assert bits_per_id(order1_ids, 50_000) < 1
    assert bits_per_id(np.array(order2_ids), 50_000) < 1


def test_rejects_corrupted_block():
    block = encode_block(
        pa.array([7, None]), np.arange(900) % 70, np.array([0, 1, 900]), 70
    )
    assert decode_block(block)[0].to_pylist() == [7, None]
    # Simulate corruption by flipping one bit or truncating the block.
    for pos in (0, 10, 30, len(block) // 2, len(block) - 1):
        for corrupted in (
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
            block[:pos],
        ):
            with pytest.raises(ValueError, match="damaged"):
                decode_block(corrupted)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, name):
    fragments = [
        *"aaZZ9'.,!\ré́ΣİЖ字😀\0\n\t\x1c\x85\xa0 　",
        *[" "] * 9,
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    caching_tokenizer = TextTokenizer.load(spark, vocabulary(name), end_id=1)
    assert caching_tokenizer.keeps_words_apart
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(700)
    actual = [
        tokens
        for _, ids, offsets in caching_tokenizer.encode(batches)
        for tokens in np.split(ids, offsets[1:-1])
    ]
    expected = Tokenizer.from_file(vocabulary(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [tokens.tolist() for tokens in actual] == [
        [*encoding.ids, 1] for encoding in expected
    ]


def test_query_matches_reference_tokenizer(spark, small_dir, small_texts, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(small_texts):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_dir), expected)


def test_edge_case_rows_round_trip_with_small_blocks_and_task_retries(
    awkward, tokenizer, ids_of, tmp_path
):
    @F.udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return True

    flaky_df = awkward.filter(fail_first_attempt("doc_id"))
    write_tokens(flaky_df, str(tmp_path), tokenizer, block_tokens=300)
    stored_rows = collect_rows(
        read_tokens(awkward.sparkSession, str(tmp_path)).orderBy("start")
    )
    expected = [(doc_id, ids_of(text)) for doc_id, text in edge_case_texts()]
    assert_same_rows([(row[0], row[4]) for row in stored_rows], expected)
    doc_ids, starts, token_counts, _, _ = zip(*stored_rows)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == [0, *np.cumsum(token_counts)[:-1]]


def test_empty_input(spark, no_documents, tokenizer, tmp_path):
    write_tokens(no_documents, str(tmp_path), tokenizer)
    assert collect_rows(read_tokens(spark, str(tmp_path))) == []
