import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from tallymill.llm import queries
from tallymill.llm.piece_model import PieceModel
from tallymill.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import edge_case_texts
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(vocabulary):
    return PieceModel.load(vocabulary("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))


def write_unigram_model(path, pieces):
    """Serialize (text, score, type) triples to a SentencePiece model file and return its path."""
    with open(path, "wb") as file:
        for text, score, piece_type in [("<unk>", 0, 2), *pieces]:
            data = text.encode()
            payload = struct.pack(
                f"<BB{len(data)}sBfBB",
                0x0A,
                len(data),
                data,
                0x15,
                score,
                0x18,
                piece_type,
            )
            file.write(bytes([0x0A, len(payload)]) + payload)
    return str(path)


def random_texts(fragments, count):
    rng = random.Random(0)
    return [
        ("".join(rng.choices(fragments, k=rng.randrange(40))),) for _ in range(count)
    ]


def test_query_ids_match_sentencepiece(spark, small_dir, small_texts, library):
    encoded = [(doc_id, tuple(library.encode(text))) for doc_id, text in small_texts]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(queries.sentence_pieces(spark, small_dir), expected)


def test_random_text_ids_match_sentencepiece(frame, model, library):
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000, 7)]
    edge_cases = [
        *" " * 9,
        *"aae=-.,!\r▁\n\t\0é字😀\U000e0001",
        " " * 15,
        "<s>",
        "<0x41>",
        "----",
    ]
    texts_df = frame(
        random_texts(pieces, 1500) + random_texts(edge_cases, 1500), "text string"
    )
    for text, ids, lossless in collect_rows(encode_pieces(texts_df, model)):
        assert list(ids) == library.encode(text), text
        assert lossless == ("▁" not in text)


def test_unigram_model_finds_best_segmentation(frame, tmp_path):
    rng = random.Random(1)
    ngrams = [
        "".join(chars) for size in (1, 2, 3) for chars in product("abé", repeat=size)
    ]
    pieces = [
        "▁",
        *ngrams[:3],
        *rng.sample(ngrams[3:], 20),
        *(f"▁{ngram}" for ngram in ngrams[:8]),
    ]
    path = write_unigram_model(
        tmp_path / "m", [(text, -rng.uniform(1, 9), 1) for text in pieces]
    )
    reference = SentencePieceProcessor(model_file=path)
    docs_df = frame(random_texts("aabbéé  xy", 500), "text string")
    for text, ids, _ in collect_rows(encode_pieces(docs_df, PieceModel.load(path))):
        # Ignore order: segmentations with the same pieces have equal scores up to rounding.
        assert sorted(ids) == sorted(reference.encode(text)), text
        assert reference.decode(list(ids)) == reference.decode(reference.encode(text))


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.load(
            write_unigram_model(tmp_path / "m", [("a", -1, 1), ("<mask>", 0, 4)])
        )


def test_edge_case_rows_round_trip(awkward, model, library):
    encoded_df = encode_pieces(awkward, model)
    decoded_df = decode_pieces(encoded_df.drop("text"), model).select(
        "doc_id", "ids", "text", "lossless"
    )
    texts = [(doc_id, text or "") for doc_id, text in edge_case_texts()]
    assert_same_rows(
        decoded_df,
        [(doc_id, tuple(library.encode(text)), text, True) for doc_id, text in texts],
    )


def test_decodes_null_control_and_invalid_ids(frame, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None],
        [word_id, 10**6],
        [lead_byte_id],
    ]
    decoded_df = decode_pieces(
        frame([(ids,) for ids in rows], "ids array<int>").coalesce(1), model
    )
    expected = ["", "", "the the", "the ⁇ ", "the ⁇ ", "�"]
    assert [text for _, text in collect_rows(decoded_df)] == expected


def test_empty_input(no_documents, model):
    assert collect_rows(decode_pieces(encode_pieces(no_documents, model), model)) == []
