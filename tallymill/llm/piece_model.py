"""Load a SentencePiece model file into the arrays used for matching and decoding."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallymill.llm.tokenizing import split_words

SPACE_MARK = "▁"

# Field numbers and enum values of the SentencePiece model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADDS_PREFIX, _SPACE_AS_SUFFIX = 3, 3, 3, 24
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary. Arrays are indexed by piece id unless noted otherwise."""

    serialized: bytes
    is_bpe: bool
    adds_prefix: bool
    keeps_words_apart: bool
    unknown_id: int
    scores: np.ndarray
    characters: np.ndarray
    # For BPE, the character length of the left symbol in each piece's final merge.
    left_characters: np.ndarray
    # Decoded bytes of each piece, with space markers not yet replaced.
    surfaces: list[bytes]
    # Piece id for each byte value; empty if the model has no byte fallback.
    byte_ids: np.ndarray
    # Pieces the encoder can match, and their UTF-8 text with space markers replaced by spaces.
    matchable_ids: np.ndarray
    matchable_texts: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file.

        Raises ``ValueError`` for unsupported features: word and character models, user-defined or
        unused pieces, whitespace as a suffix, and merges ranked before the merges they depend on.
        """
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = (
            dict(_iter_protobuf_fields(payload))
            for field_number, payload in fields
            if field_number == _PIECE
        )
        piece_types = [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} is not a unigram or BPE model with spaces as prefixes"
            )
        if set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(f"{path} has user-defined or unused pieces")
        piece_ids = list(range(len(piece_types)))
        texts = processor.id_to_piece(piece_ids)
        scores = processor.get_score(piece_ids)
        score_by_piece = {
            texts[i]: scores[i] for i in piece_ids if piece_types[i] == _NORMAL
        }
        left_lengths = [
            (
                _find_last_merge_split(text, score_by_piece)
                if model_type == _BPE and text in score_by_piece
                else 1
            )
            for text in texts
        ]
        matchable_ids = [
            i for i in piece_ids if piece_types[i] == _NORMAL and left_lengths[i]
        ]
        matchable_texts = [texts[i].replace(SPACE_MARK, " ") for i in matchable_ids]
        byte_pieces = (
            [f"<0x{byte:02X}>" for byte in range(256)] if _BYTE in piece_types else []
        )
        # Consecutive unknown characters collapse into one piece, which could also span words.
        has_boundary_pieces = processor.unk_id() not in processor.encode("a,a.a!a\na")
        words, _ = split_words(pa.array(matchable_texts))
        return cls(
            serialized=serialized,
            is_bpe=model_type == _BPE,
            adds_prefix=bool(normalizer_spec.get(_ADDS_PREFIX, True)),
            keeps_words_apart=has_boundary_pieces
            and len(words) == len(matchable_texts),
            unknown_id=processor.unk_id(),
            scores=np.array(scores),
            characters=np.array([len(text) for text in texts]),
            left_characters=np.array(left_lengths),
            surfaces=[
                _surface_bytes(processor, i, texts[i], piece_types[i])
                for i in piece_ids
            ],
            byte_ids=np.array(
                [processor.piece_to_id(piece) for piece in byte_pieces], np.int32
            ),
            matchable_ids=np.array(matchable_ids, np.int32),
            matchable_texts=np.array([text.encode() for text in matchable_texts]),
        )


def _surface_bytes(
    processor: SentencePieceProcessor, piece_id: int, text: str, piece_type: int
) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return (text if piece_type == _NORMAL else processor.decode([piece_id])).encode()


def _find_last_merge_split(piece: str, score_by_piece: dict[str, float]) -> int:
    """Return the left symbol's length in the final BPE merge of ``piece``, or 0 if unreachable."""
    symbols = list(piece)
    left_length = 1
    prev_score = np.inf
    while len(symbols) > 1:
        scores = [score_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)]
        best_score = max(scores)
        if best_score == -np.inf:
            return 0
        if best_score > prev_score:
            raise ValueError(f"A merge in {piece!r} is ranked before one of its parts")
        i = scores.index(best_score)
        left_length = len(symbols[0])
        prev_score = best_score
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return left_length


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs; SentencePiece exposes no types or settings."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : offset + size]
            offset += size
