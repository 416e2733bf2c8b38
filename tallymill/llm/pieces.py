"""SentencePiece encoding by suffix-array matching, and decoding.

A task concatenates the words of a batch that it has not met before and sorts their suffixes. Two
binary searches per vocabulary piece give the range of all its occurrences. Each occurrence is an
edge between two positions; the edges are sorted by position and relaxed from left to right, in
all words at once.

For a unigram model, the edge that wins a position is the one with the best total score. For a BPE
model it is the one edge that BPE would leave unmerged with the winner before it. A segmentation is
the BPE one exactly if all its neighbours are such pairs, so both give the library's own ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallymill.llm.batches import (
    sizes_to_offsets,
    flatten_with_offsets,
    iter_chunks,
    to_list_array,
    suffix_prefixes,
    concat_ranges,
)
from tallymill.llm.documents import sanitized_text
from tallymill.llm.piece_model import SPACE_MARK, PieceModel
from tallymill.llm.tokenizing import WordCache
from tallymill.sources.scratch import unique_name

_NO_PIECE = -1
# How far the library scores an unknown character below the least likely piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
_ENCODE_CHUNK_BYTES = 8 << 20
_DECODE_CHUNK_IDS = 1 << 20


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the pieces of the whole text, and ``lossless``: whether they decode to it.

    A null or empty text gives no ids. Text is normalized by the model's rules, which may lose
    something; so does the character that marks spaces. Each row is encoded on its own. Time is
    linear in the text, but a very long word that pieces overlap throughout is relaxed slowly.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = PieceModel(**shared.value)
        normalize = SentencePieceProcessor(model_proto=own.serialized).normalize
        cache = WordCache(partial(segment_words, own), own.keeps_words_apart)
        surfaces = pa.array(own.surfaces, pa.binary())
        for texts in (
            part for rows in batches for part in iter_chunks(rows, _ENCODE_CHUNK_BYTES)
        ):
            plain = [normalize(text.as_py()).replace(SPACE_MARK, " ") for text in texts]
            for ids in cache.encode(pa.array(plain, pa.string())):
                same = pc.equal(
                    _decode(ids, surfaces, own.adds_prefix), texts[: len(ids)]
                )
                yield pa.StructArray.from_arrays([ids, same], ["ids", "lossless"])
                texts = texts[len(ids) :]

    result = unique_name("encoded")
    fields = {name: F.col(result)[name] for name in ("ids", "lossless")}
    return (
        docs.withColumn(result, encode(sanitized_text()))
        .withColumns(fields)
        .drop(result)
    )


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from ``ids``.

    Null or empty ``ids`` give an empty text. An id that is null or not in the vocabulary counts as
    the unknown piece, and bytes that form no character become U+FFFD.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model.surfaces)
    adds_prefix = model.adds_prefix

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = pa.array(shared.value, pa.binary())
        for batch in batches:
            for ids in iter_chunks(batch, _DECODE_CHUNK_IDS):
                yield _decode(ids, surfaces, adds_prefix)

    known = F.transform(
        F.coalesce("ids", F.array()),
        lambda piece: F.when(
            piece.between(0, len(model.surfaces) - 1), piece
        ).otherwise(model.unknown_id),
    )
    return rows.withColumn("text", decode(known))


def segment_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """The piece ids of normalized, non-empty UTF-8 words. Positions below count characters."""
    text, byte_bounds = flatten_with_offsets(words)
    offsets = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
    bounds = np.searchsorted(offsets, byte_bounds)
    lattice = _build_lattice(model, text, offsets[:-1], bounds)
    start, length = np.nonzero(lattice != _NO_PIECE)
    # Stretches between positions that no edge crosses are independent, and are relaxed together.
    is_cut = np.zeros(len(offsets), bool)
    is_cut[start[1:][np.maximum.accumulate(start + length)[:-1] <= start[1:]]] = True
    is_cut[[0, -1]] = True
    origin = np.maximum.accumulate(np.arange(len(offsets)) * is_cut)
    reach = start + length - origin[start]
    order = np.argsort(reach.astype(np.min_scalar_type(reach.max())), kind="stable")
    steps = (order[a:b] for a, b in pairwise(sizes_to_offsets(np.bincount(reach))))
    relax = _bpe_forward if model.is_bpe else _viterbi_forward
    last_length = relax(
        model, lattice, is_cut, ((start[at], length[at]) for at in steps)
    )
    is_edge = is_cut.copy()
    ends = np.flatnonzero(is_cut)[1:]
    while len(ends):
        ends = ends - last_length[ends]
        ends = ends[~is_cut[ends]]
        is_edge[ends] = True
    path = np.flatnonzero(is_edge)
    ids, id_bounds = _apply_byte_fallback(
        model, lattice[path[:-1], np.diff(path)], text, offsets[path]
    )
    return to_list_array(ids, id_bounds[np.searchsorted(path, bounds)])


def _build_lattice(
    model: PieceModel, text: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """The piece that covers ``length`` characters from ``start``, as a table by those two."""
    pieces = model.matchable_texts
    heads = suffix_prefixes(text, pieces.itemsize + 1)[offsets]
    suffix_array = np.argsort(heads)
    heads = heads[suffix_array]
    first = np.searchsorted(heads, pieces)
    counts = np.searchsorted(heads, np.strings.add(pieces, b"\xff")) - first
    start = suffix_array[concat_ranges(first, counts)]
    piece = np.repeat(model.matchable_ids, counts)
    length = model.characters[piece]
    in_one_word = start + length <= np.repeat(bounds[1:], np.diff(bounds))[start]
    lattice = np.full((len(offsets), length.max(initial=1) + 2), _NO_PIECE, np.int32)
    lattice[:, 1] = model.unknown_id
    lattice[start[in_one_word], length[in_one_word]] = piece[in_one_word]
    return lattice


def _viterbi_forward(
    model: PieceModel, lattice: np.ndarray, is_cut: np.ndarray, steps: Iterator[tuple]
) -> np.ndarray:
    """The length of the last piece on the best path to each position; the longer wins a tie."""
    scores = model.scores.copy()
    scores[model.unknown_id] = scores[model.matchable_ids].min() - _UNKNOWN_PENALTY
    best = np.full(len(is_cut), -np.inf)
    last_length = np.zeros(len(is_cut), np.intp)
    for start, length in steps:
        end = start + length
        total = np.where(is_cut[start], 0, best[start]) + scores[lattice[start, length]]
        np.maximum.at(best, end, total)
        np.maximum.at(last_length, end, length * (total == best[end]))
    return last_length


def _bpe_forward(
    model: PieceModel, lattice: np.ndarray, is_cut: np.ndarray, steps: Iterator[tuple]
) -> np.ndarray:
    """The length of the last piece that BPE gives for the stretch up to each position."""
    last_length = np.zeros(len(is_cut), np.intp)
    for start, length in steps:
        wins = is_cut[start]
        inner = np.flatnonzero(~wins)
        seam = start[inner]
        wins[inner] = _is_bpe_boundary(
            model, lattice, seam, last_length[seam], length[inner]
        )
        last_length[(start + length)[wins]] = length[wins]
    return last_length


def _is_bpe_boundary(
    model: PieceModel,
    lattice: np.ndarray,
    seam: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Whether BPE builds the pieces of the given lengths on both sides without crossing the seam.

    Their merges are undone, latest first. At each stage, the two parts that touch the seam must not
    form a piece that would be merged before the one just undone; ties go to the left.
    """
    apart = np.zeros(len(seam), bool)
    pairs = np.arange(len(seam))
    bar = np.full(len(seam), -np.inf)
    wins_ties = np.zeros(len(seam), bool)
    while len(pairs):
        across = lattice[seam - left, np.minimum(left + right, lattice.shape[1] - 1)]
        score = model.scores[across]
        holds = (across == _NO_PIECE) | (score < bar) | (score == bar) & ~wins_ties
        undone = left + right == 2
        apart[pairs[holds & undone]] = True
        going = np.flatnonzero(holds & ~undone)
        pairs = pairs[going]
        seam = seam[going]
        left = left[going]
        right = right[going]
        before = lattice[seam - left, left]
        after = lattice[seam, right]
        left_score = np.where(left > 1, model.scores[before], np.inf)
        right_score = np.where(right > 1, model.scores[after], np.inf)
        bar = np.minimum(left_score, right_score)
        wins_ties = right_score <= left_score
        left = np.where(wins_ties, left, left - model.left_characters[before])
        right = np.where(wins_ties, model.left_characters[after], right)
    return apart


def _apply_byte_fallback(
    model: PieceModel, pieces: np.ndarray, text: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The final ids, and each piece's bounds in them.

    An unknown character becomes its bytes; in a model without bytes, a run of them is one piece.
    """
    unknown = pieces == model.unknown_id
    if not len(model.byte_ids):
        stays = ~(unknown & np.append(False, unknown[:-1]))
        return pieces[stays], sizes_to_offsets(stays)
    sizes = np.where(unknown, np.diff(offsets), 1)
    ids = np.repeat(pieces, sizes)
    spelled = text[concat_ranges(offsets[:-1][unknown], sizes[unknown])]
    ids[np.repeat(unknown, sizes)] = model.byte_ids[spelled]
    return ids, sizes_to_offsets(sizes)


def _decode(ids: pa.ListArray, surfaces: pa.Array, adds_prefix: bool) -> pa.Array:
    pieces, bounds = flatten_with_offsets(ids)
    content, offsets = flatten_with_offsets(surfaces.take(pieces))
    data = content.tobytes()
    mark = SPACE_MARK.encode()
    prefix = mark if adds_prefix else b""
    marked = (
        data[a:b].removeprefix(prefix) for a, b in pairwise(offsets[bounds].tolist())
    )
    return pa.array(
        [text.replace(mark, b" ").decode(errors="replace") for text in marked],
        pa.string(),
    )
