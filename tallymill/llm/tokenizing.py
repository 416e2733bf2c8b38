"""Executor-side tokenization, with a cache so each distinct word is encoded only once."""

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    sizes_to_offsets,
    flatten_with_offsets,
    iter_chunks,
    to_list_array,
    chunk_slices,
)

_TEXT_CHUNK_BYTES = 12 << 20
_UNCACHED_CHUNK_BYTES = 1 << 18
_TOKENIZER_CHUNK_BYTES = 1 << 12
_WORDS_PER_CHUNK = 1 << 18
_MAX_CACHED_WORDS = 800_000
# Covers every kind of word boundary, to detect tokenizers whose output depends on adjacent words.
_PROBE_TEXT = (
    "It's of the  Übung,\nno. 12 \n\t(a) e.g. example.com,and so.\n\nEnd!! b\r\n c "
)


def tokenizer_path(name: str) -> str:
    """Return the path to the file ``name`` under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each slice of ``token_ids``, encoded as little-endian uint32."""
    data = memoryview(token_ids.astype("<u4"))
    offset_list = offsets.tolist()
    return np.array(
        [
            zlib.crc32(data[start:end])
            for start, end in zip(offset_list, offset_list[1:])
        ],
        np.int64,
    )


def split_words(
    texts: pa.Array, split_within_texts: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into non-empty words, returning the words and each text's word offsets.

    A word starts at a space or line feed that follows a non-whitespace character, or at a comma,
    period or exclamation mark that follows an ASCII letter. The split is zero-copy and lossless.
    """
    data, text_offsets = flatten_with_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_within_texts:
        prev, curr = data[:-1], data[1:]
        is_boundary[1:-1] = ((curr == ord(" ")) | (curr == ord("\n"))) & (
            prev > ord(" ")
        )
        # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        after_letter = (prev | 0x20) - ord("a") < 26
        is_boundary[1:-1] |= after_letter & (
            (curr == ord(",")) | (curr == ord(".")) | (curr == ord("!"))
        )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_offsets)


class WordCache:
    """Encodes texts word by word, caching the token IDs of a bounded number of words.

    ``encode_words`` maps the words from :func:`split_words` to lists of token IDs. If tokens can
    span words, disable ``split`` to treat each text as a single word.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], split: bool = True
    ) -> None:
        self._encode_words = encode_words
        self._split = split
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of ``texts`` in chunks. ``texts`` must not contain nulls."""
        for chunk in iter_chunks(texts, _TEXT_CHUNK_BYTES):
            words, word_offsets = split_words(chunk, self._split)
            cache_indices = self._look_up(words)
            for row_slice in chunk_slices(word_offsets, _WORDS_PER_CHUNK):
                offsets = word_offsets[row_slice.start : row_slice.stop + 1]
                token_ids, token_offsets = flatten_with_offsets(
                    self._ids.take(cache_indices[offsets[0] : offsets[-1]])
                )
                yield to_list_array(token_ids, token_offsets[offsets - offsets[0]])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's cache index. Evicts newest first, as frequent words appear early."""
        num_cached = min(len(self._words), _MAX_CACHED_WORDS)
        dict_array = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_ids = map(
            self._encode_words,
            iter_chunks(dict_array.dictionary[num_cached:], _UNCACHED_CHUNK_BYTES),
        )
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids[:num_cached], *new_ids]
        )
        pa.default_memory_pool().release_unused()
        return dict_array.indices[num_cached:]


@dataclass(frozen=True)
class TextTokenizer:
    """Wraps a ``tokenizers`` tokenizer and appends ``end_id`` to every document."""

    definition: Broadcast
    end_id: int
    vocabulary_size: int
    keeps_words_apart: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "TextTokenizer":
        """Load a tokenizer file on the driver and broadcast it, so executors don't need the file."""
        definition = Path(path).read_text("utf-8")
        encoder = _WordEncoder(definition)
        full_text_ids = encoder.tokenizer.encode(
            _PROBE_TEXT, add_special_tokens=False
        ).ids
        per_word_ids = (
            encoder.encode(split_words(pa.array([_PROBE_TEXT]))[0])
            .flatten()
            .to_pylist()
        )
        vocab_size = max(end_id + 1, encoder.vocabulary_size)
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            vocab_size,
            full_text_ids == per_word_ids,
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize (doc_id, text) batches, yielding document IDs, flat token IDs and offsets."""
        cache = WordCache(
            _WordEncoder(self.definition.value).encode, self.keeps_words_apart
        )
        for batch in batches:
            row_offset = 0
            for encoded in cache.encode(batch["text"]):
                token_ids, offsets = flatten_with_offsets(encoded)
                terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
                doc_ids = batch["doc_id"].slice(row_offset, len(encoded))
                yield doc_ids, terminated_ids, offsets + np.arange(len(offsets))
                row_offset += len(encoded)


class _WordEncoder:
    """Batch-encodes individual words with the ``tokenizers`` library.

    The library is nearly twice as fast on continuous text as on a list of words, so plain words (a
    space followed by letters) are concatenated, encoded, then split at word-start or word-end tokens.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab().items()
        self.vocabulary_size = max(token_id for _, token_id in vocab) + 1
        self._opens, self._closes = np.zeros((2, self.vocabulary_size), bool)
        self._opens[
            [token_id for token, token_id in vocab if token.startswith(("Ġ", "▁"))]
        ] = True
        self._closes[
            [token_id for token, token_id in vocab if token.endswith("</w>")]
        ] = True

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each UTF-8 word in ``words``."""
        words = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, r"\A \pL+\z").to_numpy(False)
        encoded_chunks = [
            encode_fn(chunk.to_pylist())
            for encode_fn, mask in (
                (self._as_text, is_plain),
                (self._as_list, ~is_plain),
            )
            for chunk in iter_chunks(words.filter(mask), _TOKENIZER_CHUNK_BYTES)
        ]
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _as_text(self, words: list[str]) -> pa.ListArray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.int32)
        boundaries = (
            np.flatnonzero(self._closes[token_ids[:-1]] | self._opens[token_ids[1:]])
            + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._as_list(words)
        return to_list_array(
            token_ids, np.concatenate([[0], boundaries, [len(token_ids)]])
        )

    def _as_list(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.int32), sizes_to_offsets(token_counts)
        )
