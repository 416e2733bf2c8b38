"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and
are stored slot by slot with one bit per language, so a single probe returns all the languages that
contain an n-gram. A text's hits are counted per language and corrected for that filter's false
positive rate. The prediction is the language that matches the largest share of the text.

With a large alphabet, most of a text consists of 4-grams that are each too rare for a filter. Such
languages fall back to shorter n-grams, so their filters keep their coverage at any corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import sizes_to_offsets, iter_chunks
from tallymill.llm.documents import sanitized_text
from tallymill.llm.workspace import workspace
from tallymill.sources.scratch import unique_name

UNDETERMINED = "und"

_NGRAM_LENGTH = 4
# Fall back to shorter n-grams if the frequent ones cover less than this share of a language's text.
_MIN_COVERAGE = 0.5
# Odd multipliers: one for hashing the characters of an n-gram, then one per Bloom filter probe.
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = np.array([0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_COUNT_CHUNK_BYTES = 1 << 21
_PREDICT_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters: bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to language ``i``.

    ``gram_lengths[i]`` is that language's n-gram length in characters, and ``coverages[i]`` is the
    share of its labelled text covered by the n-grams in its filter.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    gram_lengths: np.ndarray
    coverages: np.ndarray

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated share of n-grams in each language, and its n-gram count."""
        hits = np.zeros((len(texts), len(self.languages)))
        for length in set(self.gram_lengths.tolist()) or {_NGRAM_LENGTH}:
            ngrams, offsets = _hash_ngrams(texts, length)
            counts = np.diff(offsets)
            starts = offsets[:-1][counts > 0]
            probes = _probe_slots(ngrams, self.masks.shape[1])
            lang_indices = np.flatnonzero(self.gram_lengths == length)
            for plane in np.unique(lang_indices // 8):
                matches = reduce(
                    np.bitwise_and, (self.masks[plane].take(slots) for slots in probes)
                )
                for lang_idx in lang_indices[lang_indices // 8 == plane].tolist():
                    bits = (matches >> lang_idx % 8) & 1
                    hits[counts > 0, lang_idx] = np.add.reduceat(
                        bits, starts, dtype=np.int32
                    )
        fp_rates = self.false_positive_rates
        corrected = (hits / np.maximum(counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return corrected.clip(0, 1), counts


def fit_language_filters(
    docs: DataFrame,
    slot_bits: int = 20,
    min_share: float = 2e-6,
    min_ratio: float = 0.1,
    max_languages: int = 1024,
) -> LanguageFilters:
    """Fit Bloom filters of ``2 ** slot_bits`` slots on all texts whose ``lang`` is not null.

    A language's filter holds the n-grams that make up at least ``min_share`` of its text and are at
    least ``min_ratio`` times as frequent in it as in any other language, which excludes quoted
    foreign passages. A filter therefore has at most ``1 / min_share`` entries at any corpus size.
    Rows are not deduplicated. Raises ``ValueError`` for more than ``max_languages`` languages.

    Each language uses the longest n-gram length, from four down to one, at which the n-grams that
    reach ``min_share`` cover at least half of its text. Each length tried scans all texts once.
    """
    num_slots = 1 << slot_bits
    labelled = docs.filter(F.col("lang").isNotNull())
    texts = labelled.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )

    def build_filter(frequent_ngrams: pa.Table) -> pa.Table:
        entries = frequent_ngrams.filter(frequent_ngrams["own"])
        bits = np.zeros(num_slots, bool)
        for probe in _probe_slots(
            entries["gram"].to_numpy().astype(np.uint32), num_slots
        ):
            bits[probe] = True
        columns = {
            "lang": frequent_ngrams["lang"][:1],
            "bits": [np.packbits(bits).tobytes()],
        }
        for name, ngrams in (("usual", frequent_ngrams), ("coverage", entries)):
            columns[name] = [
                (pc.sum(ngrams["count"]).as_py() or 0)
                / frequent_ngrams["total"][0].as_py()
            ]
        return pa.table(columns)

    filters = {}
    for length in range(_NGRAM_LENGTH, 0, -1):
        with workspace(docs.sparkSession) as materialize:
            count_ngrams = partial(_count_ngrams, length)
            partial_counts = texts.mapInArrow(
                count_ngrams, "lang string, gram long, count long"
            )
            counts = materialize(
                partial_counts.groupBy("lang", "gram").agg(
                    F.sum("count").alias("count")
                )
            )
            totals = materialize(
                counts.groupBy("lang").agg(F.sum("count").alias("total"))
            )
            if (language_count := totals.count()) > max_languages:
                raise ValueError(f"lang has more than {max_languages} values")
            share = F.col("count") / F.col("total")
            frequent = counts.join(F.broadcast(totals), "lang").filter(
                share >= min_share
            )
            max_share = F.max(share).over(Window.partitionBy("gram"))
            flagged = frequent.withColumn("own", share >= min_ratio * max_share)
            all_languages = flagged.unionByName(totals, allowMissingColumns=True)
            pending = all_languages.filter(~F.col("lang").isin(list(filters))).groupBy(
                "lang"
            )
            schema = "lang string, bits binary, usual double, coverage double"
            for lang, packed, frequent_share, coverage in pending.applyInArrow(
                build_filter, schema
            ).collect():
                if frequent_share >= _MIN_COVERAGE or length == 1:
                    filters[lang] = packed, length, coverage
        if len(filters) == language_count:
            break
    languages = tuple(sorted(filters))
    masks = np.zeros((-(-len(filters) // 8), num_slots), np.uint8)
    fp_rates, lengths, coverages = (
        np.zeros(len(filters), dtype) for dtype in (float, int, float)
    )
    for lang_idx, lang in enumerate(languages):
        packed, lengths[lang_idx], coverages[lang_idx] = filters[lang]
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[lang_idx // 8] |= bits << (lang_idx % 8)
        fp_rates[lang_idx] = bits.mean() ** len(_PROBE_MULTIPLIERS)
    return LanguageFilters(languages, masks, fp_rates, lengths, coverages)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's n-grams that match that language.

    The prediction uses the full text and no other column. If the text is null or has no letters, or
    no language was fitted, the result is ``und`` and 0. Ties go to the first language by name.
    """
    prediction_col = unique_name("verdict")
    fields = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    predicted = docs.withColumn(
        prediction_col, _predict_language(docs.sparkSession, filters)
    )
    return predicted.withColumns(fields).drop(prediction_col)


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose ``score`` exceeds ``min_score`` times the predicted language's coverage.

    Coverage is the overall score of that language's labelled text. Rows predicted as ``und`` are
    dropped, and no columns are added.
    """
    return docs.filter(
        _predict_language(docs.sparkSession, filters)["relative_score"] > min_score
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    broadcast_filters = spark.sparkContext.broadcast(vars(filters))

    @F.arrow_udf("lang_pred string, score double, relative_score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        model = LanguageFilters(**broadcast_filters.value)
        chunks = (
            chunk.to_pylist() for chunk in iter_chunks(texts, _PREDICT_CHUNK_BYTES)
        )
        shares, counts = map(np.concatenate, zip(*map(model.shares, chunks)))
        shares = np.column_stack([shares, np.zeros(len(texts))])
        best_idx = np.where(counts > 0, shares.argmax(axis=1), len(model.languages))
        labels = pa.array([*model.languages, UNDETERMINED]).take(best_idx)
        scores = shares.max(axis=1)
        coverages = np.append(model.coverages, 1)[best_idx]
        fields = [labels, scores, scores / np.maximum(coverages, 1e-9)]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "relative_score"]
        )

    return predict_batch(sanitized_text())


def _count_ngrams(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks(texts, _COUNT_CHUNK_BYTES):
                ngrams, counts = np.unique(
                    _hash_ngrams(chunk.to_pylist(), length)[0], return_counts=True
                )
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _hash_ngrams(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram hash per letter, and each text's offsets into the hashes.

    Each n-gram starts one character before its letter; with a ``length`` of one, it is the letter
    itself. Letters are lowercased, and all other characters map to the same separator.
    """
    padding = " " * _NGRAM_LENGTH
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    code_points = code_points.astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_table[alphabet] = [
        ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, alphabet)
    ]
    letters = lowercase_table.take(code_points)
    num_windows = len(letters) - _NGRAM_LENGTH + 1
    hashes = np.zeros(num_windows, np.uint32)
    for shift in range(length) if length > 1 else [1]:
        hashes += letters[shift : shift + num_windows]
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes ^= hashes >> 15
    starts = np.flatnonzero(letters[1 : num_windows + 1] > 0)
    text_offsets = sizes_to_offsets([len(padding) + len(text) for text in texts])
    return hashes.take(starts), np.searchsorted(starts, text_offsets)


def _probe_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    unused_bits = 32 - (num_slots - 1).bit_length()
    return [(ngrams * multiplier) >> unused_bits for multiplier in _PROBE_MULTIPLIERS]
