"""Pack tokenized documents into as few fixed-capacity training sequences as possible.

Spark splits the documents into chunks and counts them by length. Only that histogram is collected;
``pack_patterns`` turns it into a plan whose size is bounded by the capacity. Chunks are then
numbered in order of length, and a chunk's row number alone determines its sequence and offset.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import sizes_to_offsets, to_list_array, concat_ranges
from tallymill.llm.documents import sanitized_text
from tallymill.llm.pack_patterns import PackingPlan, plan_sequences
from tallymill.llm.tokenizing import TextTokenizer, compute_checksums
from tallymill.llm.workspace import workspace
from tallymill.operators.ranking import number_rows
from tallymill.sources.records import from_records

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = "length long, first long, stop long, each long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer: TextTokenizer, capacity: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and
    ``ids``. Only documents longer than ``capacity`` are split, and every chunk after the first is
    full. A null or empty text yields only the EOS token. Each row is chunked independently,
    regardless of its id. If ``with_ids`` is false, ``ids`` is omitted and the result is a manifest
    that is cheap to shuffle.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in tokenizer.encode(batches):
            doc_lengths = np.diff(doc_offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            starts = np.maximum(
                0, doc_lengths[doc_idx] - (chunk_counts[doc_idx] - chunk_idx) * capacity
            )
            chunk_offsets = np.append(doc_offsets[doc_idx] + starts, len(token_ids))
            columns = {
                "doc_id": doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "ids_crc32": compute_checksums(token_ids, chunk_offsets),
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(token_ids, chunk_offsets)} if with_ids else {})
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        split_into_chunks,
        f"{_CHUNKS_SCHEMA}, ids array<int>" if with_ids else _CHUNKS_SCHEMA,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Chunks of equal ``length`` are interchangeable and are assigned in ``doc_id``, ``piece`` order.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    sort_keys = ["length", "doc_id", "piece"]
    histogram = np.zeros(capacity + 1, np.int64)
    with workspace(chunks.sparkSession) as materialize:
        materialized = materialize(
            chunks.select(*sort_keys, F.struct("*").alias("row"))
        )
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        for length, count in materialized.groupBy(valid_length).count().collect():
            if length is None:
                raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
            histogram[length] = count
        numbered = number_rows(materialized, "number", sort_keys, start=0)
    slots = from_records(
        chunks.sparkSession, _slots(plan_sequences(histogram), histogram), _SLOTS_SCHEMA
    )
    assigned = numbered.join(F.broadcast(slots), "length").filter(
        "number >= first AND number < stop"
    )
    passthrough_cols = chunks.drop("sequence_id", "offset").columns
    return assigned.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.expr("first_sequence + (number - first) div each").alias("sequence_id"),
        F.expr("first_offset + (number - first) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _slots(plan: PackingPlan, histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Return the range of chunk row numbers assigned to each length in each packing pattern."""
    next_row_num = sizes_to_offsets(histogram).tolist()
    slots, sequence_id = [], 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            chunks_per_sequence = len(list(group))
            first_row_num = next_row_num[length]
            next_row_num[length] += chunks_per_sequence * count
            slots.append(
                (
                    length,
                    first_row_num,
                    next_row_num[length],
                    chunks_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += chunks_per_sequence * length
        sequence_id += count
    return slots
