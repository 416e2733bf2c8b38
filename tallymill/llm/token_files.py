"""Write and read a tokenized corpus as range-coded blocks.

Each block contains whole documents and can be decoded independently. Layout (little-endian):

    header      magic "TMR1", vocab size, document count, token count, token CRC-32 (4 bytes each)
    documents   all document IDs (8 bytes each), their null flags (1), their token counts (4)
    payload     the output of ``range_coder``
    checksum    CRC-32 of all preceding bytes (4 bytes)

Blocks are stored as rows in uncompressed Parquet files, so Spark commits them atomically on any
file system and can split them across readers. Each row holds the ``block``, its partition ID
(``part``), its token offset within that partition (``position``) and its token count (``n_tokens``).
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    sizes_to_offsets,
    flatten_with_offsets,
    to_list_array,
    chunk_slices,
)
from tallymill.llm.documents import DOC_KEY, key_columns, sanitized_text
from tallymill.llm.range_coder import decode_ids, encode_ids
from tallymill.llm.tokenizing import TextTokenizer, compute_checksums
from tallymill.operators.spreading import estimated_bytes, task_count
from tallymill.sources.folders import replace_output

_MAGIC = b"TMR1"
_HEADER_FORMAT = "<4sIIII"
_CHECKSUM_BYTES = 4
_BLOCKS_SCHEMA = "position long, n_tokens long, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# With this much input per task, most words repeat often enough for the word cache to pay off.
_INPUT_BYTES_PER_PARTITION = 28 << 20
# Small row groups keep files splittable and limit how many blocks a reader holds in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer: TextTokenizer, block_tokens: int = 1 << 21
) -> None:
    """Tokenize ``docs`` and write them to ``path`` in ascending ``doc_id`` order.

    Null or empty text encodes to just the end-of-document token. Null IDs sort first, ties are
    broken by a hash of the text, and duplicate rows are preserved. A block holds at most
    ``block_tokens`` tokens, unless a single document exceeds that limit.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for documents in _rebatch_into_blocks(tokenizer.encode(batches), block_tokens):
            token_ids, offsets = flatten_with_offsets(documents["ids"])
            block = encode_block(
                documents["doc_id"], token_ids, offsets, tokenizer.vocabulary_size
            )
            yield pa.record_batch(
                {"position": [position], "n_tokens": [len(token_ids)], "block": [block]}
            )
            position += len(token_ids)

    texts = docs.select(*key_columns(), sanitized_text().alias("text"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        task_count(docs),
        max(parallelism, estimated_bytes(docs) // _INPUT_BYTES_PER_PARTITION),
    )
    sorted_df = texts.repartitionByRange(num_partitions, *DOC_KEY).sortWithinPartitions(
        *DOC_KEY
    )
    blocks = sorted_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    replace_output(blocks, path, **_PARQUET_OPTIONS)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset; computing it collects one token count per
    partition to the driver. A corrupt block fails the job.
    """
    blocks = spark.read.schema(f"{_BLOCKS_SCHEMA}, part int").parquet(path)
    token_counts = sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    start_offsets = sizes_to_offsets([count for _, count in token_counts]).tolist()
    partition_offsets = {
        part: offset for (part, _), offset in zip(token_counts, start_offsets)
    }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, position, block in zip(
                batch["part"], batch["position"], batch["block"]
            ):
                doc_ids, token_ids, offsets = decode_block(block.as_py())
                columns = {
                    "doc_id": doc_ids,
                    "start": partition_offsets[part.as_py()]
                    + position.as_py()
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": compute_checksums(token_ids, offsets),
                }
                yield pa.record_batch(
                    columns
                    | ({"ids": to_list_array(token_ids, offsets)} if with_ids else {})
                )

    return blocks.mapInArrow(
        decode_partition,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )


def encode_block(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> bytes:
    """Serialize documents into one block. ``offsets`` delimits each document in ``token_ids``."""
    token_checksum = zlib.crc32(token_ids.astype("<u4"))
    sections = [
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            vocab_size,
            len(doc_ids),
            len(token_ids),
            token_checksum,
        ),
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        doc_ids.is_null().to_numpy(False).tobytes(),
        np.diff(offsets).astype("<u4").tobytes(),
        encode_ids(token_ids, vocab_size),
    ]
    content = b"".join(sections)
    return content + _checksum(content)


def decode_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into (doc_ids, token_ids, offsets). Raises ``ValueError`` if it is corrupt."""
    content = block[:-_CHECKSUM_BYTES]
    stored_checksum = block[-_CHECKSUM_BYTES:]
    if not content.startswith(_MAGIC) or stored_checksum != _checksum(content):
        raise ValueError("A token block is damaged")
    _, vocab_size, num_docs, num_tokens, token_checksum = struct.unpack_from(
        _HEADER_FORMAT, content
    )
    byte_offset = struct.calcsize(_HEADER_FORMAT)
    doc_columns = []
    for dtype in ("<i8", "?", "<u4"):
        doc_columns.append(np.frombuffer(content, dtype, num_docs, byte_offset).copy())
        byte_offset += doc_columns[-1].nbytes
    doc_ids, is_null, token_counts = doc_columns
    token_ids = decode_ids(content[byte_offset:], num_tokens, vocab_size)
    if zlib.crc32(token_ids.astype("<u4")) != token_checksum:
        raise ValueError("A token block does not decode to the ids that were written")
    return pa.array(doc_ids, mask=is_null), token_ids, sizes_to_offsets(token_counts)


def _checksum(content: bytes) -> bytes:
    return zlib.crc32(content).to_bytes(_CHECKSUM_BYTES, "little")


def _rebatch_into_blocks(
    encoded_batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into (doc_id, ids) batches of roughly ``max_tokens`` tokens."""
    buffer, buffered_tokens = [], 0
    for doc_ids, token_ids, offsets in encoded_batches:
        buffer.append(
            pa.record_batch(
                {"doc_id": doc_ids, "ids": to_list_array(token_ids, offsets)}
            )
        )
        buffered_tokens += len(token_ids)
        if buffered_tokens > max_tokens:
            combined = pa.concat_batches(buffer)
            *full_batches, remainder = (
                combined[row_slice]
                for row_slice in chunk_slices(
                    flatten_with_offsets(combined["ids"])[1], max_tokens
                )
            )
            yield from full_batches
            buffer = [remainder]
            buffered_tokens = len(flatten_with_offsets(remainder["ids"])[0])
    if buffer:
        yield pa.concat_batches(buffer)
