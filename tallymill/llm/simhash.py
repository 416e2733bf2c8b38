"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints
(pivots). By the triangle inequality, two fingerprints cannot match if their distances to any pivot
differ by more than the threshold. The exact distance is computed only for the remaining pairs.

Pivot distances cluster around 32, which makes them poor partition keys. Instead, the bits are split
into more blocks than can differ, and fingerprints are bucketed by each combination of blocks, so
every matching pair shares a bucket. Tasks emit a spanning forest rather than every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import rebatch_by_group
from tallymill.llm.components import (
    union_pairs,
    with_component_ids,
    with_component_roots,
)
from tallymill.llm.documents import DOC_KEY, key_columns, select_by_doc_key, text_bytes
from tallymill.llm.tiles import TILE_KEY, assign_tiles
from tallymill.llm.workspace import workspace
from tallymill.operators.spreading import task_count

FINGERPRINT_BITS = 64
HASH_SEED = 42

_NUM_PIVOTS = 32
_PIVOTS_PER_CHUNK = 8
_TARGET_BUCKET_ROWS = 256
_HASHES_PER_CHUNK = (1 << 16) - 1


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents match if their :func:`fingerprint` values differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Texts without words all match each other, as do duplicate rows.
    """
    components = with_component_ids(
        _find_components(docs, shingle_words, max_distance), "doc_id"
    )
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, choosing the minimum id."""
    min_key = F.min(F.struct(F.isnull("doc_id"), *DOC_KEY)).alias("first")
    canonical = (
        _find_components(docs, shingle_words, max_distance).groupBy("root").agg(min_key)
    )
    return select_by_doc_key(docs, canonical.select("first.*"))


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text without words returns 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text_bytes())


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, block_rows: int = 2048
) -> DataFrame:
    """Return edges (node, other) spanning the components of fingerprints within ``max_distance``.

    The ``node`` column must hold distinct fingerprints. Buckets with more than ``block_rows``
    fingerprints are split across tasks.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie from 0 to {FINGERPRINT_BITS - 1}")
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in build_bucket_masks(nodes.count(), max_distance)
    ]
    members = assign_tiles(
        nodes.select(F.explode(F.array(*bucket_keys)).alias("group"), "node"),
        block_rows,
    )
    partitioned = members.select(*TILE_KEY, "node").repartition(
        task_count(nodes), *TILE_KEY
    )
    tiles = partitioned.sortWithinPartitions(*TILE_KEY)
    return tiles.mapInArrow(
        partial(_find_spanning_edges, max_distance), "node long, other long"
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks to keep buckets small. This does not affect the matches.
    """
    for num_blocks in range(
        max_distance + 1, min(FINGERPRINT_BITS, max_distance + 4) + 1
    ):
        num_shared = num_blocks - max_distance
        if num_fingerprints <= _TARGET_BUCKET_ROWS * 2 ** (
            FINGERPRINT_BITS * num_shared / num_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, num_shared)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    with workspace(docs.sparkSession) as store:
        doc_nodes = store(
            docs.select(*key_columns(), fingerprint(shingle_words).alias("node"))
        )
        nodes = store(doc_nodes.select("node").distinct())
        return with_component_roots(
            doc_nodes, build_fingerprint_edges(nodes, max_distance)
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for i in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[i : i + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_spanning_edges(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in rebatch_by_group(batches, TILE_KEY):
        fingerprints = batch["node"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(
            fingerprints.view(np.uint64), tile_offsets, reach
        ):
            roots = union_pairs(roots, node_idx[left], node_idx[right])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _find_close_pairs(
    fingerprints: np.ndarray, tile_offsets: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices in the same tile whose Hamming distance is at most ``reach``.

    No batch contains more pairs than there are input rows.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(
        1 << FINGERPRINT_BITS, size=_NUM_PIVOTS, dtype=np.uint64
    )
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sort by tile and distance to the first pivot so that each row's candidates are contiguous.
    sort_keys = (
        np.repeat(np.arange(len(tile_offsets) - 1), np.diff(tile_offsets))
        * 2
        * FINGERPRINT_BITS
        + pivot_distances[0]
    )
    order = np.argsort(sort_keys)
    stop = np.searchsorted(sort_keys[order], sort_keys[order] + reach, "right")
    positions = np.arange(len(fingerprints))
    offset = 1
    while len(positions := positions[positions + offset < stop[positions]]):
        left = order[positions]
        right = order[positions + offset]
        for distances in np.split(pivot_distances, _NUM_PIVOTS // _PIVOTS_PER_CHUNK):
            lower_bounds = np.abs(
                distances.take(left, axis=1) - distances.take(right, axis=1)
            )
            is_candidate = lower_bounds.max(axis=0) <= reach
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= reach
        yield left[is_match], right[is_match]
        offset += 1
