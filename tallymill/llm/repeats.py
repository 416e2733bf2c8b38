"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is the first ``min_bytes`` bytes of a suffix, so identical windows are adjacent in the
suffix array. To build the array in parallel, suffixes are partitioned by their *anchor*
(minimizer): the minimum hash of the short substrings in their window. Identical windows share an
anchor, as do long runs of consecutive windows, so each run is shuffled as one text excerpt.

1. Count the runs per anchor. An anchor that occurs only once has no match and needs no sorting.
2. Extract the other runs. Deduplicate and count identical excerpts so that they cause no skew.
3. Repartition the excerpts of oversized anchor groups using longer anchors.
4. Sort each partition's suffixes bucket by bucket (``suffix_sort``) and compare adjacent ones.

Stages emit only unique windows, since each belongs to a single document, so a frequent string is
never used as a join key. Hashes are used only for partitioning; every match is a byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import find_gaps, let, span
from tallymill.llm.batches import (
    flatten_with_offsets,
    chunk_slices,
    suffix_prefixes,
    concat_ranges,
    rebatch_by_group,
)
from tallymill.llm.documents import DOC_KEY, join_on_doc_key, key_columns, text_bytes
from tallymill.llm.suffix_sort import SuffixSorter
from tallymill.llm.workspace import Materializer, workspace
from tallymill.operators.joins import lookup_join
from tallymill.operators.spreading import task_count
from tallymill.sources.scratch import materialize, unique_name

_SPANS_SCHEMA = "doc_id long, text_hash long, start int, end int"
_RUNS_SCHEMA = f"{_SPANS_SCHEMA}, anchor long, periodic boolean"

_SCAN_CHUNK_BYTES = 1 << 17
_SORT_CHUNK_BYTES = 1 << 20
_MAX_RUN_LENGTH = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    max_group_bytes: int = 2 << 20,
    bucket_size: int = 1 << 15,
    name: str = "repeats",
) -> DataFrame:
    """Add column ``name`` with the maximal byte spans (start, end) covered by repeated substrings.

    A substring of ``min_bytes`` bytes is repeated if it also occurs at any other position, in the
    same document or another. Every occurrence is marked, so duplicate rows are fully covered. Null
    and short texts have no spans, and ids do not affect matching. A task holds one document, or up
    to ``max_group_bytes`` bytes of excerpts for one anchor, plus sort keys for about
    ``bucket_size`` suffixes. Neither setting affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        *key_columns(), F.lit(0).alias("start"), text_bytes().alias("bytes")
    )
    with workspace(docs.sparkSession) as store:
        unique_runs = store(
            _collect_spans_by_document(_find_unique_anchor_runs(texts, min_bytes))
        )
        excerpts = _extract_excerpts(
            texts, unique_runs, min_bytes, max_group_bytes, store
        )
        partitioned = excerpts.repartition(
            task_count(excerpts), "anchor"
        ).sortWithinPartitions("anchor")
        unmatched = partitioned.mapInArrow(
            partial(_find_unique_windows, min_bytes, bucket_size), _SPANS_SCHEMA
        )
        by_doc = unique_runs.unionByName(_collect_spans_by_document(unmatched)).groupBy(
            *DOC_KEY
        )
        sorted_spans = F.sort_array(F.flatten(F.collect_list("unique")))
        unique_spans = materialize(
            by_doc.agg(_merge_spans(sorted_spans, 0).alias(name)), "unique_windows"
        )
    num_windows = F.length(text_bytes()) - min_bytes + 1
    repeated_spans = find_gaps(F.coalesce(name, F.array()), num_windows)
    return join_on_doc_key(docs, unique_spans).withColumn(
        name, _merge_spans(repeated_spans, min_bytes - 1)
    )


def remaining_bytes(repeats: Column) -> Column:
    """Return the text bytes outside the ``repeats`` spans. May split a multi-byte character."""
    return let(
        text_bytes(),
        lambda data: _concat_spans(data, find_gaps(repeats, F.length(data))),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from the ``text`` column.

    Partially covered characters are removed entirely. All rows are kept, and null text stays null.
    """
    repeats_col = unique_name("repeats")

    def strip_repeats(data: Column) -> Column:
        retained_spans = F.transform(
            find_gaps(F.col(repeats_col), F.length(data)),
            lambda gap: span(
                _snap_to_char_boundary(data, gap["start"], 1),
                _snap_to_char_boundary(data, gap["end"], -1),
            ),
        )
        return _concat_spans(data, retained_spans).cast("string")

    text = F.when(F.size(repeats_col) > 0, let(text_bytes(), strip_repeats)).otherwise(
        F.col("text")
    )
    return (
        find_repeats(docs, min_bytes, name=repeats_col)
        .withColumn("text", text)
        .drop(repeats_col)
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return the anchor lengths to try, shortest first.

    Shorter anchors give longer runs. The longest is the full window, whose groups cannot be oversized.
    """
    return sorted(
        {max(1, window // 6), max(1, window // 2), max(1, window * 7 // 8), window}
    )


def _find_unique_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs whose anchor occurs exactly once, without shuffling any text."""
    runs = texts.mapInArrow(
        partial(_split_into_runs, window, _anchor_lengths(window)[0], False),
        _RUNS_SCHEMA,
    )
    occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("occurrences")
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "start", "end")]
    return (
        runs.groupBy("anchor")
        .agg(occurrences, *location_aggs)
        .filter("occurrences = 1")
    )


def _extract_excerpts(
    texts: DataFrame,
    unique_runs: DataFrame,
    window: int,
    max_group_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Return the deduplicated excerpts of all runs not in ``unique_runs``.

    An excerpt's document key and offset are meaningful only if it has a single copy.
    """
    resolved = unique_runs.select(
        F.struct(*DOC_KEY).alias("key"), F.col("unique.start").alias("settled")
    )
    pending = texts.join(resolved, F.struct(*DOC_KEY) == F.col("key"), "left").select(
        *texts.columns,
        F.coalesce("settled", F.array()).alias("settled"),
        F.expr("1L AS copies"),
    )
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "start")]
    within_limit_dfs = []
    for anchor_bytes in _anchor_lengths(window):
        runs = pending.mapInArrow(
            partial(_split_into_runs, window, anchor_bytes, True),
            f"{_RUNS_SCHEMA}, bytes binary, copies long",
        )
        excerpts = store(
            runs.groupBy("anchor", "bytes").agg(
                F.sum("copies").alias("copies"), *location_aggs
            )
        )
        group_sizes = excerpts.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        oversized = store(
            group_sizes.filter(F.col("size") > max_group_bytes).select("anchor")
        )
        if anchor_bytes == window or oversized.isEmpty():
            break
        within_limit_dfs.append(lookup_join(excerpts, oversized, "anchor", "left_anti"))
        pending = lookup_join(excerpts, oversized, "anchor", "left_semi")
    for df in within_limit_dfs:
        excerpts = excerpts.unionByName(df)
    return excerpts


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("unique")
    )


def _merge_spans(spans: Column, extension: int) -> Column:
    """Extend sorted, disjoint spans by ``extension`` and merge those that touch or overlap."""

    def merge(sorted_spans: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            has_gap = (
                F.get(sorted_spans, i)["start"]
                > F.get(sorted_spans, i - 1)["end"] + extension
            )
            return F.coalesce(has_gap, F.lit(True))

        first_spans = F.filter(sorted_spans, lambda _, i: is_group_start(i))
        last_spans = F.filter(sorted_spans, lambda _, i: is_group_start(i + 1))
        return F.zip_with(
            first_spans, last_spans, lambda a, b: span(a["start"], b["end"] + extension)
        )

    return let(spans, merge)


def _concat_spans(data: Column, spans: Column) -> Column:
    substrings = F.transform(
        spans,
        lambda s: F.substring(data, s["start"] + 1, s["end"] - s["start"]).cast(
            "string"
        ),
    )
    return F.array_join(substrings, "").cast("binary")


def _snap_to_char_boundary(data: Column, pos: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``pos`` in the given ``direction``."""
    offsets = [pos + direction * distance for distance in range(4)]
    is_continuation = [
        F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf") for offset in offsets
    ]
    return F.coalesce(
        *(
            F.when(~mid_char, offset)
            for offset, mid_char in zip(offsets, is_continuation)
        ),
        pos,
    )


def _split_into_runs(
    window: int, anchor_bytes: int, with_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts or excerpts into runs, skipping any whose start is in the ``settled`` column."""
    for batch in batches:
        for row_slice in chunk_slices(
            flatten_with_offsets(batch["bytes"])[1], _SCAN_CHUNK_BYTES
        ):
            chunk = batch[row_slice]
            text, offsets = flatten_with_offsets(chunk["bytes"])
            if np.diff(offsets).max() < window:
                continue
            runs = _find_runs(text, offsets, window, anchor_bytes)
            if "settled" in chunk.schema.names:
                resolved, list_offsets = flatten_with_offsets(chunk["settled"])
                is_pending = ~np.isin(
                    runs[0], resolved + np.repeat(offsets[:-1], np.diff(list_offsets))
                )
                runs = [column[is_pending] for column in runs]
            starts, ends, anchors, is_periodic = runs
            row_idx, columns = _locate_spans(chunk, offsets, starts, ends)
            columns |= {"anchor": anchors, "periodic": is_periodic}
            if with_bytes:
                data, stops = text.tobytes(), ends + window - 1
                excerpts = [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
                columns["bytes"] = pa.array(excerpts, chunk["bytes"].type)
                columns["copies"] = chunk["copies"].take(row_idx)
            yield pa.record_batch(columns)


def _find_runs(
    text: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return each run's start, end and anchor, and whether the anchor recurs within the run."""
    hashes = _rolling_reduce(
        (text + np.uint64(1)) * _HASH_MULTIPLIER, anchor_bytes, _mix_hashes
    ).view(np.int64)
    anchors = _rolling_reduce(hashes, window - anchor_bytes + 1, np.minimum)
    same_anchor = anchors[1:] == anchors[:-1]
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    splits = np.unique(
        np.concatenate([np.flatnonzero(~same_anchor) + 1, offsets, start_limits])
    )
    run_counts = -(-np.diff(splits) // _MAX_RUN_LENGTH)
    starts = (
        np.repeat(splits[:-1], run_counts)
        + concat_ranges(np.zeros_like(run_counts), run_counts) * _MAX_RUN_LENGTH
    )
    ends = np.append(starts[1:], len(text))
    in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    starts, ends = starts[in_bounds], ends[in_bounds]
    # If the minimum hash is unchanged after the anchor leaves the window, the anchor occurs again.
    recurrences = np.flatnonzero(
        same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
    )
    is_periodic = np.searchsorted(recurrences, starts) < np.searchsorted(
        recurrences, ends - 1
    )
    return [starts, ends, anchors[starts], is_periodic]


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered length on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(29)
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed


def _find_unique_windows(
    window: int, bucket_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield start-offset spans of windows matching no neighbour in their chunk's suffix array."""
    for batch, group_offsets in rebatch_by_group(batches, ["anchor"]):
        for group_slice in chunk_slices(
            flatten_with_offsets(batch["bytes"])[1][group_offsets], _SORT_CHUNK_BYTES
        ):
            chunk = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            text, offsets = flatten_with_offsets(chunk["bytes"])
            window_counts = np.diff(offsets) - window + 1
            starts = concat_ranges(offsets[:-1], window_counts)
            is_unique = np.zeros(len(text) + 1, bool)
            is_unique[starts] = np.repeat(
                chunk["copies"].to_numpy() == 1, window_counts
            )
            windows = suffix_prefixes(text, window)
            suffixes = starts[:0]
            for bucket in SuffixSorter(text).buckets(starts, bucket_size):
                suffixes = np.concatenate([suffixes[-1:], bucket])
                sorted_windows = windows[suffixes]
                matches = np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
                is_unique[suffixes[matches]] = is_unique[suffixes[matches + 1]] = False
            boundaries = np.flatnonzero(np.diff(is_unique, prepend=False))
            yield pa.record_batch(
                _locate_spans(chunk, offsets, boundaries[::2], boundaries[1::2])[1]
            )


def _locate_spans(
    chunk: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Map spans in the concatenated bytes of ``chunk`` to row indices and document locations."""
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = chunk["start"].to_numpy()[row_idx] - offsets[row_idx]
    doc_spans = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return row_idx, {name: chunk[name].take(row_idx) for name in DOC_KEY} | doc_spans
