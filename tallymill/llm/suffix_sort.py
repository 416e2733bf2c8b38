"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007).
Only a sample of the suffixes is ranked up front. Any two suffixes reach sampled positions at a
common offset smaller than ``PERIOD``, so one rank lookup breaks a tie of any length.
"""

from collections.abc import Iterator

import numpy as np

from tallymill.llm.batches import suffix_prefixes

PERIOD = 64
# A minimum difference cover: every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLES_PER_SPLITTER = 32


class SuffixSorter:
    """Sorts the suffixes of a text, keeping sort keys in memory for only one bucket at a time."""

    def __init__(self, text: np.ndarray) -> None:
        self._length = len(text)
        self._heads = suffix_prefixes(text, PERIOD)
        self._random = np.random.default_rng(0)
        cover = np.array(COVER)
        self._place_in_cover = np.zeros(PERIOD, np.int64)
        self._place_in_cover[cover] = np.arange(len(cover))
        self._meeting_residue = np.zeros(PERIOD, np.int64)
        self._meeting_residue[(cover - cover[:, None]) % PERIOD] = cover[:, None]
        sample = (np.arange(0, len(text), PERIOD)[:, None] + cover).ravel()
        self._sample_ranks = self._rank_sample(sample[sample < len(text)])

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of the distinct ``starts`` in buckets of about ``bucket_size``."""
        num_samples = min(
            len(starts), len(starts) // bucket_size * _SAMPLES_PER_SPLITTER
        )
        sorted_samples = self._sort(
            self._random.choice(starts, num_samples, replace=False)
        )
        splitters = sorted_samples[_SAMPLES_PER_SPLITTER // 2 :: _SAMPLES_PER_SPLITTER]
        bucket_ids = np.empty(len(starts), np.min_scalar_type(len(splitters)))
        for offset in range(0, len(starts), bucket_size):
            chunk = slice(offset, offset + bucket_size)
            bucket_ids[chunk] = self._count_smaller(splitters, starts[chunk])
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(starts[bucket_ids == bucket_id])

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank sampled suffixes by their first ``PERIOD`` bytes, then refine until no ties remain.

        Refinement relies on the position one period after a sampled position also being sampled.
        """
        num_samples = len(sample)
        order = np.argsort(self._heads[sample])
        keys = self._heads[sample[order]]
        ranks = np.empty(num_samples, np.int64)
        stride = len(COVER)
        while True:
            is_run_start = _mark_run_starts(keys)
            ranks[order] = np.cumsum(is_run_start) - 1
            if is_run_start.all():
                return ranks
            next_idx = order + stride
            next_ranks = np.where(
                next_idx < num_samples, ranks.take(next_idx, mode="clip"), -1 - order
            )
            keys = ranks[order] * (2 * num_samples) + next_ranks
            refined_order = np.argsort(keys, kind="stable")
            order = order[refined_order]
            keys = keys[refined_order]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return ranks of sampled positions. Past the end of the text, shorter suffixes rank lower."""
        index = (
            positions // PERIOD * len(COVER) + self._place_in_cover[positions % PERIOD]
        )
        in_bounds = positions < self._length
        return np.where(
            in_bounds, self._sample_ranks.take(index, mode="clip"), -1 - positions
        )

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1."""
        shift = (self._meeting_residue[(right - left) % PERIOD] - left) % PERIOD
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _count_smaller(self, splitters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        split_keys = self._heads[splitters]
        keys = self._heads[starts]
        low = np.searchsorted(split_keys, keys)
        high = np.searchsorted(split_keys, keys, "right")
        while len(tied := np.flatnonzero(low < high)):
            mid = (low[tied] + high[tied]) // 2
            is_greater = self._compare_tied(starts[tied], splitters[mid]) > 0
            low[tied[is_greater]] = mid[is_greater] + 1
            high[tied[~is_greater]] = mid[~is_greater]
        return low

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups at once by sample rank."""
        starts = starts[np.argsort(self._heads[starts])]
        indices = np.arange(len(starts))
        keys = self._heads[starts]
        while len(indices):
            run_starts = np.flatnonzero(_mark_run_starts(keys))
            sizes = np.diff(run_starts, append=len(indices))
            is_tied = sizes > 1
            pivots = starts[
                indices[run_starts[is_tied] + self._random.integers(sizes[is_tied])]
            ]
            indices = indices[np.repeat(is_tied, sizes)]
            group_ids = np.repeat(np.arange(len(pivots)), sizes[is_tied])
            keys = 3 * group_ids + self._compare_tied(
                starts[indices], pivots[group_ids]
            )
            order = np.argsort(keys, kind="stable")
            starts[indices], keys = starts[indices[order]], keys[order]
        return starts


def _mark_run_starts(keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return is_run_start
