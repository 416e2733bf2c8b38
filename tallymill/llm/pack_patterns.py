"""Plan how to pack chunks into sequences using only the histogram of chunk lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends on the sequence capacity, not on the number of chunks.
"""

from collections import Counter, defaultdict

import numpy as np

# Maps each pattern (chunk lengths, longest first) to the number of sequences that use it.
PackingPlan = Counter[tuple[int, ...]]

# A pattern that would improve the fit by less than this many chunks is lost in rounding anyway.
_MIN_GRADIENT = 0.25
_STEPS_PER_LENGTH = 8


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Plan sequences that hold exactly ``histogram[n]`` chunks of each length n up to the capacity.

    Repeat counts of the patterns that fill a sequence exactly are fitted to the histogram, rounded
    down and capped by the available chunks. The remainder is packed with best-fit decreasing.
    """
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    plan, remaining = Counter(), histogram.copy()
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = patterns[idx][patterns[idx] > 0]
        unique_lengths, multiplicities = np.unique(lengths, return_counts=True)
        count = min(
            int(repeats[idx] + 1e-6),
            int((remaining[unique_lengths] // multiplicities).min()),
        )
        remaining[unique_lengths] -= count * multiplicities
        plan[tuple(lengths.tolist())] += count
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all ways to fill a sequence with up to three observed lengths; 0 means no chunk."""
    capacity = len(histogram) - 1
    lengths = np.union1d(np.flatnonzero(histogram), [0])
    second, third = np.meshgrid(
        lengths[2 * lengths <= capacity], lengths[3 * lengths <= capacity]
    )
    first = capacity - second - third
    is_valid = (first >= second) & (second >= third) & np.isin(first, lengths)
    return np.column_stack([first[is_valid], second[is_valid], third[is_valid]])


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts by non-negative least squares (the Lawson-Hanson active-set method).

    The solution uses no more patterns than there are lengths, so little is lost in rounding.
    """
    active_set = _ActiveSet(patterns, histogram)
    columns = patterns.T.copy()
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        gradient = active_set.residual().take(columns).sum(axis=0)
        best_idx = int(gradient.argmax())
        if gradient[best_idx] < _MIN_GRADIENT or not active_set.admit(best_idx):
            break
    repeats = np.zeros(len(patterns))
    repeats[active_set.chosen[active_set.chosen >= 0]] = active_set.repeats[
        active_set.chosen >= 0
    ]
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack chunks with best-fit decreasing, updating groups of identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if bins_by_space[space]),
                capacity,
            )
            pattern, count = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            chunks_per_bin = min(free_space // length, remaining)
            num_bins = min(count, remaining // chunks_per_bin)
            bins_by_space[free_space - chunks_per_bin * length].append(
                (pattern + (length,) * chunks_per_bin, num_bins)
            )
            if pattern and num_bins < count:
                bins_by_space[free_space].append((pattern, count - num_bins))
            remaining -= num_bins * chunks_per_bin
    plan = Counter()
    for pattern, count in (
        group for groups in bins_by_space.values() for group in groups
    ):
        plan[pattern] += count
    return plan


class _ActiveSet:
    """The active patterns, one per slot, and the inverse of their Gram matrix.

    Rank-one updates to the inverse are buffered and applied in batches, since one matrix product
    is far cheaper than a separate pass over the matrix for each update.
    """

    _GATHERED = 64

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray) -> None:
        num_slots = np.count_nonzero(histogram) + 1
        self._patterns = patterns
        self._wanted = histogram.astype(float)
        self._lengths = np.zeros((patterns.shape[1], num_slots), np.int64)
        self._inverse = np.zeros((num_slots, num_slots))
        self._changes, self._scales = np.zeros((self._GATHERED, num_slots)), np.zeros(
            self._GATHERED
        )
        self.chosen = np.full(num_slots, -1)
        self.repeats = np.zeros(num_slots)

    def residual(self) -> np.ndarray:
        """Return the number of chunks of each length left over by the current repeat counts."""
        weights = np.tile(self.repeats, len(self._lengths))
        remaining = self._wanted - np.bincount(
            self._lengths.ravel(), weights, len(self._wanted)
        )
        remaining[0] = 0
        return remaining

    def admit(self, pattern_idx: int) -> bool:
        """Add a pattern and refit, dropping patterns whose repeat count reaches 0.

        Returns False if the pattern is linearly dependent on the active ones.
        """
        column = np.bincount(self._patterns[pattern_idx], minlength=len(self._wanted))
        column[0] = 0
        gram_column = column[self._lengths].sum(axis=0)
        direction = -self._solve(gram_column)
        schur_complement = column @ column + gram_column @ direction
        if schur_complement < 1e-9:
            return False
        slot = int(self.chosen.argmin())
        direction[slot] = 1
        optimum = (
            self.repeats + direction * (column @ self.residual()) / schur_complement
        )
        self.chosen[slot], self._lengths[:, slot] = (
            pattern_idx,
            self._patterns[pattern_idx],
        )
        self._change(direction, 1 / schur_complement)
        while len(negative := np.flatnonzero(optimum < 0)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - optimum[negative]
            )
            self.repeats += step_sizes.min() * (optimum - self.repeats)
            optimum = self._dismiss(negative[step_sizes.argmin()], optimum)
        self.repeats = optimum
        return True

    def _dismiss(self, slot: int, optimum: np.ndarray) -> np.ndarray:
        """Remove the pattern in ``slot`` and return the least-squares optimum without it."""
        row = self._solve(np.arange(len(optimum)) == slot)
        self._change(row, -1 / row[slot])
        self.chosen[slot], self._lengths[:, slot], self.repeats[slot] = -1, 0, 0
        return (optimum - row * optimum[slot] / row[slot]) * (self.chosen >= 0)

    def _solve(self, sparse_rhs: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_rhs)
        pending = (
            self._changes[:, nonzero] @ sparse_rhs[nonzero] * self._scales
        ) @ self._changes
        return (sparse_rhs[nonzero] @ self._inverse[nonzero] + pending) * (
            self.chosen >= 0
        )

    def _change(self, vector: np.ndarray, scale: float) -> None:
        if self._scales.all():
            self._inverse += (self._changes.T * self._scales) @ self._changes
            self._scales[:] = 0
        idx = np.count_nonzero(self._scales)
        self._changes[idx], self._scales[idx] = vector, scale
