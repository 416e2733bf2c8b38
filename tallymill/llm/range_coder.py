"""Range coding of token ids with an adaptive context-mixing model (orders 0, 1 and 2).

Each block of ids is split into equal-length *lanes*. Every lane has its own coder, but all lanes
advance in lockstep and share one model, so a step takes only a few vectorized operations. The
model is reset for each block, updated only from ids already coded, and uses only integer
arithmetic, so the encoded output can be decoded on any platform.
"""

import numpy as np

from tallymill.llm.batches import sizes_to_offsets

_IDS_PER_LANE = 512
_WORD_BITS = np.uint64(32)
_WORD_LIMIT = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max


class _ContextMixingModel:
    """Models an id's frequency as its order-0 count plus a bonus per higher order predicting it.

    The previous id (order 1) and a hash of the previous two ids (order 2) each look up a predicted
    next id and a confidence level. The bonuses are the mixing weights, learned separately for each
    combination of the two confidence levels and whether the two predictions agree.
    """

    _TRUST_BITS = 4
    _LEVELS = 1 << _TRUST_BITS
    _TRUST_PER_HIT = 4
    _PAIR_SLOTS = 1 << 18
    _PAIR_MULTIPLIER = 40503
    _MASS_PER_ID = 12
    _GREATEST_ODDS = 64
    _RECOUNT_STEPS = (1, 4, 16, 64, 256)
    _REWEIGH_STEPS = 16

    def __init__(self, num_lanes: int, vocab_size: int) -> None:
        self._vocabulary = vocab_size
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._successors = np.zeros(vocab_size + self._PAIR_SLOTS, np.int32)
        self._slots = np.repeat([[0], [vocab_size]], num_lanes, axis=1)
        self._outcomes = np.zeros((2 * self._LEVELS**2, 4), np.int64)
        self._step = 0
        self._recount()
        self._reweigh()

    def predict(self) -> np.ndarray:
        """Look up each lane's contexts and return the total frequency per lane."""
        entries = self._successors.take(self._slots)
        self._guess, self._trust = entries >> self._TRUST_BITS, entries & (
            self._LEVELS - 1
        )
        agree = self._guess[0] == self._guess[1]
        self._state = (
            (self._trust[0] * self._LEVELS + self._trust[1]) * 2 + agree
        ).astype(np.intp)
        self._bonus = self._weights.take(self._state, axis=1)
        return (self._bonus[0] + self._bonus[1] + self._below[-1]).astype(np.uint64)

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``target``. Bonuses come first in an interval."""
        if self._owner is None:
            all_ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._owner = np.repeat(all_ids, self._frequency)
        target = target.astype(np.int32)
        offsets = target - self._below.take(self._guess)
        second_is_lower = self._guess[1] < self._guess[0]
        offsets[0] -= self._bonus[1] * second_is_lower
        offsets[1] -= self._bonus[0] * ~second_is_lower
        bonus_below = np.minimum(offsets * (offsets > 0), self._bonus)
        return self._owner.take(target - bonus_below[0] - bonus_below[1]).astype(
            np.int32
        )

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model with the ids."""
        index = ids.astype(np.intp)
        hit = self._guess == ids
        bonus_below = self._bonus * (self._guess < ids)
        hit_bonus = self._bonus * hit
        start = self._below.take(index) + bonus_below[0] + bonus_below[1]
        width = self._frequency.take(index) + hit_bonus[0] + hit_bonus[1]
        self._learn(ids, index, hit)
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self, ids: np.ndarray, index: np.ndarray, hit: np.ndarray) -> None:
        outcome = self._state * 4 + (hit[1] * np.uint8(2) + hit[0])
        self._outcomes += np.bincount(outcome, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        prediction = self._guess + (ids - self._guess) * (self._trust == 0)
        confidence = self._trust - 1 + hit * np.int32(self._TRUST_PER_HIT + 1)
        entries = prediction << self._TRUST_BITS | confidence.clip(0, self._LEVELS - 1)
        # If several lanes write to the same slot, the last write wins.
        self._successors.put(self._slots, entries)
        bigram_hash = (self._slots[0] * self._PAIR_MULTIPLIER + index) & (
            self._PAIR_SLOTS - 1
        )
        self._slots[0], self._slots[1] = index, bigram_hash + self._vocabulary
        self._step += 1
        if self._step <= self._RECOUNT_STEPS[-1]:
            self._uncounted.append(index)
        if self._step in self._RECOUNT_STEPS:
            self._recount()
        if self._step < self._REWEIGH_STEPS or self._step % self._REWEIGH_STEPS == 0:
            self._reweigh()

    def _recount(self) -> None:
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
        # Smooth the counts: the fewer ids observed, the closer the distribution stays to uniform.
        normalizer = (
            self._counts.sum() + self._MASS_PER_ID * np.count_nonzero(self._counts) + 1
        )
        scaled_counts = (
            self._counts * (self._MASS_PER_ID * self._vocabulary) // normalizer
        )
        self._frequency = (1 + scaled_counts).astype(np.int32)
        self._below = sizes_to_offsets(self._frequency).astype(np.int32)
        self._uncounted, self._owner = [], None

    def _reweigh(self) -> None:
        neither, order1, order2, both = self._outcomes.T
        total = int(self._below[-1])
        odds = (
            np.stack([2 * order1 + both, 2 * order2 + both])
            * total
            // (2 * neither + 2)
        )
        self._weights = np.minimum(
            odds, min(self._GREATEST_ODDS * total, 1 << 29)
        ).astype(np.int32)


def encode_ids(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode one or more ids below ``vocab_size`` as per-lane word counts, then the code words."""
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = ids
    model = _ContextMixingModel(num_lanes, vocab_size)
    low, prev_low = np.zeros(num_lanes, np.uint64), np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    # Each lane's row starts with a padding word to absorb a carry out of its first word.
    words = np.zeros((num_lanes, num_steps + 3), np.uint32)
    stream = words.ravel()
    lane_starts = np.arange(num_lanes) * words.shape[1] + 1
    cursor = lane_starts.copy()

    def renormalize(lanes: np.ndarray) -> None:
        lane_low, pos = low[lanes], cursor[lanes]
        # If low overflowed since the last word was emitted, propagate the carry to earlier words.
        carries = pos[lane_low < prev_low[lanes]] - 1
        while len(carries):
            stream[carries] += 1
            carries = carries[stream[carries] == 0] - 1
        stream[pos], cursor[lanes] = lane_low >> _WORD_BITS, pos + 1
        low[lanes] = prev_low[lanes] = lane_low << _WORD_BITS
        range_size[lanes] <<= _WORD_BITS

    for step_ids in padded.reshape(num_lanes, num_steps).T.copy():
        scale = range_size // model.predict()
        start, width = model.accept(step_ids)
        low += scale * start
        np.multiply(scale, width, out=range_size)
        renormalize(np.flatnonzero(range_size < _WORD_LIMIT))
    for _ in range(2):
        renormalize(np.arange(num_lanes))
    word_counts = cursor - lane_starts
    is_used = np.arange(num_steps + 2) < word_counts[:, None]
    return (
        word_counts.astype("<u2").tobytes()
        + words[:, 1:][is_used].astype("<u4").tobytes()
    )


def decode_ids(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode ``num_ids`` token ids from the output of :func:`encode_ids`."""
    num_lanes, num_steps = _lane_shape(num_ids)
    cursor = sizes_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1] + 2
    stream = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).astype(np.uint64)
    code_offset = stream[cursor - 2] << _WORD_BITS | stream[cursor - 1]
    range_size = np.full(num_lanes, _FULL_RANGE)
    model = _ContextMixingModel(num_lanes, vocab_size)
    ids = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        scale = range_size // model.predict()
        ids[step] = model.find(code_offset // scale)
        start, width = model.accept(ids[step])
        code_offset -= scale * start
        range_size = scale * width
        lanes = np.flatnonzero(range_size < _WORD_LIMIT)
        pos = cursor[lanes]
        code_offset[lanes], cursor[lanes] = (
            code_offset[lanes] << _WORD_BITS | stream[pos],
            pos + 1,
        )
        range_size[lanes] <<= _WORD_BITS
    return ids.T.ravel()[:num_ids]


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
