"""An adaptive context-mixing range coder for one block of token ids.

A block is split into equal-length *lanes* that advance in lockstep, so each step takes only a few
vectorized operations. Each lane has its own range coder. All lanes share and train one model, which
is reset for every block. All arithmetic is exact, so the output is identical across platforms.
"""

from __future__ import annotations

import math

import numpy as np

from pitwall.llm.arrays import counts_to_offsets

MAX_VOCABULARY = 1 << 19

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD = 1 << _WORD_BITS
_MAX_STEPS = 500
_PAIR_SLOTS = 1 << 18
_PAIR_MULTIPLIER = 0x61C88647
_TRUST_BITS, _STREAK_BITS = 3, 2
_NO_TRUST = np.int32(0)
_MAX_TRUST = np.int32((1 << _TRUST_BITS) - 1)
# The order-1 and order-2 weights are packed into one integer.
_WEIGHT_SHIFTS = np.array([[0], [_WEIGHT_BITS]], np.int32)
_NUM_CONTEXTS = 2 << (2 * _TRUST_BITS + _STREAK_BITS)


class ContextMixer:
    """A weighted mixture of three models that predict each lane's next token id.

    Order 0 uses the token frequencies seen so far. Orders 1 and 2 each predict a single id from the
    previous one or two ids, with a confidence counter (``_trust``) that rises on hits and falls on
    misses. Weights are learned separately for each mixing context (``_situation``): the two
    confidence counters, whether the predictions agree, and the lane's recent order-2 hit history.
    Predictions and confidence are updated at every step. Frequencies and weights are recomputed
    whenever the step count doubles.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._vocabulary = vocab_size
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.zeros((_NUM_CONTEXTS, 4), np.int64)
        self._followers = np.zeros(_PAIR_SLOTS + vocab_size, np.int32)
        self._slots = np.zeros((2, num_lanes), np.int64)
        self._previous = np.zeros(num_lanes, np.int32)
        self._streak = np.zeros(num_lanes, np.int32)
        self._new_ids: list[np.ndarray] = []
        self._new_outcomes: list[np.ndarray] = []
        self._steps = 0
        self._reweigh()
        self._predict(self._previous)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the token id whose cumulative frequency interval contains each lane's target."""
        starts = self._base_weight * self._below.take(self._guesses)
        is_order2_lower = (self._guesses[1] - self._guesses[0]) >> 31
        starts[0] += self._masses[1] & is_order2_lower
        starts[1] += self._masses[0] & ~is_order2_lower
        # Subtract the order-1 and order-2 mass below each target to map it to the order-0 scale.
        mass_below = np.minimum(np.maximum(targets, starts) - starts, self._masses)
        scaled = (targets - mass_below[0] - mass_below[1]).astype(
            float
        ) / self._base_weight.astype(float)
        if self._id_at is None:
            all_ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._id_at = np.repeat(all_ids, np.diff(self._below))
        return self._id_at.take(scaled.astype(np.int64), mode="clip")

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, then update the model with the ids.

        Right-shifting a negative difference by 31 gives an all-ones mask for branchless selection.
        """
        index = ids.astype(np.int64)
        cdf_low = self._below.take(index)
        cdf_high = self._below[1:].take(index)
        delta = self._guesses - ids
        hits = (delta == 0).astype(np.int32)
        mass_below = self._masses & delta >> 31
        hit_mass = self._masses * hits
        start = self._base_weight * cdf_low + mass_below[0] + mass_below[1]
        size = self._base_weight * (cdf_high - cdf_low) + hit_mass[0] + hit_mass[1]

        confidence = self._trust + (hits << 2) - 1
        predictions = self._guesses - (delta & confidence >> 31)
        entries = predictions << _TRUST_BITS | confidence.clip(_NO_TRUST, _MAX_TRUST)
        # When several lanes write to the same context slot, the last lane's entry is kept.
        self._followers[self._slots.ravel()] = entries.ravel()
        self._streak = (self._streak << 1 | hits[1]) & ((1 << _STREAK_BITS) - 1)
        self._new_ids.append(ids)
        self._new_outcomes.append((self._situation << 1 | hits[1]) << 1 | hits[0])
        self._steps += 1
        if 2 * len(self._new_ids) >= self._steps:
            self._count_news()
            self._reweigh()
        self._predict(ids)
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self, last_ids: np.ndarray) -> None:
        self._slots[0] = _PAIR_SLOTS + last_ids
        self._slots[1] = ((self._previous * _PAIR_MULTIPLIER >> 12) + last_ids) & (
            _PAIR_SLOTS - 1
        )
        self._previous = last_ids
        entries = self._followers.take(self._slots)
        self._guesses, self._trust = entries >> _TRUST_BITS, entries & _MAX_TRUST
        packed_confidence = self._trust[0] << _TRUST_BITS | self._trust[1]
        orders_agree = (self._guesses[0] == self._guesses[1]).astype(np.int32)
        self._situation = (
            packed_confidence << _STREAK_BITS | self._streak
        ) << 1 | orders_agree
        packed_weights = self._weights.take(self._situation)
        weights = packed_weights >> _WEIGHT_SHIFTS & ((1 << _WEIGHT_BITS) - 1)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << _FREQUENCY_BITS

    def _count_news(self) -> None:
        for totals, pending in (
            (self._counts, self._new_ids),
            (self._outcomes, self._new_outcomes),
        ):
            totals += np.bincount(
                np.concatenate(pending), minlength=totals.size
            ).reshape(totals.shape)
            pending.clear()

    def _reweigh(self) -> None:
        """Recompute frequencies and weights, reserving nonzero mass for every id and order 0."""
        budget = (1 << _FREQUENCY_BITS) - self._vocabulary
        scaled_counts = (
            self._counts
            * budget
            // (self._counts.sum() + np.sum(self._counts == 1) + 1)
        )
        frequencies = (
            1 + scaled_counts + (budget - scaled_counts.sum()) // self._vocabulary
        )
        self._below, self._id_at = counts_to_offsets(frequencies).astype(np.int32), None
        _, order1_only, order2_only, both_orders = self._outcomes.T
        scaled_hits = np.array([order1_only, order2_only + both_orders]) << _WEIGHT_BITS
        weights = scaled_hits // (self._outcomes.sum(axis=1) + 1)
        self._weights = (weights << _WEIGHT_SHIFTS).sum(axis=0, dtype=np.int32)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode one or more ids below ``vocab_size`` as per-lane word counts, then the code words."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY} entries"
        )
    num_lanes, num_steps = _get_lane_shape(len(ids))
    grid = np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids))).reshape(
        num_lanes, num_steps
    )
    model = ContextMixer(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(num_lanes, bool)
    # One entry per step: the lanes that emit a word, the words, and carries into the previous word.
    output = []
    for step_ids in np.ascontiguousarray(grid.T):
        start, size = model.advance(step_ids)
        unit = width >> _TOTAL_BITS
        new_low = low + unit * start
        carry |= new_low < low
        width = unit * size
        needs_renorm = width < _WORD
        renorm_lanes = needs_renorm.nonzero()[0]
        shift = _renormalization_shifts(needs_renorm)
        output.append(
            (
                renorm_lanes,
                new_low.take(renorm_lanes) >> _WORD_BITS,
                carry.take(renorm_lanes),
            )
        )
        low = new_low << shift
        width = width << shift
        carry = carry & ~needs_renorm
    all_lanes = np.arange(num_lanes)
    output += [
        (all_lanes, low >> _WORD_BITS, carry),
        (all_lanes, low % _WORD, np.zeros_like(carry)),
    ]

    lane_ids, words, carries = map(np.concatenate, zip(*output, strict=True))
    order = np.argsort(lane_ids.astype(np.min_scalar_type(num_lanes)), kind="stable")
    words = words[order].astype("<u4")
    carry_indices = np.flatnonzero(carries[order])
    while carry_indices.size:
        words[carry_indices - 1] += 1
        carry_indices = carry_indices[words[carry_indices - 1] == 0] - 1
    return np.bincount(lane_ids).astype("<u2").tobytes() + words.tobytes()


def decode(encoded: bytes, num_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode ``num_tokens`` token ids from the output of :func:`encode`."""
    num_lanes, num_steps = _get_lane_shape(num_tokens)
    cursor = counts_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1] + 2
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).astype(np.uint64)
    model = ContextMixer(vocab_size, num_lanes)
    code_offset = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    grid = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in grid:
        unit = width >> _TOTAL_BITS
        step_ids[:] = model.find((code_offset // unit).astype(np.int32))
        start, size = model.advance(step_ids)
        width = unit * size
        needs_renorm = width < _WORD
        renorm_lanes = needs_renorm.nonzero()[0]
        shift = _renormalization_shifts(needs_renorm)
        code_offset = (code_offset - unit * start) << shift
        width = width << shift
        read_positions = cursor.take(renorm_lanes)
        code_offset[renorm_lanes] |= words.take(read_positions)
        cursor[renorm_lanes] = read_positions + 1
    return grid.T.ravel()[:num_tokens]


def _renormalization_shifts(needs_renorm: np.ndarray) -> np.ndarray:
    """Return each lane's shift in bits: one word if it needs renormalization, otherwise zero."""
    return (needs_renorm.view(np.uint8) * _WORD_BITS).astype(np.uint64)


def _get_lane_shape(num_tokens: int) -> tuple[int, int]:
    """Return the lane and step counts. More lanes are faster, but each adds about eight bytes."""
    num_lanes = math.ceil(num_tokens / min(_MAX_STEPS, math.isqrt(num_tokens // 2) + 1))
    return num_lanes, math.ceil(num_tokens / num_lanes)
