"""Predicting the bits of a text from hashed contexts, inside a task.

The design follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression"
(2005), with logistic mixing. Each context hashes to one slot per half byte. A slot's 16 cells count
the half bytes seen there, which gives a logit for each of their four bits. A mixer weighs the
contexts' logits with the weight set that a gate picks, and an adaptive probability map refines the
result. Texts are read side by side in lanes, and both stages learn after every `STEP_BYTES`.

A context whose slot bits are None has no table in the task, and the caller looks up its logits.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import read_at_byte_offsets, mix64
from tillcast.llm.logistic import sigmoid
from tillcast.llm.texts import Texts

CONTEXTS = ("two bytes", "four bytes", "word so far", "previous word and word so far")
BYTE_CONTEXTS = TWO_BYTES, FOUR_BYTES = 0, 1
WORD_CONTEXTS = WORD, WORD_PAIR = 2, 3
END_OF_TEXT = 0xFF  # Marks the end of a text; UTF-8 never uses it.
MIN_SLOT_BITS = 5
NUM_GATES = 8

# Contexts are hashed a window at a time, and look back no further than its history.
NUM_LANES = 32
STEP_BYTES = 128
WINDOW_BYTES = 16 * STEP_BYTES
HISTORY_BYTES = 48

# Logits are stored as whole units in one byte.
LOGIT_UNIT = 1 / 12
PSEUDO_COUNT = 0.2

# The mixer learns fast at the start of a text, and settles down as it goes on.
INITIAL_WEIGHT = 0.3
LEARNING_RATE = 0.03
LEARNING_RATE_DECAY_STEPS = 4
MAX_WEIGHT_UPDATE = 0.1

# The map keeps a record per level of mixed logit, and starts as if each had been right on average.
MAP_UNIT = 1 / 4
MAP_RADIUS = 48
MAP_LEVELS = 2 * MAP_RADIUS + 1
MAP_PRIOR_BITS = 200

_HASHES = mix64(np.arange(1, 16 * 256 + 1, dtype=np.uint64)) | 1
_NIBBLE_CELLS = np.array(
    [(byte >> 4, 16 + byte) for byte in range(256)], np.uint32
).view(np.uint64)[:, 0]
_PACKED_BASE_CELLS = np.uint64(16 << 32 | 16)
_ONE_HOT = np.eye(NUM_GATES, dtype=np.float32)

SlotBits = Sequence[int | None]


@dataclass
class ByteWindow:
    """The next bytes of the texts `lanes`, a row for each; `live` marks real ones.

    In `symbols`, each row begins with its history. A position counts through all those rows.
    """

    lanes: np.ndarray
    live: np.ndarray
    symbols: np.ndarray

    def gates(self) -> np.ndarray:
        """Each byte's gate, which is its place in its word."""
        return np.minimum(self._current(self.places), NUM_GATES - 1)

    def cells(self, context: int, bits: int) -> np.ndarray:
        """Each byte's two cells in a table whose slots have that many bits."""
        # Both are worked out as the halves of one number. The slot of the low half lies near that
        # of the high half, which spares a miss in the processor's caches.
        slots = self._hashes(context) >> 64 - bits
        return (slots * _PACKED_BASE_CELLS ^ self._halves).view(np.uint32)

    def keys(self, context: int) -> np.ndarray:
        """For each live byte, 56 bits of its context's hash followed by the byte."""
        return (
            _salt_hashes(self._hashes(context), context) | self._current(self.symbols)
        )[self.live]

    def word_hashes(self, positions: np.ndarray) -> dict[int, np.ndarray]:
        """For each of the `WORD_CONTEXTS`, the keys at some positions, without their bytes."""
        starts = positions - self.places.take(positions)
        before = self._sums.take(starts)
        previous_word = before - self._sums.take(
            starts - 1 - self.places.take(starts - 1)
        )
        so_far = self._sums.take(positions) - before
        hashes = {WORD: so_far, WORD_PAIR: so_far + previous_word * _HASHES[0]}
        return {
            context: _salt_hashes(values, context) for context, values in hashes.items()
        }

    @cached_property
    def places(self) -> np.ndarray:
        """The place in its word of the byte at each position."""
        starts, lengths = self._words
        positions = np.arange(self.symbols.size, dtype=np.uint16)
        return positions - np.repeat(starts.astype(np.uint16), lengths)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        flat = self.symbols.reshape(-1)
        # Adding 1 wraps END round to 0, so that one comparison finds it together with white space.
        starts = np.concatenate(
            [[0], np.flatnonzero(flat[:-1] + 1 <= ord(" ") + 1) + 1]
        )
        return starts, np.diff(starts, append=len(flat))

    @cached_property
    def _sums(self) -> np.ndarray:
        terms = _HASHES.take(
            (self.places & 15) << 8 | self.symbols.reshape(-1), mode="wrap"
        )
        return np.cumsum(terms) - terms

    @cached_property
    def _four_bytes(self) -> np.ndarray:
        return self._current(
            read_at_byte_offsets(self.symbols.tobytes(), "<u4")[:-1], back=4
        ).copy()

    @cached_property
    def _halves(self) -> np.ndarray:
        return _NIBBLE_CELLS.take(self._current(self.symbols), mode="wrap")

    def _hashes(self, context: int) -> np.ndarray:
        if context == TWO_BYTES:
            return (self._four_bytes >> 16) * _HASHES[1]
        if context == FOUR_BYTES:
            return self._four_bytes * _HASHES[2]
        starts, lengths = self._words
        before = self._sums[starts]
        if context == WORD_PAIR:
            before -= np.diff(before, prepend=np.uint64(0)) * _HASHES[0]
        return self._current(self._sums) - self._current(np.repeat(before, lengths))

    def _current(self, values: np.ndarray, back: int = 0) -> np.ndarray:
        width = self.symbols.shape[1]
        return values.reshape(-1, width)[:, HISTORY_BYTES - back : width - back]


def _salt_hashes(hashes: np.ndarray, context: int) -> np.ndarray:
    """The salt keeps the keys of different contexts apart."""
    return (hashes ^ _HASHES[context]) & ~np.uint64(0xFF)


def windows(texts: Texts) -> Iterator[ByteWindow]:
    """Go through every byte and the end of every text, with texts of like length side by side."""
    padded = np.frombuffer(
        bytes(HISTORY_BYTES) + texts.data + bytes(WINDOW_BYTES), np.uint8
    )
    sizes = np.diff(texts.bounds)
    for group in np.split(
        np.argsort(-sizes, kind="stable"), range(NUM_LANES, len(texts), NUM_LANES)
    ):
        for done in range(0, sizes[group[0]] + 1, WINDOW_BYTES):
            lanes = group[sizes[group] >= done]
            left = np.minimum(sizes[lanes, None] - done, WINDOW_BYTES).astype(np.int16)
            width = min(WINDOW_BYTES, (int(left.max()) // STEP_BYTES + 1) * STEP_BYTES)
            symbols = sliding_window_view(padded, HISTORY_BYTES + width)[
                texts.bounds[lanes] + done
            ]
            places = np.arange(width, dtype=np.int16)
            symbols[:, HISTORY_BYTES:][places >= left] = END_OF_TEXT
            # Ends before each lane keep the lane above it out of its contexts.
            symbols[:, : 2 if done else HISTORY_BYTES] = END_OF_TEXT
            yield ByteWindow(lanes, places <= left, symbols)


def bit_logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logit of a 1, from how often either bit was seen.

    One sighting on either side is discounted, so a training text does not predict itself.
    """
    zeros, ones = (
        np.maximum(counts.astype(np.float32) - 1, 0) + PSEUDO_COUNT
        for counts in (zeros, ones)
    )
    return np.rint(np.log(ones / zeros) / LOGIT_UNIT).clip(-127, 127).astype(np.int8)


def slot_logits(counts: np.ndarray) -> np.ndarray:
    """From 16 counts per slot, the `bit_logits` at each node, 1 to 15, of the tree over 4 bits."""
    logits = np.zeros((len(counts) // 16, 16), np.int8)
    counts = counts.astype(np.float32)
    for nodes in (8, 4, 2, 1):
        units = bit_logits(counts[::2], counts[1::2])
        logits[:, nodes : 2 * nodes], counts = (
            units.reshape(-1, nodes),
            counts[::2] + counts[1::2],
        )
    return logits


def path_logits(logits: np.ndarray) -> np.ndarray:
    """Per cell, the four logits in favour of its own bits, packed for a single lookup."""
    path = (16 + np.arange(16))[:, None] >> np.arange(3, -1, -1)
    signs = (2 * (path & 1) - 1).astype(np.int8).reshape(-1)
    table = logits.take((path >> 1).reshape(-1), axis=1)
    table *= signs
    return table.view(np.uint32).reshape(-1)


class Mixer:
    """Codes texts with the `slot_logits` of each context. Every text starts from the same state."""

    def __init__(self, logits: Sequence[np.ndarray | None]) -> None:
        self._tables = {
            context: (path_logits(table), len(table).bit_length() - 1)
            for context, table in enumerate(logits)
            if table is not None
        }

    def code_lengths(
        self, texts: Texts, looked_up: Mapping[int, np.ndarray] | None = None
    ) -> np.ndarray:
        """The bits that each text and its end cost.

        Args:
            looked_up: For each context without a table, the eight logits of every live byte of the
                texts' `windows`, in one number.
        """
        first_weights = np.full(
            (len(CONTEXTS), NUM_LANES, NUM_GATES, 8), INITIAL_WEIGHT, np.float32
        )
        first_map = (
            MAP_PRIOR_BITS
            * sigmoid(np.arange(-MAP_RADIUS, MAP_RADIUS + 1) * MAP_UNIT)[None]
        )
        # Counted as savings on one bit per bit, the padding, whose logits are 0, drops out.
        saved, leader = np.zeros(len(texts)), None
        for lanes, inputs, gates in self._steps(texts, dict(looked_up or {})):
            if lanes[0] != leader:
                leader = lanes[0]
                weights = first_weights
                seen = first_map
                steps = 0
            weights = weights[:, : len(lanes)]
            seen = seen[: len(lanes)]
            steps = steps + 1
            outcomes, slopes = _mix(inputs, gates, weights)
            # A true bit at the opposite level was a wrong guess at this one.
            refined = seen / (seen + seen[:, ::-1])
            saved[lanes] += (outcomes * np.log2(2 * refined)).sum(axis=1)
            rate = LEARNING_RATE / (1 + steps / LEARNING_RATE_DECAY_STEPS) ** 0.5
            weights = weights + (rate * slopes).clip(
                -MAX_WEIGHT_UPDATE, MAX_WEIGHT_UPDATE
            )
            seen = seen + outcomes
        return 8 * (np.diff(texts.bounds) + 1) - saved

    def _steps(
        self, texts: Texts, unread: dict[int, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The lanes still reading, the logits by context, lane, byte and bit, and the gates."""
        for window in windows(texts):
            packed = np.empty((len(CONTEXTS), *window.live.shape), np.uint64)
            gates = window.gates()
            for context, row in enumerate(packed):
                if context in self._tables:
                    table, bits = self._tables[context]
                    table.take(
                        window.cells(context, bits),
                        mode="wrap",
                        out=row.view(np.uint32),
                    )
                else:
                    count = np.count_nonzero(window.live)
                    row[window.live], unread[context] = np.split(
                        unread[context], [count]
                    )
            logits = packed.view(np.int8).reshape(len(CONTEXTS), *window.live.shape, 8)
            for lane in np.flatnonzero(~window.live[:, -1]):
                logits[:, lane, window.live[lane].argmin() :] = 0
            for start in range(0, window.live.shape[1], STEP_BYTES):
                lanes, step = np.s_[
                    : window.live[:, start].sum(), start : start + STEP_BYTES
                ]
                inputs = logits[:, lanes, step].astype(np.float32)
                yield window.lanes[lanes], inputs, gates[lanes, step].astype(np.intp)


def _mix(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per lane: how many true bits got each level of logit, and the likelihood's slope."""
    lanes = np.arange(len(gates))[:, None]
    weight_sets = (weights * (LOGIT_UNIT / MAP_UNIT)).reshape(len(CONTEXTS), -1, 8)
    chosen = weight_sets.take(lanes * NUM_GATES + gates, axis=1, mode="wrap")
    levels = np.einsum("c...,c...->...", chosen, inputs).clip(-MAP_RADIUS, MAP_RADIUS)
    inputs *= LOGIT_UNIT / (1 + np.exp(levels * MAP_UNIT))
    slopes = _ONE_HOT.take(gates, axis=0, mode="wrap").transpose(0, 2, 1) @ inputs
    bins = np.rint(levels, out=levels).reshape(len(gates), -1)
    bins += (lanes * MAP_LEVELS + MAP_RADIUS).astype(np.float32)
    outcomes = np.bincount(
        bins.astype(np.int32).reshape(-1), minlength=len(gates) * MAP_LEVELS
    )
    return outcomes.reshape(-1, MAP_LEVELS), slopes
