"""Choosing, cutting out and sorting suffixes inside a task."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    read_at_byte_offsets,
    concat_ranges,
    mix64,
)
from tillcast.llm.texts import Texts

WINDOW_BATCH_SIZE = 2**15


class Anchors(NamedTuple):
    """Each anchor's text, its position in the block, and those of its first and last window."""

    owners: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> "Anchors":
        return Anchors(*(column[chosen] for column in self))


@dataclass(frozen=True)
class SparseSuffixes:
    """The suffixes that must be sorted to find every repeated window of `length` bytes.

    A window's anchor is the one of its first `reach + 1` suffixes with the lowest hash (a
    minimizer; Roberts et al., 2004). That depends on the window's bytes alone, so equal windows
    have anchors at the same distance, which begin with the same `lead` bytes. Neighbouring windows
    mostly share their anchor; together they are its segment.
    """

    length: int

    @property
    def reach(self) -> int:
        return self.length // 2

    @property
    def lead(self) -> int:
        return self.length - self.reach

    @property
    def segment_bytes(self) -> int:
        return self.length + self.reach + 4

    def anchors(self, texts: Texts) -> Anchors:
        numbers = read_at_byte_offsets(texts.data, "<u8")
        count = max(len(texts.data) - self.length + 1, 0)
        chosen = np.zeros(len(texts.data) + 1, np.uint32)
        for start in range(0, count, WINDOW_BATCH_SIZE):
            end = min(start + WINDOW_BATCH_SIZE, count)
            hashes = (
                numbers[start : end + self.reach] << 8 * max(8 - self.lead, 0)
            ) * GOLDEN_RATIO_64
            lowest = hashes >> 32 << 32 | np.arange(
                start, end + self.reach, dtype=np.uint64
            )
            covered = 1
            while step := min(covered, self.reach + 1 - covered):
                lowest = np.minimum(lowest[:-step], lowest[step:])
                covered = covered + step
            chosen[start:end] = lowest
        stops = np.maximum(texts.bounds[1:] - self.length + 1, texts.bounds[:-1])
        changes = np.ones(len(chosen), bool)
        changes[1:] = chosen[1:] != chosen[:-1]
        changes[texts.bounds] = changes[stops] = True
        cuts = np.flatnonzero(changes)
        owners = np.searchsorted(texts.bounds, cuts[:-1], "right") - 1
        anchors = Anchors(
            owners, chosen[cuts[:-1]].astype(np.int64), cuts[:-1], cuts[1:] - 1
        )
        return anchors.take(anchors.firsts < stops[owners])

    def lead_hashes(self, texts: Texts, anchors: Anchors) -> np.ndarray:
        numbers = read_at_byte_offsets(texts.data, "<u8")
        hashes = np.zeros(len(anchors.places), np.uint64)
        for skip in range(0, self.lead, 8):
            hashes = mix64(
                hashes
                + (numbers[anchors.places + skip] << 8 * max(8 - self.lead + skip, 0))
            )
        return hashes

    def segments(self, texts: Texts, anchors: Anchors) -> np.ndarray:
        """A row of bytes per anchor: its suffix, the bytes before it, and which windows it serves.

        Bytes outside those windows are zero, so two rows are equal exactly if all their windows
        are.
        """
        width = self.reach + self.length
        padded = np.frombuffer(
            bytes(self.reach) + texts.data + bytes(self.length), np.uint8
        )
        around = sliding_window_view(padded, width)[anchors.places]
        shifts = (
            np.column_stack([anchors.firsts, anchors.lasts])
            - (anchors.places - self.reach)[:, None]
        )
        shifts = shifts.astype(np.uint16)
        columns = np.arange(width, dtype=np.uint16)
        around *= (columns >= shifts[:, :1]) & (columns < shifts[:, 1:] + self.length)
        return np.hstack(
            [around[:, self.reach :], around[:, : self.reach], shifts.view(np.uint8)]
        )

    def shifts(self, segments: np.ndarray) -> np.ndarray:
        """Where the first and the last windows start, from `reach` bytes before the anchor."""
        return segments[:, -4:].copy().view(np.uint16).T.astype(np.int32)

    def windows(self, segments: np.ndarray, shift: int) -> np.ndarray:
        before = segments[:, self.length + shift : self.length + self.reach]
        return np.hstack([before, segments[:, : self.lead + shift]])


def to_uint64_digits(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 64-bit numbers that sort alike."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(digits: np.ndarray, part_starts: np.ndarray) -> np.ndarray:
    """The order that sorts the rows within each part (Bentley and Sedgewick, 1997).

    A part is split three ways around a pivot digit, and only its equal rows move on to the next
    digit. All unsorted parts take their step together.
    """
    order = np.arange(len(digits))
    random = np.random.default_rng(0)
    parts = np.stack(
        [part_starts, np.diff(part_starts, append=len(digits)), 0 * part_starts]
    )
    while (parts := parts[:, (parts[1] > 1) & (parts[2] < digits.shape[1])]).size:
        starts, sizes, depths = parts
        rows = order[concat_ranges(starts, sizes)]
        firsts = lengths_to_offsets(sizes)[:-1]
        current = digits[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(current[firsts + random.integers(sizes)], sizes)
        split = []
        for side, deeper in (
            (current < pivots, 0),
            (current == pivots, 1),
            (current > pivots, 0),
        ):
            counts = np.add.reduceat(side, firsts, dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows[side]
            split.append([starts, counts, depths + deeper])
            starts = starts + counts
        parts = np.concatenate(split, axis=1)
    return order
