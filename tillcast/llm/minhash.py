"""Task-local word shingling, b-bit MinHash sketching, and exact comparison of shingle sets.

See Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    distinct,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tillcast.llm.texts import Texts

SKETCH_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, bands array<long>"
)
SHINGLES_PER_BATCH = 2**16

Numbers = TypeVar("Numbers", float, np.ndarray, Column)


@dataclass(frozen=True)
class MinHashScheme:
    """Near-duplicate criteria and the MinHash parameters used to sketch texts.

    Attributes:
        threshold: Minimum Jaccard similarity for two shingle sets to be near duplicates.
        bits: Number of low bits of each MinHash value kept in the signature: 1, 2, 4 or 8.
        miss_rate: Approximate upper bound on the false negative rate for a pair exactly at the
            threshold. Applies separately to LSH banding and to the estimated similarity filter.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "signatures must fill 64-bit words with 1, 2, 4 or 8 bits per minimum"
            )

    @property
    def band_rows(self) -> int:
        """Rows per LSH band: the maximum within the miss rate, to minimise false positives."""
        valid_row_counts = (
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - self.threshold**rows) ** (self.permutations // rows)
            <= self.miss_rate
        )
        return max(valid_row_counts, default=1)

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be compared exactly."""
        mismatch_prob = (1 - self.threshold) * (1 - 2**-self.bits)
        stddev = math.sqrt(self.permutations * mismatch_prob * (1 - mismatch_prob))
        margin = math.sqrt(-2 * math.log(self.miss_rate)) * stddev + 1
        return self.estimate(self.permutations * mismatch_prob + margin)

    @property
    def lowest_bits(self) -> int:
        """A 64-bit mask selecting the lowest bit of each packed MinHash value."""
        return (2**64 - 1) // (2**self.bits - 1) if self.bits > 1 else -1

    def estimate(self, mismatches: Numbers) -> Numbers:
        """Estimate Jaccard similarity from the mismatch count, correcting for b-bit collisions."""
        return 1 - mismatches / (self.permutations * (1 - 2**-self.bits))

    def count_differing(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        diff_bits = signature ^ other_signatures
        for shift in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << shift)
        return np.bitwise_count((diff_bits & self.lowest_bits).view(np.uint64)).sum(
            axis=1
        )

    def links(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check if two sets meet the threshold, given their intersection size and summed sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    def shingle_hashes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and counts per text."""
        words = texts.lower().words()
        columns, counts = _shingle_columns(
            words.hashes(), words.counts, self.shingle_words
        )
        hashes = np.zeros(counts.sum(), np.uint64)
        offsets = lengths_to_offsets(counts)
        for column in columns:
            hashes = mix64(hashes + column)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = run_start_mask(hashes)
        is_new[offsets[:-1][counts > 0]] = True
        return hashes[is_new], np.diff(lengths_to_offsets(is_new)[offsets])

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Return a `SKETCH_SCHEMA` row per text: set size, 128-bit digest, signature, band keys."""
        shingles, counts = self.shingle_hashes(texts)
        offsets = lengths_to_offsets(counts)
        minima = self._minima(shingles, counts)
        hash_sums = [
            np.diff(lengths_to_offsets(part.view("i8"))[offsets])
            for part in (shingles, mix64(~shingles))
        ]
        digests = binary_array(
            np.column_stack(hash_sums), np.arange(len(texts) + 1) * 16
        )

        values_per_word = 64 // self.bits
        rows = self.band_rows
        low_bits = (minima & 2**self.bits - 1).reshape(len(texts), -1, values_per_word)
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        bands = minima[:, : self.permutations // rows * rows].reshape(
            len(texts), -1, rows
        )
        columns = [
            counts,
            digests.cast(pa.binary()),
            _to_list_array(signatures),
            _to_list_array(bands.sum(axis=2)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature", "bands"]
        )

    def _minima(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash value per permutation, rehashed for uniform low bits."""
        seeds = mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        multipliers = seeds.astype(np.uint32) | 1
        minima = np.full((self.permutations, len(counts)), 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32) | 1
        row_indices = lengths_to_row_indices(counts)
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            batch = slice(start, start + SHINGLES_PER_BATCH)
            row_starts = np.flatnonzero(run_start_mask(row_indices[batch]))
            batch_minima = [
                np.minimum.reduceat(values[batch] * m, row_starts) for m in multipliers
            ]
            batch_rows = row_indices[batch][row_starts]
            minima[:, batch_rows] = np.minimum(minima[:, batch_rows], batch_minima)
        return mix64(np.ascontiguousarray(minima.T) + seeds)


class ShingleSets:
    """Exact shingle sets for a batch of texts, dictionary-encoded to rule out hash collisions."""

    def __init__(self, texts: Texts, shingle_words: int) -> None:
        words = texts.lower().words()
        columns, counts = _shingle_columns(
            words.encoded()[1] + 1, words.counts, shingle_words
        )
        shingle_ids = columns[0].astype(np.int64)
        for column in columns[1:]:
            pairs = pa.array(shingle_ids << 32 | column).dictionary_encode()
            shingle_ids = pairs.indices.to_numpy().astype(np.int64)
        members = distinct(lengths_to_row_indices(counts) << 32 | shingle_ids)
        self.sizes = np.bincount(members >> 32, minlength=len(texts))
        self._members, self._bounds = members & 0xFFFFFFFF, lengths_to_offsets(
            self.sizes
        )
        self._marked = np.zeros(shingle_ids.max(initial=0) + 1, bool)

    def common(self, row: int, others: np.ndarray | list[int]) -> np.ndarray:
        """Return the intersection size of set `row` with each of `others` (must be non-empty)."""
        shingle_ids = self._members[self._bounds[row] : self._bounds[row + 1]]
        self._marked[shingle_ids] = True
        is_shared = self._marked[
            self._members[concat_ranges(self._bounds[others], self.sizes[others])]
        ]
        self._marked[shingle_ids] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )


def _shingle_columns(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shingles as one array per word position, and the shingle count per text.

    A non-empty text with fewer than `width` words produces a single zero-padded shingle.
    """
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[concat_ranges(offsets[:-1], word_counts)] = words
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = concat_ranges(offsets[:-1], counts)
    return [padded[position:][shingle_starts] for position in range(width)], counts


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1).view(np.int64))
