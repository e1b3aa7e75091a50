"""Phrase encoding: store a context and the next few bytes of its word as a single record.

Within a word, each byte's context is derived from that of the previous byte. The sorted phrases of
a context therefore form a binary trie, with the same counts as one record per byte would give.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    read_at_byte_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tillcast.llm.bit_mixer import (
    HISTORY_BYTES,
    WORD_CONTEXTS,
    ByteWindow,
    bit_logits,
    windows,
)
from tillcast.llm.texts import Texts

PHRASE_BYTES = 7
# Number of leading bits of a context hash used to assign its bucket.
BUCKET_BITS = 24

_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(8)], np.uint64
)


class Phrases(NamedTuple):
    """A columnar batch of phrases.

    Attributes:
        contexts: The context hash of each phrase.
        spellings: The bytes of each phrase packed big-endian, with the length in the lowest byte.
    """

    contexts: np.ndarray
    spellings: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Phrases"]) -> "Phrases":
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def lengths(self) -> np.ndarray:
        return self.spellings.view(np.int64) & 0xFF

    def take(self, indices: np.ndarray) -> "Phrases":
        return Phrases(self.contexts.take(indices), self.spellings.take(indices))

    def buckets(self, num_buckets: int) -> np.ndarray:
        return (self.contexts >> 64 - BUCKET_BITS) * num_buckets >> BUCKET_BITS

    def tails(self) -> "Phrases":
        """Return the phrases with their first byte removed and hashed into the context."""
        contexts = mix64(self.contexts | self.spellings >> 56) << 8
        return Phrases(
            contexts, self.spellings >> 8 << 16 | (self.spellings & 0xFF) - 1
        )

    def grouped(self) -> tuple["Phrases", np.ndarray]:
        """Return the phrases sorted by bucket and leading bytes, and the inverse indices.

        Only adjacent duplicates are removed, so some may remain.
        """
        keys = (
            self.contexts >> 64 - BUCKET_BITS << 64 - BUCKET_BITS
            | self.spellings >> BUCKET_BITS
        )
        return self._merged(_argsort_by_high_bits(keys))

    def ranked(self) -> tuple["Phrases", np.ndarray]:
        """Return the sorted distinct phrases and the inverse indices."""
        encoded = pa.array(self.contexts).dictionary_encode()
        bits = len(self.contexts).bit_length()
        ranks = np.argsort(np.argsort(encoded.dictionary.to_numpy())).view(np.uint64)
        if len(ranks).bit_length() + 2 * bits > 64:
            return self._merged(np.lexsort(self[::-1]))
        order = _argsort_by_high_bits(self.spellings << bits)
        high_keys = (
            ranks.take(encoded.indices.to_numpy()) << bits | self.spellings >> 64 - bits
        )
        return self._merged(
            order.take(_argsort_by_high_bits(high_keys.take(order) << bits))
        )

    def _merged(self, order: np.ndarray) -> tuple["Phrases", np.ndarray]:
        ordered = self.take(order)
        inverse = np.empty(len(order), np.int64)
        is_new = run_start_mask(ordered.contexts) | run_start_mask(ordered.spellings)
        inverse[order] = np.cumsum(is_new) - 1
        return ordered.take(np.flatnonzero(is_new)), inverse


class _PhraseEncoding(NamedTuple):
    """Texts dictionary-encoded for one context: `places` indexes into the distinct `phrases`.

    Only the last `live` bytes of a phrase are counted, as the rest belong to the previous window.
    That prefix is subtracted through an extra phrase holding just those bytes, with `live` set to
    0. If `live` is None, every phrase is a single byte.
    """

    phrases: Phrases
    places: np.ndarray
    live: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        counts = np.bincount(self.places)
        if self.live is not None:
            np.subtract.at(counts, self.places[self.live == 0], 2)
        return counts

    def by_byte(self, values: np.ndarray) -> np.ndarray:
        if self.live is None:
            return values.take(self.places)
        ends = np.cumsum(self.phrases.lengths).take(self.places)
        return values.take(concat_ranges(ends - self.live, self.live))


class PhraseIndex:
    """Index of the `phrases` that encode a batch of texts for given contexts, sorted by bucket.

    A phrase whose context hash is in `hot_keys` is split after its first byte to reduce skew: the
    remainder is stored under a different hash.
    """

    def __init__(
        self, texts: Texts, contexts: Sequence[int], hot_keys: Sequence[int] = ()
    ) -> None:
        self._readings = _encode_texts(texts, contexts)
        unsplit = Phrases.joined(
            encoding.phrases for encoding in self._readings.values()
        )
        segments, self._piece_counts = _split_skewed_phrases(
            unsplit, pa.array(hot_keys, pa.uint64())
        )
        self.phrases, self._places = segments.grouped()

    def counts(self) -> np.ndarray:
        """Return the texts' contribution to the count of each phrase."""
        counts = np.concatenate(
            [encoding.counts() for encoding in self._readings.values()]
        )
        return np.bincount(self._places, np.repeat(counts, self._piece_counts)).astype(
            np.int64
        )

    def by_byte(self, values: np.ndarray) -> dict[int, np.ndarray]:
        """Map one value per phrase byte to one per live byte of the `windows`, for each context."""
        lengths, result = self.phrases.lengths, {}
        starts = lengths_to_offsets(lengths)
        segment_counts = self._piece_counts
        inverse = self._places
        for context, encoding in self._readings.items():
            context_counts, segment_counts = np.split(
                segment_counts, [len(encoding.phrases.contexts)]
            )
            indices, inverse = np.split(inverse, [context_counts.sum()])
            result[context] = encoding.by_byte(
                values.take(concat_ranges(starts[indices], lengths[indices]))
            )
        return result


def phrase_logits(
    queries: Phrases, observed: Phrases, counts: np.ndarray
) -> np.ndarray:
    """Return eight packed logits per query phrase byte, each in favour of the actual bit value."""
    trie, inverse = Phrases.joined([observed, queries]).ranked()
    size = len(trie.contexts)
    query_rows = inverse[len(counts) :]
    cum_counts = lengths_to_offsets(
        np.bincount(inverse[: len(counts)], counts, size).astype(np.int64)
    )
    forks, terminals = _find_branch_points(trie)

    # A logit differs from that of the previous bit and the previous phrase only around a branch
    # point. Record those XOR deltas, then decode them with a prefix XOR across phrases and bits.
    deltas = np.zeros((PHRASE_BYTES + 1, size + 1), np.uint64)

    def record_deltas(
        bits: np.ndarray, *updates: tuple[np.ndarray, np.ndarray]
    ) -> None:
        byte_offsets = (bits >> 3) * deltas.strides[0] + (bits & 7)
        for row, delta in updates:
            deltas.reshape(-1).view(np.int8)[byte_offsets + 8 * row] ^= delta

    bits, starts, splits, ends = forks
    zeros = cum_counts[splits] - cum_counts[starts]
    ones = cum_counts[ends] - cum_counts[splits]
    parent, left, right = map(_one_sided_logits, (zeros + ones, zeros, ones))
    fork = bit_logits(zeros, ones)
    record_deltas(
        bits, (starts, parent ^ -fork), (splits, -fork ^ fork), (ends, parent ^ fork)
    )
    left, right = left ^ -fork, right ^ fork
    record_deltas(bits + 1, (starts, left), (splits, left ^ right), (ends, right))
    bits, starts, splits, ends = terminals
    terminal_delta = _one_sided_logits(
        cum_counts[ends] - cum_counts[starts]
    ) ^ _one_sided_logits(cum_counts[ends] - cum_counts[splits])
    record_deltas(bits, (splits, terminal_delta), (ends, terminal_delta))

    roots = np.append(np.flatnonzero(run_start_mask(trie.contexts)), size)
    carry = np.repeat(
        _one_sided_logits(np.diff(cum_counts[roots])), np.diff(roots)
    ).view(np.uint8)
    for packed in deltas[:PHRASE_BYTES, :size]:
        np.bitwise_xor(np.bitwise_xor.accumulate(packed), carry, out=packed)
        for shift in (8, 16, 32):
            packed ^= packed << shift
        carry = packed >> 56
    # Write bytes in reverse so that values past a phrase's end are overwritten by later phrases.
    offsets = lengths_to_offsets(queries.lengths)
    logits = np.empty(offsets[-1] + PHRASE_BYTES, np.uint64)
    for byte in reversed(range(PHRASE_BYTES)):
        logits[byte:][offsets[:-1]] = deltas[byte].take(query_rows)
    return logits[: offsets[-1]]


def _one_sided_logits(counts: np.ndarray) -> np.ndarray:
    """Return the logit of a bit value observed `counts` times whose opposite was never observed."""
    return bit_logits(np.zeros(1), counts)


def _find_branch_points(trie: Phrases) -> list[tuple[np.ndarray, ...]]:
    """Find the branch points of sorted phrases as (bit position, start, split, end) arrays.

    Returns the forks, where the two sides differ at that bit, followed by the terminals, where
    the first side ends at that bit.
    """
    splits = np.flatnonzero(~run_start_mask(trie.contexts))
    previous = trie.take(splits - 1)
    diff_bits = previous.spellings ^ trie.spellings[splits]
    # Clear the bit below the highest set bit so the float cannot round up to the next power of two.
    prefix_bits = 64 - np.frexp(diff_bits & ~(diff_bits >> 1))[1]
    previous_bits = 8 * previous.lengths
    depths = np.minimum(prefix_bits, previous_bits)
    is_fork = prefix_bits < previous_bits
    levels = (2 * depths + is_fork).astype(np.uint8)
    by_level = np.split(
        splits[np.argsort(levels, kind="stable")], np.bincount(levels).cumsum()
    )
    starts, ends = (np.arange(len(trie.contexts) + 1) + step for step in (-1, 1))
    for level_splits in reversed(by_level):
        start = starts[level_splits]
        end = ends[level_splits]
        starts[end], ends[start] = start, end
    by_kind = ((depths[mask], splits[mask]) for mask in (is_fork, ~is_fork))
    return [
        (bits, starts[indices], indices, ends[indices]) for bits, indices in by_kind
    ]


def _encode_texts(texts: Texts, contexts: Sequence[int]) -> dict[int, _PhraseEncoding]:
    word_contexts = [context for context in contexts if context in WORD_CONTEXTS]
    keys = {context: [] for context in contexts if context not in word_contexts}
    word_phrases = []
    encodings = {}
    for window in windows(texts):
        for context, parts in keys.items():
            parts.append(window.keys(context))
        if word_contexts:
            word_phrases.append(_extract_word_phrases(window, word_contexts))
    for context, parts in keys.items():
        values = np.concatenate(parts)
        unique_indices, inverse = _factorize(values)
        uniques = values.take(unique_indices)
        encodings[context] = _PhraseEncoding(
            Phrases(uniques >> 8 << 8, uniques << 56 | 1), inverse
        )
    if word_contexts:
        live, phrase_bytes, *hashes = map(np.concatenate, zip(*word_phrases))
        phrase_hashes = mix64(phrase_bytes)
        for context, values in zip(word_contexts, hashes):
            unique_indices, inverse = _factorize(phrase_hashes ^ values)
            encodings[context] = _PhraseEncoding(
                Phrases(values, phrase_bytes).take(unique_indices), inverse, live
            )
    return encodings


def _extract_word_phrases(
    window: ByteWindow, contexts: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the live byte count, packed bytes and context hashes of a window's word phrases."""
    num_lanes, width = window.symbols.shape
    positions = window.places.reshape(num_lanes, width)
    is_start = np.zeros((num_lanes, width), bool)
    is_aligned = positions // PHRASE_BYTES * PHRASE_BYTES == positions
    is_start[:, HISTORY_BYTES:] = is_aligned[:, HISTORY_BYTES:] & window.live
    is_start[:, HISTORY_BYTES] = True
    starts = np.flatnonzero(is_start)
    lane_starts = np.arange(num_lanes) * width + HISTORY_BYTES
    first_phrases = np.searchsorted(starts, lane_starts)
    ends = np.append(starts[1:], 0)
    ends[np.append(first_phrases[1:], 0) - 1] = lane_starts + window.live.sum(
        axis=1, dtype=np.int16
    )
    overlap = positions[:, HISTORY_BYTES] % PHRASE_BYTES
    live = np.append(ends - starts, np.zeros(np.count_nonzero(overlap), np.int64))
    starts[first_phrases] -= overlap
    starts = np.append(starts, starts[first_phrases[overlap > 0]])
    ends = np.append(ends, lane_starts[overlap > 0])
    raw_bytes = read_at_byte_offsets(window.symbols.tobytes(), "<u8")[starts].byteswap()
    hashes = window.word_hashes(starts)
    return (
        live,
        _pack_phrase_bytes(raw_bytes, ends - starts),
        *(hashes[context] for context in contexts),
    )


def _pack_phrase_bytes(raw_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return raw_bytes & _PREFIX_MASKS.take(lengths) | lengths.view(np.uint64)


def _split_skewed_phrases(
    phrases: Phrases, hot_keys: pa.Array
) -> tuple[Phrases, np.ndarray]:
    """Repeatedly split off the first byte of each phrase while its context is a hot key.

    Returns the segments and the number of segments per input phrase.
    """
    counts = np.ones(len(phrases.contexts), np.int64)
    splits = []
    rows, suffixes = np.arange(len(counts)), phrases
    while len(rows):
        is_hot = pc.is_in(suffixes.contexts, hot_keys).to_numpy(zero_copy_only=False)
        to_split = np.flatnonzero(is_hot & (suffixes.lengths > 1))
        rows = rows[to_split]
        suffixes = suffixes.take(to_split).tails()
        counts[rows] += 1
        splits.append((rows, suffixes))
    segments = phrases.take(np.repeat(np.arange(len(counts)), counts))
    offsets = lengths_to_offsets(counts)
    for depth, (rows, suffixes) in enumerate(splits):
        heads = offsets[rows] + depth
        segments.spellings[heads] = segments.spellings[heads] & _PREFIX_MASKS[1] | 1
        segments.contexts[heads + 1], segments.spellings[heads + 1] = suffixes
    return segments, counts


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of `keys`, ignoring their lowest `len(keys).bit_length()` bits."""
    # Sorting values is much faster than an argsort, so pack each key's index into its low bits.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    return order.view(np.int64)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    # A direct-mapped hash table resolves most values; collisions use slower dictionary encoding.
    bits = len(values).bit_length()
    positions = np.arange(len(values), dtype=np.uint32)
    slots = (values * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.uint32)
    table[slots] = positions
    representatives = table.take(slots)
    collisions = np.flatnonzero(values.take(representatives) != values)
    codes = pa.array(values.take(collisions)).dictionary_encode().indices.to_numpy()
    table[codes] = collisions
    representatives[collisions] = table.take(codes)
    unique_indices = np.flatnonzero(representatives == positions)
    table[unique_indices] = positions[: len(unique_indices)]
    return unique_indices, table.take(representatives)
