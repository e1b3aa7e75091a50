"""Byte-pair merging driven by a segment tree over the ranks of adjacent pairs.

Leaf `i` of a piece's tree holds `rank * width + i` for the pair that starts at symbol `i`, and each
internal node holds the minimum of its children. The root therefore identifies the leftmost merge
with the lowest rank. A merge changes three leaves, each requiring one leaf-to-root update, so n
bytes take O(n log n) steps.
"""

from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct,
    concat_ranges,
)

# Pieces up to this width are merged in vectorized NumPy batches. Longer ones are too rare to
# amortize the per-step overhead, so they are merged sequentially.
MAX_VECTORIZED_TREE_WIDTH = 512
LEAVES_PER_BATCH = 2**17
NO_SYMBOL = 2**31 - 1


class MergeTable(NamedTuple):
    """Merges by rank, with an open-addressing index. The last rank is a "no merge" sentinel."""

    pairs: np.ndarray
    results: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from (left, right, result) token IDs given in rank order."""
        pairs = np.array(
            [*(left << 32 | right for left, right, _ in merges), -1], np.int64
        )
        results = np.array([*(result for _, _, result in merges), NO_SYMBOL], np.int64)
        slots = np.full(4 << len(pairs).bit_length(), len(merges), np.int32)
        table = cls(pairs, results, slots)
        for rank, slot in enumerate(table.home_slots(pairs[:-1]).tolist()):
            while slots[slot] != table.no_rank:
                slot = (slot + 1) % len(slots)
            slots[slot] = rank
        return table

    @property
    def no_rank(self) -> int:
        return len(self.pairs) - 1

    def home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - len(self.slots).bit_length()
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        slots = self.home_slots(pairs)
        ranks = self.slots[slots]
        pending = np.flatnonzero((self.pairs[ranks] != pairs) & (ranks != self.no_rank))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.slots)
            ranks[pending] = probed = self.slots[slots[pending]]
            pending = pending[
                (self.pairs[probed] != pairs[pending]) & (probed != self.no_rank)
            ]
        return ranks


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each piece until no mergeable pair remains, and return the new symbols and offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    # Every tree has a sentinel leaf, which serves as the neighbor of both ends of its piece.
    widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
    for width in distinct(widths[lengths > 1]).tolist():
        merge = (
            _merge_vectorized
            if width <= MAX_VECTORIZED_TREE_WIDTH
            else _merge_sequential
        )
        piece_ids = np.flatnonzero(widths == width)
        batch_size = max(LEAVES_PER_BATCH // width, 1)
        for batch in np.split(piece_ids, range(batch_size, len(piece_ids), batch_size)):
            positions = concat_ranges(offsets[batch], lengths[batch])
            leaves = concat_ranges(np.arange(len(batch)) * width, lengths[batch])
            padded = np.full(len(batch) * width, NO_SYMBOL)
            padded[leaves] = symbols[positions]
            merge(padded, width, table)
            symbols[positions] = padded[leaves]
    is_symbol = symbols != NO_SYMBOL
    return symbols[is_symbol], lengths_to_offsets(is_symbol)[offsets]


def _build_trees(
    symbols: np.ndarray, width: int, table: MergeTable
) -> tuple[np.ndarray, ...]:
    """Build the segment trees and the next and previous symbol indices, with one row per piece."""
    num_pieces = len(symbols) // width
    positions = np.arange(width)
    trees = np.empty(
        (num_pieces, 2 * width),
        np.int32 if len(table.pairs) * width < 2**31 else np.int64,
    )
    trees[:, width:] = table.ranks(symbols, np.roll(symbols, -1)).reshape(-1, width)
    trees[:, width:] = trees[:, width:] * width + positions
    for level in reversed(range(width.bit_length() - 1)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return (
        trees,
        np.tile(np.roll(positions, -1), (num_pieces, 1)),
        np.tile(np.roll(positions, 1), (num_pieces, 1)),
    )


def _merge_vectorized(symbols: np.ndarray, width: int, table: MergeTable) -> None:
    """Apply one merge per step to every unfinished piece, in place. Each has `width` symbols."""
    nodes, next_pos, prev_pos = (
        rows.reshape(-1) for rows in _build_trees(symbols, width, table)
    )
    starts = np.arange(0, len(symbols), width)
    height = width.bit_length() - 1
    while len(starts := starts[nodes[2 * starts + 1] >> height != table.no_rank]):
        root = nodes[2 * starts + 1]
        merged = table.results[root >> height]
        left = root & (width - 1)
        right = next_pos[starts + left]
        before = prev_pos[starts + left]
        after = next_pos[starts + right]
        symbols[starts + left], symbols[starts + right] = merged, NO_SYMBOL
        next_pos[starts + left], prev_pos[starts + after] = after, left
        for leaf, rank in (
            (before, table.ranks(symbols[starts + before], merged)),
            (left, table.ranks(merged, symbols[starts + after])),
            (right, table.no_rank),
        ):
            tree_offsets, node = 2 * starts, width + leaf
            min_key = (np.int64(width) * rank + leaf).astype(nodes.dtype)
            for _ in range(height):
                indices = tree_offsets + node
                nodes[indices] = min_key
                min_key = np.minimum(min_key, nodes[indices ^ 1])
                node = node >> 1
            nodes[tree_offsets + 1] = min_key


def _merge_sequential(all_symbols: np.ndarray, width: int, table: MergeTable) -> None:
    no_rank = table.no_rank
    rank_by_pair = {pair: rank for rank, pair in enumerate(table.pairs.tolist())}
    for piece in zip(
        all_symbols.reshape(-1, width), *_build_trees(all_symbols, width, table)
    ):
        symbols, nodes, next_pos, prev_pos = map(memoryview, piece)
        while nodes[1] < no_rank * width:
            rank, left = divmod(nodes[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = table.results[rank], NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for leaf in (prev_pos[left], right, left):
                rank = rank_by_pair.get(
                    symbols[leaf] << 32 | symbols[next_pos[leaf]], no_rank
                )
                node, min_key = width + leaf, rank * width + leaf
                while node and nodes[node] != min_key:
                    nodes[node] = min_key
                    min_key = min(min_key, nodes[node ^ 1])
                    node = node >> 1
