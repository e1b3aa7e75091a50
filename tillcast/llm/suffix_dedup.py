"""Remove passages duplicated from earlier documents using a distributed sparse suffix sort.

1. Reduce the suffixes to anchors (see `SparseSuffixes`), which preserves all matches. Drop anchors
   whose prefix occurs in no other document, since they cannot match.
2. Range-partition the rest by prefix using sampled splitters. Keys are salted to handle skew, so a
   passage found in a third of all documents is spread over as many buckets as it needs.
3. Sort each bucket's suffixes with multikey quicksort and compare adjacent ones byte for byte.
4. Compare suffixes across buckets when their prefix spans a bucket boundary.

For motivation, see Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, explode, size, when

from tillcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    reduce_over_runs,
    run_start_mask,
    mix64,
)
from tillcast.llm.blocks import (
    CELL_SCHEMA,
    bucket_count,
    cogroup_by_block,
    apply_by_target,
    compute_corpus_totals,
    decode_cells,
    serialize_batch,
    read_totals,
    encode_cells,
    deserialize_batch,
    write_blocks,
)
from tillcast.llm.corpus import doc_id_sort_key
from tillcast.llm.suffixes import (
    Anchors,
    SparseSuffixes,
    to_uint64_digits,
    multikey_quicksort,
)
from tillcast.llm.texts import Texts, Words
from tillcast.operators.running import with_row_index

MATCH_BYTES = 50
BLOCK_BYTES = 2**22
SEGMENT_BATCH_SIZE = 2**18
# Text dominates storage and shuffle volume here, so a slower Zstandard level is worth the cost.
TEXT_COMPRESSION_RATIO = 6
ANCHORS_PER_SAMPLE = 1_024
# Size limit for the broadcast splitters. A corpus that would exceed it gets larger buckets instead.
MAX_SPLITTER_BYTES = 2**28

# A short prefix hash is enough: collisions only cause unnecessary sorting.
_CANDIDATE_DTYPE = np.dtype([("hash", "u4"), ("documents", "u1")])
_REMOVAL_DTYPE = np.dtype([("start", "i4"), ("length", "u2")])


class _Strings(NamedTuple):
    """Fixed-width byte strings, each with its document's rank and its offset within its block."""

    content: np.ndarray
    rank: np.ndarray
    block: np.ndarray
    start: np.ndarray

    @staticmethod
    def record(width: int) -> np.dtype:
        return np.dtype(f"({width},)u1, i8, i8, i4")

    @classmethod
    def read(cls, cells: pa.Table, width: int) -> "_Strings":
        return cls(*decode_cells(cells, cls.record(width)))

    def take(self, selection: np.ndarray) -> "_Strings":
        return _Strings(*(column[selection] for column in self))

    def send(self, targets: np.ndarray) -> pa.Table:
        return encode_cells(
            self, self.record(self.content.shape[1]), targets, TEXT_COMPRESSION_RATIO
        )

    def remove(self, offset: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
        """Return the spans to remove, as one (block, start, end) column per string."""
        return np.stack([self.block, self.start + offset, self.start + offset + length])

    def sift(
        self, partition_starts: np.ndarray = np.zeros(1, int)
    ) -> tuple["_Strings", "_Strings"]:
        """Sort the strings and split them into earliest-document occurrences and duplicates."""
        digits = to_uint64_digits(self.content)
        order = multikey_quicksort(digits, partition_starts)
        ranks = self.rank[order]
        is_duplicate = ranks > reduce_over_runs(
            np.minimum, ranks, run_start_mask(digits[order])
        )
        return self.take(order[~is_duplicate]), self.take(order[is_duplicate])


def remove_repeated_passages(
    docs: DataFrame, match_bytes: int = MATCH_BYTES
) -> DataFrame:
    """Remove every substring of `match_bytes` that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans as `start` and
    `end` byte offsets, and the `kept` bytes, which may split a multibyte character. Matches are
    found in the original text and never span documents. Rows with the same id, including duplicate
    rows, are not deduplicated against each other. Null text is treated as empty, and null ids rank
    last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < match_bytes <= 2**15:
        raise ValueError("a match must be 1 to 32,768 bytes long")
    suffixes = SparseSuffixes(match_bytes)

    def build_block_record(batch: pa.RecordBatch) -> dict:
        texts, ranks, anchors = _load_block(batch, suffixes)
        sample = _build_segments(
            texts, ranks, anchors.take(np.s_[::ANCHORS_PER_SAMPLE]), 0, suffixes
        )
        keys = pa.scalar(
            _build_range_keys(sample, suffixes).tolist(), pa.list_(pa.binary())
        )
        return {
            "content": serialize_batch(batch, TEXT_COMPRESSION_RATIO),
            "anchors": len(anchors.places),
            "sample": keys,
        }

    def count_docs_per_prefix(content: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        texts, ranks, anchors = _load_block(deserialize_batch(content), suffixes)
        prefix_hashes, prefix_indices = np.unique(
            suffixes.lead_hashes(texts, anchors), return_inverse=True
        )
        ranks = ranks[anchors.owners]
        reference_ranks = np.zeros(len(prefix_hashes), np.int64)
        reference_ranks[prefix_indices] = ranks
        capped_doc_counts = np.ones(len(prefix_hashes), np.uint8)
        capped_doc_counts[prefix_indices[ranks != reference_ranks[prefix_indices]]] = 2
        return prefix_hashes, capped_doc_counts

    def partition_segments(block: pa.Table, totals: pa.Table) -> pa.Table:
        texts, ranks, anchors = _load_block(
            deserialize_batch(block["content"][0]), suffixes
        )
        _, prefix_indices = np.unique(
            suffixes.lead_hashes(texts, anchors), return_inverse=True
        )
        candidate_indices = np.flatnonzero(read_totals(totals)[prefix_indices] > 1)
        block_id, cells = block["block"][0].as_py(), []
        for batch_indices in np.array_split(
            candidate_indices, len(candidate_indices) // SEGMENT_BATCH_SIZE + 1
        ):
            segments = _build_segments(
                texts, ranks, anchors.take(batch_indices), block_id, suffixes
            )
            targets = np.searchsorted(
                splitters_bc.value, _build_range_keys(segments, suffixes)
            )
            cells.append(segments.send(targets))
        return pa.concat_tables(cells)

    def sort_bucket(cells: pa.Table) -> pa.Table:
        return _sort_bucket(cells, splitters_bc.value, suffixes)

    def compare_across_boundaries(cells: pa.Table) -> pa.Table:
        if cells["target"][0].as_py() >= 0:
            return cells.select(["to", "size", "cell"]).rename_columns({"to": "target"})
        return _encode_removals(
            _Strings.read(cells, match_bytes).sift()[1].remove(0, match_bytes)
        )

    text = col("text").cast("string").cast("binary")
    ranked_df = docs.select(
        col("doc_id").cast("long"), doc_id_sort_key().alias("rank"), text
    )
    blocks_df = write_blocks(
        ranked_df,
        build_block_record,
        "content binary, anchors long, sample array<binary>",
        BLOCK_BYTES,
    )
    n_anchors, n_samples = (
        blocks_df.agg(F.sum("anchors"), F.sum(size("sample"))).fillna(0).first()
    )
    n_buckets = bucket_count(blocks_df, n_anchors)
    splitters_bc = docs.sparkSession.sparkContext.broadcast(
        _compute_splitters(blocks_df, n_samples, n_buckets, suffixes)
    )

    content_df = blocks_df.select("block", "content")
    cells_df = cogroup_by_block(
        content_df,
        compute_corpus_totals(
            content_df, count_docs_per_prefix, _CANDIDATE_DTYPE, n_buckets
        ),
        partition_segments,
        CELL_SCHEMA,
    )
    # Resolved removals pass through the boundary shuffle, evenly distributed, to their blocks.
    shuffle_key = when(col("target") < 0, col("target")).otherwise(
        crc32("cell") % n_buckets
    )
    bucket_results_df = apply_by_target(cells_df, sort_bucket, CELL_SCHEMA).withColumns(
        {"to": col("target"), "target": shuffle_key}
    )
    removals_df = apply_by_target(
        bucket_results_df, compare_across_boundaries, CELL_SCHEMA
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return cogroup_by_block(content_df, removals_df, _apply_removals, schema)


def _load_block(
    batch: pa.RecordBatch, suffixes: SparseSuffixes
) -> tuple[Texts, np.ndarray, Anchors]:
    texts = Texts.of(batch["text"])
    return texts, batch["rank"].to_numpy(), suffixes.anchors(texts)


def _build_segments(
    texts: Texts,
    ranks: np.ndarray,
    anchors: Anchors,
    block: int,
    suffixes: SparseSuffixes,
) -> _Strings:
    starts = (anchors.places - suffixes.reach).astype(np.int32)
    return _Strings(
        suffixes.segments(texts, anchors),
        ranks[anchors.owners],
        np.full(len(starts), block),
        starts,
    )


def _build_range_keys(segments: _Strings, suffixes: SparseSuffixes) -> np.ndarray:
    """Build fixed-width range partition keys from each segment's prefix and a 4-byte salt."""
    salt = mix64(mix64(segments.rank.view(np.uint64)) + segments.start.view(np.uint32))
    keys = np.hstack(
        [
            segments.content[:, : suffixes.lead],
            salt.astype(np.uint32)[:, None].view(np.uint8),
        ]
    )
    return keys.view(f"S{suffixes.lead + 4}")[:, 0]


def _compute_splitters(
    blocks_df: DataFrame, n_samples: int, n_buckets: int, suffixes: SparseSuffixes
) -> np.ndarray:
    """Sort the sampled keys on the cluster and select evenly spaced bucket boundaries."""
    width = suffixes.lead + 4
    stride = n_samples // min(n_buckets, MAX_SPLITTER_BYTES // width) + 1
    ranked_df = with_row_index(
        blocks_df.select(explode("sample").alias("key")), ["key"], "position"
    )
    keys = ranked_df.filter((col("position") + 1) % stride == 0).toArrow()["key"]
    return np.sort(keys.to_numpy().astype(f"S{width}"))


def _sort_bucket(
    cells: pa.Table, splitters: np.ndarray, suffixes: SparseSuffixes
) -> pa.Table:
    """Sort a bucket, route removals to their blocks and hash boundary windows to negative targets."""
    segments, duplicates = _Strings.read(cells, suffixes.segment_bytes).sift()
    first_shift, last_shift = suffixes.shifts(duplicates.content)
    removals = [
        duplicates.remove(first_shift, last_shift - first_shift + suffixes.length)
    ]
    boundary_windows = []

    # Distinct segments with the same prefix may still have windows in common.
    bucket_id = cells["target"][0].as_py()
    prefix_dtype = f"S{suffixes.lead}"
    boundary_prefixes = splitters[max(bucket_id - 1, 0) : bucket_id + 1].astype(
        prefix_dtype
    )

    def extract_prefixes(content: np.ndarray) -> np.ndarray:
        return content[:, : suffixes.lead].copy().view(prefix_dtype)[:, 0]

    prefixes = extract_prefixes(segments.content)
    is_new_prefix = run_start_mask(prefixes)
    min_rank, max_rank = (
        reduce_over_runs(ufunc, segments.rank, is_new_prefix)
        for ufunc in (np.minimum, np.maximum)
    )
    is_candidate = (min_rank < max_rank) | np.isin(prefixes, boundary_prefixes)
    segments, group_ids = (
        segments.take(is_candidate),
        np.cumsum(is_new_prefix)[is_candidate],
    )
    first_shift, last_shift = suffixes.shifts(segments.content)
    for shift in range(suffixes.reach + 1):
        covers_shift = (first_shift <= shift) & (shift <= last_shift)
        active_segments = segments.take(covers_shift)
        windows = active_segments._replace(
            content=suffixes.windows(active_segments.content, shift),
            start=active_segments.start + shift,
        )
        windows, duplicates = windows.sift(
            np.flatnonzero(run_start_mask(group_ids[covers_shift]))
        )
        removals.append(duplicates.remove(0, suffixes.length))
        prefixes = extract_prefixes(windows.content[:, suffixes.reach - shift :])
        boundary_windows.append(windows.take(np.isin(prefixes, boundary_prefixes)))

    windows = _Strings(*map(np.concatenate, zip(*boundary_windows)))
    hash_buckets = mix64(to_uint64_digits(windows.content)).sum(axis=1) % (
        len(splitters) + 1
    )
    return pa.concat_tables(
        [
            _encode_removals(np.hstack(removals)),
            windows.send(-1 - hash_buckets.astype(np.int64)),
        ]
    )


def _encode_removals(spans: np.ndarray) -> pa.Table:
    block_ids, starts, ends = spans
    return encode_cells([starts, ends - starts], _REMOVAL_DTYPE, block_ids)


def _apply_removals(block: pa.Table, cells: pa.Table) -> pa.Table:
    batch = deserialize_batch(block["content"][0])
    texts = Texts.of(batch["text"])
    starts, lengths = decode_cells(cells, _REMOVAL_DTYPE)
    span_ends = np.zeros(len(texts.data), np.int32)
    np.maximum.at(span_ends, starts, starts + lengths)
    is_removed = np.maximum.accumulate(span_ends) > np.arange(
        len(span_ends), dtype=np.int32
    )
    runs = Words(texts, is_removed)
    offsets = lengths_to_offsets(runs.counts)
    starts = runs.starts - np.repeat(texts.bounds[:-1], runs.counts)
    spans = pa.StructArray.from_arrays(
        [starts, starts + runs.lengths], ["start", "end"]
    )
    retained_bytes = binary_array(
        texts.codes[~is_removed],
        texts.bounds - lengths_to_offsets(runs.lengths)[offsets],
    )
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "removed": pa.ListArray.from_arrays(offsets, spans),
            "kept": retained_bytes.cast(pa.binary()),
        }
    )
