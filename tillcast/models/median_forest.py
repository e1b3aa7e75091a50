"""A random forest with an absolute error split criterion, which MLlib does not support.

All trees are grown together, one level per pass over the data. Sales labels are low-cardinality
integers, so a node is fully described by its counts per label, feature and bin. Tasks build partial
histograms that are merged by node and label, so each node selects its split from one histogram per
label regardless of the task count. Training rows are never shuffled: they are binned once, at one
byte per feature, and cached in blocks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, posexplode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.operators.batches import iter_chunks
from tillcast.operators.medians import quantiles_from_counts
from tillcast.operators.skew import hash_repartition
from tillcast.storage import files
from tillcast.storage.workspace import cached, materialize

NUM_QUANTILES = 32
BLOCK_ROWS = 50_000

_LEAF = -1
_BLOCK_SCHEMA = "bins binary, labels binary, weights binary"
_HISTOGRAM_SCHEMA = "node long, label long, counts binary"
_HISTOGRAMS_IN_MEMORY = 10_000
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(9)))
_SPLIT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "median": pa.float64(),
        "input": pa.int64(),
        "bin": pa.int64(),
        "side_medians": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class MedianForest:
    """A forest stored as parallel node arrays in level order; node `t` is the root of tree `t`.

    A row is routed to a node's `first_child`, or to `first_child + 1` if its `split_input` feature
    exceeds `threshold`. Only existing nodes are stored, so the layout does not limit tree depth.
    """

    roots: np.ndarray
    median: np.ndarray
    split_input: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, tree_count: int, max_depth: int, seed: int
    ) -> "MedianForest":
        """Fit on rows with an `inputs` array, an integer `label` and a unique `case_id`."""
        if max_depth < 1:
            raise ValueError(f"the depth must be at least 1, got {max_depth}")
        # A tree with an empty bootstrap sample remains a single leaf that predicts this value.
        min_label = train_df.agg(F.min("label")).first()[0]
        forest = cls(np.arange(tree_count), *_make_leaves([min_label] * tree_count))
        first_open = 0
        bin_edges = _candidate_thresholds(train_df)
        with cached(
            _bootstrap_blocks(train_df, bin_edges, tree_count, seed)
        ) as blocks_df:
            for _ in range(max_depth):
                splits, first_open = (
                    _find_level_splits(blocks_df, forest, bin_edges, first_open),
                    len(forest.median),
                )
                forest = forest._grown(splits, bin_edges)
                if len(forest.median) == first_open:
                    break
        return forest

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`: the leaf median for each row's `inputs`, averaged over all trees."""

        @arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            features = _to_matrix(inputs)
            leaves = [self.leaves_reached(root, features) for root in self.roots]
            return pa.array(self.median[np.array(leaves)].mean(axis=0))

        return df.withColumn("prediction", predict_batch("inputs"))

    def thresholds(self, feature_idx: int) -> list[float]:
        return self.threshold[self.split_input == feature_idx].tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {name: array.tolist() for name, array in vars(self).items()}
        files.write_json_atomic(spark, f"{path}/trees.json", arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MedianForest":
        arrays = files.read_json(spark, f"{path}/trees.json")
        return cls(**{name: np.array(values) for name, values in arrays.items()})

    def leaves_reached(self, root: int, features: np.ndarray) -> np.ndarray:
        # Leaves point to themselves so that traversal can be vectorised across all rows.
        is_leaf = self.split_input == _LEAF
        child = np.where(is_leaf, np.arange(len(is_leaf)), self.first_child)
        threshold = np.where(is_leaf, np.inf, self.threshold)
        nodes = np.full(len(features), root)
        row_offsets = np.arange(len(features)) * features.shape[1]
        while not is_leaf.take(nodes).all():
            values = features.take(row_offsets + self.split_input.take(nodes))
            nodes = child.take(nodes) + (values > threshold.take(nodes))
        return nodes

    def on_bins(self, bin_edges: list[np.ndarray]) -> "MedianForest":
        """Return a copy with thresholds converted to bin indices, for use on binned features."""
        bins = [
            bin_edges[i].searchsorted(value)
            for i, value in zip(self.split_input, self.threshold)
        ]
        return replace(self, threshold=np.array(bins))

    def _grown(self, splits: list[Row], bin_edges: list[np.ndarray]) -> "MedianForest":
        node_arrays = (self.median, self.split_input, self.threshold, self.first_child)
        child_medians = []
        for split in sorted(splits, key=lambda split: split.node):
            self.median[split.node] = split.median
            if split.input is not None:
                self.split_input[split.node] = split.input
                self.threshold[split.node] = bin_edges[split.input][split.bin]
                self.first_child[split.node] = len(self.median) + len(child_medians)
                child_medians += split.side_medians
        return MedianForest(
            self.roots,
            *map(np.concatenate, zip(node_arrays, _make_leaves(child_medians))),
        )


def _make_leaves(medians: list[float]) -> tuple[np.ndarray, ...]:
    count = len(medians)
    return (
        np.array(medians, float),
        np.full(count, _LEAF),
        np.zeros(count),
        np.zeros(count, int),
    )


def _bootstrap_blocks(
    train_df: DataFrame, bin_edges: list[np.ndarray], tree_count: int, seed: int
) -> DataFrame:
    """Pack rows into blocks of feature `bins`, `labels` and per-tree bootstrap `weights`.

    Weights are Poisson with mean 1 and are deterministic across task retries.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BLOCK_ROWS):
            features, uniform_draws = (
                _to_matrix(chunk[name].combine_chunks()).T
                for name in ("inputs", "lots")
            )
            block = {
                "bins": np.array(
                    list(map(np.searchsorted, bin_edges, features)), np.uint8
                ).T,
                "labels": chunk["label"].to_numpy().astype(np.int64),
                "weights": np.searchsorted(_POISSON_CDF, uniform_draws, "right").astype(
                    np.uint8
                ),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in block.items()}
            )

    hashes = (
        xxhash64("case_id", lit(seed), lit(tree + 1)) for tree in range(tree_count)
    )
    uniform_draws = F.array(*(row_hash / 2.0**64 + 0.5 for row_hash in hashes)).alias(
        "lots"
    )
    return train_df.select("inputs", "label", uniform_draws).mapInArrow(
        pack_blocks, _BLOCK_SCHEMA
    )


def _candidate_thresholds(train_df: DataFrame) -> list[np.ndarray]:
    """Return each feature's quantiles as candidate split thresholds.

    A value frequent enough to fill a quantile bin on its own also gets a threshold just below it.
    """
    values_df = train_df.select(posexplode("inputs").alias("input", "value"))
    counts_df = materialize(values_df.groupBy("input", "value").count())
    bin_edges = defaultdict(set)
    for row in quantiles_from_counts(counts_df, ["input"], NUM_QUANTILES).collect():
        bin_edges[row.input].add(row.value)
        if row.share * NUM_QUANTILES >= 1:
            bin_edges[row.input].add(math.nextafter(row.value, -math.inf))
    return [
        np.array(sorted(bin_edges[feature_idx])) for feature_idx in sorted(bin_edges)
    ]


def _find_level_splits(
    blocks_df: DataFrame,
    forest: MedianForest,
    bin_edges: list[np.ndarray],
    first_open: int,
) -> list[Row]:
    """Find the best split for each node in the deepest level, which starts at `first_open`."""

    def select_split(histograms: pa.Table) -> pa.Table:
        histograms = histograms.sort_by("label")
        counts = np.array(_decode_counts(histograms)).T.reshape(
            len(bin_edges), -1, len(histograms)
        )
        best_split = find_best_split(histograms["label"].to_numpy(), counts)
        return pa.Table.from_pylist(
            [{"node": histograms["node"][0].as_py(), **best_split}], _SPLIT_SCHEMA
        )

    by_node = hash_repartition(
        label_histograms(blocks_df, forest, bin_edges, first_open), "node"
    ).groupBy("node")
    return by_node.applyInArrow(
        select_split, from_arrow_schema(_SPLIT_SCHEMA)
    ).collect()


def label_histograms(
    blocks_df: DataFrame,
    forest: MedianForest,
    bin_edges: list[np.ndarray],
    first_open: int,
) -> DataFrame:
    """Return bootstrap `counts` by feature and bin, one row per frontier `node` and `label`."""
    binned_forest = forest.on_bins(bin_edges)

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        return _merge_histograms(
            hist
            for block in blocks
            for hist in _build_block_histograms(
                block, binned_forest, bin_edges, first_open
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_histograms(
            hist
            for batch in batches
            for hist in zip(
                batch["node"].to_pylist(),
                batch["label"].to_pylist(),
                _decode_counts(batch),
            )
        )

    partials_df = hash_repartition(
        blocks_df.mapInArrow(build_partials, _HISTOGRAM_SCHEMA), "node", "label"
    )
    return partials_df.sortWithinPartitions("node", "label").mapInArrow(
        merge_partials, _HISTOGRAM_SCHEMA
    )


def _merge_histograms(
    histograms: Iterator[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum histograms by node and label in bounded memory. Sorted input yields one row per key."""
    totals = defaultdict(int)

    def flush() -> pa.RecordBatch:
        keys = np.array(list(totals), dtype=np.int64).T
        counts = pa.array([hist.tobytes() for hist in totals.values()])
        totals.clear()
        return pa.record_batch([*keys, counts], names=["node", "label", "counts"])

    for node, label, counts in histograms:
        if len(totals) == _HISTOGRAMS_IN_MEMORY and (node, label) not in totals:
            yield flush()
        totals[node, label] += counts
    if totals:
        yield flush()


def _build_block_histograms(
    block: dict[str, bytes],
    forest: MedianForest,
    bin_edges: list[np.ndarray],
    first_open: int,
) -> Iterator[tuple[int, int, np.ndarray]]:
    bins = np.frombuffer(block["bins"], np.uint8).reshape(-1, len(bin_edges))
    weights_by_tree = np.frombuffer(block["weights"], np.uint8).reshape(-1, len(bins))
    labels, label_idx = _factorize(np.frombuffer(block["labels"], np.int64))
    bin_count = max(map(len, bin_edges)) + 1
    for root, weights in zip(forest.roots, weights_by_tree):
        sample_idx = np.flatnonzero(weights > 0)
        nodes = forest.leaves_reached(root, bins.take(sample_idx, axis=0))
        frontier_idx = np.flatnonzero(nodes >= first_open)
        sample_idx = sample_idx.take(frontier_idx)
        nodes = nodes.take(frontier_idx)
        group_keys, group_idx = _factorize(
            nodes * len(labels) + label_idx.take(sample_idx)
        )
        offsets = group_idx * bin_count
        sample_weights = weights.take(sample_idx).astype(float)
        # Process one feature at a time to keep the bin indices and counts in the CPU cache.
        counts = np.empty((len(group_keys), len(bin_edges), bin_count), np.int64)
        for feature_idx, feature_bins in enumerate(bins.take(sample_idx, axis=0).T):
            feature_counts = np.bincount(
                offsets + feature_bins, sample_weights, len(group_keys) * bin_count
            )
            counts[:, feature_idx] = feature_counts.reshape(-1, bin_count)
        for key, hist in zip(
            group_keys.tolist(), counts.reshape(-1, len(bin_edges) * bin_count)
        ):
            yield key // len(labels), labels[key % len(labels)], hist


def find_best_split(labels: np.ndarray, counts: np.ndarray) -> dict:
    """Return the node's median, plus its best split if that reduces the absolute error.

    `counts` is indexed by feature, bin and position in `labels`, which must be in ascending order.
    """
    left_counts = counts.cumsum(axis=1)
    total_counts = left_counts[0, -1]
    error = _absolute_error(labels, left_counts) + _absolute_error(
        labels, total_counts - left_counts
    )
    best = np.unravel_index(error.argmin(), error.shape)
    node = {"median": _weighted_median(labels, total_counts)}
    if error[best] < _absolute_error(labels, total_counts):
        child_medians = [
            _weighted_median(labels, left_counts[best]),
            _weighted_median(labels, total_counts - left_counts[best]),
        ]
        node |= {"input": best[0], "bin": best[1], "side_medians": child_medians}
    return node


def _absolute_error(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the sum of absolute deviations from the median.

    Each gap between adjacent labels is weighted by the smaller of the counts below and above it.
    """
    cum_counts = counts.cumsum(axis=-1)
    gap_weights = np.minimum(cum_counts, cum_counts[..., -1:] - cum_counts)
    return gap_weights[..., :-1] @ np.diff(labels)


def _weighted_median(labels: np.ndarray, counts: np.ndarray) -> float:
    cum_counts = counts.cumsum()
    middle_ranks = [(cum_counts[-1] + 1) // 2, cum_counts[-1] // 2 + 1]
    return float(labels[np.searchsorted(cum_counts, middle_ranks)].mean())


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _decode_counts(histograms: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, np.int64) for buffer in histograms["counts"].to_pylist()
    ]


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)
