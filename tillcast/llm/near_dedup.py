"""Near-duplicate detection using b-bit MinHash, with every edge verified on exact shingle sets.

1. Collapse texts with identical shingle sets into one node, and bucket the nodes by LSH band.
2. Compare each node with one pivot (the smallest node of a bucket), choosing among its buckets by
   signature similarity. This connects even a very large group of near duplicates in linear time.
3. Prune oversized buckets, which may hold texts that share only boilerplate. Nodes with too many
   unique shingles to meet the threshold with any other node are removed, so no edges are lost.
4. Split buckets that still span multiple groups into tiles of bounded size. Each tile compares
   nodes from different groups, by signature first, and emits only edges that merge two groups.

Bucket size is not capped, and the pairs within a bucket are never materialised or shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.arrays import lengths_to_row_indices
from tillcast.llm.corpus import filter_by_row_keys, row_key, text_or_empty
from tillcast.llm.minhash import SKETCH_SCHEMA, MinHashScheme, ShingleSets
from tillcast.llm.texts import Texts, block_udf, iter_text_blocks
from tillcast.operators.graphs import connected_components
from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.storage.workspace import StoreFn, as_table, scratch_tables

# Size limits for one side of a tile, in bytes of text plus NODE_BYTES of overhead per node.
TILE_SIDE_BYTES = 2**20
MIN_TILE_SIDE_BYTES = 2**17
NODE_BYTES = 2**10


def find_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Group documents into connected components of the near-duplicate graph.

    Texts are compared as shingle sets after lowercasing A-Z and splitting on ASCII whitespace. A
    text shorter than the shingle width forms a single shingle. Null or blank texts never match.

    Returns one row per input row: `doc_id`, `key` (its `row_key`), `n_shingles`, `component_id`
    (the smallest id in the component, nulls last), and `kept`, which is true for the row with that
    id and all its exact duplicates. Other columns are ignored. Empty input returns no rows.
    """
    doc_ref = struct(row_key().alias("key"), "doc_id").alias("own")
    with scratch_tables(docs.sparkSession) as store:
        sketched = docs.select(
            doc_ref, _compute_sketch(text_or_empty(), scheme).alias("sketch")
        )
        sketches = store(
            sketched.select(
                "own", "sketch.*", monotonically_increasing_id().alias("row")
            )
        )
        distinct_sets = store(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("row").alias("node"),
                F.min("own").alias("first"),
                count("*").alias("copies"),
            )
        )
        nodes = sketches.withColumnRenamed("row", "node").join(
            distinct_sets, "node", "semi"
        )
        members = store(
            _find_connected_components(docs, nodes, scheme, store).join(
                distinct_sets.select("node", "first"), "node"
            )
        )
        groups = members.groupBy("group").agg(
            F.min("first").alias("best"), count("*").alias("nodes")
        )
        canonical_docs = salted_join(members, groups, ["group"], size="nodes").select(
            "node", "best"
        )
        digest_lookup = store(distinct_sets.join(canonical_docs, "node", "left"))
        labelled_docs = salted_join(
            sketches.select("own", "n_shingles", "digest"),
            digest_lookup,
            ["digest"],
            "left",
            size="copies",
        )
        canonical_ref = coalesce("best", "first", "own")
        return as_table(
            labelled_docs.select(
                "own.doc_id",
                "own.key",
                "n_shingles",
                canonical_ref["doc_id"].alias("component_id"),
                (canonical_ref["key"] == col("own.key")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all columns unchanged."""
    return filter_by_row_keys(
        docs, find_near_duplicates(docs, scheme).filter("kept").select("key")
    )


def estimate_jaccard_similarity(
    signature: Column, other: Column, scheme: MinHashScheme
) -> Column:
    """Estimate collision-corrected Jaccard similarity of two packed signatures using bit counts."""

    def count_mismatches(word: Column, other_word: Column) -> Column:
        diff_bits = word.bitwiseXOR(other_word)
        for shift in range(scheme.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftright(diff_bits, 1 << shift))
        return bit_count(diff_bits.bitwiseAND(scheme.lowest_bits))

    mismatch_counts = zip_with(signature, other, count_mismatches)
    return scheme.estimate(aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x))


def _compute_sketch(text: Column, scheme: MinHashScheme) -> Column:
    def sketch(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (scheme.sketch(Texts.of(block)) for block in blocks)

    return block_udf(sketch, SKETCH_SCHEMA)(text)


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, scheme: MinHashScheme, store: StoreFn
) -> DataFrame:
    """Return the component (`group`) of each `node` that shares an LSH bucket with another node."""
    bands = nodes.select("node", explode("bands").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("nodes")
    )
    members = store(
        salted_join(bands, store(buckets.filter("nodes > 1")), ["bucket"], size="nodes")
    )
    candidates = store(
        nodes.join(members.select("node").distinct(), "node")
        .select("node", "own.key", "signature", "bands")
        .join(docs.select(row_key().alias("key"), text_or_empty().alias("text")), "key")
        .dropDuplicates(["key"])
        .withColumn("bytes", octet_length("text").cast("long") + NODE_BYTES)
    )
    groups = _resolve_roots(
        candidates.select("node", "bytes"),
        _find_pivot_edges(members, candidates, scheme, store),
        store,
    )
    members = store(members.select("bucket", "node").join(groups, "node"))
    buckets = store(_find_unresolved_buckets(members))
    if not (oversized := buckets.filter("stray_blocks > 1")).isEmpty():
        prune_candidates = store(
            salted_join(members, oversized, ["bucket"], "left_semi", size="nodes")
        )
        isolated = _find_isolated_nodes(
            candidates.join(prune_candidates, "node", "semi"), scheme
        )
        members = store(
            members.join(
                prune_candidates.join(isolated, "node"), ["node", "bucket"], "anti"
            )
        )
        buckets = store(_find_unresolved_buckets(members))
    edges = _tile_links(
        _replicate_to_tiles(members, buckets).join(candidates, "node"), scheme
    )
    roots = connected_components(edges).withColumnRenamed("node", "group")
    merged = salted_join(groups, roots, ["group"], "left")
    return merged.select("node", coalesce("root", "group").alias("group"))


def _resolve_roots(nodes: DataFrame, edges: DataFrame, store: StoreFn) -> DataFrame:
    """Add each node's root as `group` by pointer jumping, doubling the hops covered per pass."""
    with_parents = nodes.join(edges, "node", "left")
    groups = store(
        with_parents.select(
            *nodes.columns, coalesce("neighbour", "node").alias("group")
        )
    )
    while True:
        # Both sides are materialised, so Spark handles join skew from very large groups itself.
        parents = groups.filter("node != group").selectExpr(
            "node AS group", "group AS beyond"
        )
        joined = store(groups.join(parents, "group", "left"))
        groups = joined.select(
            *nodes.columns, coalesce("beyond", "group").alias("group")
        )
        if joined.filter(col("beyond").isNotNull()).isEmpty():
            return groups


def _find_isolated_nodes(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return nodes with too many unique shingles to meet the threshold with any other node."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, sizes = scheme.shingle_hashes(Texts.of(block["text"]))
            row_indices = lengths_to_row_indices(sizes)
            columns = [
                shingles.view(np.int64),
                block["node"].take(row_indices),
                sizes[row_indices],
            ]
            yield pa.record_batch(columns, ["shingle", "node", "size"])

    shared_count = col("size") - col("count")
    return (
        nodes.select("node", "text")
        .mapInArrow(explode_shingles, "shingle long, node long, size long")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .count()
        .filter(~scheme.links(shared_count, col("size") + shared_count))
        .select("node")
    )


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, scheme: MinHashScheme, store: StoreFn
) -> DataFrame:
    """Return at most one verified edge per node, to the bucket pivot with the closest signature."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in iter_text_blocks(batches, TILE_SIDE_BYTES):
            texts, num_pairs = pa.concat_arrays(
                [pairs["text"], pairs["pivot_text"]]
            ), len(pairs)
            sets = ShingleSets(Texts.of(texts), scheme.shingle_words)
            overlap = np.concatenate(
                [sets.common(i, [num_pairs + i]) for i in range(num_pairs)]
            )
            is_match = scheme.links(
                overlap, sets.sizes[:num_pairs] + sets.sizes[num_pairs:]
            )
            yield pairs.select(["node", "neighbour"]).filter(is_match)

    pivots = candidates.selectExpr(
        "node AS neighbour", "signature AS pivot_signature", "text AS pivot_text"
    )
    pairs = (
        members.filter("node != pivot")
        .selectExpr("node", "pivot AS neighbour")
        .distinct()
    )
    estimate = estimate_jaccard_similarity(
        col("signature"), col("pivot_signature"), scheme
    )
    best_pairs = store(
        salted_join(pairs, pivots, ["neighbour"])
        .join(candidates, "node")
        .groupBy("node")
        .agg(F.max(struct(estimate.alias("estimate"), "neighbour")).alias("best"))
        .filter(col("best.estimate") >= scheme.least_estimate)
        .select("node", "best.neighbour")
    )
    pair_texts = salted_join(
        best_pairs.join(candidates, "node"), pivots, ["neighbour"], deal_by=["node"]
    )
    return pair_texts.select("node", "neighbour", "text", "pivot_text").mapInArrow(
        verify_pairs, best_pairs.schema
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple groups, with the number of blocks each needs.

    `stray_blocks` counts blocks of minority nodes, those outside the bucket's largest group. The
    largest group gets `other_blocks` of similar size, or shares the minority blocks if it would
    fit in a single block.
    """
    groups = members.groupBy("bucket", "group").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("nodes")
    )
    largest_bytes = F.max("bytes")
    minority_bytes = F.sum("bytes") - largest_bytes
    block_bytes = least(
        greatest(minority_bytes, lit(MIN_TILE_SIDE_BYTES)), lit(TILE_SIDE_BYTES)
    )
    buckets = groups.groupBy("bucket").agg(
        max_by("group", "bytes").alias("largest_group"),
        F.sum("nodes").alias("nodes"),
        ceil(minority_bytes / TILE_SIDE_BYTES).alias("stray_blocks"),
        when(largest_bytes > block_bytes, ceil(largest_bytes / block_bytes))
        .otherwise(0)
        .alias("other_blocks"),
    )
    return buckets.filter("stray_blocks > 0")


def _replicate_to_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replicate nodes across tiles so that every cross-group pair in a bucket shares a tile.

    Minority nodes are hashed into the first blocks. Tile (`low`, `high`) pairs two blocks, and
    `low` is always a minority block, so the largest group is never compared with itself.
    """
    n_minority = col("stray_blocks")
    n_other = col("other_blocks")
    is_minority = (col("group") != col("largest_group")) | (n_other == 0)
    node_hash = xxhash64("node")
    block = when(is_minority, pmod(node_hash, n_minority)).otherwise(
        n_minority + pmod(node_hash, n_other)
    )
    paired_blocks = sequence(
        lit(0), when(is_minority, n_minority + n_other).otherwise(n_minority) - 1
    )
    return (
        salted_join(members, buckets, ["bucket"], size="nodes")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _tile_links(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return verified edges between groups. A tile with n groups emits at most n - 1 edges."""

    def find_group_edges(tile: pa.Table) -> pa.Table:
        signatures, bands = (
            tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
            for name in ("signature", "bands")
        )
        # Skip pairs that also share an earlier band: they are compared in that band's bucket.
        earlier_bands = bands[:, : np.argmax(bands[0] == tile["bucket"][0].as_py())]
        groups = tile["group"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        is_pending = blocks == tile["high"][0].as_py()
        edges = []
        texts, sets = tile["text"].combine_chunks(), None
        for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
            is_pending[row] = False
            others = np.flatnonzero(is_pending & (groups != groups[row]))
            estimates = scheme.estimate(
                scheme.count_differing(signatures[row], signatures[others])
            )
            others = others[estimates >= scheme.least_estimate]
            others = others[(earlier_bands[others] != earlier_bands[row]).all(axis=1)]
            if len(others):
                sets = sets or ShingleSets(Texts.of(texts), scheme.shingle_words)
                overlap = sets.common(row, others)
                is_match = scheme.links(overlap, sets.sizes[row] + sets.sizes[others])
                for group in set(groups[others[is_match]]):
                    edges.append((groups[row], group))
                    groups[groups == group] = groups[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "neighbour"]
        )

    tile_keys = ["bucket", "low", "high"]
    partitioned = hash_repartition(
        tiles.select(*tile_keys, "block", "group", "signature", "bands", "text"),
        *tile_keys,
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(
        find_group_edges, "node long, neighbour long"
    )
