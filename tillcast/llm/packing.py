"""Bulk-synchronous best-fit packing of tokenised documents into fixed-capacity sequences.

Each round range-sorts the pending chunks and the gaps (free space in sequences) together by
descending size, then pairs them by bracket matching: a gap is an opening bracket and a chunk a
closing one. Each chunk thus gets the smallest gap that fits it and was not taken by an earlier
chunk. Nesting depth is a distributed running total, and matched pairs are adjacent at the same
depth. The gaps are then updated, and unmatched chunks carry over to the next round.

Only size histograms are collected to the driver: at most two counts per size up to the capacity.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillcast.llm.bpe import ID_BYTES, BytePairTokenizer, token_count
from tillcast.llm.corpus import row_struct, text_or_empty
from tillcast.operators.running import global_running_totals
from tillcast.storage.workspace import StoreFn, as_table, scratch_tables

DEFAULT_SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it into chunks if it exceeds `capacity`.

    Returns `doc_id`, `piece` (the chunk index), `start`, `length` and the packed `ids`. Every chunk
    after a document's first fills a whole sequence. A null or empty text produces one chunk of
    length 1, and duplicate rows produce duplicate chunks. Other columns are ignored. Empty input
    returns no rows.
    """
    end_token = lit(end_id.to_bytes(ID_BYTES, "little"))
    encoded = docs.select(
        "doc_id", concat(tokenizer.encode(text_or_empty()), end_token).alias("ids")
    )
    num_tokens = token_count(col("ids"))

    def build_chunk(stop: Column, index: Column) -> Column:
        start = greatest(stop - capacity, lit(0))
        length = stop - start
        ids = substring(
            "ids", start.cast("int") * ID_BYTES + 1, length.cast("int") * ID_BYTES
        )
        return struct(index, start, length, ids)

    stops = sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, lit(capacity).cast("long")
    )
    chunks = encoded.select("doc_id", inline(transform(stops, build_chunk)))
    return chunks.toDF("doc_id", "piece", "start", "length", "ids")


def pack_best_fit(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, keeping other columns.

    Sequences are filled contiguously from offset 0. Duplicate rows are packed independently, and
    ties in length are broken by input order. Rows with a null or non-positive length use no space
    and get nulls; a length above `capacity` raises ValueError. Existing `sequence_id` and `offset`
    columns are overwritten. Empty input returns no rows.
    """
    numbered = chunks.select(
        monotonically_increasing_id().alias("number"),
        col("length").cast("long").alias("size"),
        row_struct(chunks),
    )
    rows = as_table(numbered, compression="zstd")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "number")
    offset = F.sum("size").over(sequence_window) - col("size")
    with scratch_tables(chunks.sparkSession) as store:
        assigned = _assign_sequences(
            rows.filter("size > 0").drop("row"), capacity, store
        )
        assignments = as_table(
            assigned.select("number", "sequence_id", offset.alias("offset"))
        )
    row = col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, col(name))
    return (
        rows.join(assignments, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence: packed `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_sequences(pending: DataFrame, capacity: int, store: StoreFn) -> DataFrame:
    """Assign a `sequence_id` to each chunk. Chunks and gaps share the schema (`number`, `size`)."""
    gaps, next_id = pending.limit(0), 0
    assigned = [gaps.withColumn("sequence_id", lit(None).cast("long"))]
    while True:
        chunk_counts, gap_counts = _count_sizes(pending, gaps, capacity)
        if not chunk_counts.any():
            return reduce(DataFrame.union, assigned)
        num_new = min_new_sequences(chunk_counts, gap_counts)
        new_gaps = pending.sparkSession.range(next_id, next_id + num_new).select(
            "id", lit(capacity)
        )
        gaps = gaps.union(new_gaps)
        next_id = next_id + num_new
        sizes = np.flatnonzero(chunk_counts).tolist()
        gaps = gaps.filter(col("size") >= sizes[0])
        matched = store(
            _match_chunks_to_gaps(pending, _split_gaps(gaps, longest=sizes[-1]))
        )
        assigned.append(matched.filter(col("sequence_id").isNotNull()))
        pending = matched.filter(col("sequence_id").isNull()).drop("sequence_id")
        gap_deltas = assigned[-1].select("sequence_id", -col("size"))
        gaps = store(
            gaps.union(gap_deltas).groupBy("number").agg(F.sum("size").alias("size"))
        )


def _count_sizes(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    size = least("size", lit(capacity + 1)).alias("size")
    sizes = pending.select(lit(0).alias("side"), size).union(gaps.select(lit(1), size))
    counts = np.zeros((2, capacity + 2), np.int64)
    for side, size, count in sizes.groupBy("side", "size").count().collect():
        counts[side, size] = count
    if counts[0, -1]:
        raise ValueError(
            f"{counts[0, -1]} pieces are longer than the capacity of {capacity}"
        )
    return counts[:, :-1]


def min_new_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed by chunks at least half the longest size.

    For each size, chunks of that size or larger must fit by both token count and chunk count.
    Shorter chunks do not open sequences yet, because the longer ones will leave gaps for them.
    """
    capacity = len(chunk_counts) - 1
    all_sizes = np.arange(len(chunk_counts))
    sizes = np.flatnonzero(chunk_counts)
    needed = 0
    for size in sizes[sizes >= sizes[-1] // 2]:
        excess_tokens = (chunk_counts[size:] - gap_counts[size:]) @ all_sizes[size:]
        excess_chunks = chunk_counts[size:].sum() - gap_counts @ (all_sizes // size)
        needed = max(
            needed,
            -(-excess_tokens // capacity),
            -(-excess_chunks // (capacity // size)),
        )
    return int(needed)


def _split_gaps(gaps: DataFrame, longest: int) -> DataFrame:
    """Split large gaps into slots that each fit any chunk, so short chunks need fewer rounds."""
    extra_slots = greatest(floor(col("size") / longest) - 1, lit(0))
    slot_sizes = array_repeat(lit(longest).cast("long"), extra_slots.cast("int"))
    slot_sizes = array_append(slot_sizes, col("size") - extra_slots * longest)
    return gaps.select("number", explode(slot_sizes).alias("size"))


def _match_chunks_to_gaps(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return each chunk with the `sequence_id` of its matched gap, or null if unmatched.

    Each window partition (one nesting depth) has at most two rows per size.
    """
    brackets = gaps.withColumn("step", lit(1)).union(
        pending.withColumn("step", lit(-1))
    )
    order = [desc("size"), desc("step"), col("number")]
    with_depth = global_running_totals(brackets, order, ["step"])
    is_gap = col("step") > 0
    depth_window = Window.partitionBy(col("step_before") + is_gap.cast("int")).orderBy(
        *order
    )
    matched_sequence_id = lag(when(is_gap, col("number"))).over(depth_window)
    return (
        with_depth.withColumn("sequence_id", matched_sequence_id)
        .filter(~is_gap)
        .select(*pending.columns, "sequence_id")
    )
