"""Exact deduplication by most-significant-digit radix partitioning, without comparing digests.

A digit is the next slice of a text's bytes, and its width grows at each level. Groups too large for
one task are split in Spark, using only pre-aggregated counts, until they are small, have one row or
reach the end of the text. Each small group is then shuffled once and fully split within a task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.corpus import (
    WHITESPACE_PATTERN,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from tillcast.llm.texts import ROW_BYTES
from tillcast.operators.skew import hash_repartition
from tillcast.session import get_partition_count
from tillcast.storage.workspace import StoreFn, as_table, scratch_tables

FIRST_DIGIT_BYTES = 32
MAX_DIGIT_BYTES = 2**20
DIGIT_GROWTH = 16
MIN_BUCKET_BYTES = 2**17
LARGEST_BUCKET_BYTES = 2**23
MAX_BROADCAST_BYTES = 2**26


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    *,
    store: StoreFn = as_table,
) -> DataFrame:
    """Group rows whose normalized texts are byte-for-byte identical.

    Returns one row per input row: `doc_id`, its `row_key` as `key`, the `normalized` UTF-8 bytes,
    `group_size`, `kept`, and `keep_id`, the ID of the retained row. That row has the longest
    original text, with ties broken by smallest ID (nulls last). Fully identical rows all count
    toward `group_size`, but exactly one row per group is retained. Null, empty and blank texts form
    one group. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    # Retain the lowest-ranked row per group. Writing the table makes the generated row IDs stable.
    rank = struct(
        (-length(text_or_empty())).alias("shortness"),
        row_key().alias("key"),
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
    )
    df = docs.select(
        rank.alias("rank"), normalize(text_or_empty()).cast("binary").alias("content")
    )
    df = df.withColumn("size", octet_length("content").cast("long") + ROW_BYTES)
    return _group_by_content(df, store).select(
        "rank.doc_id",
        "rank.key",
        col("content").alias("normalized"),
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the rows retained by `find_exact_duplicates`, with all columns unchanged."""
    with scratch_tables(docs.sparkSession) as store:
        retained_keys = as_table(
            find_exact_duplicates(docs, normalize, store=store)
            .filter("kept")
            .select("key")
        )
    return filter_by_row_keys(docs, retained_keys)


def _group_by_content(df: DataFrame, store: StoreFn) -> DataFrame:
    """Return each row's `rank` and `content` with its group's `best` rank and `group_size`."""

    def with_digit(df: DataFrame, parent: Column, depth: int) -> DataFrame:
        digit = substring("content", depth + 1, _digit_width(depth)).alias("digit")
        df = df.select("rank", "content", "size", parent.alias("parent"), digit)
        return store(df, compression="zstd")

    group_cols, depth = ["parent", "digit"], 0
    df = with_digit(df, lit(0).cast("long"), depth)
    total_bytes = df.agg(F.sum("size")).first()[0] or 0
    target_bytes = total_bytes // (2 * get_partition_count(df.sparkSession))
    bucket_bytes = min(max(target_bytes, MIN_BUCKET_BYTES), LARGEST_BUCKET_BYTES)
    bucket = pmod(
        xxhash64(*group_cols), lit(total_bytes // bucket_bytes * 4 + 1)
    ).alias("bucket")
    small_dfs, resolved_dfs = [], []
    while True:
        groups = df.groupBy(*group_cols).agg(
            F.sum("size").alias("bytes"),
            F.min("rank").alias("best"),
            count("*").alias("group_size"),
        )
        is_final = (col("group_size") == 1) | (
            octet_length("digit") < _digit_width(depth)
        )
        large_groups = store(
            groups.filter(col("bytes") > bucket_bytes).withColumns(
                {"number": monotonically_increasing_id(), "is_final": is_final}
            )
        )
        estimated_size = zeroifnull(F.sum(octet_length("digit") + 2 * ROW_BYTES))
        final_flags, lookup_bytes = large_groups.agg(
            collect_set("is_final"), estimated_size
        ).first()
        # Above this size, use shuffle joins; Spark splits the skewed groups of materialized tables.
        large_groups = (
            broadcast(large_groups)
            if lookup_bytes <= MAX_BROADCAST_BYTES
            else large_groups
        )
        small_dfs.append(
            df.join(large_groups, group_cols, "anti").select(bucket, "rank", "content")
        )
        if True in final_flags:
            resolved = df.join(large_groups.filter("is_final"), group_cols)
            resolved_dfs.append(
                resolved.select("rank", "content", "best", "group_size")
            )
        if False not in final_flags:
            break
        depth += _digit_width(depth)
        df = with_digit(
            df.join(large_groups.filter("NOT is_final"), group_cols),
            col("number"),
            depth,
        )

    rank_type = df.schema["rank"].dataType.simpleString()
    schema = f"rank {rank_type}, content binary, best {rank_type}, group_size long"
    buckets = hash_repartition(reduce(DataFrame.union, small_dfs), "bucket").groupBy(
        "bucket"
    )
    return reduce(
        DataFrame.union, resolved_dfs, buckets.applyInArrow(_split_bucket, schema)
    )


def _digit_width(depth: int) -> int:
    return min(max(depth * DIGIT_GROWTH, FIRST_DIGIT_BYTES), MAX_DIGIT_BYTES)


def _split_bucket(bucket: pa.Table) -> pa.Table:
    bucket = bucket.select(["rank", "content"])
    rank_order = pc.sort_indices(bucket, [("rank", "ascending")]).to_pylist()
    best_indices, group_sizes = np.empty((2, len(bucket)), np.int64)
    for members in _iter_duplicate_groups(bucket["content"].to_pylist(), rank_order):
        best_indices[members], group_sizes[members] = members[0], len(members)
    bucket = bucket.append_column("best", bucket["rank"].take(best_indices))
    return bucket.append_column("group_size", pa.array(group_sizes))


def _iter_duplicate_groups(
    contents: Sequence[bytes], members: list[int]
) -> Iterator[list[int]]:
    """Radix-partition `members` into groups with identical content, preserving order within each."""
    stack = [(members, 0)]
    while stack:
        members, depth = stack.pop()
        width = _digit_width(depth)
        groups = defaultdict(list)
        for member in members:
            groups[contents[member][depth : depth + width]].append(member)
        for digit, group in groups.items():
            if len(group) == 1 or len(digit) < width:
                yield group
            else:
                stack.append((group, depth + width))
