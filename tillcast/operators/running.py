"""Running totals over groups that are too large for one task.

Rows are split into blocks by sort order. Each block is summed independently, and only the block
sums (one row each) are accumulated across a group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    signum,
    spark_partition_id,
)

from tillcast.functions.literals import array_literal
from tillcast.session import get_partition_count
from tillcast.storage.workspace import materialize

BUCKETS_PER_DOUBLING = 512


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in `value`. Buckets are about 0.14% wide."""
    shifted_log2 = log2(F.abs(value)) + 1075
    bucket = signum(value).cast("long") * floor(shifted_log2 * BUCKETS_PER_DOUBLING)
    return coalesce(bucket, lit(0))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    block: Column,
    keep: Column | None = None,
) -> DataFrame:
    """Add `NAME_before` (exclusive running sum) and `NAME_total` per group for each of `sum_cols`.

    Args:
        group_cols: Grouping columns, which must not contain nulls.
        block: A coarse bucketing of the sort order. Must be non-decreasing in that order.
        keep: A filter predicate on `sum_cols` and the new columns. It is first used to prune
            whole blocks, so a block must satisfy it if any of its rows does.
    """
    blocked_df = df.withColumn("_block", block)
    block_keys = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    block_sums_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "*",
            *(
                _exclusive_running_sum(c, group_window.orderBy("_block")).alias(
                    f"{c}_before"
                )
                for c in sum_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
        )
    )
    keep = lit(True) if keep is None else keep
    block_window = Window.partitionBy(*block_keys).orderBy(*order_cols)
    running_sums = {
        f"{c}_before": col(f"{c}_before") + _exclusive_running_sum(c, block_window)
        for c in sum_cols
    }
    return (
        blocked_df.join(block_sums_df.filter(keep).drop(*sum_cols), block_keys)
        .withColumns(running_sums)
        .filter(keep)
    )


def global_running_totals(
    df: DataFrame, order_cols: Sequence[Column | str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` of integer columns over all rows, for any data distribution.

    The blocks are equal-sized range partitions. They are checkpointed because their boundaries
    are sampled and would change on recomputation.
    """
    block_count = get_partition_count(df.sparkSession)
    partitioned_df = df.repartitionByRange(block_count, *order_cols)
    blocked_df = materialize(partitioned_df.withColumn("_block", spark_partition_id()))
    block_sums = (
        blocked_df.groupBy("_block")
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .collect()
    )
    block_window = Window.partitionBy("_block").orderBy(*order_cols)
    totals = {}
    for name in sum_cols:
        sums = {row["_block"]: row[name] or 0 for row in block_sums}
        offsets = list(
            accumulate((sums.get(block, 0) for block in range(block_count)), initial=0)
        )
        block_offset = array_literal(offsets, "bigint")[col("_block")]
        totals[f"{name}_before"] = block_offset + _exclusive_running_sum(
            name, block_window
        )
        totals[f"{name}_total"] = lit(offsets[-1]).cast("long")
    return blocked_df.withColumns(totals).drop("_block")


def with_row_index(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row index in the given sort order."""
    indexed_df = global_running_totals(
        df.withColumn("_rows", lit(1)), order_cols, ["_rows"]
    )
    return indexed_df.withColumnRenamed("_rows_before", output_col).drop(
        "_rows", "_rows_total"
    )


def _exclusive_running_sum(sum_col: str, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(sum_col).over(preceding), lit(0))
