"""Exact medians and quantiles from value counts.

Spark's built-in `median` collects all of a group's values in one task. This module uses value
counts to locate the narrow bucket that contains the median, and sorts only that bucket.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, posexplode

from tillcast.operators.batches import iter_chunks
from tillcast.operators.running import magnitude_bucket, running_totals

CHUNK_ROWS = 200_000


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` of each `value` in each column (`feature_name`), including nulls."""
    exploded = posexplode(array(*columns).cast("array<double>")).alias(
        "position", "value"
    )
    counts_df = (
        df.select(*group_cols, exploded)
        .groupBy(*group_cols, "position", "value")
        .count()
    )
    feature_name = lit(list(columns))[col("position")]
    return counts_df.select(
        *group_cols, feature_name.alias("feature_name"), "value", "count"
    )


def approx_value_counts(
    df: DataFrame, columns: Sequence[str], accuracy: int
) -> DataFrame:
    """Approximate `value_counts`, excluding nulls. A count may include slightly smaller values.

    Each task sorts a column one chunk at a time and splits it into equal-frequency bins, each
    represented by its maximum. Totals stay exact, and the relative rank error is at most
    1 / `accuracy`.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_ROWS):
            for name in columns:
                sorted_values = np.sort(chunk[name].drop_null().to_numpy())
                values = np.unique(
                    sorted_values[:: -(len(sorted_values) // accuracy + 1)]
                )
                counts = np.diff(sorted_values.searchsorted(values, "right"), prepend=0)
                names = pa.repeat(name, len(values))
                yield pa.record_batch(
                    {"feature_name": names, "value": values, "count": counts}
                )

    doubles_df = df.select(*(col(name).cast("double") for name in columns))
    sketches_df = doubles_df.mapInArrow(
        sketch_partition, "feature_name string, value double, count long"
    )
    return sketches_df.groupBy("feature_name", "value").agg(
        F.sum("count").alias("count")
    )


def medians_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's `median` and `value_count` from rows of `value` and `count`.

    Nulls are ignored, and groups without values are omitted. For an even count, the median is
    the midpoint of the two middle values.
    """
    before = col("count_before")
    total = col("count_total")
    contains_median = (2 * before <= total) & (2 * (before + col("count")) >= total)
    return (
        _filter_by_rank(counts_df, group_cols, contains_median)
        .groupBy(*group_cols)
        .agg(
            (F.min("value") / 2 + F.max("value") / 2).alias("median"),
            F.max(total).alias("value_count"),
        )
    )


def quantiles_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the upper bounds of each group's `num_bins` quantile bins, each with its `share`."""
    before = col("count_before")
    total = col("count_total")
    is_boundary = floor(num_bins * (before + col("count")) / total) > floor(
        num_bins * before / total
    )
    share = (col("count") / total).alias("share")
    return _filter_by_rank(counts_df, group_cols, is_boundary).select(
        *group_cols, "value", share
    )


def _filter_by_rank(
    counts_df: DataFrame, group_cols: Sequence[str], predicate: Column
) -> DataFrame:
    non_null_df = counts_df.filter(col("value").isNotNull())
    bucket = magnitude_bucket(col("value"))
    return running_totals(
        non_null_df, group_cols, ["value"], ["count"], block=bucket, keep=predicate
    )
