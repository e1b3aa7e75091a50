"""Pairwise Pearson correlations, each computed over the rows where both columns are non-null."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.functions.literals import array_literal

_MOMENTS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair (`column_a`, `column_b`) with its `pair_count` and `correlation`.

    The correlation is null if either column is constant. Hundreds of `corr` aggregates would be
    too wide for codegen, so each task reduces its partition to centred moments with NumPy, and
    Spark merges the partial results (one row per pair and task).
    """
    values_df = df.selectExpr(*(f"CAST(`{name}` AS double)" for name in columns))
    schema = "pair int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    pair_window = Window.partitionBy("pair")

    def mean_offset(mean_col: str) -> Column:
        """Subtract the minimum partition mean, so that a constant column gives exactly 0."""
        return col(mean_col) - F.min(when(col("n") > 0, col(mean_col))).over(
            pair_window
        )

    def merge_comoments(a: str, b: str) -> Column:
        n = col("n")
        da = col(f"d{a}")
        db = col(f"d{b}")
        correction = try_divide(F.sum(n * da) * F.sum(n * db), F.sum(n))
        return (F.sum(col(a + b) + n * da * db) - correction).alias(a + b)

    moments_df = (
        values_df.mapInArrow(_partition_moments, schema)
        .withColumns({"dx": mean_offset("mean_x"), "dy": mean_offset("mean_y")})
        .groupBy("pair")
        .agg(
            F.sum("n").alias("n"),
            merge_comoments("x", "x"),
            merge_comoments("y", "y"),
            merge_comoments("x", "y"),
        )
    )
    pair_names = array_literal(list(combinations(columns, 2)), "array<string>")
    pairs_df = df.sparkSession.range(1).select(
        posexplode(pair_names).alias("pair", "names")
    )
    coefficient = col("xy") / (sqrt("xx") * sqrt("yy"))
    clamped = greatest(lit(-1.0), least(lit(1.0), coefficient))
    return pairs_df.join(moments_df, "pair", "left").select(
        col("names")[0].alias("column_a"),
        col("names")[1].alias("column_b"),
        zeroifnull("n").cast("long").alias("pair_count"),
        when((col("xx") > 0) & (col("yy") > 0), clamped).alias("correlation"),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        moments = np.array([_pair_moments(x, y) for x, y in combinations(columns, 2)]).T
        acc = moments if acc is None else _merge_moments(acc, moments)
    if acc is not None:
        pair_ids = np.arange(acc.shape[1], dtype=np.int32)
        yield pa.record_batch([pair_ids, *acc], names=["pair", *_MOMENTS])


def _pair_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    valid_mask = ~(np.isnan(x) | np.isnan(y))
    if not valid_mask.any():
        return (0.0,) * len(_MOMENTS)
    (mean_x, dx), (mean_y, dy) = _centre(x[valid_mask]), _centre(y[valid_mask])
    return len(dx), mean_x, mean_y, (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()


def _centre(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it. Both are exact if all values are equal."""
    shifted = values - values[0]
    shifted_mean = shifted.mean()
    return values[0] + shifted_mean, shifted - shifted_mean


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows, following Chan, Golub and LeVeque (1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    dx, dy = deltas = right[1:3] - left[1:3]
    correction = left[0] * right_weight * np.array([dx * dx, dy * dy, dx * dy])
    return np.vstack(
        [n, left[1:3] + right_weight * deltas, left[3:] + right[3:] + correction]
    )
