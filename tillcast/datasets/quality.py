"""Data quality checks for the feature matrix: profiling, correlation and drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tillcast.datasets.imputation import impute_target
from tillcast.features.matrix import build_feature_matrix
from tillcast.features.registry import FEATURE_COLUMNS
from tillcast.functions.literals import create_local_df
from tillcast.operators.correlation import pairwise_correlations
from tillcast.operators.medians import medians_from_counts, value_counts
from tillcast.operators.running import magnitude_bucket, running_totals
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_OFFSETS, YESTERDAY, Snapshots
from tillcast.sources.tables import Source
from tillcast.storage.workspace import materialize

# Round to this many decimals so that floating-point summation error is not reported as drift.
DRIFT_DECIMALS = 8

_DRIFT_SPLITS = ("history", "test")


def feature_profile(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Compute daily null counts and summary statistics per feature to detect bad loads."""
    history_df = build_feature_matrix(spark, source, Snapshots(run_day, offsets, span))
    counts_df = materialize(
        value_counts(history_df, FEATURE_COLUMNS, ["snapshot_date"])
    )
    keys = ["snapshot_date", "feature_name"]
    non_null_count = F.sum(when(col("value").isNotNull(), col("count")).otherwise(0))
    summary_df = counts_df.groupBy(keys).agg(
        non_null_count.alias("filled_count"),
        (F.sum("count") - non_null_count).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        try_divide(F.sum(col("value") * col("count")), non_null_count).alias(
            "mean_value"
        ),
    )
    medians_df = medians_from_counts(counts_df, keys).select(
        *keys, col("median").alias("median_value")
    )
    return summary_df.join(medians_df, keys, "left")


def feature_correlations(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Compute pairwise correlations of features and sales to find useful and redundant features.

    Null sales count as zero. Otherwise, each pair uses only rows where both features are non-null.
    """
    history_df = impute_target(
        build_feature_matrix(spark, source, Snapshots(run_day, offsets, span))
    )
    return pairwise_correlations(
        history_df, sorted(FEATURE_COLUMNS)
    ).withColumnsRenamed({"column_a": "feature_a", "column_b": "feature_b"})


def feature_drift(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Measure each feature's distribution drift between yesterday and the earlier days.

    Returns the null rate of each split and the exact Kolmogorov-Smirnov distance between them.
    """
    snapshots = Snapshots(run_day, offsets, span)
    features_df = build_feature_matrix(spark, source, snapshots).withColumn(
        "is_test", col("snapshot_date") == snapshots.date_at(YESTERDAY)
    )
    counts_df = materialize(
        value_counts(features_df, FEATURE_COLUMNS, ["is_test"])
        .groupBy("feature_name", F.round("value", DRIFT_DECIMALS).alias("value"))
        .agg(
            F.sum(when(~col("is_test"), col("count")).otherwise(0)).alias("history"),
            F.sum(when(col("is_test"), col("count")).otherwise(0)).alias("test"),
        )
    )
    null_counts = {
        s: F.sum(when(col("value").isNull(), col(s)).otherwise(0))
        for s in _DRIFT_SPLITS
    }
    # Add zero counts so that every feature has an output row, even if the input is empty.
    zero_counts_df = create_local_df(
        spark,
        [(name, None, 0, 0) for name in FEATURE_COLUMNS],
        "feature_name string, value double, history bigint, test bigint",
    )
    by_feature = counts_df.unionByName(zero_counts_df).groupBy("feature_name")
    completeness_df = by_feature.agg(
        *((F.sum(s) - null_counts[s]).alias(f"{s}_count") for s in _DRIFT_SPLITS),
        *(
            try_divide(null_counts[s], F.sum(s)).alias(f"{s}_null_share")
            for s in _DRIFT_SPLITS
        ),
    )
    return completeness_df.join(
        _compute_ks_distances(counts_df.dropna()), "feature_name", "left"
    )


def _compute_ks_distances(counts_df: DataFrame) -> DataFrame:
    bucket = magnitude_bucket(col("value"))
    cumulative_df = running_totals(
        counts_df, ["feature_name"], ["value"], _DRIFT_SPLITS, block=bucket
    )
    history_cdf, test_cdf = (
        try_divide(col(f"{s}_before") + col(s), f"{s}_total") for s in _DRIFT_SPLITS
    )
    return cumulative_df.groupBy("feature_name").agg(
        F.max(F.abs(history_cdf - test_cdf)).alias("ks_distance")
    )
