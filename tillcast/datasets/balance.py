"""Class balancing: downsample negatives (no sales) to match the much rarer positives (sales)."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    get,
    lit,
    max_by,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from tillcast.features.matrix import FeatureAssembler, build_feature_scope
from tillcast.features.registry import (
    FEATURE_NAMES,
    MULTI_VALUED_FEATURES,
    TARGET,
    VARIANT_COLUMNS,
    Recipe,
)
from tillcast.functions.literals import array_literal
from tillcast.snapshots import DEFAULT_RUN_DAY, TRAINING_OFFSETS, Snapshots
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.workspace import as_table

log = logging.getLogger(__name__)

DEFAULT_SEED = 42

# Each date's rows are split into 1,024 buckets by the leading bits of their hash.
_BUCKET_BITS = 10


class InsufficientNegativesError(ValueError):
    """Raised when a date has fewer negative rows than positive rows."""


def seeded_row_hash(df: DataFrame, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit row hash that is stable across runs, partitioning and task retries.

    Only the columns that identify a row are hashed, as they have no floating-point summation error.
    """
    variant_columns = (name for name in VARIANT_COLUMNS if name in df.columns)
    # xxhash64 skips nulls, so replace them with NaN to make their position affect the hash.
    hash_inputs = (
        expr(f"coalesce(double({name}), double('NaN'))") for name in variant_columns
    )
    return xxhash64(lit(f"{salt} {seed}"), "snapshot_date", "sku", *hash_inputs)


class BalancedSample:
    """A sample of all positive rows and an equal number of negative rows for each date.

    The negatives with the lowest hashes are selected. Counts per hash bucket identify the boundary
    bucket in which a date's quota is reached, so only that bucket needs to be ranked.

    Args:
        df: The rows to sample. Only the key, target and multi-valued feature columns are required.
    """

    def __init__(self, df: DataFrame, seed: int, strict: bool = False) -> None:
        self._number = seeded_row_hash(df, seed, "balance")
        self._cell = shiftright(self._number, 64 - _BUCKET_BITS)
        self._sold = col(TARGET) > 0
        self._unsold = col(TARGET).isNull()
        quotas = _compute_sampling_quotas(
            df.withColumn("_cell", self._cell), self._sold, self._unsold
        )
        _report_shortages(quotas, strict)
        self._last_cell, self._left_to_draw = (
            _lookup_by_date({quota.snapshot_date: quota[name] for quota in quotas})
            for name in ("last_cell", "left_to_draw")
        )

    def is_shortlisted(self) -> Column:
        """True for positives and for negatives up to and including the date's boundary bucket."""
        return self._sold | (self._unsold & (self._cell <= self._last_cell))

    def is_certain(self) -> Column:
        """True for positives and for negatives below the boundary bucket, which need no ranking."""
        return self._sold | (self._unsold & (self._cell < self._last_cell))

    def take(self, df: DataFrame) -> DataFrame:
        """Return the sample. `df` is scanned twice and must contain all `is_shortlisted` rows."""
        return df.filter(self.is_certain()).union(self.take_ranked(df))

    def take_ranked(self, df: DataFrame) -> DataFrame:
        """Sample negatives from each date's boundary bucket, which `df` must contain in full."""
        rank_window = Window.partitionBy("snapshot_date").orderBy(self._number, "sku")
        boundary_df = df.filter(self._unsold & (self._cell == self._last_cell))
        ranked_df = boundary_df.withColumn("_turn", row_number().over(rank_window))
        return ranked_df.filter(col("_turn") <= self._left_to_draw).drop("_turn")


def downsample_negatives(
    df: DataFrame, seed: int = DEFAULT_SEED, strict: bool = False
) -> DataFrame:
    """Apply `BalancedSample` to an already materialized DataFrame."""
    return BalancedSample(df, seed, strict).take(df)


def build_sampled_features(
    sources: Sources,
    features: Sequence[str],
    training: Snapshots,
    seed: int,
    strict: bool = False,
    whole_offsets: Sequence[int] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return balanced feature rows for the training dates and unsampled rows for `whole_offsets`.

    The sample is computed from only the columns it needs, so the full feature matrix is never
    materialized. Rows are written once and partitioned so that each result scans only its own.
    """
    all_snapshots = training.with_offsets([*training.offsets, *whole_offsets])
    assembly = FeatureAssembler(
        build_feature_scope(sources, all_snapshots), features, reused=True
    )
    return drawn_from(assembly, features, training, seed, strict, whole_offsets)


def drawn_from(
    assembly: FeatureAssembler,
    features: Sequence[str],
    training: Snapshots,
    seed: int,
    strict: bool = False,
    whole_offsets: Sequence[int] = (),
) -> tuple[DataFrame, DataFrame]:
    """Build the same results as `build_sampled_features` from an existing assembler.

    The assembler must cover all requested dates. `features` may be a subset of its features.
    """
    sampling_features = [
        name for name in (TARGET, *MULTI_VALUED_FEATURES) if name in features
    ]
    sample = BalancedSample(
        assembly.rows(training, only=sampling_features), seed, strict
    )
    is_training = training.contains(col("snapshot_date"))
    is_unsampled = col("snapshot_date").isin(
        [training.date_at(offset) for offset in whole_offsets]
    )
    sample_status = (
        when(~is_training, "none")
        .when(sample.is_certain(), "certain")
        .otherwise("open")
    )
    partition_columns = {"lot": sample_status, "whole": is_unsampled.cast("int")}
    candidates_df = assembly.rows(only=features).filter(
        is_unsampled | sample.is_shortlisted()
    )
    staged_df = as_table(
        candidates_df.withColumns(partition_columns), *partition_columns
    )
    selected_df, boundary_df, unsampled_df = (
        staged_df.filter(predicate).drop(*partition_columns)
        for predicate in ("lot = 'certain'", "lot = 'open'", "whole = 1")
    )
    return selected_df.union(as_table(sample.take_ranked(boundary_df))), unsampled_df


def balanced_training_set(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
    features: Sequence[str] = FEATURE_NAMES,
    calendar_days: bool = False,
    own_weekday: bool = False,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Keep all feature rows with sales and randomly sample as many without, per training date.

    Rows with zero or negative net sales are dropped. If a date has too few rows without sales, all
    of them are kept and a warning is logged, or the job fails if `strict` is set.
    """
    config = Recipe(features, span, calendar_days, own_weekday)
    training = config.snapshots(run_day, offsets)
    return build_sampled_features(
        open_sources(spark, source), config.features, training, seed, strict
    )[0]


def _lookup_by_date(values: dict[date, int]) -> Column:
    """Look up each row's `snapshot_date` in `values`, returning null if it is missing."""
    start = min(values, default=DEFAULT_RUN_DAY)
    end = max(values, default=DEFAULT_RUN_DAY)
    daily_values = [
        values.get(start + timedelta(days)) for days in range((end - start).days + 1)
    ]
    return get(
        array_literal(daily_values, "bigint"), datediff("snapshot_date", lit(start))
    )


def _compute_sampling_quotas(
    bucketed_df: DataFrame, is_positive: Column, is_negative: Column
) -> list[Row]:
    """Collect the class counts, boundary bucket and its quota for each date with positives."""
    bucket_counts_df = bucketed_df.groupBy("snapshot_date", "_cell").agg(
        count_if(is_positive).alias("sellers"),
        count_if(is_negative).alias("candidates"),
    )
    date_window = Window.partitionBy("snapshot_date")
    prior_negatives = F.sum("candidates").over(date_window.orderBy("_cell")) - col(
        "candidates"
    )
    eligible_bucket = when(col("left_to_draw") > 0, col("_cell"))
    return (
        bucket_counts_df.withColumn(
            "left_to_draw", F.sum("sellers").over(date_window) - prior_negatives
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("sellers").alias("sellers"),
            F.sum("candidates").alias("candidates"),
            F.max(eligible_bucket).alias("last_cell"),
            max_by("left_to_draw", eligible_bucket).alias("left_to_draw"),
        )
        .filter(col("sellers") > 0)
        .collect()
    )


def _report_shortages(quotas: list[Row], strict: bool) -> None:
    shortages = ", ".join(
        f"{quota.snapshot_date} has {quota.candidates} for {quota.sellers} sellers"
        for quota in sorted(quotas)
        if quota.candidates < quota.sellers
    )
    if shortages and strict:
        raise InsufficientNegativesError(f"too few rows without sales: {shortages}")
    if shortages:
        log.warning("too few rows without sales: %s", shortages)
