"""Null imputation: zero for sales, the median for numeric inputs and the mode for categoricals."""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, when

from tillcast.features.catalog import scoring_sku_base
from tillcast.features.matrix import build_feature_matrix, scoring_feature_matrix
from tillcast.features.registry import INPUT_COLUMNS, TARGET, get_input_columns
from tillcast.functions.literals import create_local_df
from tillcast.operators.medians import (
    medians_from_counts,
    quantiles_from_counts,
    approx_value_counts,
    value_counts,
)
from tillcast.snapshots import (
    DEFAULT_RUN_DAY,
    HISTORY_OFFSETS,
    TRAINING_OFFSETS,
    YESTERDAY,
    Snapshots,
)
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.results import ResultTables
from tillcast.storage.workspace import as_table, materialize

# The quantile sketch for approximate medians has a relative rank error of at most 1 / accuracy.
MEDIAN_ACCURACY = 4_000


def compute_input_medians(
    df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `median` of each model input (`feature_name`) that has non-null values."""
    counts_df = materialize(value_counts(df, get_input_columns(df), group_columns))
    return medians_from_counts(counts_df, [*group_columns, "feature_name"]).drop(
        "value_count"
    )


def compute_medians_by_group(
    df: DataFrame, group_column: str
) -> dict[Hashable, dict[str, float]]:
    """Collect input medians in one pass, grouped by a low-cardinality column such as the split."""
    medians = defaultdict(dict)
    for row in compute_input_medians(df, [group_column]).collect():
        medians[row[group_column]][row.feature_name] = row.median
    return medians


def impute_target(df: DataFrame) -> DataFrame:
    return df.fillna({TARGET: 0})


def impute_inputs(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill null model inputs with medians, casting to double to preserve fractional medians."""
    cast_df = df.withColumns(
        {name: col(name).cast("double") for name in get_input_columns(df)}
    )
    return cast_df.fillna(dict(medians)) if medians else cast_df


def impute_with_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with its mode, breaking ties by the smallest value."""
    imputed_columns = {}
    for name in columns:
        counts_df = df.dropna(subset=[name]).groupBy(col(name).alias("value")).count()
        mode_df = counts_df.orderBy(desc("count"), "value").limit(1).select("value")
        imputed_columns[name] = coalesce(name, mode_df.scalar())
    return df.withColumns(imputed_columns)


def median_imputed_features(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = HISTORY_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Impute the feature matrix with zero for null sales and exact column medians for other nulls.

    Medians are computed separately for yesterday ('test') and the earlier days ('history').
    """
    snapshots = Snapshots(run_day, offsets, span)
    is_test = col("snapshot_date") == snapshots.date_at(YESTERDAY)
    split_name = when(is_test, "test").otherwise("history").alias("split_name")
    df = as_table(
        build_feature_matrix(spark, source, snapshots).select(split_name, "*")
    )
    medians = compute_medians_by_group(df, "split_name")
    history_df = impute_inputs(df.filter(~is_test), medians["history"])
    imputed_df = impute_target(
        history_df.unionByName(impute_inputs(df.filter(is_test), medians["test"]))
    )
    return imputed_df.withColumn(TARGET, col(TARGET).cast("double"))


def mode_imputed_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing type and brand names of the SKUs to reprice with each column's mode."""
    scoring_skus_df = materialize(scoring_sku_base(spark, source))
    return impute_with_modes(scoring_skus_df, ["type_name", "brand_name"])


def scoring_rows_imputed(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Compute and save historical medians, then impute the scoring rows with the saved values."""
    sources = open_sources(spark, source)
    history_df = build_feature_matrix(spark, sources, Snapshots(run_day, offsets, span))
    medians_df = ResultTables(spark, output).save(
        compute_input_medians(history_df), "other", "fill_values"
    )
    medians = {row.feature_name: row.median for row in medians_df.collect()}
    scoring_df = scoring_feature_matrix(spark, sources, run_day=run_day, span=span)
    return impute_inputs(scoring_df.drop(TARGET), medians)


def approx_feature_medians(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
) -> DataFrame:
    """Approximate each model input's median in one pass, shuffling only small quantile sketches."""
    history_df = build_feature_matrix(spark, source, Snapshots(run_day, offsets, span))
    counts_df = as_table(
        approx_value_counts(history_df, INPUT_COLUMNS, MEDIAN_ACCURACY)
    )
    totals = dict(counts_df.groupBy("feature_name").sum("count").collect())
    quantiles_df = quantiles_from_counts(counts_df, ["feature_name"], 2)
    medians = dict(quantiles_df.groupBy("feature_name").min("value").collect())
    return create_local_df(
        spark,
        [(name, totals.get(name, 0), medians.get(name)) for name in INPUT_COLUMNS],
        "feature_name string, filled_count bigint, approx_median double",
    )
