"""Demand model validation: backtesting, hyperparameter tuning and permutation importance."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, explode, lit, struct

from tillcast.datasets.balance import (
    DEFAULT_SEED,
    downsample_negatives,
    build_sampled_features,
    seeded_row_hash,
)
from tillcast.datasets.imputation import (
    impute_target,
    compute_input_medians,
    compute_medians_by_group,
)
from tillcast.datasets.splits import build_splits
from tillcast.features.matrix import build_feature_matrix
from tillcast.features.registry import FEATURE_NAMES, TARGET, Recipe, get_input_columns
from tillcast.functions.literals import create_local_df
from tillcast.models.baselines import recent_average
from tillcast.models.demand import DEFAULT_FOREST_SETTINGS, DemandModel, ForestSettings
from tillcast.models.errors import absolute_error, mean_absolute_error
from tillcast.models.training import Trial
from tillcast.operators.running import with_row_index
from tillcast.operators.skew import hash_repartition
from tillcast.session import map_concurrently
from tillcast.snapshots import DEFAULT_RUN_DAY, TRAINING_OFFSETS, Snapshots
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table, materialize


def demand_model_backtest(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    test_offsets: Sequence[int] = (22, 15, 8, 1),
    span: int = 1,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Run a walk-forward backtest to check whether the model's error is stable over time.

    Each fold fits its trees and imputation medians on strictly earlier dates. Its error is reported
    alongside two baselines: mean training sales and the recent-average forecast. A fold with no
    earlier sales still produces a row, but reports only the recent-average error.
    """
    train_snapshots = Snapshots(run_day, offsets, span)
    folds = train_snapshots.with_offsets(test_offsets)
    sampled_df, test_days_df = build_sampled_features(
        open_sources(spark, source),
        FEATURE_NAMES,
        train_snapshots,
        seed,
        whole_offsets=folds.offsets,
    )
    snapshot_date = col("snapshot_date")
    balanced_df = as_table(sampled_df)
    folds_df = balanced_df.withColumn("test_date", explode(lit(folds.dates)))
    medians = compute_medians_by_group(
        folds_df.filter(snapshot_date < col("test_date")), "test_date"
    )

    def run_fold(test_date: date) -> DataFrame:
        train_df = balanced_df.filter(snapshot_date < test_date)
        test_df = test_days_df.filter(snapshot_date == test_date)
        errors_df = _holdout_errors(
            train_df, test_df, medians[test_date], span, forest, seed
        )
        return errors_df.select(lit(test_date).alias("test_date"), "*")

    return reduce(DataFrame.unionByName, map_concurrently(spark, run_fold, folds.dates))


def demand_model_tuning(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    validation_days: int = 7,
    depths: Sequence[int] = (4, 8),
    tree_counts: Sequence[int] = (10, 30),
    span: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search hyperparameters, validating on the latest training days, and flag the best.

    The test day is not used. Ties go to the lower depth, then the lower tree count.
    """
    train_snapshots = Snapshots(run_day, offsets, span)
    history_df = as_table(build_feature_matrix(spark, source, train_snapshots))
    is_validation = col("snapshot_date") > train_snapshots.last - timedelta(
        validation_days
    )
    train_df = as_table(downsample_negatives(history_df.filter(~is_validation), seed))
    medians = {
        row.feature_name: row.median
        for row in compute_input_medians(train_df).collect()
    }

    def evaluate_params(params: tuple[int, int]) -> Row:
        max_depth, tree_count = params
        forest = ForestSettings(tree_count, max_depth)
        return _holdout_errors(
            train_df, history_df.filter(is_validation), medians, span, forest, seed
        ).first()

    param_grid = sorted(set(product(depths, tree_counts)))
    results = dict(
        zip(
            param_grid,
            map_concurrently(spark, evaluate_params, param_grid),
            strict=True,
        )
    )
    best_params = min(param_grid, key=lambda params: results[params].mae or 0)
    return create_local_df(
        spark,
        [
            (
                *params,
                row.train_rows,
                row.test_rows,
                row.mae,
                row.constant_mae,
                params == best_params,
            )
            for params, row in results.items()
        ],
        "max_depth int, tree_count int, train_rows bigint, validation_rows bigint, "
        "mae double, constant_mae double, is_best boolean",
    )


def feature_importance(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train a model and compute each feature's permutation importance on yesterday's data.

    A price sweep is uninformative if permuting `web_price` does not affect the error.
    """
    splits = build_splits(spark, source, run_day, offsets, Recipe(span=span), seed)
    return permutation_importance(
        Trial.prepare(splits).fit(forest, seed), splits.test, seed
    )


def permutation_importance(model: DemandModel, df: DataFrame, seed: int) -> DataFrame:
    """Compute the MAE increase from permuting each feature, reusing one random row permutation."""
    df, input_cols = materialize(impute_target(df)), get_input_columns(df)
    indexed_df, donor_df = (
        with_row_index(df, [seeded_row_hash(df, seed, salt)], "position")
        for salt in ("own order", "donor order")
    )
    donor_features_df = donor_df.select("position", struct(*input_cols).alias("donor"))
    paired_df = model.predict(
        hash_repartition(indexed_df, "position").join(donor_features_df, "position")
    )
    swap_exprs = (
        f"if(feature_name = '{name}', donor.{name}, {name}) {name}"
        for name in input_cols
    )
    permuted_df = (
        paired_df.withColumnRenamed("prediction", "unshuffled")
        .withColumn("feature_name", explode(lit(input_cols)))
        .selectExpr("feature_name", "unshuffled", TARGET, *swap_exprs)
    )
    base_mae = model.predict(df).agg(mean_absolute_error(col("prediction"))).first()[0]
    error_increase = absolute_error(col("prediction")) - absolute_error(
        col("unshuffled")
    )
    return (
        model.predict(permuted_df)
        .groupBy("feature_name")
        .agg(
            count("*").alias("row_count"),
            lit(base_mae).cast("double").alias("base_mae"),
            avg(error_increase).alias("mae_increase"),
        )
    )


def _holdout_errors(
    train_df: DataFrame,
    test_df: DataFrame,
    medians: dict[str, float],
    span: int,
    forest: ForestSettings,
    seed: int,
) -> DataFrame:
    train_count, mean_sales = (
        impute_target(train_df).agg(count("*"), avg(TARGET)).first()
    )
    predictions_df = test_df.withColumn("prediction", lit(None).cast("double"))
    if train_count:
        predictions_df = DemandModel.fit(
            train_df, medians, Recipe(span=span), forest, seed
        ).predict(test_df)
    return impute_target(predictions_df).agg(
        lit(train_count).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
        mean_absolute_error(col("prediction")).alias("mae"),
        mean_absolute_error(lit(mean_sales).cast("double")).alias("constant_mae"),
        mean_absolute_error(recent_average(span)).alias("naive_mae"),
    )
