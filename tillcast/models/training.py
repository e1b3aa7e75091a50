"""Train the demand model on historical data, evaluate it on yesterday's, and use it for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.datasets.balance import DEFAULT_SEED, build_sampled_features
from tillcast.datasets.imputation import (
    impute_inputs,
    impute_target,
    compute_input_medians,
    compute_medians_by_group,
)
from tillcast.datasets.splits import Splits, build_splits, build_splits_per_feature_set
from tillcast.features.matrix import (
    FeatureAssembler,
    build_feature_matrix,
    build_feature_scope,
)
from tillcast.features.registry import FEATURE_NAMES, TARGET, WAREHOUSE_FEATURES, Recipe
from tillcast.functions.literals import create_local_df
from tillcast.models.demand import DEFAULT_FOREST_SETTINGS, DemandModel, ForestSettings
from tillcast.models.errors import SEGMENT_ERROR_SCHEMA, segment_errors, sku_errors
from tillcast.session import map_concurrently, run_concurrently
from tillcast.snapshots import (
    DEFAULT_RUN_DAY,
    HISTORY_DAYS,
    TRAINING_OFFSETS,
    YESTERDAY,
)
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.results import ResultTables
from tillcast.storage.workspace import resolve_output_folder

# A trained model, a folder that holds the run day's saved model, or None to train one first.
ModelSpec = DemandModel | str | None

FEATURE_SETS = {
    "all": FEATURE_NAMES,
    "warehouse": tuple(feature.name for feature in WAREHOUSE_FEATURES),
    "price_size": ("prices", "sizes"),
}


@dataclass(frozen=True)
class Trial:
    """Train and test splits with per-split imputation medians, used to fit and evaluate a model."""

    splits: Splits
    train_medians: dict[str, float]
    test_medians: dict[str, float]

    @classmethod
    def prepare(cls, splits: Splits) -> "Trial":
        medians = compute_medians_by_group(splits.labelled(), "split_name")
        return cls(splits, medians["train"], medians["test"])

    def fit(self, forest: ForestSettings, seed: int) -> DemandModel:
        """Fit on the features that have non-null values in both splits."""
        common_cols = self.train_medians.keys() & self.test_medians.keys()
        medians = {name: self.train_medians[name] for name in common_cols}
        return DemandModel.fit(
            self.splits.train, medians, self.splits.recipe, forest, seed
        )

    def predict_test(self, model: DemandModel) -> DataFrame:
        return model.predict(
            impute_target(impute_inputs(self.splits.test, self.test_medians))
        )


def train_model(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    config: Recipe = Recipe(),
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    assembly: FeatureAssembler | None = None,
) -> DemandModel:
    """Train the same model as `demand_model_train` without writing any of its outputs."""
    splits = build_splits(spark, source, run_day, offsets, config, seed, assembly)
    return Trial.prepare(splits).fit(forest, seed)


def resolve_model(sources: Sources, model: ModelSpec, run_day: date) -> DemandModel:
    if model is None:
        return train_model(sources.spark, sources, run_day=run_day)
    return (
        DemandModel.load(sources.spark, model, run_day)
        if isinstance(model, str)
        else model
    )


def build_scoring_rows(
    sources: Sources, model: DemandModel, run_day: date
) -> DataFrame:
    """Build yesterday's features for listed SKUs using the model's config, always with prices."""
    snapshots = model.recipe.snapshots(run_day, [YESTERDAY])
    features = [*model.recipe.features, "prices"]
    features_df = build_feature_matrix(
        sources.spark, sources, snapshots, features, base="scoring"
    )
    return features_df.drop("snapshot_date")


def train_on_past(
    sources: Sources,
    run_day: date,
    offsets: Sequence[int],
    forest: ForestSettings,
    seed: int,
) -> DemandModel:
    """Train on the given offsets with no leakage from other dates, even in feature selection."""
    config = Recipe()
    train_df, _ = build_sampled_features(
        sources, config.features, config.snapshots(run_day, offsets), seed
    )
    medians = {
        row.feature_name: row.median
        for row in compute_input_medians(train_df).collect()
    }
    return DemandModel.fit(train_df, medians, config, forest, seed)


def demand_model_train(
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
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Train and save the demand model; report yesterday's error for SKUs with and without sales.

    Also writes the dated train and test CSV files. Without offsets, nothing is trained or written.
    """
    if not offsets:
        return create_local_df(spark, [], SEGMENT_ERROR_SCHEMA)
    config = Recipe(features, span, calendar_days, own_weekday)
    splits = build_splits(spark, source, run_day, offsets, config, seed)
    return _train_and_save(
        splits, run_day, forest, seed, resolve_output_folder(spark, output)
    )[1]


def selected_feature_training(
    spark: SparkSession,
    source: Source,
    *,
    feature_sets: Sequence[str] = tuple(FEATURE_SETS),
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
    calendar_days: bool = False,
    own_weekday: bool = False,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Train one demand model per feature set and compare their errors.

    A feature set is a key of `FEATURE_SETS`, or feature names joined by `+`. Its CSV files and
    model are written to a subfolder of `output` named after the set.
    """
    sources = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    features_by_set = {
        name: FEATURE_SETS.get(name) or name.split("+") for name in feature_sets
    }
    config = Recipe(span=span, calendar_days=calendar_days, own_weekday=own_weekday)
    all_splits = build_splits_per_feature_set(
        spark, sources, [*features_by_set.values()], run_day, offsets, config, seed
    )
    splits_by_set = dict(zip(features_by_set, all_splits, strict=True))

    def train_and_evaluate(name: str) -> DataFrame:
        splits = splits_by_set[name]
        model, errors_df = _train_and_save(
            splits, run_day, forest, seed, f"{folder}/{name}"
        )
        return errors_df.select(
            lit(name).alias("feature_set"),
            "segment",
            lit(len(model.medians)).alias("input_count"),
            lit(splits.train.count()).cast("long").alias("train_rows"),
            *errors_df.drop("segment").columns,
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, train_and_evaluate, features_by_set),
    )


def _train_and_save(
    splits: Splits, run_day: date, forest: ForestSettings, seed: int, folder: str
) -> tuple[DemandModel, DataFrame]:
    spark = splits.train.sparkSession
    trial, _ = run_concurrently(
        spark, lambda: Trial.prepare(splits), lambda: splits.write_csv(folder, run_day)
    )
    model = trial.fit(forest, seed)
    model.save(spark, folder, run_day)
    return model, segment_errors(trial.predict_test(model))


def build_error_table(predictions_df: DataFrame) -> DataFrame:
    return sku_errors(predictions_df).drop("snapshot_date")


def sku_error_table(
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
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Train the demand model and publish its mean absolute error per SKU on the test day."""
    config = Recipe(features, span, calendar_days, own_weekday)
    trial = Trial.prepare(build_splits(spark, source, run_day, offsets, config, seed))
    predictions_df = trial.predict_test(trial.fit(forest, seed))
    return ResultTables(spark, output).save(build_error_table(predictions_df), "error")


def absolute_error_forest(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
    seed: int = DEFAULT_SEED,
    tree_count: int = 10,
    max_depth: int = 6,
) -> DataFrame:
    """Predict yesterday's demand with a forest that minimises absolute error.

    Leaves predict medians, so a few bulk orders do not inflate the forecast for similar rows.
    Missing features are imputed with the training medians for both training and prediction.
    """
    config = Recipe(span=span)
    trial = Trial.prepare(build_splits(spark, source, run_day, offsets, config, seed))
    settings = ForestSettings(tree_count, max_depth, "absolute_error")
    model = DemandModel.fit(
        trial.splits.train, trial.train_medians, config, settings, seed
    )
    return model.predict(impute_target(trial.splits.test)).select(
        "sku",
        TARGET,
        col("prediction").alias("predicted_sales"),
        lit(tree_count).alias("tree_count"),
    )


def saved_model_scoring(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    model_folder: str | None = None,
) -> DataFrame:
    """Load the model saved for the run day and score every SKU on each of the last `days` days.

    Raises an error if `model_folder` has no such model. If it is None, a model is first trained on
    that period and saved to a new folder, with features built once for both training and scoring.
    """
    sources = open_sources(spark, source)
    offsets = range(YESTERDAY, days + 1)

    def build_assembler(config: Recipe, reused: bool) -> FeatureAssembler:
        scope = build_feature_scope(sources, config.snapshots(run_day, offsets))
        return FeatureAssembler(
            scope, config.features, reused=reused, days_reused=reused
        )

    assembler = None
    if model_folder is None:
        model_folder = resolve_output_folder(spark, None)
        assembler = build_assembler(Recipe(), reused=True)
        train_model(
            spark, sources, run_day=run_day, offsets=offsets[1:], assembly=assembler
        ).save(spark, model_folder, run_day)
    model = DemandModel.load(spark, model_folder, run_day)
    history_df = (assembler or build_assembler(model.recipe, reused=False)).rows()
    return sku_errors(model.predict(impute_target(history_df))).drop("mae")
