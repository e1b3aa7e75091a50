"""The demand model: a random forest with its training features and imputation values."""

import math
import re
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import date
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from tillcast.datasets.balance import seeded_row_hash
from tillcast.features.registry import INPUT_COLUMNS, TARGET, Recipe
from tillcast.models.median_forest import MedianForest
from tillcast.operators.isotonic import MonotoneSteps
from tillcast.storage import files
from tillcast.storage.outputs import replacing

# Partitioning depends only on row count, so a seed gives the same forest on any cluster.
ROWS_PER_TASK = 250_000
MIN_TASKS = 8

# MLlib caches about 250 bytes per row and rereads them for every tree level. Run large fits one at
# a time, since concurrent fits would evict each other's cached rows to disk.
_LARGE_FIT_LOCK = Lock()


@dataclass(frozen=True)
class MeanForest:
    """MLlib's random forest, whose splits minimise squared error and leaves predict the mean."""

    trees: RandomForestRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, tree_count: int, max_depth: int, seed: int
    ) -> "MeanForest":
        regressor = RandomForestRegressor(
            numTrees=tree_count, maxDepth=max_depth, seed=seed
        )
        num_partitions = max(MIN_TASKS, math.ceil(train_df.count() / ROWS_PER_TASK))
        sorted_df = train_df.repartition(
            num_partitions, "case_id"
        ).sortWithinPartitions("case_id")
        vectors_df = sorted_df.withColumn("features", array_to_vector(col("inputs")))
        with _LARGE_FIT_LOCK if num_partitions > MIN_TASKS else nullcontext():
            return cls(regressor.fit(vectors_df))

    def predict(self, df: DataFrame) -> DataFrame:
        vectors_df = df.withColumn("features", array_to_vector(col("inputs")))
        return self.trees.transform(vectors_df).drop("features")

    def thresholds(self, feature_idx: int) -> list[float]:
        """Parse a feature's split thresholds from `toDebugString`, which keeps full precision."""
        matches = re.findall(
            rf"If \(feature {feature_idx} <= (\S+)\)", self.trees.toDebugString
        )
        return list(map(float, matches))

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MeanForest":
        return cls(RandomForestRegressionModel.read().session(spark).load(path))


FOREST_CLASSES = {"squared_error": MeanForest, "absolute_error": MedianForest}


@dataclass(frozen=True)
class ForestSettings:
    tree_count: int = 20
    max_depth: int = 8
    split_rule: str = "squared_error"

    def __post_init__(self) -> None:
        if self.split_rule not in FOREST_CLASSES:
            raise ValueError(
                f"unknown split rule {self.split_rule!r}; choose from {list(FOREST_CLASSES)}"
            )


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class DemandModel:
    """Predicts a day's sales from a feature row.

    Attributes:
        medians: Feature names, in order, mapped to the training medians used to impute nulls.
        recipe: The feature configuration used for training, which scoring must also use.
        calibration: The mapping from raw predictions to calibrated demand, if fitted.
    """

    forest: MeanForest | MedianForest
    settings: ForestSettings
    medians: Mapping[str, float]
    recipe: Recipe
    calibration: MonotoneSteps | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        medians: Mapping[str, float],
        recipe: Recipe,
        settings: ForestSettings,
        seed: int,
    ) -> "DemandModel":
        """Train a sales model on the features that have an imputation value in `medians`."""
        if df.isEmpty():
            raise ValueError(
                "there are no training rows: nothing sold on the training dates"
            )
        medians = {name: medians[name] for name in INPUT_COLUMNS if name in medians}
        train_df = df.select(
            seeded_row_hash(df, seed, "training").alias("case_id"),
            _imputed_feature_array(medians).alias("inputs"),
            zeroifnull(TARGET).alias("label"),
        )
        forest_cls = FOREST_CLASSES[settings.split_rule]
        forest = forest_cls.fit(train_df, settings.tree_count, settings.max_depth, seed)
        return cls(forest, settings, medians, recipe)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Nulls are imputed for scoring but preserved in the output."""
        inputs_df = df.withColumn("inputs", _imputed_feature_array(self.medians))
        return self.forest.predict(inputs_df).drop("inputs")

    def thresholds(self, feature: str) -> list[float]:
        """Return the sorted split thresholds a feature must exceed for a prediction to change."""
        if feature not in self.medians:
            return []
        return sorted(set(self.forest.thresholds(list(self.medians).index(feature))))

    def save(self, spark: SparkSession, folder: str, run_day: date) -> None:
        """Save the model under `run_day`, overwriting any existing model for that date."""
        metadata = {
            "settings": asdict(self.settings),
            "medians": self.medians,
            "recipe": asdict(self.recipe),
            "calibration": self.calibration and asdict(self.calibration),
        }
        with replacing(spark, model_path(folder, run_day)) as staging_path:
            self.forest.save(spark, f"{staging_path}/forest")
            files.write_json_atomic(spark, f"{staging_path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, run_day: date) -> "DemandModel":
        path = model_path(folder, run_day)
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"no model was saved for {run_day} in {folder}")
        settings = ForestSettings(**metadata["settings"])
        forest = FOREST_CLASSES[settings.split_rule].load(spark, f"{path}/forest")
        feature_config = Recipe(**metadata["recipe"])
        calibration = metadata["calibration"]
        return cls(
            forest,
            settings,
            metadata["medians"],
            feature_config,
            calibration and MonotoneSteps(**calibration),
        )


def model_path(folder: str, run_day: date) -> str:
    return f"{folder}/{run_day}trained_model"


def _imputed_feature_array(medians: Mapping[str, float]) -> Column:
    imputed_exprs = (
        f"coalesce(double({name}), {median!r}D)" for name, median in medians.items()
    )
    return expr(f"array({', '.join(imputed_exprs)})")
