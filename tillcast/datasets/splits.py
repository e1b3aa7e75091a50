"""Build train/test splits, and read and write them as date-stamped CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.datasets.balance import DEFAULT_SEED, drawn_from
from tillcast.features.matrix import FeatureAssembler, build_feature_scope
from tillcast.features.registry import FEATURE_NAMES, MULTI_VALUED_FEATURES, Recipe
from tillcast.session import map_concurrently
from tillcast.snapshots import DEFAULT_RUN_DAY, TRAINING_OFFSETS, YESTERDAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.outputs import replacing_together
from tillcast.storage.workspace import resolve_output_folder


@dataclass(frozen=True)
class Splits:
    """A balanced training set from earlier days and an unsampled test set from yesterday."""

    train: DataFrame
    test: DataFrame
    recipe: Recipe = Recipe()

    def labelled(self) -> DataFrame:
        """Union the training and test sets, adding a `split_name` column."""
        train_df = self.train.select(lit("train").alias("split_name"), "*")
        return train_df.unionByName(
            self.test.select(lit("test").alias("split_name"), "*")
        )

    def write_csv(self, folder: str, run_day: date) -> None:
        """Overwrite the run day's train and test CSVs, staging both before replacing either."""
        with replacing_together(self.train.sparkSession, folder) as staging_folder:
            self.train.write.csv(
                csv_path(staging_folder, run_day, "train"), header=True
            )
            self.test.write.csv(csv_path(staging_folder, run_day, "test"), header=True)

    @classmethod
    def read_csv(
        cls, spark: SparkSession, folder: str, run_day: date, recipe: Recipe = Recipe()
    ) -> "Splits":
        """Read the run day's CSVs, failing on a header mismatch or a malformed value."""
        reader = spark.read.schema(recipe.schema).options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        return cls(
            *(
                reader.csv(csv_path(folder, run_day, name))
                for name in ("train", "test")
            ),
            recipe,
        )


def csv_path(folder: str, run_day: date, split_name: str) -> str:
    return f"{folder}/{run_day}{split_name}.csv"


def build_splits(
    spark: SparkSession,
    source: Source,
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    recipe: Recipe = Recipe(),
    seed: int = DEFAULT_SEED,
    assembly: FeatureAssembler | None = None,
) -> Splits:
    feature_sets = [recipe.features]
    return build_splits_per_feature_set(
        spark, source, feature_sets, run_day, offsets, recipe, seed, assembly
    )[0]


def build_splits_per_feature_set(
    spark: SparkSession,
    source: Source,
    choices: Sequence[Sequence[str]],
    run_day: date = DEFAULT_RUN_DAY,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    recipe: Recipe = Recipe(),
    seed: int = DEFAULT_SEED,
    assembly: FeatureAssembler | None = None,
) -> list[Splits]:
    """Build splits for each feature set in `choices`, overriding `recipe.features`.

    Price, size and peer features are built once for all sets. Only they affect the row grain, so
    sets with the same grain share a sample and select their columns from one materialized table.

    Args:
        assembly: An existing assembler to reuse. It must cover `offsets` and the test day.
    """
    configs = [replace(recipe, features=features) for features in choices]
    training = recipe.snapshots(run_day, offsets)
    sources = open_sources(spark, source)
    if min(training.offsets) <= YESTERDAY:
        raise ValueError(
            "training offsets must be 2 or more, because offset 1 is the test day"
        )
    if assembly is None:
        scope = build_feature_scope(
            sources, training.with_offsets([*training.offsets, YESTERDAY])
        )
        feature_names = [name for config in configs for name in config.features]
        assembly = FeatureAssembler(scope, feature_names, reused=True)

    def get_grain(config: Recipe) -> tuple[str, ...]:
        return tuple(name for name in MULTI_VALUED_FEATURES if name in config.features)

    def sample_at_grain(grain: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
        features = [
            name
            for config in configs
            if get_grain(config) == grain
            for name in config.features
        ]
        return drawn_from(assembly, features, training, seed, whole_offsets=[YESTERDAY])

    grains = dict.fromkeys(map(get_grain, configs))
    splits_by_grain = dict(
        zip(grains, map_concurrently(spark, sample_at_grain, grains), strict=True)
    )
    return [
        Splits(
            *(
                df.select(config.schema.names)
                for df in splits_by_grain[get_grain(config)]
            ),
            config,
        )
        for config in configs
    ]


def train_test_export(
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
    output: str | None = None,
) -> DataFrame:
    """Export the balanced training set and yesterday's test set as CSVs named after the run day.

    Each CSV is a folder of part files with headers. Returns the union of both, read back from CSV.
    """
    folder = resolve_output_folder(spark, output)
    config = Recipe(features, span, calendar_days, own_weekday)
    build_splits(spark, source, run_day, offsets, config, seed).write_csv(
        folder, run_day
    )
    return Splits.read_csv(spark, folder, run_day, config).labelled()
