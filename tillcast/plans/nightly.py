"""The nightly run, from raw sources to published prices."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from tillcast.datasets.balance import DEFAULT_SEED
from tillcast.datasets.splits import Splits, build_splits, csv_path
from tillcast.features.registry import FEATURE_NAMES, TARGET, Recipe
from tillcast.functions.literals import create_local_df
from tillcast.models.demand import (
    DEFAULT_FOREST_SETTINGS,
    DemandModel,
    ForestSettings,
    model_path,
)
from tillcast.models.errors import segment_errors
from tillcast.models.training import Trial, build_error_table
from tillcast.pricing.audit import summarise_curve_shapes, flat_share
from tillcast.pricing.optimal import (
    select_best_prices,
    build_elasticity_table,
    build_model_sweep,
)
from tillcast.session import map_concurrently, run_concurrently
from tillcast.snapshots import (
    DEFAULT_RUN_DAY,
    HISTORY_DAYS,
    TRAINING_OFFSETS,
    YESTERDAY,
)
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage import files
from tillcast.storage.outputs import recover_pending_swaps, get_output_version
from tillcast.storage.results import FIXED_TABLES, Destination, Release
from tillcast.storage.warehouse import CATALOG_PREFIX, DestinationSpec, open_destination
from tillcast.storage.workspace import cached, resolve_output_folder

log = logging.getLogger(__name__)

SEGMENT_ERROR_TABLE = "segment_error"
MAX_FLAT_SHARE = 0.5

# A column of each published table whose sum does not depend on the model.
CONTROL_COLUMNS = {
    "elasticity": "web_price",
    "optimal": "candidate_count",
    "error": TARGET,
}


class FlatCurves(RuntimeError):
    """Too many demand curves ignore the price for the prices to be published."""


def nightly_repricing_run(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date | None = None,
    offsets: Sequence[int] = TRAINING_OFFSETS,
    span: int = 1,
    features: Sequence[str] = FEATURE_NAMES,
    calendar_days: bool = False,
    own_weekday: bool = False,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    max_flat_share: float = 1.0,
    output: str | None = None,
    destination: DestinationSpec = None,
    rebuild: bool = False,
) -> DataFrame:
    """Run everything from raw sources to published prices, and report what was written.

    Writes the train and test CSV files and the model to `output`, under the run day's date. The
    error, elasticity and optimal price tables go live together, there or in the `destination`,
    which must come with a run day. They are withheld if over `max_flat_share` of the demand curves
    are flat. A failure is raised and leaves the earlier run in use. A restart with the same
    arguments reuses the finished stages, unless told to `rebuild`.
    """
    if destination and run_day is None:
        raise ValueError("a run day must be given to publish to a destination")
    sources = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    sources.check_schemas()
    recipe = Recipe(features, span, calendar_days, own_weekday)
    settings = RunSettings(
        run_day or DEFAULT_RUN_DAY, sorted(set(offsets)), recipe, seed, forest
    )
    run = NightlyRun(
        sources,
        settings,
        folder,
        open_destination(spark, destination, folder),
        max_flat_share,
    )
    run.execute(rebuild)
    return run.report()


def warehouse_result_publish(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    nights: int = 2,
    days: int = HISTORY_DAYS,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    output: str | None = None,
    destination: DestinationSpec = f"{CATALOG_PREFIX}default",
) -> DataFrame:
    """Publish the last few nights' runs in turn to named tables, and check each by reading it back.

    All runs learn from the same first date, `days` before the last run day. Returns each table's
    counts and control total as its readers saw them after each run.
    """
    sources = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    checks = []
    tables = open_destination(spark, destination, folder)
    for nights_ago in reversed(range(nights)):
        night = run_day - timedelta(nights_ago)
        offsets = range(YESTERDAY + 1, days - nights_ago + 1)
        options = {"forest": forest, "output": folder, "destination": destination}
        nightly_repricing_run(spark, sources, run_day=night, offsets=offsets, **options)
        for mode, column in CONTROL_COLUMNS.items():
            total = zeroifnull(F.sum(column)).cast("double")
            figures = (
                tables.read(mode).agg(count("*"), count_distinct("sku"), total).first()
            )
            checks.append((night, mode, *figures))
    schema = "run_day date, save_mode string, row_count bigint, sku_count bigint, control_total double"
    return create_local_df(spark, checks, schema)


@dataclass(frozen=True)
class RunSettings:
    """All that decides a run's outputs, besides its sources."""

    run_day: date
    offsets: Sequence[int]
    recipe: Recipe
    seed: int
    forest: ForestSettings


class NightlyRun:
    """The stages of one run. Each can start from what the earlier ones have written."""

    def __init__(
        self,
        sources: Sources,
        settings: RunSettings,
        folder: str,
        tables: Destination,
        max_flat_share: float,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.settings = settings
        self.run_day = settings.run_day
        self.folder = folder
        self.tables = tables
        self.max_flat_share = max_flat_share

    def execute(self, rebuild: bool = False) -> None:
        """Run the stages that are not finished.

        A stage's receipt is named after the run's arguments and the versions of all outputs up to
        its own. It is thus found only while those outputs are still the ones this run wrote.
        """
        recover_pending_swaps(self.spark, self.folder)
        for number, stage in enumerate(
            (self.write_splits, self.train, self.publish), start=1
        ):
            if not rebuild and files.exists(self.spark, self._receipt(number)):
                log.info("stage %s is already finished", stage.__name__)
                continue
            log.info("running stage %s", stage.__name__)
            stage()
            files.write_json_atomic(self.spark, self._receipt(number), stage.__name__)

    def write_splits(self) -> None:
        offsets = self.settings.offsets
        recipe = self.settings.recipe
        seed = self.settings.seed
        self._splits = build_splits(
            self.spark, self.sources, self.run_day, offsets, recipe, seed
        )
        self._splits.write_csv(self.folder, self.run_day)

    def train(self) -> None:
        self._model = self._trial.fit(self.settings.forest, self.settings.seed)
        self._model.save(self.spark, self.folder, self.run_day)

    def publish(self) -> None:
        model = self._model
        parts = (self.evaluate, self.choose_prices)
        with self.tables.publishing() as release:
            map_concurrently(
                self.spark, lambda add_part: add_part(model, release), parts
            )

    def evaluate(self, model: DemandModel, release: Release) -> None:
        with cached(self._trial.predict_test(model)) as predicted:
            release.save(build_error_table(predicted), "error")
            segments = release.save(
                segment_errors(predicted), "other", SEGMENT_ERROR_TABLE
            )
        for row in segments.collect():
            log.info("mean absolute error on '%s' sales: %.4f", row.segment, row.mae)

    def choose_prices(self, model: DemandModel, release: Release) -> None:
        curves = release.save(
            build_elasticity_table(
                build_model_sweep(self.sources, model, self.run_day)
            ),
            "elasticity",
        )
        share, _ = run_concurrently(
            self.spark,
            lambda: flat_share(summarise_curve_shapes(curves)) or 0.0,
            lambda: release.save(select_best_prices(curves), "optimal"),
        )
        finding = f"{share:.0%} of the demand curves ignore the price"
        if share > self.max_flat_share:
            raise FlatCurves(finding)
        log.log(logging.WARNING if share > MAX_FLAT_SHARE else logging.INFO, finding)

    def report(self) -> DataFrame:
        """The rows and distinct SKUs of each output; for 'train', only the SKUs that sold."""
        splits = Splits.read_csv(
            self.spark, self.folder, self.run_day, self.settings.recipe
        )
        outputs = {
            "train": splits.train.withColumn("sku", when(col(TARGET) > 0, col("sku"))),
            "test": splits.test,
            **{
                mode: self.tables.read(mode)
                for mode in ("error", "elasticity", "optimal")
            },
        }
        counts = (
            rows.agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                count_distinct("sku").alias("sku_count"),
            )
            for name, rows in outputs.items()
        )
        return reduce(DataFrame.unionByName, counts)

    @cached_property
    def _splits(self) -> Splits:
        return Splits.read_csv(
            self.spark, self.folder, self.run_day, self.settings.recipe
        )

    @cached_property
    def _trial(self) -> Trial:
        return Trial.prepare(self._splits)

    @cached_property
    def _model(self) -> DemandModel:
        return DemandModel.load(self.spark, self.folder, self.run_day)

    def _receipt(self, stages: int) -> str:
        csv_paths = (
            csv_path(self.folder, self.run_day, name) for name in ("train", "test")
        )
        versions = (
            (get_output_version(self.spark, path) for path in csv_paths),
            [get_output_version(self.spark, model_path(self.folder, self.run_day))],
            map(self.tables.version, FIXED_TABLES),
        )
        identity = repr(
            (self.sources.location, self.settings, *map(list, versions[:stages]))
        )
        digest = hashlib.sha256(identity.encode()).hexdigest()
        return f"{self.folder}/_stages/{self.run_day}/{digest}.json"
