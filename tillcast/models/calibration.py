"""Calibration of a random forest trained on a balanced sample of selling and non-selling SKUs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from tillcast.datasets.balance import DEFAULT_SEED
from tillcast.features.matrix import build_feature_matrix
from tillcast.features.registry import TARGET
from tillcast.models.demand import DEFAULT_FOREST_SETTINGS, ForestSettings
from tillcast.models.training import train_on_past
from tillcast.operators.isotonic import MonotoneSteps
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS, YESTERDAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table, resolve_output_folder


def demand_calibration(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
    calibration_days: int = 7,
    seed: int = DEFAULT_SEED,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Calibrate predictions with isotonic regression to correct the upward bias from balancing.

    The calibration is fitted on all SKUs over the `calibration_days` before yesterday, and the
    forest on earlier days. Yesterday is held out from both. Saves the model with its `calibration`
    and returns each SKU's raw and calibrated predictions for the calibration days and yesterday.
    """
    sources = open_sources(spark, source)
    holdout_days = YESTERDAY + calibration_days
    model = train_on_past(
        sources, run_day, range(holdout_days + 1, days + 1), forest, seed
    )
    snapshots = model.recipe.snapshots(run_day, range(YESTERDAY, holdout_days + 1))
    predictions_df = as_table(
        model.predict(build_feature_matrix(spark, sources, snapshots))
        .groupBy("snapshot_date", "sku")
        .agg(
            greatest(F.max(TARGET), lit(0)).alias(TARGET),
            avg("prediction").alias("raw_sales"),
        )
    )
    calibration_df = predictions_df.filter(col("snapshot_date") < snapshots.last)
    calibration = MonotoneSteps.fit(calibration_df, col("raw_sales"), col(TARGET))
    replace(model, calibration=calibration).save(
        spark, resolve_output_folder(spark, output), run_day
    )
    return predictions_df.withColumn("calibrated_sales", calibration(col("raw_sales")))
