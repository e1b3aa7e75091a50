"""Streaming demand predictions for repricing requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, max_by

from tillcast.models.demand import DemandModel, model_path
from tillcast.models.training import build_scoring_rows, train_model
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage import files
from tillcast.storage.layered import LayeredTable
from tillcast.storage.workspace import as_table, resolve_output_folder
from tillcast.streaming.feeds import REPLAY_BATCHES, LiveTable, replay


class LivePredictions(LiveTable):
    """Request count and predicted demand at the current price for each requested SKU.

    A SKU with no feature rows is scored as a single row imputed with the training medians.
    """

    def __init__(
        self, features: DataFrame, model: DemandModel, output: str, run_day: date
    ) -> None:
        super().__init__(f"{output}/{run_day}live_predictions")
        self.features = as_table(features)
        self.model = model
        self.predictions = LayeredTable(
            features.sparkSession,
            f"{self.folder}/predictions",
            "sku bigint, request_count bigint, row_count bigint, "
            "predicted_sales double, batch_id bigint",
            self._combine,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["sku"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        request_counts_df = batch_df.groupBy("sku").agg(
            count("*").alias("request_count")
        )
        scored_df = (
            self.model.predict(request_counts_df.join(self.features, "sku", "left"))
            .groupBy("sku", "request_count")
            .agg(
                count("*").alias("row_count"),
                avg("prediction").alias("predicted_sales"),
            )
        )
        self.predictions.merge(
            batch_id, scored_df.withColumn("batch_id", lit(batch_id))
        )

    def read(self) -> DataFrame:
        return self.predictions.read().drop("batch_id")

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest_value_cols = ("row_count", "predicted_sales", "batch_id")
        return df.groupBy("sku").agg(
            F.sum("request_count").alias("request_count"),
            *(
                max_by(col_name, "batch_id").alias(col_name)
                for col_name in latest_value_cols
            ),
        )


def stream_demand_scoring(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    model_folder: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the repricing list as requests and persist the saved model's prediction for each SKU.

    The run day's model is loaded from `model_folder` if given. Otherwise it is loaded from the
    output folder, after being trained and saved there if it does not already exist.
    """
    sources = open_sources(spark, source)
    output_folder = resolve_output_folder(spark, output)
    if model_folder is None and not files.exists(
        spark, model_path(output_folder, run_day)
    ):
        train_model(spark, sources, run_day=run_day).save(spark, output_folder, run_day)
    model = DemandModel.load(spark, model_folder or output_folder, run_day)
    table = LivePredictions(
        build_scoring_rows(sources, model, run_day), model, output_folder, run_day
    )
    return table.catch_up(replay(sources, "scoring_sku", table.folder, batches))
