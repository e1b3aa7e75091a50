"""Streaming view and add-to-cart features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.features.clicks import CLICK_COLUMNS, aggregate_daily_clicks
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.partitioned import UpsertTable
from tillcast.storage.workspace import resolve_output_folder
from tillcast.streaming.feeds import REPLAY_BATCHES, LiveTable, replay


class LiveClickCounts(LiveTable):
    """View and add-to-cart counts per date and SKU, aggregated from the clickstream."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(f"{output}/live_click_counts")
        schema = "event_date date, sku bigint, views_qty bigint, cart_qty bigint"
        self.counts = UpsertTable(spark, f"{self.folder}/counts", schema, "event_date")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        sums = (F.sum(name).alias(name) for name in CLICK_COLUMNS)
        self.counts.accumulate(
            batch_id, aggregate_daily_clicks(batch), ["event_date", "sku"], *sums
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_click_counts(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream click events into a table of daily view and add-to-cart counts per SKU.

    Late-arriving events always count toward their event date, so the final table matches the
    batch result.
    """
    table = LiveClickCounts(spark, resolve_output_folder(spark, output))
    return table.catch_up(
        replay(open_sources(spark, source), "click_event", table.folder, batches)
    )
