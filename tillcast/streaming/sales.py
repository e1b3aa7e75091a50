"""Streaming sales aggregations over order events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, explode, sequence, zeroifnull

from tillcast.features.catalog import get_item_skus
from tillcast.features.sales import sale_events
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.partitioned import AppendOnlyTable, UpsertTable
from tillcast.storage.workspace import resolve_output_folder
from tillcast.streaming.feeds import REPLAY_BATCHES, LiveTable, replay

_TOTALS_SCHEMA = "sale_count bigint, units bigint"


class LiveDailySales(LiveTable):
    """Sales per calendar day and SKU, deduplicated by event ID.

    Duplicates of an event share the same date, so processed events are partitioned by date and
    each micro-batch is deduplicated against only the affected partitions.
    """

    def __init__(self, sources: Sources, output: str) -> None:
        super().__init__(f"{output}/live_daily_sales")
        self.skus = get_item_skus(sources)
        self.counted = AppendOnlyTable(
            sources.spark,
            f"{self.folder}/counted_events",
            "event_id bigint, item_id bigint, qty int, sale_date date",
            "sale_date",
        )
        schema = f"sale_date date, sku bigint, {_TOTALS_SCHEMA}"
        self.totals = UpsertTable(
            sources.spark, f"{self.folder}/totals", schema, "sale_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _extract_sales(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self.counted.append_unseen(batch_id, batch_df, ["event_id"])
        updates_df = (
            _aggregate_daily_item_sales(new_events_df)
            .join(self.skus, "item_id")
            .drop("item_id")
        )
        self.totals.accumulate(
            batch_id, updates_df, ["sale_date", "sku"], *_total_sum_exprs()
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class LiveTrailingSales(LiveTable):
    """Sales per item over sliding windows of `window_days` days, one starting each midnight."""

    def __init__(self, spark: SparkSession, output: str, window_days: int = 7) -> None:
        if window_days < 1:
            raise ValueError(
                f"a window must be at least one day long, got {window_days}"
            )
        super().__init__(f"{output}/live_{window_days}_day_sales")
        self.window_days = window_days
        schema = f"window_start date, item_id bigint, {_TOTALS_SCHEMA}"
        self.windows = UpsertTable(
            spark, f"{self.folder}/windows", schema, "window_start"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _extract_sales(stream_df).drop("event_id")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = sequence(
            date_sub("sale_date", self.window_days - 1), "sale_date"
        )
        updates_df = _aggregate_daily_item_sales(batch_df).withColumn(
            "window_start", explode(window_starts)
        )
        keys = ["window_start", "item_id"]
        self.windows.accumulate(
            batch_id, updates_df.drop("sale_date"), keys, *_total_sum_exprs()
        )

    def read(self) -> DataFrame:
        return self.windows.read()


def stream_daily_sales(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream orders into a persisted table of daily sales per SKU, counting each event once.

    Duplicates are dropped however late they arrive, and late events count toward their event date.
    """
    sources = open_sources(spark, source)
    table = LiveDailySales(sources, resolve_output_folder(spark, output))
    return table.catch_up(replay(sources, "order_event", table.folder, batches))


def stream_trailing_sales(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = 7,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream orders into a persisted table of sales per item over sliding windows.

    Each window spans `window_days` days. Duplicate and late-arriving rows are all counted.
    """
    table = LiveTrailingSales(spark, resolve_output_folder(spark, output), window_days)
    return table.catch_up(
        replay(open_sources(spark, source), "order_event", table.folder, batches)
    )


def _extract_sales(orders_df: DataFrame) -> DataFrame:
    sales_df = sale_events(orders_df).dropna(subset=["item_id", "event_time"])
    return sales_df.selectExpr(
        "event_id", "item_id", "qty", "date(event_time) AS sale_date"
    )


def _aggregate_daily_item_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy("sale_date", "item_id").agg(
        count("*").alias("sale_count"), zeroifnull(F.sum("qty")).alias("units")
    )


def _total_sum_exprs() -> list[Column]:
    return [F.sum(col_name).alias(col_name) for col_name in ("sale_count", "units")]
