"""Streaming tables for current shop prices, competitor price statistics and undercut alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.features.catalog import sellable_items
from tillcast.features.competitors import (
    quote_rollup_exprs,
    build_competitor_features,
    aggregate_quotes,
)
from tillcast.features.prices import PRICE_RECORD_ORDER, get_price_records
from tillcast.functions.dates import timestamp_literal
from tillcast.functions.prices import is_cheaper
from tillcast.operators.asof import asof_join, get_latest_per_key
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.layered import LayeredTable
from tillcast.storage.partitioned import AppendOnlyTable, UpsertTable
from tillcast.storage.workspace import as_table, resolve_output_folder, scratch_tables
from tillcast.streaming.feeds import REPLAY_BATCHES, LiveTable, replay


class LiveCurrentPrices(LiveTable):
    """Each item's effective price at the start of the run day, from the price change stream."""

    def __init__(self, sources: Sources, output: str, run_day: date) -> None:
        super().__init__(f"{output}/{run_day}live_prices")
        self.run_day = run_day
        self.prices = LayeredTable(
            sources.spark,
            f"{self.folder}/prices",
            "item_id bigint, history_id bigint, moment timestamp_ntz, "
            "base_price double, web_price double, start_price double",
            self._latest,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_effective = col("item_id").isNotNull() & (
            col("moment") <= timestamp_literal(self.run_day)
        )
        return get_price_records(stream_df.filter(is_effective))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.merge(batch_id, self._latest(batch_df))

    def read(self) -> DataFrame:
        return self.prices.read()

    @staticmethod
    def _latest(prices_df: DataFrame) -> DataFrame:
        return get_latest_per_key(prices_df, ["item_id"], PRICE_RECORD_ORDER)


class LiveCompetitorStats(LiveTable):
    """Daily competitor features per sellable SKU, updated from the quote stream.

    The mean is stored as a sum and a count so it can be updated incrementally.
    """

    def __init__(self, sources: Sources, output: str) -> None:
        super().__init__(f"{output}/live_competitor_stats")
        self.items = as_table(sellable_items(sources).select("item_id", "sku"))
        self.totals = UpsertTable(
            sources.spark,
            f"{self.folder}/totals",
            "snapshot_date date, sku bigint, competitor_qty bigint, price_sum double, "
            "min_competitor_price double, max_competitor_price double",
            "snapshot_date",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate_quotes(batch_df, self.items)
        self.totals.accumulate(
            batch_id, updates_df, ["snapshot_date", "sku"], *quote_rollup_exprs()
        )

    def read(self) -> DataFrame:
        return build_competitor_features(self.totals.read())


class UndercutAlerts(LiveTable):
    """One alert per distinct competitor quote below the shop's price as of the quote timestamp."""

    def __init__(self, sources: Sources, output: str) -> None:
        super().__init__(f"{output}/undercut_alerts")
        self.settings = as_table(
            get_price_records(sources["item_history"], ["web_price"])
        )
        self.alerts = AppendOnlyTable(
            sources.spark,
            f"{self.folder}/alerts",
            "item_id bigint, price_time timestamp_ntz, price double, web_price double, "
            "price_gap double, price_date date",
            "price_date",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna().filter(col("price") > 0)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        competitor_price = col("price")
        web_price = col("web_price")
        with scratch_tables(batch_df.sparkSession) as materialize:
            quotes_df = materialize(batch_df.distinct())
            # With both join inputs materialized, Spark automatically broadcasts a small side or
            # splits skewed partitions.
            quoted_items_df = materialize(quotes_df.select("item_id").distinct())
            prices_df = materialize(
                self.settings.join(quoted_items_df, "item_id", "left_semi")
            )
            joined_df = asof_join(
                quotes_df, prices_df, "item_id", "price_time", PRICE_RECORD_ORDER
            )
            alerts_df = joined_df.filter(
                is_cheaper(competitor_price, web_price)
            ).select(
                *quotes_df.columns,
                web_price,
                ((web_price - competitor_price) / web_price).alias("price_gap"),
                col("price_time").cast("date").alias("price_date"),
            )
            self.alerts.append_unseen(batch_id, alerts_df, quotes_df.columns)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("price_date", "load_id")


def stream_current_price(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream price changes into a persisted table of each item's price on the run day.

    The record with the latest `moment` is kept regardless of arrival order, so a backdated row
    never overwrites a newer price.
    """
    sources = open_sources(spark, source)
    table = LiveCurrentPrices(sources, resolve_output_folder(spark, output), run_day)
    return table.catch_up(replay(sources, "item_history", table.folder, batches))


def stream_competitor_stats(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream quotes into a persisted table of daily competitor features per sellable SKU."""
    sources = open_sources(spark, source)
    table = LiveCompetitorStats(sources, resolve_output_folder(spark, output))
    return table.catch_up(replay(sources, "competitor_price", table.folder, batches))


def stream_undercut_alerts(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream quotes and write an alert for each one below the shop's price as of its timestamp.

    Duplicate quotes produce a single alert. `price_gap` is a fraction of the shop's price.
    """
    sources = open_sources(spark, source)
    table = UndercutAlerts(sources, resolve_output_folder(spark, output))
    return table.catch_up(replay(sources, "competitor_price", table.folder, batches))
