"""Daily panel data with exactly one row per sellable SKU and calendar day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofweek,
    dense_rank,
    least,
    min_by,
    zeroifnull,
)

from tillcast.features.catalog import sellable_items
from tillcast.features.clicks import CLICK_COLUMNS, build_click_features
from tillcast.features.prices import price_spans
from tillcast.features.sales import sum_units_by_item_day
from tillcast.functions.dates import within_days
from tillcast.operators.daily_grid import SPAN_COLUMNS, build_daily_grid, join_spans
from tillcast.operators.skew import hash_repartition
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS, Snapshots
from tillcast.sources.tables import Source, open_sources

PANEL_KEY = ["snapshot_date", "sku"]


class Panel:
    """Builds the components of the daily panel for the `days` days before the run day.

    Each component is sparse, with rows only where data exists. Most SKUs sell nothing on most days,
    so analyses that use the components directly avoid the cost of building the dense grid.
    """

    def __init__(
        self, spark: SparkSession, source: Source, run_day: date, days: int
    ) -> None:
        self.sources = open_sources(spark, source)
        self.snapshots = Snapshots.last_days(run_day, days)
        self.items = sellable_items(self.sources)

    def skus(self) -> DataFrame:
        """Return every sellable SKU with the `type_id` of its lowest `item_id`."""
        return self.items.groupBy("sku").agg(
            min_by("type_id", "item_id").alias("type_id")
        )

    def units(self) -> DataFrame:
        first = self.snapshots.first
        last = self.snapshots.last
        return (
            sum_units_by_item_day(self.sources["order_event"], first, last)
            .join(self.items, "item_id")
            .groupBy(PANEL_KEY)
            .agg(zeroifnull(F.sum("units")).alias("units"))
        )

    def price_spans(self) -> DataFrame:
        """Return each SKU's `web_price` and `base_price` spans, from the lowest `item_id` with a record.

        An item stays priced after its first price record, so its spans end where a lower ID's begin.
        """
        columns = ["web_price", "base_price"]
        first = self.snapshots.first
        last = self.snapshots.last
        spans_df = (
            price_spans(self.sources["item_history"], first, last, columns)
            .join(self.items, "item_id")
            .groupBy("sku", *SPAN_COLUMNS)
            .agg(
                *(min_by(name, "item_id").alias(name) for name in ("item_id", *columns))
            )
        )
        sku_window = Window.partitionBy("sku")
        lower_ids_window = sku_window.orderBy("item_rank").rangeBetween(
            Window.unboundedPreceding, -1
        )
        superseded_date = F.min("first_date").over(lower_ids_window)
        return (
            hash_repartition(spans_df, "sku")
            .withColumn("item_rank", dense_rank().over(sku_window.orderBy("item_id")))
            .withColumn("last_date", least("last_date", date_sub(superseded_date, 1)))
            .filter(col("first_date") <= col("last_date"))
            .select("sku", *SPAN_COLUMNS, *columns)
        )

    def with_prices(self, df: DataFrame) -> DataFrame:
        """Add the start-of-day prices to rows keyed by SKU and date."""
        return join_spans(df, self.price_spans(), "sku")

    def competitor_lows(self) -> DataFrame:
        """Return the lowest positive competitor price per SKU and day as `min_competitor_price`."""
        price_time = col("price_time")
        return (
            self.sources["competitor_price"]
            .filter(within_days(price_time, self.snapshots.first, self.snapshots.last))
            .filter(col("price") > 0)
            .groupBy("item_id", price_time.cast("date").alias("snapshot_date"))
            .agg(F.min("price").alias("price"))
            .join(self.items, "item_id")
            .groupBy(PANEL_KEY)
            .agg(F.min("price").alias("min_competitor_price"))
        )

    def clicks(self) -> DataFrame:
        return build_click_features(self.sources["click_event"], self.snapshots)

    def grid(self, *component_dfs: DataFrame) -> DataFrame:
        """Join components onto the dense SKU-day grid, partitioned by SKU. Missing counts are 0."""
        grid_df = build_daily_grid(
            self.skus().select("sku"), component_dfs, self.snapshots
        )
        count_columns = [
            name for name in ("units", *CLICK_COLUMNS) if name in grid_df.columns
        ]
        return grid_df.withColumns({name: zeroifnull(name) for name in count_columns})

    def whole(self) -> DataFrame:
        return self.with_prices(
            self.grid(self.units(), self.competitor_lows(), self.clicks())
        )


def sku_day_panel(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build one row per sellable SKU and calendar day, for analysis and per-SKU models.

    Unlike in the feature table, midnight events count once, a SKU has one price, missing counts
    are 0, and `day_of_week` (Sunday = 1) is derived from each snapshot date.
    """
    panel_df = Panel(spark, source, run_day, days).whole()
    return panel_df.select(
        *PANEL_KEY,
        dayofweek("snapshot_date").alias("day_of_week"),
        "units",
        "web_price",
        "base_price",
        "min_competitor_price",
        *CLICK_COLUMNS,
    )
