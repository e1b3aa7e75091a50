"""Daily competitor price statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, try_divide

from tillcast.features.catalog import sellable_items
from tillcast.functions.dates import closed_window_dates, within_days
from tillcast.operators.medians import medians_from_counts
from tillcast.snapshots import Snapshots
from tillcast.sources.tables import Source, open_sources

COMPETITOR_PRICE_COLUMNS = (
    "min_competitor_price",
    "avg_competitor_price",
    "max_competitor_price",
)


def aggregate_quotes(
    quotes_df: DataFrame, items_df: DataFrame, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute price count, sum, min and max per date and SKU, optionally limited to `snapshots`."""
    price_time = col("price_time")
    closed_days = snapshots is None or snapshots.closed_days
    dated_df = quotes_df.withColumn(
        "snapshot_date",
        (
            explode(closed_window_dates(price_time))
            if closed_days
            else price_time.cast("date")
        ),
    )
    if snapshots:
        dated_df = dated_df.filter(
            within_days(price_time, snapshots.first, snapshots.last, closed_days)
            & snapshots.contains(col("snapshot_date"))
        )
    item_stats_df = dated_df.groupBy("snapshot_date", "item_id").agg(
        count("price").alias("competitor_qty"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_competitor_price"),
        F.max("price").alias("max_competitor_price"),
    )
    return (
        item_stats_df.join(items_df, "item_id")
        .groupBy("snapshot_date", "sku")
        .agg(*quote_rollup_exprs())
    )


def quote_rollup_exprs() -> list[Column]:
    """Return the aggregate expressions that roll up the output of `aggregate_quotes`."""
    return [
        F.sum("competitor_qty").alias("competitor_qty"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_competitor_price").alias("min_competitor_price"),
        F.max("max_competitor_price").alias("max_competitor_price"),
    ]


def build_competitor_features(quote_stats_df: DataFrame) -> DataFrame:
    """Derive the four competitor features from the output of `aggregate_quotes`."""
    avg_price = try_divide("price_sum", "competitor_qty")
    return quote_stats_df.withColumn("avg_competitor_price", avg_price).select(
        "snapshot_date", "sku", "competitor_qty", *COMPETITOR_PRICE_COLUMNS
    )


def count_quoted_prices(quotes_df: DataFrame) -> DataFrame:
    """Return the quote `count` per item and positive price (`value`)."""
    valid_df = quotes_df.filter(col("item_id").isNotNull() & (col("price") > 0))
    return valid_df.groupBy("item_id", col("price").alias("value")).count()


def compute_median_prices(price_counts_df: DataFrame) -> DataFrame:
    """Compute the exact competitor `median_price` and the `quote_count` for each item."""
    return medians_from_counts(price_counts_df, ["item_id"]).withColumnsRenamed(
        {"median": "median_price", "value_count": "quote_count"}
    )


def competitor_price_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, min, mean and max of competitor prices per sellable SKU and day.

    Each day is a closed interval, so a quote at midnight counts toward both adjacent days. Zero
    prices, outliers and duplicates are included.
    """
    sources = open_sources(spark, source)
    return build_competitor_features(
        aggregate_quotes(sources["competitor_price"], sellable_items(sources))
    )
