"""Reports comparing the shop's prices with competitor prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    exp,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from tillcast.features.categories import get_category_listings
from tillcast.features.competitors import count_quoted_prices, compute_median_prices
from tillcast.features.panel import PANEL_KEY, Panel
from tillcast.functions.dates import week_start
from tillcast.functions.prices import is_cheaper
from tillcast.operators.skew import salted_join
from tillcast.snapshots import DEFAULT_RUN_DAY, HISTORY_DAYS
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table

QUANTILES = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def competitor_price_index(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute a price index against the cheapest competitor, per navigation category and week.

    The index is the geometric mean of daily price ratios; above 1, the shop is more expensive.
    """
    panel = Panel(spark, source, run_day, days)
    sku_weeks = (
        _daily_price_comparisons(panel)
        .groupBy("sku", week_start(col("snapshot_date")).alias("week_start"))
        .agg(
            count("*").alias("days"),
            count_if("undercut").alias("undercut"),
            F.sum(log("web_price") - log("min_competitor_price")).alias("log_ratios"),
        )
    )
    return (
        sku_weeks.join(get_category_listings(panel.sources), "sku")
        .groupBy("nav_category_id", "week_start")
        .agg(
            F.sum("days").alias("compared_days"),
            count("*").alias("sku_count"),
            F.sum("undercut").alias("undercut_days"),
            exp(F.sum("log_ratios") / F.sum("days")).alias("price_index"),
        )
    )


def competitor_undercut_spells(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Find each SKU's runs of consecutive days on which a competitor was cheaper than the shop.

    A day without a quote ends a run. `max_gap` is the largest gap relative to the shop's price.
    """
    panel = Panel(spark, source, run_day, days)
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("sku").orderBy("snapshot_date"))
    gap = (col("web_price") - col("min_competitor_price")) / col("web_price")
    return (
        _daily_price_comparisons(panel)
        .filter("undercut")
        .join(panel.units(), PANEL_KEY, "left")
        .withColumn("spell", date_sub("snapshot_date", row_number))
        .groupBy("sku", "spell")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            zeroifnull(F.sum("units")).alias("units"),
            F.max(gap).alias("max_gap"),
        )
        .drop("spell")
    )


def competitor_price_outliers(
    spark: SparkSession, source: Source, *, factor: float = 4.0, min_quotes: int = 5
) -> DataFrame:
    """Return quotes more than `factor` times above or below their item's median price.

    Most outliers are misplaced decimal points, and they distort the competitor features. Items
    with fewer than `min_quotes` quotes are skipped because they have no reliable baseline.
    """
    quotes = open_sources(spark, source)["competitor_price"].filter(col("price") > 0)
    medians = compute_median_prices(count_quoted_prices(quotes))
    baselines = as_table(medians.filter(col("quote_count") >= min_quotes))
    price = col("price")
    median = col("median_price")
    outlier_side = when(is_cheaper(median * factor, price), "high").when(
        is_cheaper(price, median / factor), "low"
    )
    return (
        salted_join(quotes, baselines, ["item_id"], size="quote_count")
        .withColumn("outlier_side", outlier_side)
        .filter(col("outlier_side").isNotNull())
        .select(
            "item_id",
            "price_time",
            "price",
            "median_price",
            "quote_count",
            "outlier_side",
        )
    )


def approx_competitor_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of quoted prices per product type and week."""
    sources = open_sources(spark, source)
    quotes = sources["competitor_price"].dropna().filter(col("price") > 0)
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        salted_join(
            quotes, sources["catalog_item"].select("item_id", "type_id"), ["item_id"]
        )
        .groupBy(
            "type_id", week_start(col("price_time").cast("date")).alias("week_start")
        )
        .agg(count("*").alias("quote_count"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def _daily_price_comparisons(panel: Panel) -> DataFrame:
    """Return SKU-days with a positive web price and a competitor quote, plus an `undercut` flag."""
    return (
        panel.with_prices(panel.competitor_lows())
        .filter(col("web_price") > 0)
        .withColumn(
            "undercut", is_cheaper(col("min_competitor_price"), col("web_price"))
        )
    )
