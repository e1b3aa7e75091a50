"""Clickstream reports on shopper engagement and conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.features.catalog import (
    is_available,
    is_enabled,
    get_item_skus,
    sellable_items,
)
from tillcast.features.categories import get_category_listings
from tillcast.features.clicks import aggregate_daily_clicks, filter_sku_views
from tillcast.features.sales import sale_events
from tillcast.functions.dates import week_start
from tillcast.functions.tracker import is_add_to_cart
from tillcast.sources.tables import Source, open_sources

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.1%.
SKETCH_BITS = 13


def view_cart_sale_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count page views, page views with an add-to-cart, and sales per SKU.

    All counts are exact distinct counts, so duplicate rows do not affect the result.
    """
    sources = open_sources(spark, source)
    view_counts = (
        filter_sku_views(sources["click_event"])
        .groupBy("sku", "page_view_id")
        .agg(bool_or(is_add_to_cart(col("action_type"))).alias("carted"))
        .groupBy("sku")
        .agg(
            F.count("*").alias("page_views"),
            count_if("carted").alias("cart_page_views"),
        )
    )
    purchases = sale_events(sources["order_event"]).filter(col("qty") > 0)
    sale_counts = purchases.groupBy("item_id").agg(
        count_distinct("event_id").alias("sales")
    )
    return (
        get_item_skus(sources)
        .join(sale_counts, "item_id", "left")
        .groupBy("sku")
        .agg(F.sum("sales").alias("sale_count"))
        .join(view_counts, "sku", "left")
        .fillna(0)
        .select(
            "sku",
            "page_views",
            "cart_page_views",
            "sale_count",
            try_divide("cart_page_views", "page_views").alias("cart_rate"),
            try_divide("sale_count", "page_views").alias("sale_rate"),
        )
    )


def missed_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Report engagement with unsellable SKUs and the reason the feature table excludes them.

    The reason is the first that applies to all of a SKU's items: 'unknown' (not in the catalogue),
    'disabled', 'out_of_stock', or 'unclassified' (missing a brand or type).
    """
    sources = open_sources(spark, source)
    reason = (
        when(bool_or(is_available()), "unclassified")
        .when(bool_or(is_enabled()), "out_of_stock")
        .otherwise("disabled")
    )
    measures = {
        "views_qty": F.sum("views_qty"),
        "cart_qty": zeroifnull(F.sum("cart_qty")),
        "active_days": F.count("*"),
        "last_date": F.max("event_date"),
    }
    return (
        aggregate_daily_clicks(sources["click_event"])
        .groupBy("sku")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(sellable_items(sources).select("sku").distinct(), "sku", "left_anti")
        .join(
            sources["catalog_item"].groupBy("sku").agg(reason.alias("reason")),
            "sku",
            "left",
        )
        .select("sku", coalesce("reason", lit("unknown")).alias("reason"), *measures)
    )


def approx_category_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct page views that showed any SKU in each navigation category.

    Each category has one row per week and an all-time row with a null `week_start`. Clicks are
    pre-aggregated into a HyperLogLog sketch per SKU and week before the category join.
    """
    sources = open_sources(spark, source)
    weekly_keys = ("nav_category_id", "week_start")
    overall_keys = ("nav_category_id",)
    return (
        filter_sku_views(sources["click_event"])
        .groupBy("sku", week_start(col("event_date")).alias("week_start"))
        .agg(hll_sketch_agg("page_view_id", SKETCH_BITS).alias("sketch"))
        .join(get_category_listings(sources), "sku")
        .groupingSets([weekly_keys, overall_keys], *weekly_keys)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_page_views"))
    )


def approx_top_viewed_skus(
    spark: SparkSession, source: Source, *, count: int = 100
) -> DataFrame:
    """Return the most viewed SKUs in the full clickstream, with the total view count.

    Counts are exact because partial aggregation already reduces each task to one row per SKU. A
    frequent-items sketch would need nearly as many counters to resolve the long tail.
    """
    counts = (
        filter_sku_views(open_sources(spark, source)["click_event"])
        .groupBy("sku")
        .count()
    )
    return (
        counts.orderBy(desc("count"), "sku")
        .limit(count)
        .withColumnRenamed("count", "approx_views")
        .withColumn("total_views", counts.agg(F.sum("count")).scalar())
    )
