"""Substitute products within the catalogue, inferred from co-views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.features.catalog import get_item_skus
from tillcast.features.categories import get_category_listings
from tillcast.features.clicks import filter_sku_views
from tillcast.operators.overlap import top_k_by_jaccard
from tillcast.operators.skew import salted_join
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table


def co_viewed_substitutes(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top co-viewed catalogue SKUs for each SKU in the catalogue.

    `similarity` is the Jaccard index of the two SKUs' page views, regardless of how many SKUs a
    page shows. `same_category` indicates whether they share a navigation category.
    """
    sources = open_sources(spark, source)
    catalog_skus = as_table(get_item_skus(sources).select("sku").distinct())
    views = filter_sku_views(sources["click_event"]).join(
        catalog_skus, "sku", "left_semi"
    )
    pairs = as_table(
        top_k_by_jaccard(
            views.selectExpr("sku AS member", "page_view_id AS group"), count
        )
    )
    same_category = _filter_same_category_pairs(
        pairs, as_table(get_category_listings(sources))
    )
    return pairs.join(same_category, ["member", "partner"], "left").select(
        col("member").alias("sku"),
        col("rank").alias("substitute_rank"),
        col("partner").alias("substitute_sku"),
        col("shared").alias("shared_views"),
        "similarity",
        col("count").isNotNull().alias("same_category"),
    )


def _filter_same_category_pairs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the pairs that share a category, with the `count` of shared categories."""
    left, right = (
        listings.withColumnRenamed("sku", side) for side in ("member", "partner")
    )
    pair_categories = salted_join(left, pairs.select("member", "partner"), ["member"])
    return (
        salted_join(pair_categories, right, ["partner", "nav_category_id"])
        .groupBy("member", "partner")
        .count()
    )
