"""Peer features: competition among the shop's own SKUs within site navigation categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillcast.features.catalog import sellable_items
from tillcast.operators.skew import salted_join
from tillcast.sources.tables import Source, Sources, open_sources


def get_category_listings(sources: Sources) -> DataFrame:
    """Return the distinct non-null (SKU, navigation category) pairs."""
    return sources["nav_category"].dropna().distinct()


def build_peer_features(listings_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the distinct category sizes per SKU, counting every (listing, item) pair."""
    # Unlike `dropna`, these predicates match those inferred from the joins, so all branches
    # reuse one scan.
    members_df = (
        listings_df.filter(col("sku").isNotNull() & col("nav_category_id").isNotNull())
        .groupBy("sku", "nav_category_id")
        .agg(count("*").alias("listings"))
        .join(items_df.groupBy("sku").agg(count("*").alias("items")), "sku")
    )
    category_sizes_df = members_df.groupBy("nav_category_id").agg(
        F.sum(col("listings") * col("items")).alias("peer_qty")
    )
    joined_df = salted_join(
        members_df, category_sizes_df, ["nav_category_id"], size="peer_qty"
    )
    return joined_df.select("sku", "peer_qty").distinct()


def category_peer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sellable items in each of a SKU's navigation categories, including its own items.

    Returns one row per SKU and distinct category size. SKUs without a category are omitted.
    """
    sources = open_sources(spark, source)
    return build_peer_features(sources["nav_category"], sellable_items(sources))
