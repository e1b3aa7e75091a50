"""Navigation category reports: peer prices, top sellers and connected SKU groups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from tillcast.features.catalog import sellable_items
from tillcast.features.categories import get_category_listings
from tillcast.features.panel import Panel
from tillcast.features.sales import sum_units_by_sku
from tillcast.functions.prices import MONEY_TOLERANCE
from tillcast.operators.graphs import connected_components
from tillcast.operators.running import magnitude_bucket, running_totals
from tillcast.operators.skew import salted_join
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table

CATEGORY_COLUMN = "nav_category_id"


def category_peer_prices(
    spark: SparkSession, source: Source, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare each SKU's previous-day price with the other SKUs in each of its categories.

    Peer statistics subtract the SKU's own contribution from category totals to avoid a self-join.
    """
    panel = Panel(spark, source, run_day, days=1)
    price = col("web_price")
    sku_prices = panel.price_spans().filter(price > 0).select("sku", "web_price")
    listings = as_table(get_category_listings(panel.sources).join(sku_prices, "sku"))
    price_levels = listings.groupBy(CATEGORY_COLUMN, "web_price").agg(
        F.count("*").alias("skus")
    )
    peer_stats = as_table(_peer_price_stats(price_levels))
    enriched = salted_join(
        listings, peer_stats, [CATEGORY_COLUMN, "web_price"], size="skus"
    )
    stat_columns = ("peer_count", "cheaper_peers", "peer_mean_price", "peer_min_price")
    return enriched.select(CATEGORY_COLUMN, "sku", "web_price", *stat_columns)


def category_top_sellers(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top-selling SKUs per navigation category, with their share of its units sold."""
    sources = open_sources(spark, source)
    listings = as_table(
        salted_join(get_category_listings(sources), sum_units_by_sku(sources), ["sku"])
    )
    totals = listings.groupBy(CATEGORY_COLUMN).agg(
        F.sum("units").alias("category_units")
    )
    # Spark applies the rank limit within each task, before a category's rows are shuffled.
    rank = row_number().over(
        Window.partitionBy(CATEGORY_COLUMN).orderBy(desc("units"), "sku")
    )
    return (
        listings.select(CATEGORY_COLUMN, rank.alias("sales_rank"), "sku", "units")
        .filter(col("sales_rank") <= count)
        .join(totals, CATEGORY_COLUMN)
        .withColumn("unit_share", col("units") / col("category_units"))
        .drop("category_units")
    )


def peer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Split sellable SKUs into groups that share no category and can be repriced independently.

    Each group is identified by its minimum SKU. Connected components are computed on the much
    smaller category graph, where each SKU adds edges from its minimum category to its others.
    """
    sources = open_sources(spark, source)
    skus = sellable_items(sources).select("sku").distinct()
    listings = as_table(salted_join(get_category_listings(sources), skus, ["sku"]))
    sku_nodes = listings.groupBy("sku").agg(
        F.min(CATEGORY_COLUMN).alias("node"), F.count("*").alias("listings")
    )
    edges = salted_join(listings, sku_nodes, ["sku"], size="listings")
    roots = connected_components(
        edges.select("node", col(CATEGORY_COLUMN).alias("neighbour"))
    )
    sku_roots = salted_join(sku_nodes, roots, ["node"], "left")
    members = as_table(sku_roots.select("sku", coalesce("root", "node").alias("root")))
    groups = members.groupBy("root").agg(
        F.min("sku").alias("lowest"), F.count("*").alias("skus")
    )
    return skus.join(
        salted_join(members, groups, ["root"], size="skus"), "sku", "left"
    ).select(
        "sku",
        coalesce("lowest", "sku").alias("group_sku"),
        coalesce("skus", lit(1)).alias("group_size"),
    )


def _peer_price_stats(price_levels: DataFrame) -> DataFrame:
    """Compute peer statistics for each distinct price in each category."""
    price = col("web_price")
    # Emit two rows per price: one adds its SKUs, the other reads the running count just below it.
    points = price_levels.withColumn("adds", explode(lit([False, True]))).withColumns(
        {
            "at": when(col("adds"), price).otherwise(price - MONEY_TOLERANCE),
            "members": when(col("adds"), col("skus")),
            "prices": when(col("adds"), col("skus") * price),
        }
    )
    totals = running_totals(
        points,
        [CATEGORY_COLUMN],
        ["at", "adds"],
        ["members", "prices"],
        magnitude_bucket(col("at")),
    ).filter(~col("adds"))

    price_rank = row_number().over(Window.partitionBy(CATEGORY_COLUMN).orderBy(price))
    lowest_prices = (
        price_levels.withColumn("place", price_rank)
        .filter(col("place") <= 2)
        .groupBy(CATEGORY_COLUMN)
        .agg(F.min(price).alias("lowest"), F.max(price).alias("next_lowest"))
        .join(price_levels.groupBy(CATEGORY_COLUMN).count(), CATEGORY_COLUMN)
    )
    peer_count = col("members_total") - 1
    has_equal_or_lower = (price > col("lowest")) | (col("skus") > 1)
    peer_min = when(has_equal_or_lower, col("lowest")).when(
        peer_count > 0, col("next_lowest")
    )
    return salted_join(
        totals, lowest_prices, [CATEGORY_COLUMN], size="count", deal_by=["web_price"]
    ).select(
        *price_levels.columns,
        peer_count.alias("peer_count"),
        col("members_before").alias("cheaper_peers"),
        try_divide(col("prices_total") - price, peer_count).alias("peer_mean_price"),
        peer_min.alias("peer_min_price"),
    )
