"""Base item sets for feature computation: sellable items or items on the repricing list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, lit

from tillcast.operators.skew import salted_join
from tillcast.sources.tables import Source, Sources, open_sources
from tillcast.storage.workspace import as_table

SIZE_COLUMNS = ("width_cm", "height_cm", "depth_cm", "weight_kg", "volume_liter")
ITEM_COLUMNS = ("item_id", "sku", "type_id", *SIZE_COLUMNS)


def is_enabled() -> Column:
    return col("enabled_for_sale") == 1


def is_available() -> Column:
    return is_enabled() & (col("free_qty") > 0)


def get_item_skus(sources: Sources) -> DataFrame:
    """Return the item-to-SKU mapping for all items with a non-null SKU, sellable or not."""
    return (
        sources["catalog_item"].select("item_id", "sku").filter(col("sku").isNotNull())
    )


def free_stock(sources: Sources) -> DataFrame:
    """Sum item stock into `free_stock` per SKU, treating null and negative quantities as zero."""
    total_units = F.sum(greatest("free_qty", lit(0)))
    return sources["catalog_item"].groupBy("sku").agg(total_units.alias("free_stock"))


def sellable_items(sources: Sources) -> DataFrame:
    """Return the training base: sellable items that have a SKU, with their type and sizes."""
    return (
        _get_sellable_items(sources)
        .filter(col("sku").isNotNull())
        .select(*ITEM_COLUMNS)
    )


def listed_items(sources: Sources) -> DataFrame:
    """Return the scoring base: all items of each SKU on the repricing list.

    A SKU missing from the catalog gets a single row with null item columns.
    """
    scoring_skus_df = sources["scoring_sku"].dropna().distinct()
    items_df = sources["catalog_item"]
    counts_df = as_table(
        scoring_skus_df.join(items_df.groupBy("sku").count(), "sku", "left")
    )
    matched_df = salted_join(
        items_df.select(*ITEM_COLUMNS), counts_df, ["sku"], size="count"
    )
    unmatched_df = counts_df.filter(col("count").isNull())
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *ITEM_COLUMNS
    )


def get_base_items(sources: Sources, base: str) -> DataFrame:
    """Return the items of the 'training' or 'scoring' base."""
    builders = {"training": sellable_items, "scoring": listed_items}
    if base not in builders:
        raise ValueError(
            f"unknown SKU base {base!r}; choose from {', '.join(builders)}"
        )
    return builders[base](sources)


def build_size_features(items_df: DataFrame) -> DataFrame:
    return items_df.select("sku", *SIZE_COLUMNS).distinct()


def sellable_sku_base(spark: SparkSession, source: Source) -> DataFrame:
    """List the items that are enabled for sale, in stock and have a known brand and type.

    Names are returned as stored. Items with a null or duplicate SKU are kept.
    """
    items_df = _get_sellable_items(open_sources(spark, source))
    return items_df.select("item_id", "sku", "type_name", "brand_name")


def sellable_sku_top100(
    spark: SparkSession, source: Source, *, count: int = 100
) -> DataFrame:
    """Return the first sellable items by SKU and item ID, a deterministic subset for trial runs."""
    sorted_df = sellable_sku_base(spark, source).orderBy(
        asc_nulls_last("sku"), "item_id"
    )
    return sorted_df.limit(count)


def scoring_sku_base(spark: SparkSession, source: Source) -> DataFrame:
    """Left join the repricing list to the catalog, keeping unmatched SKUs."""
    sources = open_sources(spark, source)
    catalog_df = (
        sources["catalog_item"]
        .join(sources["item_type"], "type_id", "left")
        .join(sources["brand"], "brand_id", "left")
    )
    joined_df = salted_join(sources["scoring_sku"], catalog_df, ["sku"], "left")
    return joined_df.select("sku", "item_id", "type_name", "brand_name")


def sku_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct dimensions, weight and volume among each SKU's sellable items."""
    return build_size_features(sellable_items(open_sources(spark, source)))


def _get_sellable_items(sources: Sources) -> DataFrame:
    return (
        sources["catalog_item"]
        .filter(is_available())
        .join(sources["brand"], "brand_id")
        .join(sources["item_type"], "type_id")
    )
