"""Revenue and margin reports using prices as of each sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, when, zeroifnull

from tillcast.features.prices import join_prices_as_of
from tillcast.features.sales import sale_events
from tillcast.sources.tables import Source, open_sources

_SALE_COLUMNS = ("event_id", "item_id", "event_time", "qty")


def sales_at_price(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sale to its price as of the event time and compute revenue and margin.

    Events are deduplicated. Sales without a known price are kept, with nulls.
    """
    sources = open_sources(spark, source)
    sales = sale_events(sources["order_event"]).select(*_SALE_COLUMNS).distinct()
    history = sources["item_history"]
    return join_prices_as_of(
        sales, "event_time", history, ["web_price", "base_price"]
    ).select(
        *_SALE_COLUMNS,
        "history_id",
        "web_price",
        (col("qty") * col("web_price")).alias("revenue"),
        (col("qty") * (col("web_price") - col("base_price"))).alias("margin"),
    )


def margin_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units, revenue and margin by product type and brand, per type, and in total.

    A null type or brand forms its own group; `rollup_level` distinguishes it from a subtotal.
    """
    sources = open_sources(spark, source)
    measures = {
        "sale_count": count("*"),
        "unpriced_count": count_if(col("revenue").isNull()),
        "units": F.sum("qty"),
        "revenue": F.sum("revenue"),
        "margin": F.sum("margin"),
    }
    level = (
        when(grouping("type_id") == 1, "total")
        .when(grouping("brand_id") == 1, "type")
        .otherwise("type_brand")
    )
    return (
        sales_at_price(spark, sources)
        .groupBy("item_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(sources["catalog_item"], "item_id", "left")
        .rollup("type_id", "brand_id")
        .agg(
            level.alias("rollup_level"),
            *(zeroifnull(F.sum(n)).alias(n) for n in measures),
        )
        .select("rollup_level", "type_id", "brand_id", *measures)
    )
